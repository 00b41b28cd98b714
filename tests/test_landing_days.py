"""Landed drops by business day: re-sent copies, and days that are ingested again."""

import datetime as dt

from pyspark.sql import functions as F

from sieveline.plans import grocery as g
from sieveline.sources.landing import file_status
from sieveline.sources.landing_days import ingest_days, read_days

SCHEMA = "file_id long, dataset string, file_name string, batch_date date, landed_at timestamp, content string"
ONE, TWO = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
NOON = dt.datetime(2025, 3, 2, 12)


def test_a_repeated_day_replaces_its_own_rows_only(spark, scratch):
    head = "aisle_id,aisle\n"
    files = [(1, g.AISLES, "a.csv", ONE, NOON, head + "1,tea\n2,rice"), (2, g.AISLES, "a.csv", TWO, NOON, head + "1,tea\n"),
             (3, g.AISLES, "b.csv", TWO, NOON, head), (4, g.AISLES, "c.csv", TWO, NOON, "aisle\ntea\n"),
             (5, g.DEPARTMENTS, "d.csv", ONE, NOON, "department_id,department\n7,dry\n")]
    got = {r["file_id"]: r for r in ingest_days(spark.createDataFrame(files, SCHEMA), g.CSV_SCHEMAS, scratch).collect()}
    assert {i: (r["row_count"], r["resent"]) for i, r in got.items()} == \
        {1: (2, False), 2: (1, True), 3: (0, False), 5: (1, False)}
    assert got[1]["batch_id"] == got[5]["batch_id"] != got[2]["batch_id"] == got[3]["batch_id"]

    again = [(6, g.AISLES, "e.csv", ONE, NOON, head + "9,salt\n")]
    ingest_days(spark.createDataFrame(again, SCHEMA), g.CSV_SCHEMAS, scratch)
    rows = read_days(spark, scratch, g.AISLES, g.CSV_SCHEMAS[g.AISLES])
    assert {(r["batch_date"], r["aisle_id"], r["aisle"], r["_source_file"], r["_resent"]) for r in rows.collect()} == \
        {(ONE, 9, "salt", "e.csv", False), (TWO, 1, "tea", "a.csv", True)}
    assert read_days(spark, scratch, g.DEPARTMENTS, g.CSV_SCHEMAS[g.DEPARTMENTS]).count() == 0


def test_every_line_of_loaded_files_is_kept(spark, scratch, data_dir):
    landing = spark.read.parquet(f"{data_dir}/sf0.01/landing_files.parquet")
    want = {r["file_id"]: r["rows_read"] for r in file_status(landing, g.CSV_SCHEMAS).where(F.col("status") == "LOADED").collect()}
    got = ingest_days(landing, g.CSV_SCHEMAS, scratch).collect()
    assert {r["file_id"]: r["row_count"] for r in got} == want


def test_a_day_that_is_repeated_alone_keeps_its_flags(spark, scratch):
    head = "aisle_id,aisle\n"
    files = [(1, g.AISLES, "a.csv", ONE, NOON, head + "1,tea\n"),
             (2, g.AISLES, "a.csv", TWO, NOON + dt.timedelta(hours=1), head + "1,tea\n")]
    landing = spark.createDataFrame(files, SCHEMA)
    ingest_days(landing, g.CSV_SCHEMAS, scratch)
    for day, resent in ((TWO, True), (ONE, False)):
        again = ingest_days(landing.where(F.col("batch_date") == day), g.CSV_SCHEMAS, scratch).collect()
        assert [r["resent"] for r in again] == [resent]
    rows = read_days(spark, scratch, g.AISLES, g.CSV_SCHEMAS[g.AISLES]).collect()
    assert {(r["batch_date"], r["_resent"]) for r in rows} == {(ONE, False), (TWO, True)}
