import hashlib

import pytest
from pyspark.sql import functions as F

from sieveline.plans import grocery as g
from sieveline.plans.stages import gated_publish
from sieveline.sources.landing import faulty_lines
from sieveline.sources.manifest import file_manifest
from sieveline.sources.store import LayerStore, OverlappingFolders, read_layer, require_apart


def publish(store, rows, status="APPROVED"):
    frame = store.spark.range(rows).withColumns({
        "_ingested_at": F.current_timestamp(), "_source_file": F.lit("f"), "_batch_id": F.lit("b"),
        "_dq_failed_rules": F.array().cast("array<string>"), "_dq_error_count": F.lit(0),
        "_dq_warning_count": F.lit(0), "_dq_checked_at": F.current_timestamp()})
    return gated_publish(frame, "things", {"dataset": "things", "status": status, "reason": ""}, store)


def test_only_approved_rows_replace_a_published_table(spark, scratch):
    store = LayerStore(spark, scratch)
    for rows, status, left in ((3, "APPROVED", 3), (5, "APPROVED", 5), (7, "BLOCKED", 5), (0, "APPROVED", 5)):
        publish(store, rows, status)
        assert store.read("silver", "things").count() == left


def test_replacing_a_table_hides_no_other(spark, scratch):
    store = LayerStore(spark, scratch)
    for run, tables in (("one", ["a", "b"]), ("two", ["b"])):
        for table in tables:
            store.write(spark.range(1).select(F.lit(run).alias("run")), "bronze", run, table)
        store.record_run("bronze", run, "SUCCESS", tables=tables)
    assert {t: store.read("bronze", t).first()["run"] for t in "ab"} == {"a": "one", "b": "two"}
    assert read_layer(store, "bronze", ["a", "b"])["b"].first()["run"] == "one"  # tables of one run
    with pytest.raises(FileNotFoundError):
        store.read("bronze", "c")


def test_overlapping_folders(spark):
    for a, b in (("/x/raw", "/x/raw/"), ("/x/raw", "/x/raw/deep/er"), ("/x", "/x/raw"),
                 ("/x/raw", "/x/y/../raw/./b"), ("file:/x", "/x/b")):
        with pytest.raises(OverlappingFolders):
            require_apart(spark, {"a": a, "b": b})
    require_apart(spark, {"a": "/x/raw", "b": "/x/raw_bronze", "c": "/x/raw/../other"})


def test_manifest_lists_every_file(spark, tmp_path):
    files = {"empty.csv": b"", ".x": b"1", "_x": b"22", ".x.crc": b"333", "a#b.csv": b"4444", "in/c%20d e": b"5"}
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert {tuple(r) for r in file_manifest(spark, str(tmp_path)).collect()} == \
        {(name, len(content), hashlib.sha256(content).hexdigest()) for name, content in files.items()}


def test_faulty_lines_of_landed_files(spark):
    # Made-up drops, most of them broken on purpose.
    files = ["department_id,department\n4,pantry\n5,\"a, b\"\n", "department_id,department\n", "",
             "id,department\nx\n", "department_id,department\n4\n\nx,y\n99999999999,z\n5,home\n6,a,b\n7,\"open"]
    landing = spark.createDataFrame([(i, g.DEPARTMENTS, text) for i, text in enumerate(files)] +
                                    [(9, "unknown", "a\n1\n")], "file_id long, dataset string, content string")
    got = {tuple(r) for r in faulty_lines(landing, g.CSV_SCHEMAS).collect()}
    assert got == {(2, 1, "HEADER", None, ""), (3, 1, "HEADER", None, "id,department"), (9, 1, "HEADER", None, "a"),
                   (4, 2, "FIELD_COUNT", None, "4"), (4, 3, "FIELD_COUNT", None, ""),
                   (4, 4, "BAD_VALUE", "department_id", "x,y"),
                   (4, 5, "BAD_VALUE", "department_id", "99999999999,z"),
                   (4, 7, "FIELD_COUNT", None, "6,a,b"), (4, 8, "FIELD_COUNT", None, '7,"open')}
