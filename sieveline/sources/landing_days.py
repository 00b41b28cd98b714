"""Landed drops by business day: each day is one bronze run that can be repeated by itself.

Layout: ``<root>/<dataset>/run_id=<run>/batch_date=<day>`` holds the rows, and ``<root>/_days`` tells which
run each day was last ingested by, and ``<root>/_files`` which files that run loaded.  The log is appended after all tables are written, so a
stopped run changes nothing for readers, and a repeated day replaces its own rows only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sieveline.operators.frames import union_all
from sieveline.sources.landing import LOADED, file_status, parse_rows
from sieveline.sources.store import exists, new_run_id, stored

LINEAGE = "_file_id bigint, _source_file string, _resent boolean, _batch_id string, _ingested_at timestamp"
PARTS = "run_id string, batch_date date"
DAY_LOG = "batch_date date, run_id string, finished_at timestamp"
FILE_LOG = "file_name string, landed_at timestamp, file_id bigint, batch_date date, run_id string"


def flag_resent(files: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``resent``: whether a file of the same name landed before (at one instant: has a smaller id).

    ``earlier`` lists files that were loaded before and are not in ``files``.
    """
    known = files.select("file_name", "landed_at", "file_id")
    if earlier is not None:
        known = known.unionByName(earlier.select("file_name", "landed_at", "file_id"))
    first = known.groupBy("file_name").agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    return files.join(first, "file_name").withColumn("resent", F.col("file_id") != F.col("first.file_id")).drop("first")


def _files_of_other_days(spark: SparkSession, root: str, days: DataFrame) -> DataFrame | None:
    """Files that the current runs of all days but the given ones loaded; None before the first run."""
    if not exists(spark, f"{root}/_files"):
        return None
    files = spark.read.schema(FILE_LOG).parquet(f"{root}/_files")
    return files.join(_current(spark, root), ["run_id", "batch_date"], "left_semi").join(days, "batch_date", "left_anti")


def _current(spark: SparkSession, root: str) -> DataFrame:
    """The run that ingested each day last."""
    log = spark.read.schema(DAY_LOG).parquet(f"{root}/_days")
    return log.groupBy("batch_date").agg(F.max_by("run_id", F.struct("finished_at", "run_id")).alias("run_id"))


def ingest_days(landing: DataFrame, schemas: Mapping[str, StructType], root: str) -> DataFrame:
    """Ingest all loaded drops of every ``batch_date`` in ``landing`` into typed tables under ``root``.

    Every data line becomes a row, re-sent copies too, stamped with its file, its day's batch id and the instant.  Returns
    one row per loaded file: file_id, batch_date, dataset, file_name, row_count as
    read back, resent and batch_id.
    """
    spark = landing.sparkSession
    run, instant = new_run_id(), F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    batch_id = F.concat_ws("-", F.date_format("batch_date", "yyyyMMdd"), F.lit(run))
    loaded = file_status(landing, schemas).where(F.col("status") == LOADED)
    files = stored(spark, "landed-files")(flag_resent(
        loaded.select("file_id", "batch_date", "dataset", "file_name", "landed_at"),
        _files_of_other_days(spark, root, landing.select("batch_date").distinct())).withColumn("batch_id", batch_id))
    marks = files.select("file_id", "resent", "batch_id")
    for dataset, schema in schemas.items():
        texts = landing.where(F.col("dataset") == dataset).join(marks, "file_id")
        parse_rows(texts, schema, keep=("file_id", "file_name", "resent", "batch_id", "batch_date")) \
            .select(*schema.names, F.col("file_id").alias("_file_id"), F.col("file_name").alias("_source_file"),
                    F.col("resent").alias("_resent"), F.col("batch_id").alias("_batch_id"),
                    instant.alias("_ingested_at"), "batch_date") \
            .hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(f"{root}/{dataset}/run_id={run}")
    files.select("file_name", "landed_at", "file_id", "batch_date", F.lit(run).alias("run_id")) \
        .write.mode("append").parquet(f"{root}/_files")
    # Days without a loaded file are logged too: their earlier rows are replaced by none.
    landing.select("batch_date").distinct().select("batch_date", F.lit(run).alias("run_id"), instant.alias("finished_at")) \
        .write.mode("append").parquet(f"{root}/_days")
    counts = union_all([read_days(spark, root, d, s).groupBy("_file_id").agg(F.count("*").alias("row_count"))
                        for d, s in schemas.items()])
    return files.join(counts, F.col("file_id") == F.col("_file_id"), "left").select(
        "file_id", "batch_date", "dataset", "file_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "resent", "batch_id")


def read_days(spark: SparkSession, root: str, dataset: str, schema: StructType) -> DataFrame:
    """All rows of a dataset, each day's from the run that ingested it last."""
    columns = StructType([*schema.fields, *StructType.fromDDL(f"{LINEAGE}, {PARTS}").fields])
    return spark.read.schema(columns).parquet(f"{root}/{dataset}").join(_current(spark, root), ["run_id", "batch_date"]).drop("run_id")
