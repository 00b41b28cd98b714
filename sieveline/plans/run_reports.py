"""What a log of table writes says about each table: what readers get, how old it is, and what failed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_log_report(log: DataFrame) -> DataFrame:
    """One row per layer and table: the last run that wrote it, its age, and failed or unfinished runs since.

    ``log`` has one row per state (STARTED, SUCCESS or FAILED) that a run reported for a table.  A run that fails leaves the
    tables after the failed one as they were, so any failed run of the layer counts.  Reports logged twice change nothing.
    """
    state, time = F.col("state"), F.col("logged_at")
    end = log.agg(F.unix_micros(F.max("logged_at"))).first()[0]
    tables = log.groupBy("layer", "table_name").agg(
        F.max(F.when(state == "SUCCESS", F.struct("logged_at", "run_id", "row_count"))).alias("last")) \
        .select("layer", "table_name", F.col("last.run_id").alias("run_id"), F.col("last.logged_at").alias("written_at"),
                F.col("last.row_count").alias("row_count")).checkpoint()
    # Per run and table: its failures, and when it last started without an end.
    runs = log.groupBy("layer", F.col("run_id").alias("other"), F.col("table_name").alias("at_table")).agg(
        F.collect_set(F.when(state == "FAILED", time)).alias("failures"),
        F.when(F.count_if(state != "STARTED") == 0, F.max(time)).alias("open_since"))
    runs = runs.where((F.size("failures") > 0) | F.col("open_since").isNotNull())
    since = F.coalesce(F.col("written_at"), F.lit("0001-01-01").cast("timestamp"))
    # The tables are the names of a catalog, which does not grow with the log.
    met = runs.join(F.broadcast(tables.select("layer", "table_name", "run_id", "written_at")), "layer") \
        .where(~F.col("other").eqNullSafe(F.col("run_id"))) \
        .withColumn("failed_at", F.array_min(F.filter("failures", lambda t: t > since))) \
        .withColumn("unfinished", F.col("open_since") > since) \
        .where(F.col("failed_at").isNotNull() | F.col("unfinished"))
    per_run = met.groupBy("layer", "table_name", "other").agg(
        F.min("failed_at").alias("failed_at"), F.max(F.coalesce("unfinished", F.lit(False))).alias("unfinished"))
    since_then = per_run.groupBy("layer", "table_name").agg(
        F.count("failed_at").alias("failed_runs"), F.min("failed_at").alias("failing_since"),
        F.count_if("unfinished").alias("unfinished_runs"))
    age = F.floor((F.lit(end) - F.unix_micros("written_at")) / 1_000_000).cast("bigint")
    return tables.join(since_then, ["layer", "table_name"], "left").select(
        "layer", "table_name", "run_id", "written_at", "row_count", age.alias("age_seconds"),
        F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"), "failing_since",
        F.coalesce("unfinished_runs", F.lit(0)).alias("unfinished_runs"))
