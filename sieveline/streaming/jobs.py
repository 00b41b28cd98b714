"""Streaming jobs of the pipeline.

* ``basket_rollup_stream``: item and reorder counts per order kept current
  while basket lines arrive; state is kept in the checkpoint, emitted in
  update mode, so a restart neither loses nor double counts a line.
* ``quarantine_stream``: annotates basket lines as they arrive and routes
  invalid ones to a quarantine sink and valid ones to a second sink.
* ``landing_monitor_stream``: per dataset and business day, drops loaded or
  rejected and rows loaded, as CSV drops land.  Late drops still count
  toward their own day: no watermark drops them, and the state is one row per
  (dataset, day), so it stays small.

Every job returns the started ``StreamingQuery``; callers choose the trigger.
State is kept in RocksDB, on the executors' disks, as it may outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sieveline.operators.rules import Rule, annotate, split_valid_invalid
from sieveline.sources.landing import LOADED, REJECTED, file_status
from sieveline.streaming.sinks import batch_writer

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_job(frame: DataFrame, sink: str, checkpoint: str, mode: str,
              trigger: Mapping | None) -> StreamingQuery:
    """Start a stateful job whose batches go to ``sink``; without a trigger it ends when all input is read."""
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(batch_writer(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    # A query takes its settings when it starts; the session gets its own back.
    conf = frame.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def basket_rollup_stream(lines: DataFrame, sink: str, checkpoint: str,
                         trigger: Mapping | None = None) -> StreamingQuery:
    """Per-order item_count and reordered_item_count over a stream of item rows."""
    counts = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("reordered").cast("bigint")).alias("reordered_item_count"))
    return start_job(counts, sink, checkpoint, "update", trigger)


def quarantine_stream(lines: DataFrame, dataset: str, rules: tuple[Rule, ...],
                      quarantine_sink: str, valid_sink: str, checkpoint: str,
                      trigger: Mapping | None = None) -> StreamingQuery:
    """Annotate each arriving row; invalid rows to quarantine, valid rows onward, per batch."""
    annotated = annotate(lines, dataset, rules)
    to_quarantine = batch_writer(quarantine_sink)
    to_valid = batch_writer(valid_sink)

    def route(frame: DataFrame, batch_id: int) -> None:
        # Both sinks read the same micro-batch: keep it for the two writes.
        frame = frame.persist()
        try:
            valid, invalid = split_valid_invalid(frame)
            to_quarantine(invalid, batch_id)
            to_valid(valid, batch_id)
        finally:
            frame.unpersist()

    writer = annotated.writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .foreachBatch(route).trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def landing_monitor_stream(landing: DataFrame, schemas: Mapping[str, StructType], sink: str,
                           checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Files loaded and rejected and rows loaded per (dataset, batch_date), kept current."""
    judged = file_status(landing.select("file_id", "dataset", "batch_date", "content"), schemas)
    counts = judged.groupBy("dataset", "batch_date").agg(
        F.count_if(F.col("status") == LOADED).alias("files_loaded"),
        F.count_if(F.col("status") == REJECTED).alias("files_rejected"),
        F.coalesce(F.sum(F.when(F.col("status") == LOADED, F.col("rows_read"))),
                   F.lit(0)).cast("bigint").alias("rows_loaded"))
    return start_job(counts, sink, checkpoint, "update", trigger)
