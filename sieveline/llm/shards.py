"""Deal records out to shards of equal bytes by range partitioning over sampled splitters.

The key of a record is the hash of its text, then its id: equal texts lie next
to each other, and a text with very many copies can still be divided.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32
ROWS_PER_RANGE = 2_000_000


def _splitters(keys: DataFrame, ranges: int, weight: Column, total: int) -> np.ndarray:
    """Boundaries that cut the keys into about ``ranges`` ranges of equal weight; ``total`` is the weight of all keys.

    Keys are drawn with chances in proportion to their weight: each gets an exponential waiting
    time with its weight as rate, and those that come first are drawn.  Keys that wait longer than about twice as many
    are dropped where they are, so that a task sends its share of the sample only.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    chance = (F.shiftrightunsigned(F.xxhash64("id", "text_hash", F.lit(3)), 11) + 0.5) / float(1 << 53)
    drawn = keys.select("text_hash", "id", (-F.log(chance) / weight).alias("wait")) \
        .where(F.col("wait") < (2 * wanted + 100) / max(total, 1)) \
        .orderBy("wait", "text_hash", "id").limit(wanted).select("text_hash", "id").collect()
    points = np.array(sorted((r["text_hash"], r["id"]) for r in drawn), np.int64).reshape(-1, 2)
    at = np.unique(np.linspace(0, len(points), ranges + 1)[1:-1].astype(int))
    return np.unique(points[at], axis=0) if len(points) else points


def _with_range(keys: DataFrame, splitters: np.ndarray) -> DataFrame:
    """The number of splitters at or before each key: its range, in key order."""

    @F.arrow_udf("int")
    def number(text_hash: pa.Array, ids: pa.Array) -> pa.Array:
        # Positions of both columns among the splitters give one comparable number.
        hashes, own = splitters[:, 0], text_hash.to_numpy()
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        found = low.copy()
        same = np.flatnonzero(high > low)
        ids = ids.to_numpy()
        for group in np.unique(low[same]):
            rows = same[low[same] == group]
            found[rows] += np.searchsorted(splitters[group:high[rows[0]], 1], ids[rows], "right")
        return pa.array(found.astype(np.int32))

    return keys.withColumn("range", number("text_hash", "id"))


def shard_by_bytes(docs: DataFrame, shards: int = 8, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless in its shard).

    ``size`` is the number of UTF-8 bytes plus 1, so a NULL text weighs as much as an empty one.
    Shards hold equal bytes up to the size of one record.  Records of a shard follow each
    other by text hash and id.  Repeated rows are all kept; a NULL id sorts as the smallest number.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("bytes"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")) \
        .select("doc_id", (F.col("bytes") + 1).alias("size"), "text_crc32", "text_hash",
                F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id")).checkpoint()
    whole = keys.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    ranges = max(16 * shards, whole["rows"] // ROWS_PER_RANGE)
    splitters = _splitters(keys, ranges, F.col("size"), whole["size"])
    sizes = _range_sizes(_with_range(keys, splitters))
    # A range that came out with twice its share of the bytes, or of the rows as where many texts are
    # empty, gets splitters of its own.
    more = []
    for measure, weight in (("size", F.col("size")), ("rows", F.lit(1))):
        share = whole[measure] / ranges
        full = {r["range"]: r[measure] for r in sizes if r[measure] > 2 * share and r["rows"] > 1}
        if full:
            inside = _with_range(keys, splitters).where(F.col("range").isin(list(full)))
            more.append(_splitters(inside, int(np.ceil(4 * sum(full.values()) / share)), weight, sum(full.values())))
    if more:
        splitters = np.unique(np.concatenate([splitters, *more]), axis=0)
        sizes = _range_sizes(_with_range(keys, splitters))
    return _placed(_with_range(keys, splitters), sizes, shards, whole["size"])


def _range_sizes(keys: DataFrame) -> list:
    """Rows and bytes of each range, in order: as many rows as there are ranges."""
    return keys.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("size")) \
        .orderBy("range").collect()


def _placed(keys: DataFrame, sizes: list, shards: int, total: int) -> DataFrame:
    """Shard and slot of each record from the bytes and rows before it."""
    before = {"range": [r["range"] for r in sizes],
              "bytes_before": np.cumsum([0, *[r["size"] for r in sizes]])[:-1].tolist(),
              "rows_before": np.cumsum([0, *[r["rows"] for r in sizes]])[:-1].tolist()}
    offsets = keys.sparkSession.createDataFrame(list(zip(*before.values(), strict=True)),
                                                "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("text_hash", "id", "size")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) \
        - F.col("size") / 2
    placed = keys.join(F.broadcast(offsets), "range") \
        .select("doc_id", "size", "text_crc32", "range",
                F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
                (F.col("rows_before") + F.row_number().over(order) - 1).alias("position")).checkpoint()
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
