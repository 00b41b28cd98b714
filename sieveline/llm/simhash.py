"""Near-duplicate documents by SimHash, found with vantage-point trees.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most half
as many in one of their two halves.  For each half, a vantage-point tree deals
the fingerprints out to shards by their Hamming distances to fixed vantage
points.  By the triangle inequality a partner within ``r`` bits lies at most
``r`` further from or nearer to every vantage point, so a fingerprint only
visits the few shards its boundary reaches; there, pairs are checked exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.llm.components import connected_components

HALVES = 2
HALF_BITS = 32
SHARD_TARGET = 512    # fingerprints that a shard should hold
BRANCHING = 8         # shards that one vantage point tells apart, on average
CELL = 4096           # fingerprints of a shard that one task compares with as many others


def simhash(text: Column, words_per_shingle: int = 3, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text as a signed long.

    Words are runs of bytes other than ASCII white space, with A to Z lower-cased.  A bit is
    set if it is set in more than half of the XXH64 hashes of the shingles, repeats included.  A text
    with fewer words has one shingle; NULL and blank texts have none and get 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        digest = xxhash.xxh64_intdigest
        out = np.zeros(len(texts), np.uint64)
        for row, text in enumerate(texts.cast(pa.large_binary())):
            words = text.as_py().lower().split() if text.is_valid else []
            if not words:
                continue
            joined = b" ".join(words)
            ends = list(itertools.accumulate(map((1).__add__, map(len, words)), initial=0))
            hashes = [digest(joined[a:b - 1], seed)
                      for a, b in zip(ends, ends[words_per_shingle:] or ends[-1:], strict=False)]
            out[row] = _majority(np.array(hashes, np.uint64))
        return pa.array(out.view(np.int64))

    return fingerprints(text)


def _majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in more than half of the numbers."""
    ones = np.zeros((8, 8), np.int64)  # by place in the byte, then by byte
    low = np.uint64(0x0101010101010101)
    for first in range(0, len(hashes), 255):  # so that sums fit in a byte
        part = hashes[first:first + 255]
        for bit in range(8):
            ones[bit] += np.add.reduce((part >> np.uint64(bit)) & low, keepdims=True).view(np.uint8)
    wins = (2 * ones.T.ravel() > len(hashes)).astype(np.uint8)
    return np.packbits(wins, bitorder="little").view(np.uint64)[0]


def _offsets(levels: int, radius: int) -> list[tuple[int, ...]]:
    """How a half with at most ``radius`` other bits can differ in its distances to all vantage points.

    A change of ``n`` bits moves each distance by at most ``n``, and by an odd number just if n is odd.
    """
    found: set[tuple[int, ...]] = set()
    for bits in range(radius + 1):
        found.update(itertools.product(range(-bits, bits + 1, 2), repeat=levels))
    return sorted(found)


def near_pairs(fingerprints: DataFrame, max_bits: int = 3, seed: int = 5) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Not every such pair is listed: of the pairs that a task finds, those remain that keep the same
    values connected, so a large group of near copies costs no more links than it has members.
    """
    points = fingerprints.select("fingerprint").distinct()
    total = max(points.count(), 1)
    levels = max(1, int(np.ceil(np.log(max(total / SHARD_TARGET, 2)) / np.log(BRANCHING))))
    radius = max_bits // HALVES
    vantage = np.random.default_rng(seed).integers(0, 1 << HALF_BITS, (HALVES, levels))
    found = None
    for half in range(HALVES):
        value = F.shiftrightunsigned("fingerprint", half * HALF_BITS).bitwiseAND((1 << HALF_BITS) - 1)
        distances = [F.bit_count(value.bitwiseXOR(F.lit(int(v)))) for v in vantage[half]]
        base = HALF_BITS + 2 * radius + 1
        code = sum(((d + radius) * base ** k for k, d in enumerate(distances)), F.lit(0).cast("long"))
        # A value stays in its own shard (visit 0) and visits every other that may hold a partner.
        visits = [sum(o * base ** k for k, o in enumerate(offset)) for offset in _offsets(levels, radius)]
        own = points.select("fingerprint", code.alias("shard"), F.lit(True).alias("home"))
        odd = F.bit_count(value) % 2 == 1
        shifts = F.array(*[F.lit(v).cast("long") for v in visits if v])
        # With one differing bit, one of two partners has an odd number of bits: only that one travels.
        travellers = points.where(odd) if radius == 1 else points
        away = travellers.select("fingerprint", F.explode(shifts).alias("shift"), code.alias("own")) \
            .select("fingerprint", (F.col("own") + F.col("shift")).alias("shard"), F.lit(False).alias("home"))
        rows = own.unionByName(away).withColumn("half", F.lit(half))
        found = rows if found is None else found.unionByName(rows)
    return _linked(found, max_bits).checkpoint()


def _linked(visits: DataFrame, max_bits: int) -> DataFrame:
    """Compare within each shard the values at home with each other and with the visitors.

    A shard with more than ``CELL`` values is cut into blocks, and pairs of blocks are compared apart.
    """
    sizes = visits.groupBy("half", "shard").agg(F.count("*").alias("n")).where(F.col("n") > CELL) \
        .select("half", "shard", F.ceil(F.col("n") / CELL).cast("int").alias("blocks"))
    cut = visits.join(sizes, ["half", "shard"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = cut.withColumn("block", block).withColumn("other", other) \
        .select("fingerprint", "home", "half", "shard",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, values, home in _groups(batches):
            links = _forest(values, home, max_bits)
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].view(np.int64)),
                                                  pa.array(links[:, 1].view(np.int64))], names=["a", "b"])

    keys = ["half", "shard", "low", "high"]
    return cells.repartition(*keys).sortWithinPartitions(*keys) \
        .select(*keys, "fingerprint", "home").mapInArrow(compare, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Rows sorted by their first four columns, one key at a time."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(c) for c in zip(rest, columns, strict=True)]
        change = np.zeros(len(columns[0]), bool)
        for c in columns[:4]:
            change[1:] |= c[1:] != c[:-1]
        bounds = [0, *np.flatnonzero(change)]
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a > 1:
                yield a, columns[4][a:b].view(np.uint64), columns[5][a:b]
        rest = [c[bounds[-1]:] for c in columns]
    if rest is not None and len(rest[0]) > 1:
        yield 0, rest[4].view(np.uint64), rest[5]


def _forest(values: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between values at home and all values, just enough to connect what is near."""
    homes = np.unique(values[home])
    every = np.unique(values)
    label = np.arange(len(every))
    links = [np.zeros((0, 2), np.uint64)]
    step = max(1, 2_000_000 // max(len(every), 1))
    for first in range(0, len(homes), step):
        block = homes[first:first + step]
        at = np.searchsorted(every, block)
        near = np.bitwise_count(block[:, None] ^ every[None, :]) <= max_bits
        near[np.arange(len(block)), at] = False
        rows = np.flatnonzero(near.any(1))
        near, at = near[rows], at[rows]
        while True:
            apart = near & (label[at][:, None] != label[None, :])
            rows = np.flatnonzero(apart.any(1))
            if not len(rows):
                break
            one, other = at[rows], apart[rows].argmax(1)
            links.append(np.stack([every[one], every[other]], 1))
            for i, j in zip(one, other, strict=True):
                while label[i] != i:
                    i = label[i]
                while label[j] != j:
                    j = label[j]
                label[max(i, j)] = min(i, j)
            while (label != label[label]).any():
                label = label[label]
    return np.concatenate(links)


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over links between fingerprints with at most
    ``max_bits`` different bits.  Repeated rows are kept.  A component without any id has the id NULL.
    """
    marked = docs.select(F.col(id_column).alias("doc_id"),
                         simhash(F.col(text_column), words_per_shingle).alias("fingerprint")).checkpoint()
    return marked.join(components(marked, max_bits), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def components(marked: DataFrame, max_bits: int) -> DataFrame:
    """The component (``root``) of each distinct ``fingerprint`` and the smallest ``doc_id`` in it."""
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_pairs(marked, max_bits)) \
        .select(F.col("node").alias("fingerprint"), "root")
    placed = least.join(roots, "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    by_root = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return placed.join(by_root, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                         words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each component, all columns kept: that with the smallest id, NULL ids last.

    Ties between rows of one id go to the smallest text hash; of equal rows any one stays.
    """
    tie = "_text_hash"
    while tie in docs.columns:
        tie += "_"
    marked = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("tie"),
                         simhash(F.col(text_column), words_per_shingle).alias("fingerprint")).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "tie")).alias("first")
    kept = marked.groupBy("fingerprint").agg(first) \
        .join(components(marked, max_bits), "fingerprint") \
        .groupBy("root").agg(F.min("first").alias("first")) \
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.tie").alias("kept_tie"))
    rows = docs.withColumn(tie, F.xxhash64(text_column))
    same = rows[id_column].eqNullSafe(kept["kept_id"]) & (rows[tie] == kept["kept_tie"])
    return rows.join(kept, same, "left_semi").dropDuplicates([id_column, tie]).drop(tie)
