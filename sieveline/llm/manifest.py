"""A Merkle manifest of a table: one digest for all rows, and a proof for each row that leads to it.

Rows of a group lie in the order of their ids.  A node of the group's tree covers an interval of
their ranks, from ``lo`` to before ``hi``; the two nodes that share a parent are next to each other, so what
a parent covers beside a node is that node's sibling.  Trees are built some levels at a time, in blocks of
neighbouring nodes, and a node's ancestor is that of the blocks above whose interval holds its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before string, after string>>"


def leaf(*values: Column) -> Column:
    """Digest of a row: of each value its length in UTF-8 bytes, a colon and the value, or ``-`` for NULL."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, *, id_column: str = "doc_id",
             group_column: str = "lang", keep: Sequence[str] = (), block_levels: int = 10) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row, and the columns in ``keep``.

    ``subroot`` is the digest of the row's group, ``root`` that of all groups, in the order of their names.
    A NULL group comes first, as does a NULL id within its group; repeated ids follow in the order of their leaves,
    so equal rows may swap places but no digest changes.  An empty table has no rows and no root.
    A task holds blocks of ``2 ** block_levels`` rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), leaf(*map(F.col, fields)).alias("digest"),
                       F.struct(F.col(id_column).alias("doc_id"), *keep).alias("row"))
    return _proven(_ranked(rows, F.col("row.doc_id"), F.col("digest")), _groups, block_levels) \
        .select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def _groups(tops: DataFrame) -> DataFrame:
    """The trees of all groups as leaves of one more tree, with what leads from each to the root."""
    names = tops.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"))
    return _proven(_ranked(names, F.col("row.name")), lambda top: top.select(
        "tree", "lo", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")), 10) \
        .select(F.col("row.name").alias("tree"), F.lit(0).cast("long").alias("lo"), F.col("digest").alias("subroot"), "root", "proof")


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with ``lo``, their rank in their tree (from 0), and ``leaves``, the number of rows in it."""
    place = [F.col("tree"), *order]
    # Numbers are given in the stage that sorts, and stored with it.
    numbered = rows.repartitionByRange(*place).sortWithinPartitions(*place) \
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # One row for each partition and each tree in it.
    runs = numbered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(whole).alias("leaves"))
    return numbered.join(runs, ["tree", "part"]) \
        .select("tree", "leaves", (F.col("at") + F.col("shift")).alias("lo"), "digest", "row")


def _proven(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame], levels: int, level: int = 0) -> DataFrame:
    """The nodes of a level with ``subroot``, ``root`` and ``proof``.

    ``crown`` gives these for the top node of every tree.
    """
    block = F.shiftright("lo", level + levels).alias("block")

    def parent(table: pa.Table) -> pa.Table:
        top = _climb(table, _widths(table, level, levels))[-1]
        return table.select(["tree", "leaves"]).slice(0, 1) \
            .append_column("lo", pa.array(list(top), pa.int64())).append_column("digest", pa.array(list(top.values())))

    def prove(own: pa.Table, above: pa.Table) -> pa.Table:
        widths = _widths(own, level, levels)
        steps = _steps(own, _climb(own, widths), widths)
        rest = above["proof"].combine_chunks().flatten()
        before, after = (np.hstack([mine, np.tile(np.array(rest.field(side).to_pylist(), object), (len(own), 1))]).ravel()
                         for mine, side in zip(steps, ("before", "after"), strict=True))
        ends = np.arange(len(own) + 1, dtype=np.int32) * (len(before) // len(own))
        parts = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        for name in ("subroot", "root"):
            own = own.append_column(name, pa.array(above[name].to_pylist() * len(own), pa.string()))
        return own.append_column("proof", pa.ListArray.from_arrays(ends, parts))

    parents = nodes.select("tree", "leaves", "lo", "digest").groupBy("tree", block) \
        .applyInArrow(parent, "tree string, leaves long, lo long, digest string").checkpoint()
    done = parents.where(F.col("lo") > 0).isEmpty()
    above = crown(parents) if done else _proven(parents, crown, levels, level + levels)
    kind = StructType([*nodes.schema, *(StructField(n, StringType()) for n in ("subroot", "root")),
                       StructField("proof", DataType.fromDDL(PROOF))])
    return nodes.groupBy("tree", block) \
        .cogroup(above.select("tree", "lo", "subroot", "root", "proof").groupBy("tree", block)) \
        .applyInArrow(prove, kind)


def _widths(nodes: pa.Table, level: int, levels: int) -> list[int]:
    """How many leaves a node covers, on each level of a block but its last: a tree ends where one node covers all."""
    return [1 << i for i in range(level, level + levels) if 1 << i < nodes["leaves"][0].as_py()]


def _climb(nodes: pa.Table, widths: list[int]) -> list[dict[int, str]]:
    """Digests by ``lo``: of the nodes of a block, and of those on each level above until one is left."""
    levels = [dict(sorted(zip(nodes["lo"].to_pylist(), nodes["digest"].to_pylist(), strict=True)))]
    for width in widths:
        joined: dict[int, str] = {}
        for lo, digest in levels[-1].items():
            parent = lo - lo % (2 * width)
            joined[parent] = joined.get(parent, "") + digest
        levels.append({lo: sha256(digests.encode()).hexdigest() for lo, digests in joined.items()})
    return levels


def _steps(nodes: pa.Table, levels: list[dict[int, str]], widths: list[int]) -> list[np.ndarray]:
    """What lies before and after each node within its parent, level by level: the sibling's digest or nothing."""
    before, after = (np.full((len(nodes), len(widths)), "", object) for _ in range(2))
    for row, leaf_rank in enumerate(nodes["lo"].to_pylist()):
        for i, width in enumerate(widths):
            lo = leaf_rank - leaf_rank % width
            parent = lo - lo % (2 * width)
            if parent < lo:
                before[row, i] = levels[i][parent]
            else:
                after[row, i] = levels[i].get(lo + width, "")
    return [before, after]
