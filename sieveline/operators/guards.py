"""Guards: lazy violation counts that a stage enforces with one action before it writes.

A guard is a named count of offending rows.  Builders return their guards as
a frame of partial counts (guard, rows): per key for key and orphan guards,
one row for predicate guards.  ``enforce`` totals all of them in a single
aggregation of a single job and raises with every failed guard named.  Only
the totals, one row per guard, reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.operators.checks import orphan_key_rows
from sieveline.operators.frames import union_all

GUARD_COLUMNS = ("guard", "rows", "passes")


class GuardFailed(RuntimeError):
    """Raised when a guard finds offending rows; ``failed`` maps guard name to row count."""

    def __init__(self, failed: Mapping[str, int]):
        self.failed = dict(failed)
        listed = ", ".join(f"{k} ({v} rows)" for k, v in self.failed.items())
        super().__init__(f"guards failed: {listed}")


def contract_projection(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``; missing or repeated names are refused."""
    columns = list(columns)
    if len(set(columns)) != len(columns):
        raise ValueError(f"repeated columns requested: {columns}")
    if len(set(frame.columns)) != len(frame.columns):
        raise ValueError("input has duplicate column names")
    missing = [c for c in columns if c not in frame.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return frame.select(*columns)


def guard_row(name: str, count_frame: DataFrame, column: str = "rows") -> DataFrame:
    """Turn a one-row count frame into a guard row (guard, rows, passes)."""
    rows = F.coalesce(F.col(column), F.lit(0)).cast("bigint")
    return count_frame.select(F.lit(name).alias("guard"), rows.alias("rows")) \
        .withColumn("passes", F.col("rows") == 0)


def predicate_guards(frame: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """One guard per predicate counting rows where it is false or NULL, in a single pass."""
    items = list(predicates.items())
    one = frame.agg(*[F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(f"_g{i}")
                      for i, (_, p) in enumerate(items)])
    stack = ", ".join(f"'{name}', _g{i}" for i, (name, _) in enumerate(items))
    return one.selectExpr(f"stack({len(items)}, {stack}) AS (guard, rows)") \
        .select("guard", F.col("rows").cast("bigint").alias("rows")) \
        .withColumn("passes", F.col("rows") == 0)


def key_profile(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: null_key_rows, repeated_key_rows (all rows of repeated non-NULL keys), repeated_keys.

    One aggregation by key; hot keys are combined map-side before the shuffle.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    grouped = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")) \
        .withColumn("_null", any_null)
    return grouped.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_rows") > 1), F.col("_rows"))),
                   F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        F.count_if(~F.col("_null") & (F.col("_rows") > 1)).cast("bigint").alias("repeated_keys"),
    )


def key_guard(frame: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Partial counts refusing any NULL key part and any repeated key (offending rows per key)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    grouped = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    offending = F.when(any_null | (F.col("_rows") > 1), F.col("_rows")).otherwise(0)
    return grouped.select(F.lit(name).alias("guard"), offending.cast("bigint").alias("rows"))


def orphan_guard(child: DataFrame, keys: Sequence[str], parent: DataFrame,
                 parent_keys: Sequence[str], name: str) -> DataFrame:
    """Partial counts of child rows whose key is NULL or absent from the parent, per key."""
    return orphan_key_rows(child, keys, parent, parent_keys).select(
        F.lit(name).alias("guard"), F.col("_failed").cast("bigint").alias("rows"))


def guards(frames: Sequence[DataFrame]) -> DataFrame:
    """Partial guard counts of several sources as one frame (guard, rows)."""
    return union_all([f.select("guard", F.col("rows").cast("bigint").alias("rows"))
                      for f in frames])


def totals(guard_frame: DataFrame) -> DataFrame:
    """One row per guard that saw any input: (guard, rows, passes)."""
    return guard_frame.groupBy("guard").agg(F.sum("rows").alias("rows")) \
        .withColumn("passes", F.col("rows") == 0)


def failed_guards(guard_frame: DataFrame) -> dict[str, int]:
    """Evaluate all guards in one action; return the failed ones (bounded: one row per guard)."""
    return {r["guard"]: int(r["rows"]) for r in totals(guard_frame).collect()
            if not r["passes"]}


def assert_no_rows(violations: DataFrame, message: str) -> None:
    """Raise when a lazy violation set has any row; stops at the first row found."""
    if not violations.isEmpty():
        raise GuardFailed({message: 1})


def enforce(guard_frame: DataFrame) -> None:
    """Raise GuardFailed naming every failed guard."""
    failed = failed_guards(guard_frame)
    if failed:
        raise GuardFailed(failed)
