"""Dataset checks: foreign keys and key uniqueness, each giving one uniform result row.

Every check counts *rows* of its dataset.  Child rows are first reduced to
their distinct keys with a row count (map-side combined), so a hot key such
as a product in most baskets becomes one row per task before any shuffle,
and repeated parents are reduced to distinct keys so they multiply nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.functions.ratios import zero_safe_rate
from sieveline.operators.frames import union_all
from sieveline.operators.rules import ERROR, SEVERITIES

REFERENTIAL_INTEGRITY = "REFERENTIAL_INTEGRITY"
UNIQUENESS = "UNIQUENESS"
ROW_RULE = "ROW_RULE"
CHECK_TYPES = (ROW_RULE, REFERENTIAL_INTEGRITY, UNIQUENESS)

RESULT_COLUMNS = ("dataset", "check_name", "check_type", "status", "failed_rows",
                  "total_rows", "failure_rate", "severity", "checked_at")


class CheckConfigError(ValueError):
    """A check is declared inconsistently or its inputs are missing."""


class Key(NamedTuple):
    """Columns of a dataset that together name a row: one of its own, or one of the dataset they refer to."""

    dataset: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class KeyCheck:
    """What holds for a key: it names a row of ``parent`` (one that meets ``among``), or without a parent, is on one row only.

    NULL parts refer to nothing; in a key without a parent they count as a value of their own.
    """

    name: str
    key: Key
    parent: Key | None = None
    among: str | None = None
    severity: str = ERROR

    def __post_init__(self) -> None:
        for key in filter(None, (self.key, self.parent)):
            if not key.columns or len({*key.columns}) < len(self.key.columns) or len(key.columns) > len(self.key.columns):
                raise CheckConfigError(f"{self.name}: {key} has no, repeated or unpaired columns")
        if self.severity not in SEVERITIES:
            raise CheckConfigError(f"{self.name}: unknown severity {self.severity!r}")

    @property
    def kind(self) -> str:
        return REFERENTIAL_INTEGRITY if self.parent else UNIQUENESS

    def failing_rows(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Per key: ``_rows`` that have it and ``_failed``, those of them that break the check."""
        frames = []
        for key in filter(None, (self.key, self.parent)):
            if key.dataset not in datasets or not {*key.columns} <= {*datasets[key.dataset].columns}:
                raise CheckConfigError(f"{self.name}: nothing to read {key} from")
            frames.append(datasets[key.dataset])
        if self.parent is None:
            return repeated_key_groups(frames[0], self.key.columns)
        return orphan_key_rows(frames[0], self.key.columns, frames[1].where(self.among or "true"), self.parent.columns)


def orphan_key_rows(child: DataFrame, keys: Sequence[str], parent: DataFrame,
                    parent_keys: Sequence[str]) -> DataFrame:
    """Per distinct child key: ``_rows`` and ``_failed`` (rows whose key is NULL or has no parent).

    Both sides are aggregated to distinct keys before the join, so the join
    sees one row per key and the child's hot keys are combined map-side.
    """
    keys, parent_keys = tuple(keys), tuple(parent_keys)
    child_keys = child.groupBy(*[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    present = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)])
    present = present.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).distinct() \
        .withColumn("_found", F.lit(True))
    joined = child_keys.join(present, list(keys), "left")
    return joined.select(
        "_rows", F.when(F.col("_found").isNull(), F.col("_rows")).otherwise(0).alias("_failed"))


def repeated_key_groups(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key group: ``_rows`` and ``_failed`` (all its rows when the group has two or more)."""
    grouped = frame.groupBy(*[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    return grouped.select(
        "_rows", F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0).alias("_failed"))


def orphan_count(child: DataFrame, keys: Sequence[str], parent: DataFrame,
                 parent_keys: Sequence[str]) -> DataFrame:
    """One row (failed_rows, total_rows): child rows whose key is NULL or matches no parent."""
    return orphan_key_rows(child, keys, parent, parent_keys).agg(
        F.sum("_failed").alias("failed_rows"), F.sum("_rows").alias("total_rows"))


def run_checks(datasets: Mapping[str, DataFrame], checks: Sequence[KeyCheck],
               checked_at: _dt.datetime | None = None) -> DataFrame:
    """All checks as one lazy result table with an ``ordinal`` in declared order.

    A dataset named by a check but absent from ``datasets`` is an error, never a pass.
    """
    if not checks:
        raise CheckConfigError("no checks given")
    instant = checked_at or _dt.datetime.now(_dt.timezone.utc)
    # Every check contributes per-key partial counts tagged with its ordinal; one
    # aggregation then totals all checks, instead of one global aggregate each.
    parts = [check.failing_rows(datasets).select(F.lit(ordinal).alias("ordinal"), "_rows", "_failed")
             for ordinal, check in enumerate(checks, start=1)]
    totals = union_all(parts).groupBy("ordinal").agg(
        F.sum("_failed").alias("failed_rows"), F.sum("_rows").alias("total_rows"))
    spark = parts[0].sparkSession
    declared = spark.createDataFrame(
        [(i, c.key.dataset, c.name, c.kind, c.severity) for i, c in enumerate(checks, start=1)],
        "ordinal int, dataset string, check_name string, check_type string, severity string")
    # One row per declared check (bounded by the number of checks): broadcast it.
    j = totals.join(F.broadcast(declared), "ordinal", "right")
    failed = F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "ordinal", "dataset", "check_name", "check_type",
        F.when(failed == 0, "PASS").otherwise("FAIL").alias("status"),
        failed.alias("failed_rows"), total.alias("total_rows"),
        zero_safe_rate(failed, total).alias("failure_rate"),
        "severity",
        F.lit(instant).cast("timestamp").alias("checked_at"),
    )
