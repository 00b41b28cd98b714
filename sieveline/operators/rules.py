"""Row rules: declare them as SQL predicates, annotate every row in one projection.

A rule fails when its predicate is false *or NULL*, so a missing value can
never slip through a comparison.  Annotation keeps every row and column and
appends four columns; splitting and summarising read only the counts, so
the name array is pruned away from plans that do not need it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.functions.ratios import zero_safe_rate

ERROR = "ERROR"
WARNING = "WARNING"
SEVERITIES = (ERROR, WARNING)

FAILED_RULES = "_dq_failed_rules"
ERROR_COUNT = "_dq_error_count"
WARNING_COUNT = "_dq_warning_count"
CHECKED_AT = "_dq_checked_at"
ANNOTATION_COLUMNS = (FAILED_RULES, ERROR_COUNT, WARNING_COUNT, CHECKED_AT)


class RuleConfigError(ValueError):
    """A rule set or its input cannot be evaluated as declared."""


@dataclass(frozen=True)
class Rule:
    """One row rule: a named SQL predicate that must hold on every row of a dataset."""

    name: str
    dataset: str
    predicate: str
    description: str = ""
    severity: str = ERROR

    def __post_init__(self) -> None:
        for field in ("name", "dataset", "predicate"):
            if not str(getattr(self, field)).strip():
                raise RuleConfigError(f"rule {field} must not be blank")
        if self.severity not in SEVERITIES:
            raise RuleConfigError(f"unknown severity {self.severity!r}")

    def failed(self) -> Column:
        """True when the predicate is false or NULL on a row."""
        return ~F.coalesce(F.expr(self.predicate), F.lit(False))


# Rule constructors for the common shapes of a row rule.

def required(dataset: str, column: str, name: str | None = None, severity: str = ERROR) -> Rule:
    return Rule(name or f"{column}_not_null", dataset, f"`{column}` IS NOT NULL",
                f"{column} is present", severity)


def positive(dataset: str, column: str, name: str | None = None, severity: str = ERROR) -> Rule:
    return Rule(name or f"{column}_positive", dataset, f"`{column}` > 0",
                f"{column} is above 0", severity)


def at_least(dataset: str, column: str, low: int, name: str, severity: str = ERROR) -> Rule:
    return Rule(name, dataset, f"`{column}` >= {low}", f"{column} is at least {low}", severity)


def in_range(dataset: str, column: str, low: int, high: int, name: str,
             severity: str = ERROR) -> Rule:
    return Rule(name, dataset, f"`{column}` BETWEEN {low} AND {high}",
                f"{column} is {low} to {high}", severity)


def allowed(dataset: str, column: str, values: Sequence, name: str, severity: str = ERROR) -> Rule:
    listed = ", ".join(repr(v) if isinstance(v, str) else str(v) for v in values)
    return Rule(name, dataset, f"`{column}` IN ({listed})", f"{column} is one of {listed}",
                severity)


def not_blank(dataset: str, column: str, name: str | None = None, severity: str = ERROR) -> Rule:
    # Only U+0020 is trimmed: a tab or other white space counts as content.
    return Rule(name or f"{column}_not_blank", dataset,
                f"length(trim(BOTH ' ' FROM `{column}`)) > 0",
                f"{column} has a character besides spaces", severity)


def null_or_at_least(dataset: str, column: str, low: int, name: str,
                     severity: str = ERROR) -> Rule:
    return Rule(name, dataset, f"`{column}` IS NULL OR `{column}` >= {low}",
                f"{column} is missing or at least {low}", severity)


def _validate(frame: DataFrame, dataset: str, rules: Sequence[Rule]) -> None:
    if not rules:
        raise RuleConfigError(f"no rules given for dataset {dataset!r}")
    names = [r.name for r in rules]
    if len(set(names)) != len(names):
        raise RuleConfigError(f"repeated rule names for {dataset!r}: {names}")
    foreign = [r.name for r in rules if r.dataset != dataset]
    if foreign:
        raise RuleConfigError(f"rules {foreign} belong to another dataset than {dataset!r}")
    columns = frame.columns
    if len(set(columns)) != len(columns):
        raise RuleConfigError(f"input of {dataset!r} has duplicate column names")
    reserved = [c for c in columns if c in ANNOTATION_COLUMNS]
    if reserved:
        raise RuleConfigError(f"input of {dataset!r} already has annotation columns {reserved}")


def annotate(frame: DataFrame, dataset: str, rules: Sequence[Rule],
             checked_at: _dt.datetime | None = None) -> DataFrame:
    """Append the failed rule names (declared order), ERROR and WARNING counts and one instant.

    All rules are evaluated in a single projection; no row is dropped or changed.
    """
    rules = tuple(rules)
    _validate(frame, dataset, rules)
    instant = checked_at or _dt.datetime.now(_dt.timezone.utc)
    flags = [r.failed() for r in rules]
    names = F.array_compact(F.array(*[F.when(f, F.lit(r.name)) for r, f in zip(rules, flags)]))

    def _count(severity: str) -> Column:
        terms = [f.cast("int") for r, f in zip(rules, flags) if r.severity == severity]
        total = F.lit(0)
        for t in terms:
            total = total + t
        return total.cast("int")

    return frame.select(
        "*",
        names.alias(FAILED_RULES),
        _count(ERROR).alias(ERROR_COUNT),
        _count(WARNING).alias(WARNING_COUNT),
        F.lit(instant).cast("timestamp").alias(CHECKED_AT),
    )


def split_valid_invalid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows have no failed ERROR rule (warnings allowed); both halves keep all columns."""
    ok = F.col(ERROR_COUNT) == 0
    return annotated.where(ok), annotated.where(~ok)


def quality_summary(annotated: DataFrame, dataset: str,
                    checked_at: _dt.datetime | None = None) -> DataFrame:
    """One row of total, valid, invalid and warned rows; error_rate is 0.0 on an empty table.

    An empty table has no row to tell when it was annotated: ``checked_at`` does, or the present time.
    """
    instant = checked_at or _dt.datetime.now(_dt.timezone.utc)
    agg = annotated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(ERROR_COUNT) == 0).alias("valid_rows"),
        F.count_if(F.col(ERROR_COUNT) > 0).alias("invalid_rows"),
        F.count_if(F.col(WARNING_COUNT) > 0).alias("warning_rows"),
        F.coalesce(F.max(CHECKED_AT), F.lit(instant).cast("timestamp")).alias("checked_at"),
    )
    return agg.select(
        F.lit(dataset).alias("dataset"),
        "total_rows", "valid_rows", "invalid_rows",
        zero_safe_rate("invalid_rows", "total_rows").alias("error_rate"),
        "warning_rows",
        "checked_at",
    )


def rule_failure_counts(frame: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """failed_rows per rule over one dataset, rules no row fails included.

    Evaluates the predicates directly in one aggregate instead of exploding the
    name array, so the count is a single map-side-combined pass.
    """
    rules = tuple(rules)
    _validate(frame, dataset, rules)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(r.failed()).alias(f"_f{i}") for i, r in enumerate(rules)]
    one = frame.agg(*aggs)
    stack = ", ".join(f"{i}, '{r.name}', _f{i}" for i, r in enumerate(rules))
    return one.selectExpr(f"stack({len(rules)}, {stack}) AS (ordinal, rule_name, failed_rows)",
                          "_total AS total_rows").select(
        F.lit(dataset).alias("dataset"),
        "rule_name",
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        zero_safe_rate("failed_rows", "total_rows").alias("failure_rate"),
    )
