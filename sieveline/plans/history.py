"""Past states of catalog rows, each with the days on which it held, from files that landed day by day."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sieveline.plans import grocery as g
from sieveline.sources.landing import LOADED, file_status, parse_rows
from sieveline.sources.landing_days import flag_resent
from sieveline.sources.store import stored


def daily_states(landing: DataFrame, dataset: str, schema: StructType, key: str) -> DataFrame:
    """One row per ``key`` and ``batch_date``: the last line that names the key in that day's files.

    Files count in order of landing, those of one instant in order of their ids.  Rejected files, re-sent copies and
    lines without a key are left out.
    """
    # A name that another data set used before makes a copy too, so files of all data sets are compared.
    loaded = file_status(landing, g.CSV_SCHEMAS).where(F.col("status") == LOADED)
    # Stored, so that whole files are checked once only.
    marks = stored(landing.sparkSession, "landed-files")(flag_resent(loaded.select("file_id", "dataset", "file_name", "landed_at")))
    first = marks.where((F.col("dataset") == dataset) & ~F.col("resent"))
    files = landing.where(F.col("dataset") == dataset).join(first, "file_id", "left_semi")
    rows = parse_rows(files, schema, keep=("batch_date", "landed_at", "file_id"), position="line")
    state = F.struct(*[name for name in schema.names if name != key])
    return rows.where(F.col(key).isNotNull()).groupBy(key, "batch_date") \
        .agg(F.max_by(state, F.struct("landed_at", "file_id", "line")).alias("state")) \
        .select(key, "state.*", "batch_date")


def versions(states: DataFrame, key: str, columns: Sequence[str], day: str) -> DataFrame:
    """Unbroken states: ``key``, ``columns``, ``valid_from`` and ``valid_to`` (the next state's first day, or NULL).

    ``states`` has at most one row per key and day.  Days that name the same state again open no new row; NULL equals NULL.
    """
    by_day = Window.partitionBy(key).orderBy(day)
    same: Column = F.lag(F.lit(True)).over(by_day).isNotNull()
    for name in columns:
        same = same & F.lag(name).over(by_day).eqNullSafe(F.col(name))
    return states.withColumn("_same", same).where(~F.col("_same")) \
        .select(key, *columns, F.col(day).alias("valid_from"), F.lead(day).over(by_day).alias("valid_to"))


def valid_on(history: DataFrame, day: Column | _dt.date) -> DataFrame:
    """The rows of a history that held on a day."""
    day = day if isinstance(day, Column) else F.lit(day)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))


def product_history(landing: DataFrame) -> DataFrame:
    """Every name, aisle and department that a product had, with the days from and until which it held."""
    schema = g.CSV_SCHEMAS[g.PRODUCTS]
    columns = [name for name in schema.names if name != "product_id"]
    return versions(daily_states(landing, g.PRODUCTS, schema, "product_id"), "product_id", columns, "batch_date")
