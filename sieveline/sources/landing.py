"""Landed CSV drops held as text rows: strict validation and typed ingestion on Spark.

Each landing row carries a whole file (``content``).  Validation runs as one
projection of higher-order functions over the file's lines, so a file is
judged inside the task that reads it, with no shuffle; ingestion explodes the
data lines of loaded files and parses their fields with the same expressions.

Dialect: comma separators; a field may be wrapped in double quotes, inside
which a doubled quote is one literal quote; a backslash is an ordinary
character; no field spans lines; an empty or quoted empty field is NULL; a
final newline adds no line.  INT is an optional minus sign and decimal digits
within the 32-bit range; DOUBLE a decimal number; STRING anything.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

LOADED = "LOADED"
REJECTED = "REJECTED"

# One CSV field: quoted (doubled quotes inside) or bare (no comma, no quote).
# Possessive quantifiers keep the matcher iterative on very long fields.
_QUOTED = '"(?:[^"]++|"")*+"'
_BARE = '[^,"]*+'
FIELD_PATTERN = f"(?:{_QUOTED}|{_BARE})"
LINE_PATTERN = f"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\\z"
# Applied to the line with a comma put in front, so every field match starts
# with its own comma and is never empty (an empty match at the start of the
# line would make the matcher step over the following comma).
FIELDS_PATTERN = f",({FIELD_PATTERN})"
INT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def lines_of(content: Column) -> Column:
    """The file's lines; a final newline adds no line, empty text gives no line."""
    parts = F.split(content, "\n", -1)
    trimmed = F.when(content.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)) \
        .otherwise(parts)
    return F.when(content == "", F.array().cast("array<string>")).otherwise(trimmed)


def field_values(line: Column) -> Column:
    """Raw field texts of one line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELDS_PATTERN), F.lit(1))


def unquote(field: Column) -> Column:
    """Field text to value: quotes removed, doubled quotes undone, empty to NULL."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return (F.when(field == "", F.lit(None).cast("string"))
            .when(field.startswith('"'),
                  F.nullif(F.replace(inner, F.lit('""'), F.lit('"')), F.lit("")))
            .otherwise(field))


def _type_ok(value: Column, dtype) -> Column:
    if isinstance(dtype, (IntegerType, LongType)):
        cast = "int" if isinstance(dtype, IntegerType) else "bigint"
        return value.isNull() | (value.rlike(INT_PATTERN) & value.try_cast(cast).isNotNull())
    if isinstance(dtype, DoubleType):
        return value.isNull() | value.rlike(DOUBLE_PATTERN)
    return F.lit(True)


def line_ok(line: Column, schema: StructType) -> Column:
    """A data line splits into exactly the schema's fields, each parsing as its type.

    The field array and the unquoted values are each computed once per line:
    a one-element array binds them to a lambda variable.
    """
    n = len(schema.fields)

    def values_ok(values: Column) -> Column:
        ok = F.size(values) == n
        for i, f in enumerate(schema.fields):
            ok = ok & _type_ok(F.get(values, i), f.dataType)
        return ok

    def fields_ok(fields: Column) -> Column:
        return F.forall(F.array(F.transform(fields, unquote)), values_ok)

    ok = line.rlike(LINE_PATTERN) & F.forall(F.array(field_values(line)), fields_ok)
    return F.coalesce(ok, F.lit(False))


def _per_dataset(dataset: Column, schemas: Mapping[str, StructType], build) -> Column:
    expr = None
    for name, schema in schemas.items():
        branch = build(schema)
        expr = F.when(dataset == name, branch) if expr is None else expr.when(dataset == name,
                                                                              branch)
    return expr.otherwise(F.lit(None))


def header_of(schema: StructType) -> str:
    """The declared header line of a schema."""
    return ",".join(f.name for f in schema.fields)


def file_status(landing: DataFrame, schemas: Mapping[str, StructType],
                dataset_col: str = "dataset", content_col: str = "content") -> DataFrame:
    """Adds ``status`` (LOADED or REJECTED) and ``rows_read`` (NULL when rejected) per file."""
    lines = F.col("_lines")

    def whole_file(schema: StructType) -> Column:
        header_ok = F.get(lines, 0) == F.lit(header_of(schema))
        data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
        all_ok = F.forall(data, lambda ln: line_ok(ln, schema))
        return (F.size(lines) > 0) & F.coalesce(header_ok, F.lit(False)) & all_ok

    loaded = F.coalesce(_per_dataset(F.col(dataset_col), schemas, whole_file), F.lit(False))
    return landing.withColumn("_lines", lines_of(F.col(content_col))) \
        .withColumn("_loaded", loaded) \
        .withColumns({
            "status": F.when(F.col("_loaded"), F.lit(LOADED)).otherwise(F.lit(REJECTED)),
            "rows_read": F.when(F.col("_loaded"), (F.size(lines) - 1).cast("bigint")),
        }).drop("_lines", "_loaded")


def file_ready(landing: DataFrame, schemas: Mapping[str, StructType],
               dataset_col: str = "dataset", content_col: str = "content") -> DataFrame:
    """Adds ``ready``: non-empty text, exact header, and a parseable first data line if any."""
    lines = F.col("_lines")

    def first_line(schema: StructType) -> Column:
        header_ok = F.get(lines, 0) == F.lit(header_of(schema))
        first = F.get(lines, 1)
        return (F.size(lines) > 0) & F.coalesce(header_ok, F.lit(False)) & \
            (first.isNull() | line_ok(first, schema))

    ready = F.coalesce(_per_dataset(F.col(dataset_col), schemas, first_line), F.lit(False))
    return landing.withColumn("_lines", lines_of(F.col(content_col))) \
        .withColumn("ready", ready).drop("_lines")


def _line_fault(line: Column, schema: StructType) -> Column:
    """``fault`` and ``column_name`` of a data line; both NULL if the line is right."""
    def made(fault: str | None, column: str | None = None) -> Column:
        return F.struct(F.lit(fault).cast("string").alias("fault"),
                        F.lit(column).cast("string").alias("column_name"))

    def judged(values: Column) -> Column:
        fault = F.when(~line.rlike(LINE_PATTERN) | (F.size(values) != len(schema.fields)),
                       made("FIELD_COUNT"))
        for i, f in enumerate(schema.fields):
            fault = fault.when(~_type_ok(F.get(values, i), f.dataType), made("BAD_VALUE", f.name))
        return fault.otherwise(made(None))

    return F.get(F.transform(F.array(F.transform(field_values(line), unquote)), judged), 0)


def faulty_lines(landing: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """One row per faulty line: file_id, line_number (from 1), fault, column_name, line.

    HEADER: line 1 is not the declared header, and the other lines are not judged; a file without
    text has one empty line, and a data set without a schema no right header.  FIELD_COUNT: the line does
    not split into as many fields as the header, stray quotes included.  BAD_VALUE: a field does not
    parse as its type; ``column_name`` is the first such column.  Files that load give no row.
    """
    lines = F.col("_lines")

    def data_faults(schema: StructType) -> Column:
        data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
        found = F.transform(data, lambda line, i: F.struct(
            (i + 2).alias("line_number"), _line_fault(line, schema).alias("why"), line.alias("line")))
        return F.when(F.get(lines, 0) == header_of(schema), found)

    header = F.array(F.struct(F.lit(1).alias("line_number"), F.struct(
        F.lit("HEADER").alias("fault"), F.lit(None).cast("string").alias("column_name")).alias("why"),
        F.get(lines, 0).alias("line")))
    faults = F.coalesce(_per_dataset(F.col("dataset"), schemas, data_faults), header)
    content = F.coalesce("content", F.lit(""))
    return landing.select("file_id", "dataset", F.when(content == "", F.array(F.lit("")))
                          .otherwise(lines_of(content)).alias("_lines")) \
        .select("file_id", F.explode(F.filter(faults, lambda x: x["why"]["fault"].isNotNull())).alias("f")) \
        .select("file_id", "f.line_number", "f.why.fault", "f.why.column_name", "f.line")


def parse_rows(loaded: DataFrame, schema: StructType, content_col: str = "content",
               keep: tuple[str, ...] = (), position: str | None = None) -> DataFrame:
    """One typed row per data line of already validated files (``keep`` columns carried along).

    ``position`` names a further column for the line's place in its file, from 0.
    """
    lines = lines_of(F.col(content_col))
    data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    if position:
        exploded, keep = loaded.select(*keep, F.posexplode(data).alias(position, "_line")), (*keep, position)
    else:
        exploded = loaded.select(*keep, F.explode(data).alias("_line"))
    fields = exploded.select(*keep, field_values(F.col("_line")).alias("_fields"))
    typed = []
    for i, f in enumerate(schema.fields):
        value = unquote(F.get(F.col("_fields"), i))
        typed.append(value.cast(f.dataType).alias(f.name))
    return fields.select(*typed, *keep)


def stamp(frame: DataFrame, source_file: Column | str, batch_id: str,
          ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Append _ingested_at, _source_file and _batch_id."""
    instant = ingested_at or _dt.datetime.now(_dt.timezone.utc)
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return frame.withColumns({"_ingested_at": F.lit(instant).cast("timestamp"),
                              "_source_file": src, "_batch_id": F.lit(batch_id)})
