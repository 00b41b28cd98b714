"""Jobs over the raw grocery tables of a folder, each a function of (spark, source_dir).

These read the six raw tables (or the landed CSV drops) as they are and
return a DataFrame: rule annotations, dataset checks, gate decisions, key
and orphan reports, the silver stage and its sinks, landing scans and the
streaming jobs.  Stage-like jobs write under the session's shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.operators import checks as C
from sieveline.operators.guards import GuardFailed, guard_row, key_profile
from sieveline.operators.frames import union_all
from sieveline.operators.rules import (ERROR, WARNING, Rule, annotate, quality_summary,
                                       rule_failure_counts, split_valid_invalid)
from sieveline.plans import grocery as g, history
from sieveline.plans.run_reports import run_log_report
from sieveline.plans.stages import (decide, gated_publish, gold_stage, quarantine_write,
                                    silver_stage)
from sieveline.sources.landing import faulty_lines, file_ready, file_status, parse_rows, stamp
from sieveline.sources.landing_days import ingest_days
from sieveline.sources.store import LayerStore, new_run_id, scratch_dir, work_root
from sieveline.streaming.jobs import landing_monitor_stream, quarantine_stream

CHECK_COLUMNS = list(C.RESULT_COLUMNS)


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return g.load_raw(spark, source_dir)


def _annotated(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return annotate(_raw(spark, source_dir)[dataset], dataset, g.rules_for(dataset))


# ---------------------------------------------------------------- row rules

def annotate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the nine catalog rules evaluated on every row."""
    return _annotated(spark, source_dir, g.ORDERS)


def annotate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the six catalog rules evaluated on every row."""
    return _annotated(spark, source_dir, g.PRODUCTS)


def annotate_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aisles with the four catalog rules evaluated on every row."""
    return _annotated(spark, source_dir, g.AISLES)


def annotate_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments with the four catalog rules evaluated on every row."""
    return _annotated(spark, source_dir, g.DEPARTMENTS)


def annotate_prior_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior basket lines with the six catalog rules evaluated on every row."""
    return _annotated(spark, source_dir, g.PRIOR)


def annotate_train_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train basket lines with the six catalog rules evaluated on every row."""
    return _annotated(spark, source_dir, g.TRAIN)


# A caller-supplied rule set that replaces the catalog, mixing severities.
CUSTOM_ORDER_RULES = (
    Rule("order_hour_range", g.ORDERS, "order_hour_of_day BETWEEN 0 AND 23",
         "hour of day is 0 to 23", ERROR),
    Rule("gap_within_month", g.ORDERS,
         "days_since_prior_order IS NULL OR days_since_prior_order <= 30",
         "gap to the previous order is at most 30 days", WARNING),
)


def custom_rule_annotate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders annotated by a caller rule set that replaces the catalog."""
    return annotate(_raw(spark, source_dir)[g.ORDERS], g.ORDERS, CUSTOM_ORDER_RULES)


def invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annotated orders with at least one failed ERROR rule (the quarantine half)."""
    return split_valid_invalid(_annotated(spark, source_dir, g.ORDERS))[1]


def valid_prior_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annotated prior basket lines with no failed ERROR rule."""
    return split_valid_invalid(_annotated(spark, source_dir, g.PRIOR))[0]


def quality_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, valid, invalid and warned rows and the error rate of all six datasets."""
    raw = _raw(spark, source_dir)
    instant = _dt.datetime.now(_dt.timezone.utc)
    return union_all([quality_summary(annotate(raw[d], d, g.rules_for(d), instant), d, instant)
                      for d in g.DATASETS])


def rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each of the 35 catalog rules, rules no row fails included."""
    raw = _raw(spark, source_dir)
    return union_all([rule_failure_counts(raw[d], d, g.rules_for(d)) for d in g.DATASETS])


RULE_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, '{r.name}' AS rule_name, "
    f"CAST(count(*) FILTER (WHERE NOT coalesce(({r.predicate.replace('`', '')}), false)) "
    f"AS BIGINT) AS failed_rows, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE NOT coalesce(("
    f"{r.predicate.replace('`', '')}), false)))::DOUBLE / count(*) ELSE 0.0 END AS failure_rate "
    f"FROM {g.RAW_TABLES[d]}"
    for d in g.DATASETS for r in g.RULES[d]).replace("trim(BOTH ' ' FROM ", "trim(' ' FROM ")


# ---------------------------------------------------------------- dataset checks

def _selected_checks(spark: SparkSession, source_dir: str, selected) -> DataFrame:
    return C.run_checks(_raw(spark, source_dir), tuple(selected)).select(*CHECK_COLUMNS)


def referential_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six catalog foreign-key checks against unfiltered parents."""
    return _selected_checks(spark, source_dir, [c for c in g.REFERENTIAL_CHECKS
                                       if c.among is None])


def eval_set_match_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket lines whose order is missing from the orders of their own set."""
    return _selected_checks(spark, source_dir, [c for c in g.REFERENTIAL_CHECKS
                                       if c.among is not None])


def uniqueness_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in repeated primary-key groups, per source table."""
    return _selected_checks(spark, source_dir, g.UNIQUENESS_CHECKS)


def dataset_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fourteen catalog dataset checks with their declared ordinal."""
    return C.run_checks(_raw(spark, source_dir), g.CHECKS)


def publication_gate_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gate decision of every dataset from its summary and checks."""
    instant = _dt.datetime.now(_dt.timezone.utc)
    return decide(_raw(spark, source_dir), instant)[2]


# ---------------------------------------------------------------- key and orphan reports

ITEMS_UNION = "order_items_union"


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL-key and repeated-key rows per table and for both basket tables together."""
    raw = _raw(spark, source_dir)
    inputs = dict(raw)
    inputs[ITEMS_UNION] = raw[g.PRIOR].select("order_id", "product_id").unionByName(
        raw[g.TRAIN].select("order_id", "product_id"))
    keys = dict(g.KEYS)
    keys[ITEMS_UNION] = ("order_id", "product_id")
    rows = []
    for name in (*g.DATASETS, ITEMS_UNION):
        prof = key_profile(inputs[name], keys[name])
        rows.append(prof.select(
            F.lit(name).alias("dataset"), "null_key_rows", "repeated_key_rows", "repeated_keys",
            ((F.col("null_key_rows") == 0) & (F.col("repeated_key_rows") == 0)).alias("key_ok")))
    return union_all(rows)


def _orphans(child: DataFrame, keys, parent: DataFrame, parent_keys, name: str) -> DataFrame:
    return guard_row(name, C.orphan_count(child, keys, parent, parent_keys), "failed_rows")


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the star-model builders would refuse as orphans, per guard."""
    raw = _raw(spark, source_dir)
    p, a, d = raw[g.PRODUCTS], raw[g.AISLES], raw[g.DEPARTMENTS]
    o, prior, train = raw[g.ORDERS], raw[g.PRIOR], raw[g.TRAIN]
    items = prior.select("order_id").unionByName(train.select("order_id"))
    return union_all([
        _orphans(p, ["aisle_id"], a, ["aisle_id"], "products_without_aisle"),
        _orphans(p, ["department_id"], d, ["department_id"], "products_without_department"),
        _orphans(prior, ["product_id"], p, ["product_id"], "prior_items_without_product"),
        _orphans(train, ["product_id"], p, ["product_id"], "train_items_without_product"),
        _orphans(prior, ["order_id"], o.where("eval_set = 'prior'"), ["order_id"],
                 "prior_items_without_prior_order"),
        _orphans(train, ["order_id"], o.where("eval_set = 'train'"), ["order_id"],
                 "train_items_without_train_order"),
        _orphans(o.where("eval_set = 'prior'"), ["order_id"], prior, ["order_id"],
                 "prior_orders_without_items"),
        _orphans(o.where("eval_set = 'train'"), ["order_id"], train, ["order_id"],
                 "train_orders_without_items"),
        guard_row("test_orders_with_items",
                  o.where("eval_set = 'test'").join(items.distinct(), "order_id", "left_semi")
                  .agg(F.count(F.lit(1)).alias("rows"))),
    ])


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset,
  CAST(coalesce(sum(n) FILTER (WHERE nk), 0) AS BIGINT) AS null_key_rows,
  CAST(coalesce(sum(n) FILTER (WHERE NOT nk AND n > 1), 0) AS BIGINT) AS repeated_key_rows,
  CAST(count(*) FILTER (WHERE NOT nk AND n > 1) AS BIGINT) AS repeated_keys,
  coalesce(sum(n) FILTER (WHERE nk), 0) = 0 AND coalesce(sum(n) FILTER (WHERE NOT nk AND n > 1), 0) = 0
    AS key_ok
FROM (SELECT {', '.join(keys)}, count(*) AS n, ({' OR '.join(f'{k} IS NULL' for k in keys)}) AS nk
      FROM {src} GROUP BY {', '.join(keys)}) t"""
    for name, keys, src in [
        *[(d, g.KEYS[d], g.RAW_TABLES[d]) for d in g.DATASETS],
        (ITEMS_UNION, ("order_id", "product_id"),
         "(SELECT order_id, product_id FROM order_products_prior UNION ALL "
         "SELECT order_id, product_id FROM order_products_train)")])

ORPHAN_ROWS_SQL = """
WITH ap AS (SELECT DISTINCT aisle_id FROM aisles WHERE aisle_id IS NOT NULL),
dp AS (SELECT DISTINCT department_id FROM departments WHERE department_id IS NOT NULL),
pp AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
po AS (SELECT DISTINCT order_id FROM shop_orders WHERE eval_set = 'prior' AND order_id IS NOT NULL),
tro AS (SELECT DISTINCT order_id FROM shop_orders WHERE eval_set = 'train' AND order_id IS NOT NULL),
pi AS (SELECT DISTINCT order_id FROM order_products_prior WHERE order_id IS NOT NULL),
ti AS (SELECT DISTINCT order_id FROM order_products_train WHERE order_id IS NOT NULL),
r AS (
  SELECT 'products_without_aisle' AS guard, count(*) AS rows FROM products
    WHERE aisle_id IS NULL OR aisle_id NOT IN (SELECT aisle_id FROM ap)
  UNION ALL SELECT 'products_without_department', count(*) FROM products
    WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM dp)
  UNION ALL SELECT 'prior_items_without_product', count(*) FROM order_products_prior
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM pp)
  UNION ALL SELECT 'train_items_without_product', count(*) FROM order_products_train
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM pp)
  UNION ALL SELECT 'prior_items_without_prior_order', count(*) FROM order_products_prior
    WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM po)
  UNION ALL SELECT 'train_items_without_train_order', count(*) FROM order_products_train
    WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM tro)
  UNION ALL SELECT 'prior_orders_without_items', count(*) FROM shop_orders
    WHERE eval_set = 'prior' AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM pi))
  UNION ALL SELECT 'train_orders_without_items', count(*) FROM shop_orders
    WHERE eval_set = 'train' AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM ti))
  UNION ALL SELECT 'test_orders_with_items', count(*) FROM shop_orders
    WHERE eval_set = 'test' AND (order_id IN (SELECT order_id FROM pi)
                                 OR order_id IN (SELECT order_id FROM ti))
)
SELECT guard, CAST(rows AS BIGINT) AS rows, rows = 0 AS passes FROM r
"""


def gold_refuses_dirty_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the gold stage on the raw tables taken as silver; it must refuse before writing.

    Returns every orphan and key guard with whether it failed.
    """
    raw = _raw(spark, source_dir)
    store = LayerStore(spark, scratch_dir(spark, "gold-refusal"))
    try:
        gold_stage(spark, raw, store)
    except GuardFailed:
        pass
    else:
        raise RuntimeError("the gold stage accepted unclean input")
    if store.latest_run("gold") is not None:
        raise RuntimeError("the refused gold stage published tables")
    orphans = orphan_rows(spark, source_dir).select("guard", (~F.col("passes")).alias("failed"))
    keys = key_violations(spark, source_dir).select(
        F.concat(F.lit("key_"), F.col("dataset")).alias("guard"), (~F.col("key_ok"))
        .alias("failed"))
    return orphans.unionByName(keys)


# ---------------------------------------------------------------- silver stage and sinks

def _as_bronze(spark: SparkSession, source_dir: str, batch_id: str) -> dict[str, DataFrame]:
    raw = _raw(spark, source_dir)
    instant = _dt.datetime.now(_dt.timezone.utc)
    return {d: stamp(f, F.lit(f"{source_dir.rstrip('/')}/{g.RAW_TABLES[d]}.parquet"),
                     batch_id, instant) for d, f in raw.items()}


def silver_stage_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality stage on the raw tables taken as bronze (refused on unclean tables)."""
    store = LayerStore(spark, scratch_dir(spark, "silver"))
    result = silver_stage(spark, _as_bronze(spark, source_dir, new_run_id()), store)
    return result.rows(spark)


def quarantine_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dataset's invalid rows stored in quarantine under one attempt id."""
    root = scratch_dir(spark, "quarantine")
    attempt = new_run_id()
    bronze = _as_bronze(spark, source_dir, attempt)
    rows = []
    for d in g.DATASETS:
        invalid = split_valid_invalid(annotate(bronze[d], d, g.rules_for(d)))[1]
        out = quarantine_write(invalid, d, attempt, f"{root}/{d}/{attempt}")
        rows.append((d, out["quarantined_rows"], out["written"]))
    return spark.createDataFrame(rows, "dataset string, quarantined_rows bigint, written boolean")


def gated_publishes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dataset's valid rows published only under its own APPROVED decision."""
    store = LayerStore(spark, f"{work_root(spark)}/publish")
    bronze = _as_bronze(spark, source_dir, new_run_id())
    annotated, _, decisions = decide(bronze, _dt.datetime.now(_dt.timezone.utc))
    rows = []
    for dec in decisions.collect():  # one decision row per dataset
        d = dec["dataset"]
        out = gated_publish(split_valid_invalid(annotated[d])[0], d, dec.asDict(), store)
        rows.append((d, out["status"], out["reason"], out["row_count"], out["written"]))
    return spark.createDataFrame(
        rows, "dataset string, status string, reason string, row_count bigint, written boolean")


# ---------------------------------------------------------------- landing area

def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/landing_files.parquet")


def _followed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table as a stream, whether it is stored as one file or as a folder of files."""
    path = f"{source_dir.rstrip('/')}/{table}"
    # A stream takes a plain path for a folder; a pattern may match a file as well.
    return spark.readStream.schema(spark.read.parquet(f"{path}.parquet").schema).parquet(f"{path}[.]parquet")


def landing_file_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """LOADED or REJECTED and rows read for every landed drop."""
    return file_status(_landing(spark, source_dir), g.CSV_SCHEMAS) \
        .select("file_id", "dataset", "status", "rows_read")


def source_preflight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the header and first data line of every landed drop can be read."""
    return file_ready(_landing(spark, source_dir), g.CSV_SCHEMAS) \
        .select("file_id", "dataset", "ready")


def landing_reject_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every faulty line of the rejected drops with what is wrong, for the sender to correct."""
    return faulty_lines(_landing(spark, source_dir), g.CSV_SCHEMAS)


def landing_ingest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded product drops as one bronze table in a new run directory, read back."""
    loaded = file_status(_landing(spark, source_dir).where(F.col("dataset") == g.PRODUCTS),
                         g.CSV_SCHEMAS).where(F.col("status") == "LOADED")
    rows = parse_rows(loaded, g.CSV_SCHEMAS[g.PRODUCTS], keep=("file_name",))
    run = new_run_id()
    frame = stamp(rows, "file_name", run).drop("file_name")
    store = LayerStore(spark, f"{work_root(spark)}/landing")
    store.write(frame, "bronze", run, g.PRODUCTS)
    store.record_run("bronze", run, "SUCCESS", tables=[g.PRODUCTS])
    return store.read("bronze", g.PRODUCTS, run)


def landing_ingest_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded prior and train basket drops as one bronze table tagged with their dataset."""
    baskets = _landing(spark, source_dir).where(F.col("dataset").isin(g.PRIOR, g.TRAIN))
    loaded = file_status(baskets, g.CSV_SCHEMAS).where(F.col("status") == "LOADED")
    rows = parse_rows(loaded, g.CSV_SCHEMAS[g.PRIOR], keep=("dataset", "file_name"))
    run = new_run_id()
    frame = rows.select("dataset", *g.ITEM_COLUMNS, F.col("file_name").alias("_source_file"),
                        F.lit(run).alias("_batch_id"))
    store = LayerStore(spark, f"{work_root(spark)}/landing")
    store.write(frame, "bronze", run, "order_products")
    store.record_run("bronze", run, "SUCCESS", tables=["order_products"])
    return store.read("bronze", "order_products", run)


def table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which run readers get of every table, how old it is and how many runs failed since."""
    return run_log_report(spark.read.parquet(f"{source_dir}/run_log.parquet"))


def landing_day_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """All loaded drops of every business day as bronze runs by day, re-sent copies kept and flagged."""
    return ingest_days(_landing(spark, source_dir), g.CSV_SCHEMAS, scratch_dir(spark, "landing-days"))


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past names, aisles and departments of all products from their landed files, stored and read back."""
    run, store = new_run_id(), LayerStore(spark, f"{work_root(spark)}/landing")
    store.write(history.product_history(_landing(spark, source_dir)), "silver", run, "product_history")
    store.record_run("silver", run, "SUCCESS", tables=["product_history"])
    return store.read("silver", "product_history", run)


# DuckDB statements of the two landing jobs over a ``landing_files`` view: the same
# dialect, written with DuckDB list lambdas and RE2 patterns.
_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
_LINE = f"{_FIELD}(?:,{_FIELD})*"
_FIELDS = f"regexp_extract_all(',' || ln, ',({_FIELD})', 1)"
_VALUE = (f"(CASE WHEN {_FIELDS}[i] = '' THEN NULL WHEN starts_with({_FIELDS}[i], '\"') "
          f"THEN nullif(replace({_FIELDS}[i][2:-2], '\"\"', '\"'), '') ELSE {_FIELDS}[i] END)")
_TYPE_OK = (f"({_VALUE} IS NULL OR types[i] = 'string' OR (types[i] = 'int' AND "
            f"regexp_full_match({_VALUE}, '-?[0-9]+') AND TRY_CAST({_VALUE} AS INTEGER) IS NOT NULL)"
            f" OR (types[i] = 'double' AND "
            f"regexp_full_match({_VALUE}, '-?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)')))")
_LINE_OK = (f"(regexp_full_match(ln, '{_LINE}') AND len({_FIELDS}) = len(types) AND "
            f"coalesce(list_bool_and(list_transform(range(1, len(types) + 1), "
            f"lambda i: {_TYPE_OK})), true))")
_DECLARED = ",\n    ".join(
    "('{}', '{}', [{}])".format(d, ",".join(f.name for f in sch.fields),
                                ", ".join(f"'{f.dataType.simpleString()}'" for f in sch.fields))
    for d, sch in g.CSV_SCHEMAS.items())
_LANDING_LINES = f"""
WITH s AS (SELECT * FROM (VALUES
    {_DECLARED}) t(dataset, header, types)),
f AS (
  SELECT l.file_id, l.dataset, s.header, s.types,
    CASE WHEN l.content = '' THEN []::VARCHAR[]
         WHEN suffix(l.content, chr(10))
           THEN list_slice(string_split(l.content, chr(10)), 1,
                           len(string_split(l.content, chr(10))) - 1)
         ELSE string_split(l.content, chr(10)) END AS lines
  FROM landing_files l LEFT JOIN s ON l.dataset = s.dataset)"""

LANDING_FILE_SCAN_SQL = _LANDING_LINES + f""",
j AS (
  SELECT file_id, dataset, lines,
    coalesce(len(lines) > 0 AND lines[1] = header AND coalesce(list_bool_and(list_transform(
      list_slice(lines, 2, len(lines)), lambda ln: {_LINE_OK})), true), false) AS loaded
  FROM f)
SELECT file_id, dataset, CASE WHEN loaded THEN 'LOADED' ELSE 'REJECTED' END AS status,
       CASE WHEN loaded THEN (len(lines) - 1)::BIGINT END AS rows_read
FROM j
"""

SOURCE_PREFLIGHT_SQL = _LANDING_LINES + f"""
SELECT file_id, dataset,
  coalesce(len(lines) > 0 AND lines[1] = header AND (len(lines) < 2 OR list_bool_and(
    list_transform(list_slice(lines, 2, 2), lambda ln: {_LINE_OK}))), false) AS ready
FROM f
"""


LANDING_MONITOR_SCHEMA = ("dataset string, batch_date date, files_loaded bigint, "
                          "files_rejected bigint, rows_loaded bigint")
