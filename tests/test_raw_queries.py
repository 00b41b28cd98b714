"""Raw-table jobs compared with DuckDB statements of the same results, on clean and odd tables."""

import math

import duckdb
from pyspark.sql import functions as F
import pytest

from sieveline.plans import queries as Q

TABLES = ("shop_orders", "products", "aisles", "departments", "order_products_prior",
          "order_products_train", "landing_files")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9) if not math.isnan(v) else "nan"
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job,sql", [
    (Q.rule_failures, Q.RULE_FAILURE_COUNTS_SQL),
    (Q.key_violations, Q.KEY_VIOLATIONS_SQL),
    (Q.orphan_rows, Q.ORPHAN_ROWS_SQL),
    (Q.landing_file_scan, Q.LANDING_FILE_SCAN_SQL),
    (Q.source_preflight, Q.SOURCE_PREFLIGHT_SQL),
])
def test_job_matches_duckdb(spark, folder, job, sql):
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert norm(got) == norm(duck(folder).execute(sql).fetchall())


ANNOTATE_ORDERS_SQL = """
SELECT o.*, list_filter([
  CASE WHEN order_id IS NULL THEN 'order_id_not_null' END,
  CASE WHEN NOT coalesce(order_id > 0, false) THEN 'order_id_positive' END,
  CASE WHEN user_id IS NULL THEN 'user_id_not_null' END,
  CASE WHEN NOT coalesce(user_id > 0, false) THEN 'user_id_positive' END,
  CASE WHEN NOT coalesce(eval_set IN ('prior', 'train', 'test'), false)
       THEN 'eval_set_allowed' END,
  CASE WHEN NOT coalesce(order_number >= 1, false) THEN 'order_number_min' END,
  CASE WHEN NOT coalesce(order_dow BETWEEN 0 AND 6, false) THEN 'order_dow_range' END,
  CASE WHEN NOT coalesce(order_hour_of_day BETWEEN 0 AND 23, false) THEN 'order_hour_range' END,
  CASE WHEN NOT (days_since_prior_order IS NULL OR days_since_prior_order >= 0)
       THEN 'days_since_prior_order_nonnegative' END], lambda x: x IS NOT NULL) AS f
FROM shop_orders o
"""


def test_annotate_orders_matches_duckdb(spark, folder):
    got = [tuple(r)[:-1] for r in Q.annotate_orders(spark, folder).collect()]
    exp = [tuple(r[:-1]) + (r[-1], len(r[-1]), 0) for r in
           duck(folder).execute(ANNOTATE_ORDERS_SQL).fetchall()]
    assert norm(got) == norm(exp)


CHECKS_SQL = """
WITH prod AS (SELECT DISTINCT product_id FROM products),
ord AS (SELECT DISTINCT order_id FROM shop_orders),
po AS (SELECT DISTINCT order_id FROM shop_orders WHERE eval_set = 'prior'),
tro AS (SELECT DISTINCT order_id FROM shop_orders WHERE eval_set = 'train')
SELECT 'products', 'aisle_exists', count(*) FILTER (WHERE aisle_id IS NULL OR aisle_id NOT IN
  (SELECT aisle_id FROM aisles WHERE aisle_id IS NOT NULL)), count(*) FROM products
UNION ALL SELECT 'products', 'department_exists', count(*) FILTER (WHERE department_id IS NULL
  OR department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)),
  count(*) FROM products
UNION ALL SELECT 'order_products_prior', 'product_exists', count(*) FILTER (WHERE product_id IS NULL
  OR product_id NOT IN (SELECT product_id FROM prod WHERE product_id IS NOT NULL)), count(*)
  FROM order_products_prior
UNION ALL SELECT 'order_products_prior', 'order_exists', count(*) FILTER (WHERE order_id IS NULL
  OR order_id NOT IN (SELECT order_id FROM ord WHERE order_id IS NOT NULL)), count(*)
  FROM order_products_prior
UNION ALL SELECT 'order_products_prior', 'order_eval_set_matches', count(*) FILTER (
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM po WHERE order_id IS NOT NULL)),
  count(*) FROM order_products_prior
UNION ALL SELECT 'order_products_train', 'product_exists', count(*) FILTER (WHERE product_id IS NULL
  OR product_id NOT IN (SELECT product_id FROM prod WHERE product_id IS NOT NULL)), count(*)
  FROM order_products_train
UNION ALL SELECT 'order_products_train', 'order_exists', count(*) FILTER (WHERE order_id IS NULL
  OR order_id NOT IN (SELECT order_id FROM ord WHERE order_id IS NOT NULL)), count(*)
  FROM order_products_train
UNION ALL SELECT 'order_products_train', 'order_eval_set_matches', count(*) FILTER (
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM tro WHERE order_id IS NOT NULL)),
  count(*) FROM order_products_train
UNION ALL SELECT 'orders', 'primary_key_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0), sum(n)
  FROM (SELECT count(*) n FROM shop_orders GROUP BY order_id)
UNION ALL SELECT 'products', 'primary_key_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0), sum(n)
  FROM (SELECT count(*) n FROM products GROUP BY product_id)
UNION ALL SELECT 'aisles', 'primary_key_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0), sum(n)
  FROM (SELECT count(*) n FROM aisles GROUP BY aisle_id)
UNION ALL SELECT 'departments', 'primary_key_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0),
  sum(n) FROM (SELECT count(*) n FROM departments GROUP BY department_id)
UNION ALL SELECT 'order_products_prior', 'primary_key_unique', coalesce(sum(n) FILTER (WHERE n > 1),
  0), sum(n) FROM (SELECT count(*) n FROM order_products_prior GROUP BY order_id, product_id)
UNION ALL SELECT 'order_products_train', 'primary_key_unique', coalesce(sum(n) FILTER (WHERE n > 1),
  0), sum(n) FROM (SELECT count(*) n FROM order_products_train GROUP BY order_id, product_id)
"""


def test_check_suite_matches_duckdb(spark, folder):
    got = [(r["dataset"], r["check_name"], r["failed_rows"], r["total_rows"])
           for r in Q.dataset_check_suite(spark, folder).collect()]
    exp = [tuple(int(v) if not isinstance(v, str) else v for v in r)
           for r in duck(folder).execute(CHECKS_SQL).fetchall()]
    assert norm(got) == norm(exp)


def test_gate_on_raw_tables_blocks(spark, folder):
    decisions = {r["dataset"]: r for r in Q.publication_gate_decisions(spark, folder).collect()}
    assert set(decisions) == {"orders", "products", "aisles", "departments",
                              "order_products_prior", "order_products_train"}
    assert decisions["order_products_prior"]["status"] == "BLOCKED"
    assert "ERROR: order_exists" in decisions["order_products_prior"]["reason"]


def test_silver_stage_is_refused_on_raw_tables(spark, folder):
    rows = {r["dataset"]: r for r in Q.silver_stage_run(spark, folder).collect()}
    assert not any(r["published"] for r in rows.values())
    assert all(r["quarantined_rows"] == r["invalid_rows"] for r in rows.values())


def test_gold_refuses_raw_tables(spark, folder):
    rows = {r["guard"]: r["failed"] for r in Q.gold_refuses_dirty_input(spark, folder).collect()}
    assert len(rows) == 16 and any(rows.values())


def test_landing_ingest_counts_and_types(spark, folder):
    scan = Q.landing_file_scan(spark, folder).where("status = 'LOADED'")
    expected = {r["dataset"]: r["n"] for r in scan.groupBy("dataset")
                .agg(F.sum("rows_read").alias("n")).collect()}
    products = Q.landing_ingest_products(spark, folder)
    assert products.count() == (expected.get("products") or 0)
    assert [f.dataType.simpleString() for f in products.schema.fields] == \
        ["int", "string", "int", "int", "timestamp", "string", "string"]
    assert products.select(F.countDistinct("_batch_id")).first()[0] <= 1
    baskets = Q.landing_ingest_baskets(spark, folder)
    got = {r["dataset"]: r["n"] for r in baskets.groupBy("dataset").count()
           .withColumnRenamed("count", "n").collect()}
    want = {d: n for d, n in expected.items()
            if d in ("order_products_prior", "order_products_train") and n}
    assert got == want
    ready = Q.source_preflight(spark, folder).collect()
    loaded_ids = {r["file_id"] for r in scan.collect()}
    assert all(r["ready"] for r in ready if r["file_id"] in loaded_ids)


def _summary_sql():
    from sieveline.plans import grocery as g

    parts = []
    for d in g.DATASETS:
        ok = " AND ".join(f"coalesce(({r.predicate.replace('`', '')}), false)"
                          for r in g.RULES[d]).replace("trim(BOTH ' ' FROM ", "trim(' ' FROM ")
        parts.append(f"SELECT '{d}', count(*), count(*) FILTER (WHERE {ok}), "
                     f"count(*) FILTER (WHERE NOT ({ok})), 0 FROM {g.RAW_TABLES[d]}")
    return " UNION ALL ".join(parts)


def test_quality_summary_matches_duckdb(spark, folder):
    got = [(r["dataset"], r["total_rows"], r["valid_rows"], r["invalid_rows"], r["warning_rows"])
           for r in Q.quality_summaries(spark, folder).collect()]
    exp = [tuple(int(v) if not isinstance(v, str) else v for v in r)
           for r in duck(folder).execute(_summary_sql()).fetchall()]
    assert norm(got) == norm(exp)
    rates = {r["dataset"]: r["error_rate"] for r in Q.quality_summaries(spark, folder).collect()}
    assert all(rates[d] == pytest.approx(i / t) for d, t, _, i, _ in got)


CUSTOM_SQL = """
SELECT o.*, list_filter([
  CASE WHEN NOT coalesce(order_hour_of_day BETWEEN 0 AND 23, false) THEN 'order_hour_range' END,
  CASE WHEN NOT coalesce(days_since_prior_order IS NULL OR days_since_prior_order <= 30, false)
       THEN 'gap_within_month' END], lambda x: x IS NOT NULL) AS f,
  CASE WHEN NOT coalesce(order_hour_of_day BETWEEN 0 AND 23, false) THEN 1 ELSE 0 END AS e,
  CASE WHEN NOT coalesce(days_since_prior_order IS NULL OR days_since_prior_order <= 30, false)
       THEN 1 ELSE 0 END AS w
FROM shop_orders o
"""


def test_custom_rules_match_duckdb(spark, folder):
    got = [tuple(r)[:-1] for r in Q.custom_rule_annotate(spark, folder).collect()]
    exp = [tuple(r) for r in duck(folder).execute(CUSTOM_SQL).fetchall()]
    assert norm(got) == norm(exp)


def test_split_queries_match_duckdb(spark, folder):
    invalid = [tuple(r)[:-1] for r in Q.invalid_orders(spark, folder).collect()]
    exp = [tuple(r[:-1]) + (r[-1], len(r[-1]), 0) for r in
           duck(folder).execute(ANNOTATE_ORDERS_SQL).fetchall() if len(r[-1]) > 0]
    assert norm(invalid) == norm(exp)
    valid = Q.valid_prior_items(spark, folder)
    total = duck(folder).execute(
        "SELECT count(*) FROM order_products_prior WHERE order_id > 0 AND product_id > 0 "
        "AND add_to_cart_order >= 1 AND reordered IN (0, 1)").fetchone()[0]
    assert valid.count() == total
    assert valid.where("size(_dq_failed_rules) > 0 OR _dq_error_count > 0").count() == 0


def test_sink_queries_follow_the_gate(spark, folder):
    summary = {r["dataset"]: r for r in Q.quality_summaries(spark, folder).collect()}
    quarantine = {r["dataset"]: r for r in Q.quarantine_writes(spark, folder).collect()}
    for d, r in quarantine.items():
        assert r["quarantined_rows"] == summary[d]["invalid_rows"]
        assert r["written"] == (summary[d]["invalid_rows"] > 0)
    decisions = {r["dataset"]: r for r in Q.publication_gate_decisions(spark, folder).collect()}
    for r in Q.gated_publishes(spark, folder).collect():
        assert r["status"] == decisions[r["dataset"]]["status"]
        assert r["reason"] == decisions[r["dataset"]]["reason"]
        if r["status"] != "APPROVED":
            assert (r["written"], r["row_count"]) == (False, 0)
        else:
            assert r["written"] and r["row_count"] == summary[r["dataset"]]["valid_rows"]
