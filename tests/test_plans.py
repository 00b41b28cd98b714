"""Plan shapes that matter at scale: shuffles only where the grain changes, pruned scans."""

import re
from contextlib import contextmanager

from sieveline.operators.checks import run_checks
from sieveline.operators.rules import annotate
from sieveline.plans import grocery as g
from sieveline.plans import metrics as M
from sieveline.plans import star as ST
from sieveline.sources.landing import file_status


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def static_plans(spark):
    """Plan as for large inputs: no size-based broadcast, no adaptive re-planning."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                         "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_order_fact_shuffles_only_on_order_id(spark, data_dir):
    raw = g.load_raw(spark, f"{data_dir}/sf0.01")
    with static_plans(spark):
        items, _ = ST.build_fact_order_items(raw[g.PRIOR], raw[g.TRAIN], raw[g.ORDERS])
        orders, _ = ST.build_fact_orders(raw[g.ORDERS], items)
        p = plan(orders)
    exchanges = re.findall(r"Exchange (\w+)\(([^,]+)", p)
    # Both sides of the item join and the orders side of the basket join; the basket
    # rollup reuses the join's partitioning.
    assert len(exchanges) == 3
    assert all(kind == "hashpartitioning" and col.startswith("order_id")
               for kind, col in exchanges)
    assert "BroadcastExchange" not in p


def test_row_level_work_never_shuffles(spark, data_dir):
    landing = spark.read.parquet(f"{data_dir}/sf0.01/landing_files.parquet")
    assert "Exchange" not in plan(file_status(landing, g.CSV_SCHEMAS))
    raw = g.load_raw(spark, f"{data_dir}/sf0.01")
    assert "Exchange" not in plan(annotate(raw[g.PRIOR], g.PRIOR, g.rules_for(g.PRIOR)))


def test_checks_read_only_key_columns(spark, data_dir):
    raw = g.load_raw(spark, f"{data_dir}/sf0.01")
    check = g.REFERENTIAL_CHECKS[2]  # product_exists on prior lines
    p = plan(run_checks(raw, [check]))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    assert "struct<product_id:bigint>" in schemas
    assert all("add_to_cart_order" not in s for s in schemas)


def test_catalog_joins_give_the_same_without_broadcast(spark, data_dir):
    raw = g.load_raw(spark, f"{data_dir}/sf0.01")
    items = raw[g.PRIOR].select("order_id", "product_id", "reordered")
    dim = raw[g.PRODUCTS].selectExpr("product_id", "department_id",
                                     "concat('department ', department_id) AS department")
    want = M.top_departments(items, dim).collect()
    with static_plans(spark):
        top = M.top_departments(items, dim)
        assert "BroadcastHashJoin" not in plan(top)
        assert top.collect() == want
