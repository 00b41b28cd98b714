import re

import pytest
from pyspark.sql import functions as F

from sieveline.functions.ratios import safe_divide
from sieveline.operators.guards import GuardFailed, enforce
from sieveline.plans import grocery as g
from sieveline.plans import metrics as M
from sieveline.plans.reconcile import reorder_flag_audit, user_behavior_audit
from sieveline.plans.star import build_gold

# A made-up shop with two customers: 71 comes back after two weeks and after a month, 72 orders twice
# on one day, again a week later, and has a last order whose basket is withheld.  Nobody buys candles.
ORDERS = [(501, 71, "prior", 1, 6, 20, None), (502, 71, "prior", 2, 6, 21, 14.0),
          (503, 71, "train", 3, 2, 7, 30.0),
          (610, 72, "prior", 1, 0, 0, None), (611, 72, "prior", 2, 0, 23, 0.0),
          (612, 72, "prior", 3, 3, 12, 7.0), (613, 72, "test", 4, 3, 12, 9.0)]
MILK, BREAD, SOAP, CANDLES = 900, 901, 902, 903
PRIOR = [(501, MILK, 1, 0), (501, BREAD, 2, 0), (502, BREAD, 1, 1), (610, SOAP, 1, 0),
         (611, SOAP, 1, 1), (611, MILK, 2, 0), (612, SOAP, 1, 1), (612, MILK, 2, 1), (612, BREAD, 3, 0)]
TRAIN = [(503, MILK, 1, 1), (503, BREAD, 2, 1)]
PRODUCTS = [(MILK, "oat milk", 31, 4), (BREAD, "rye bread", 32, 4), (SOAP, "soap", 33, 5),
            (CANDLES, "candles", 33, 5)]
AISLES = [(31, "drinks"), (32, "bakery"), (33, "bathroom")]
DEPARTMENTS = [(4, "pantry"), (5, "home")]


def shop(spark, **more):
    """The shop's tables, each with ``more`` rows of its own."""
    rows = {g.ORDERS: ORDERS, g.PRIOR: PRIOR, g.TRAIN: TRAIN, g.PRODUCTS: PRODUCTS,
            g.AISLES: AISLES, g.DEPARTMENTS: DEPARTMENTS}
    return {d: spark.createDataFrame(r + more.get(d, []), g.TABLE_SCHEMAS[d]) for d, r in rows.items()}


@pytest.fixture(scope="module")
def gold(spark):
    tables, found = build_gold(shop(spark))
    enforce(found)
    return {name: frame.cache() for name, frame in tables.items()}


def test_user_measures(gold):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in gold["gold_user_behavior"].collect()}
    assert rows == {
        (71, "prior"): (2, 2, 3, 1, 14.0, 1, 2, 1 / 3, 1.5, 14.0),
        (71, "train"): (1, 1, 2, 2, 30.0, 1, 2, 1.0, 2.0, 30.0),
        (72, "prior"): (3, 3, 6, 3, 7.0, 2, 3, 0.5, 2.0, 3.5),
        (72, "test"): (1, 0, None, None, 9.0, 1, None, None, None, 9.0)}


def test_withheld_baskets_stay_unknown(gold):
    rows = {r["order_id"]: (r["item_count"], r["reordered_item_count"], r["has_reordered_item"],
                            r["items_available"]) for r in gold["gold_fact_orders"].collect()}
    assert rows == {501: (2, 0, False, True), 502: (1, 1, True, True), 503: (2, 2, True, True),
                    610: (1, 0, False, True), 611: (2, 1, True, True), 612: (3, 2, True, True),
                    613: (None, None, None, False)}


def test_dimension_has_every_product(gold):
    names = {r["product_id"]: (r["aisle"], r["department"]) for r in gold["gold_dim_product"].collect()}
    assert names == {MILK: ("drinks", "pantry"), BREAD: ("bakery", "pantry"),
                     SOAP: ("bathroom", "home"), CANDLES: ("bathroom", "home")}


# Several faults at once, each of which has to be named.
FAULTS = {
    "catalog": (
        {g.PRODUCTS: [(None, "no number", 31, 4), (904, "no shelf", 39, 4), (905, "no home", 31, 9)],
         g.AISLES: [(32, "bread")], g.DEPARTMENTS: [(5, "household")]},
        {"key_products", "key_aisles", "key_departments", "products_without_aisle",
         "products_without_department"}),
    "baskets": (
        {g.PRIOR: [(503, SOAP, 3, 0), (610, SOAP, 2, 0), (612, 999, 4, 0), (613, MILK, 1, 0),
                   (502, MILK, 2, None)],
         g.ORDERS: [(614, 72, "prior", 5, 1, 1, 2.0)]},
        {"prior_items_without_prior_order", "key_order_items_union", "items_without_product",
         "items_reordered_allowed", "prior_orders_without_items", "test_orders_with_items"}),
    "orders": (
        {g.ORDERS: [ORDERS[-1], (615, None, "test", 5, 1, 1, 2.0), (616, 72, "later", 6, 1, 1, 2.0),
                    (617, 71, "train", 4, 1, 1, 2.0)],
         g.TRAIN: [(501, CANDLES, 3, 0)]},
        {"key_orders", "orders_user_present", "orders_eval_set_known",
         "train_items_without_train_order", "train_orders_without_items"}),
}


@pytest.mark.parametrize("where", FAULTS)
def test_all_faults_are_named(spark, where):
    more, expected = FAULTS[where]
    with pytest.raises(GuardFailed) as refusal:
        enforce(build_gold(shop(spark, **more))[1])
    assert expected <= set(refusal.value.failed)


def test_rates_have_no_value_without_a_positive_base(spark):
    pairs = spark.createDataFrame([(3, 4), (0, 5), (3, 0), (3, -4), (3, None), (None, 4)], "a int, b int")
    assert [r[0] for r in pairs.select(safe_divide("a", "b")).collect()] == [0.75, 0.0, None, None, None, None]


def test_metrics(gold):
    items, dim, orders = (gold[f"gold_{t}"] for t in ("fact_order_items", "dim_product", "fact_orders"))
    # Milk and bread are in four orders each: the smaller number comes first.
    assert [tuple(r) for r in M.top_products(items, dim).orderBy("rank").collect()] == \
        [(1, MILK, 4, "oat milk"), (2, BREAD, 4, "rye bread"), (3, SOAP, 3, "soap")]
    assert [tuple(r) for r in M.top_departments(items, dim).orderBy("rank").collect()] == \
        [(1, 4, "pantry", 8), (2, 5, "home", 3)]
    assert {r["aisle"]: (r["items"], r["orders"], r["buyers"])
            for r in M.aisle_item_kpis(items, dim).collect()} == \
        {"drinks": (4, 4, 2), "bakery": (4, 4, 2), "bathroom": (3, 3, 1)}
    assert {r["eval_set"]: (r["eligible_orders"], r["mean_basket_size"])
            for r in M.basket_kpis(orders).collect()} == {"prior": (5, 1.8), "train": (1, 2.0)}
    total = M.headline_metrics(orders, items, dim).first()
    assert (total["orders"], total["items"], total["users"], total["products"]) == (7, 11, 2, 4)
    assert total["avg_items_per_eligible_order"] == pytest.approx(11 / 6)
    rates = {r["eval_set"]: r["reorder_rate"]
             for r in M.eval_set_reorder_rollup(gold["gold_user_behavior"], items).collect()}
    assert rates == {"prior": pytest.approx(4 / 9), "train": 1.0}  # sums first, then the ratio


def test_rates_fall_into_exact_tenths(spark):
    users = spark.createDataFrame([(n, "prior", n / 10) for n in range(11)] + [(11, "prior", 0.5999999),
                                                                             (12, "test", None)],
                                  "user_id long, eval_set string, reorder_rate double")
    got = {r["bucket"]: r["users"] for r in M.users_by_reorder_rate(users).collect()}
    assert got == {**dict.fromkeys(range(9), 1), 5: 2, 9: 2}


def test_user_audit_finds_a_builder_that_loses_orders(gold):
    users, orders, items = (gold[f"gold_{t}"] for t in ("user_behavior", "fact_orders", "fact_order_items"))
    assert user_behavior_audit(users, orders, items).first()["passes"]
    # As a builder would count that leaves out the first order of each user.
    short = users.withColumn("orders_with_items", F.greatest(F.col("orders_with_items") - 1, F.lit(0)))
    assert user_behavior_audit(short, orders, items).first()["recount_mismatches"] == 3


def test_wrong_reorder_flags(spark, gold):
    items = gold["gold_fact_order_items"]
    assert reorder_flag_audit(items).count() == 0
    flags = F.when(F.col("order_id") == 612, 0).when(F.col("order_id") == 610, 1).otherwise(F.col("reordered"))
    wrong = reorder_flag_audit(items.withColumn("reordered", flags)).collect()
    assert {(r["order_id"], r["product_id"], r["reordered"], r["earlier_orders"]) for r in wrong} == \
        {(610, SOAP, 1, 0), (612, SOAP, 0, 2), (612, MILK, 0, 1)}


def test_basket_lines_meet_by_user_once_and_are_not_sorted(spark):
    """Products are counted after one shuffle by user, not by product, and lines find their order by hash."""
    tables = build_gold(shop(spark))[0]
    plans = {name: frame._jdf.queryExecution().executedPlan().toString() for name, frame in tables.items()}
    assert "SortMergeJoin" not in plans["gold_fact_order_items"]
    assert not re.search(r"hashpartitioning\([^)]*product_id", plans["gold_user_behavior"])
