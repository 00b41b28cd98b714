"""Star model of the grocery data: product dimension, item fact, order fact, user aggregate.

Each builder returns ``(table, guards)``: the lazy table and a frame of guard
partial counts that ``sieveline.operators.guards.enforce`` totals in one job.
Grain is explicit: items are aggregated to orders before joining orders, and
orders and items are aggregated to (user, set) apart before they meet, so no
join ever fans out.  Withheld test baskets stay NULL, never zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.functions.ratios import safe_divide
from sieveline.operators import guards as G
from sieveline.operators.joins import tagged_union
from sieveline.plans import grocery as g
from sieveline.plans.grocery import ITEM_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS

DIM_PRODUCT = "gold_dim_product"
FACT_ORDER_ITEMS = "gold_fact_order_items"
FACT_ORDERS = "gold_fact_orders"
USER_BEHAVIOR = "gold_user_behavior"
GOLD_TABLES = (DIM_PRODUCT, FACT_ORDER_ITEMS, FACT_ORDERS, USER_BEHAVIOR)
GOLD_KEYS = {DIM_PRODUCT: ("product_id",), FACT_ORDER_ITEMS: ("order_id", "product_id"),
             FACT_ORDERS: ("order_id",), USER_BEHAVIOR: ("user_id", "eval_set")}
_BASKET_SOURCES = ("orders", "order_products_prior", "order_products_train")
GOLD_SOURCES = {DIM_PRODUCT: ("products", "aisles", "departments"), FACT_ORDER_ITEMS: _BASKET_SOURCES,
                FACT_ORDERS: _BASKET_SOURCES, USER_BEHAVIOR: _BASKET_SOURCES}

DIM_COLUMNS = ("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")
ITEM_FACT_COLUMNS = ORDER_COLUMNS + ("product_id", "add_to_cart_order", "reordered", "item_count")
ORDER_FACT_COLUMNS = ORDER_COLUMNS + ("item_count", "reordered_item_count", "has_reordered_item",
                                      "items_available")
USER_COLUMNS = ("user_id", "eval_set", "orders_observed", "orders_with_items", "total_items",
                "reordered_items", "days_since_prior_sum", "days_since_prior_count",
                "distinct_products", "reorder_rate", "avg_items_per_eligible_order",
                "avg_days_since_prior_order")

ITEM_SETS = ("prior", "train")


def prepare_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The seven order columns, with guards for a unique non-NULL order_id, a user and a known set."""
    o = G.contract_projection(orders, ORDER_COLUMNS)
    guards = G.guards([
        G.key_guard(o, g.KEYS[g.ORDERS], "key_orders"),
        G.predicate_guards(o, {"orders_user_present": "user_id IS NOT NULL",
                               "orders_eval_set_known": "eval_set IN ('prior', 'train', 'test')"}),
    ])
    return o, guards


def build_dim_product(products: DataFrame, aisles: DataFrame,
                      departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per product, ordered or not, with its aisle and department names unchanged."""
    p = G.contract_projection(products, PRODUCT_COLUMNS)
    a = G.contract_projection(aisles, ["aisle_id", "aisle"])
    d = G.contract_projection(departments, ["department_id", "department"])
    guards = G.guards([
        G.key_guard(p, g.KEYS[g.PRODUCTS], "key_products"),
        G.key_guard(a, g.KEYS[g.AISLES], "key_aisles"),
        G.key_guard(d, g.KEYS[g.DEPARTMENTS], "key_departments"),
        G.orphan_guard(p, g.KEYS[g.AISLES], a, g.KEYS[g.AISLES], "products_without_aisle"),
        G.orphan_guard(p, ["department_id"], d, ["department_id"],
                       "products_without_department"),
    ])
    dim = p.join(a, "aisle_id", "left") \
        .join(d, "department_id", "left")
    return dim.select(*DIM_COLUMNS), guards


def attach_orders(prior: DataFrame, train: DataFrame, orders: DataFrame) -> DataFrame:
    """Every basket line of both sets, tagged with its set and left-joined to its order.

    One shuffle join on order_id (orders are never broadcast), hashed by the orders so that the many
    lines need no sort; lines without an order keep NULL order columns, so guards can count them in the
    same pass.
    """
    items = tagged_union({"prior": G.contract_projection(prior, ITEM_COLUMNS),
                          "train": G.contract_projection(train, ITEM_COLUMNS)}, "_item_set")
    o = G.contract_projection(orders, ORDER_COLUMNS).withColumnRenamed("eval_set", "_order_set")
    return items.join(o.withColumn("_has_order", F.lit(True)).hint("shuffle_hash"), "order_id", "left")


def build_fact_order_items(prior: DataFrame, train: DataFrame, orders: DataFrame,
                           attached: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every prior and train basket line with its order's context; item_count is 1.

    eval_set comes from the order and must equal the set the line arrived in.
    All row-level guards (missing or other-set order, reordered domain) are
    counted in one pass over the joined lines, and the item key in one
    aggregation of the same frame.  ``attached`` may pass a persisted
    ``attach_orders`` result to share it with the caller.
    """
    _, order_guards = prepare_orders(orders)
    joined = attached if attached is not None else attach_orders(prior, train, orders)
    fact = joined.where(F.col("_has_order")).select(
        *[F.col("_order_set").alias("eval_set") if c == "eval_set" else F.col(c)
          for c in ORDER_COLUMNS],
        "product_id", "add_to_cart_order", "reordered",
        F.lit(1).cast("bigint").alias("item_count"))
    guards = G.guards([
        order_guards,
        G.key_guard(joined, g.KEYS[g.PRIOR], "key_order_items_union"),
        G.predicate_guards(joined, {
            "prior_items_without_prior_order":
                "NOT (_item_set = 'prior' AND coalesce(_order_set <> 'prior', true))",
            "train_items_without_train_order":
                "NOT (_item_set = 'train' AND coalesce(_order_set <> 'train', true))",
            "items_reordered_allowed": "reordered IN (0, 1)",
        }),
    ])
    return fact, guards


def basket_rollup(fact_items: DataFrame) -> DataFrame:
    """item_count and reordered_item_count per order that has items.

    The item fact leaves its join hash-partitioned by order_id, so this
    aggregate reuses that partitioning instead of shuffling again.
    """
    return fact_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("reordered").cast("bigint")).alias("reordered_item_count"),
    )


def build_fact_orders(orders: DataFrame, fact_items: DataFrame,
                      guard_inputs: bool = True) -> tuple[DataFrame, DataFrame]:
    """Every order with its basket measures; test baskets are NULL (unknown), not 0.

    ``guard_inputs=False`` skips the order-key and item-key guards when the
    caller already guards them (as ``build_gold`` does through the item fact).
    """
    o, order_guards = prepare_orders(orders)
    baskets = basket_rollup(fact_items)
    joined = o.join(baskets, "order_id", "left")
    eligible = F.col("eval_set").isin(*ITEM_SETS)
    fact = joined.select(
        *ORDER_COLUMNS,
        F.when(eligible, F.col("item_count")).alias("item_count"),
        F.when(eligible, F.col("reordered_item_count")).alias("reordered_item_count"),
        F.when(eligible, F.col("reordered_item_count") > 0).alias("has_reordered_item"),
        eligible.alias("items_available"),
    )
    basket_guards = G.predicate_guards(joined, {
            "prior_orders_without_items":
                "NOT (eval_set = 'prior' AND item_count IS NULL)",
            "train_orders_without_items":
                "NOT (eval_set = 'train' AND item_count IS NULL)",
            "test_orders_with_items": "NOT (eval_set = 'test' AND item_count IS NOT NULL)",
        })
    if not guard_inputs:
        return fact, basket_guards
    guards = G.guards([
        order_guards,
        G.key_guard(fact_items, ["order_id", "product_id"], "key_fact_order_items"),
        basket_guards,
    ])
    return fact, guards


def build_user_behavior(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Ten measures per (user_id, eval_set); each fact is aggregated apart, then joined 1:1.

    Users seldom buy a product twice within few orders, so lines meet by user before their products are counted.
    """
    per_orders = fact_orders.groupBy("user_id", "eval_set").agg(
        F.count(F.lit(1)).alias("orders_observed"),
        F.count_if(F.col("items_available")).alias("orders_with_items"),
        F.sum("item_count").alias("total_items"),
        F.sum("reordered_item_count").alias("reordered_items"),
        F.sum("days_since_prior_order").alias("days_since_prior_sum"),
        F.count("days_since_prior_order").alias("days_since_prior_count"),
    )
    variety = fact_items.select("user_id", "eval_set", "product_id").repartition("user_id", "eval_set") \
        .groupBy("user_id", "eval_set").agg(
        F.count_distinct("product_id").alias("distinct_products"))
    return with_behavior_ratios(per_orders.join(variety, ["user_id", "eval_set"], "left"))


def with_behavior_ratios(users: DataFrame) -> DataFrame:
    """The columns of the user aggregate: the sums and counts in ``users`` and their three ratios."""
    return users.select(
        "user_id", "eval_set", "orders_observed", "orders_with_items", "total_items",
        "reordered_items", "days_since_prior_sum", "days_since_prior_count",
        "distinct_products",
        safe_divide("reordered_items", "total_items").alias("reorder_rate"),
        safe_divide("total_items", "orders_with_items").alias("avg_items_per_eligible_order"),
        safe_divide("days_since_prior_sum", "days_since_prior_count")
        .alias("avg_days_since_prior_order"),
    )


def build_gold(silver: dict[str, DataFrame], persist=None
               ) -> tuple[dict[str, DataFrame], DataFrame]:
    """All four gold tables from silver datasets, and every builder guard as one frame.

    ``persist``, if given, is applied to the joined basket lines (which feed
    the item fact, the order fact, the user aggregate and most guards), to the
    order fact and to the user aggregate, so that guards, reconciliation and
    writes share one computation of each.
    """
    persist = persist or (lambda frame: frame)
    dim, g1 = build_dim_product(silver["products"], silver["aisles"], silver["departments"])
    attached = attach_orders(silver["order_products_prior"], silver["order_products_train"],
                             silver["orders"])
    attached = persist(attached)
    items, g2 = build_fact_order_items(silver["order_products_prior"],
                                       silver["order_products_train"], silver["orders"],
                                       attached)
    orders, g3 = build_fact_orders(silver["orders"], items, guard_inputs=False)
    orders = persist(orders)
    users = persist(build_user_behavior(orders, items))
    product_guard = G.orphan_guard(items, ["product_id"], dim, ["product_id"],
                                   "items_without_product")
    all_guards = G.guards([g1, g2, g3, product_guard])
    return ({DIM_PRODUCT: dim, FACT_ORDER_ITEMS: items, FACT_ORDERS: orders,
             USER_BEHAVIOR: users}, all_guards)


def join_catalog(fact_items: DataFrame, dim: DataFrame, columns) -> DataFrame:
    """Attach dimension columns to item rows; Spark picks the join from the catalog's size."""
    return fact_items.join(dim.select("product_id", *columns), "product_id", "inner")
