"""Consumer metrics over the gold tables.

Rates are ratios of sums, never means of rates.  Distinct counts are
recomputed at their own grain and never summed from a finer one.  Where
the item fact's key (order_id, product_id) makes a distinct count equal to
a row count, the row count is used, which saves a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveline.functions.ratios import safe_divide
from sieveline.operators.frames import side_by_side
from sieveline.plans.star import join_catalog

ELIGIBLE = "items_available"


def orders_by_eval_set(fact_orders: DataFrame) -> DataFrame:
    """Order fact rows per evaluation set."""
    return fact_orders.groupBy("eval_set").agg(F.count(F.lit(1)).alias("orders"))


def headline_metrics(fact_orders: DataFrame, fact_items: DataFrame, dim: DataFrame) -> DataFrame:
    """One row: orders, items, users, catalog products, reordered items and two ratios."""
    o = fact_orders.agg(F.count(F.lit(1)).alias("orders"),
                        F.count_if(F.col("eval_set").isin("prior", "train"))
                        .alias("_eligible_orders"))
    # Users: distinct per user first (map-side combined), then counted.
    u = fact_orders.select("user_id").distinct().agg(F.count(F.lit(1)).alias("users"))
    i = fact_items.agg(F.count(F.lit(1)).alias("items"),
                       F.sum(F.col("reordered").cast("bigint")).alias("reordered_items"))
    p = dim.agg(F.count(F.lit(1)).alias("products"))
    j = side_by_side(o, i, u, p)
    return j.select(
        "orders", "items", "users", "products", "reordered_items",
        safe_divide("reordered_items", "items").alias("global_reorder_rate"),
        safe_divide("items", "_eligible_orders").alias("avg_items_per_eligible_order"))


def weighted_rate_rollup(frame: DataFrame, grain: Sequence[str], numerator: str,
                         denominator: str, rate: str, count_as: str | None = None) -> DataFrame:
    """Roll a rate up to a coarser grain as a ratio of sums, never a mean of rates."""
    aggs = [F.sum(numerator).alias(numerator), F.sum(denominator).alias(denominator)]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    out = frame.groupBy(*grain).agg(*aggs)
    return out.withColumn(rate, safe_divide(numerator, denominator))


def eval_set_reorder_rollup(users: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Per set with items: users, item totals, ratio-of-sums reorder rate, recounted distinct products."""
    u = weighted_rate_rollup(users.where(F.col("eval_set").isin("prior", "train")),
                             ["eval_set"], "reordered_items", "total_items", "reorder_rate",
                             count_as="users")
    d = fact_items.groupBy("eval_set").agg(F.count_distinct("product_id")
                                           .alias("distinct_products"))
    return u.join(d, "eval_set", "left").select(
        "eval_set", "users", "total_items", "reordered_items", "reorder_rate",
        "distinct_products")


def top_products(fact_items: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Products in the most distinct orders, ties by product_id; rank 1..k.

    An (order, product) pair is one fact row, so distinct orders per product
    is that product's row count.  The top k is taken before the name lookup.
    """
    counts = fact_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.col("orders").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("orders").desc(), F.col("product_id").asc())).cast("int"))
    return ranked.join(dim.select("product_id", "product_name"), "product_id", "left") \
        .select("rank", "product_id", "orders", "product_name")


def top_departments(fact_items: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Departments with the most item rows, ties by department_id; rank 1..k.

    Items are first counted per product (map-side combined), so the join to
    the catalog sees one row per product, not per item.
    """
    per_product = fact_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    per_dep = join_catalog(per_product, dim, ["department_id", "department"]) \
        .groupBy("department_id").agg(F.sum("_n").alias("items"),
                                      F.first("department").alias("department"))
    top = per_dep.orderBy(F.col("items").desc(), F.col("department_id").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("items").desc(), F.col("department_id").asc())).cast("int")) \
        .select("rank", "department_id", "department", "items")


def catalog_by_category(dim: DataFrame) -> DataFrame:
    """Catalog products per (department, aisle) pair, ordered or not."""
    return dim.groupBy("department_id", "aisle_id").agg(
        F.first("department").alias("department"), F.first("aisle").alias("aisle"),
        F.count(F.lit(1)).alias("products")) \
        .select("department_id", "department", "aisle_id", "aisle", "products")


def item_kpis(fact_items: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Items, distinct orders, distinct buyers, reordered items and reorder rate per grain.

    Exact distinct counts without an Expand: items are first reduced to
    (grain, user, order) — an order belongs to one user — then to
    (grain, user), then to the grain.  Each step shuffles far fewer rows than
    the last, and a hot grain value is spread over users in the first steps.
    """
    grain = list(grain)
    per_order = fact_items.groupBy(*grain, "user_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("reordered").cast("bigint")).alias("_reordered"))
    per_user = per_order.groupBy(*grain, "user_id").agg(
        F.sum("_items").alias("_items"), F.sum("_reordered").alias("_reordered"),
        F.count(F.lit(1)).alias("_orders"))
    out = per_user.groupBy(*grain).agg(
        F.sum("_items").alias("items"), F.sum("_orders").alias("orders"),
        F.count(F.lit(1)).alias("buyers"), F.sum("_reordered").alias("reordered_items"))
    return out.select(*grain, "items", "orders", "buyers", "reordered_items",
                      safe_divide("reordered_items", "items").alias("reorder_rate"))


def product_item_kpis(fact_items: DataFrame) -> DataFrame:
    """Per product; one fact row is one (order, product), so orders equal items."""
    per_user = fact_items.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("reordered").cast("bigint")).alias("_reordered"))
    out = per_user.groupBy("product_id").agg(
        F.sum("_items").alias("items"), F.count(F.lit(1)).alias("buyers"),
        F.sum("_reordered").alias("reordered_items"))
    return out.select("product_id", "items", F.col("items").alias("orders"), "buyers",
                      "reordered_items",
                      safe_divide("reordered_items", "items").alias("reorder_rate"))


def aisle_item_kpis(fact_items: DataFrame, dim: DataFrame) -> DataFrame:
    """Item KPIs per aisle, each item taking its product's aisle."""
    tagged = join_catalog(fact_items.select("product_id", "user_id", "order_id", "reordered"),
                          dim, ["aisle_id"])
    k = item_kpis(tagged, ["aisle_id"])
    names = dim.select("aisle_id", "aisle").dropDuplicates(["aisle_id"])
    return k.join(names, "aisle_id", "left").select(
        "aisle_id", "aisle", "items", "orders", "buyers", "reordered_items", "reorder_rate")


def department_item_kpis(fact_items: DataFrame, dim: DataFrame) -> DataFrame:
    """Item KPIs per department, recounted at that grain."""
    tagged = join_catalog(fact_items.select("product_id", "user_id", "order_id", "reordered"),
                          dim, ["department_id"])
    k = item_kpis(tagged, ["department_id"])
    names = dim.select("department_id", "department").dropDuplicates(["department_id"])
    return k.join(names, "department_id", "left").select(
        "department_id", "department", "items", "orders", "buyers", "reordered_items",
        "reorder_rate")


def orders_by_time(fact_orders: DataFrame) -> DataFrame:
    """Orders per weekday code and hour of day."""
    return fact_orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"))


def basket_size_distribution(fact_orders: DataFrame) -> DataFrame:
    """Eligible orders per (set, basket size); test orders excluded."""
    return fact_orders.where(F.col(ELIGIBLE)).groupBy("eval_set", "item_count").agg(
        F.count(F.lit(1)).alias("orders"))


def basket_kpis(fact_orders: DataFrame) -> DataFrame:
    """Eligible orders, mean basket size and share of baskets with a reorder, per set."""
    agg = fact_orders.where(F.col(ELIGIBLE)).groupBy("eval_set").agg(
        F.count(F.lit(1)).alias("eligible_orders"),
        F.sum("item_count").alias("_items"),
        F.count_if(F.col("has_reordered_item")).alias("_with_reorder"))
    return agg.select("eval_set", "eligible_orders",
                      safe_divide("_items", "eligible_orders").alias("mean_basket_size"),
                      safe_divide("_with_reorder", "eligible_orders")
                      .alias("reorder_basket_share"))


def _prior(users: DataFrame) -> DataFrame:
    return users.where(F.col("eval_set") == "prior")


def users_by_order_count(users: DataFrame) -> DataFrame:
    """Prior-set users by how many prior orders they placed."""
    return _prior(users).groupBy("orders_observed").agg(F.count(F.lit(1)).alias("users"))


def users_by_variety(users: DataFrame) -> DataFrame:
    """Prior-set users by how many distinct products they bought."""
    return _prior(users).groupBy("distinct_products").agg(F.count(F.lit(1)).alias("users"))


def users_by_reorder_rate(users: DataFrame) -> DataFrame:
    """Users by reorder-rate tenth: the largest b in 0..9 with b/10 <= rate (exact on tenths)."""
    rate = F.col("reorder_rate")
    # Compare each candidate tenth with the rate itself rather than flooring
    # rate * 10, which can fall one below an exact tenth in binary floating point.
    bucket = F.aggregate(F.sequence(F.lit(0), F.lit(9)), F.lit(0),
                         lambda acc, b: F.when(b / 10.0 <= rate, b).otherwise(acc))
    b = _prior(users).where(rate.isNotNull()).select(bucket.alias("bucket"))
    return b.groupBy("bucket").agg(F.count(F.lit(1)).alias("users")).select(
        F.col("bucket").cast("int").alias("bucket"),
        (F.col("bucket") / 10.0).alias("bucket_low"), "users")


def hourly_reorder_rate(fact_items: DataFrame) -> DataFrame:
    """Items, reordered items and their ratio per hour of the order."""
    agg = fact_items.groupBy("order_hour_of_day").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("reordered").cast("bigint")).alias("reordered_items"))
    return agg.select("order_hour_of_day", "items", "reordered_items",
                      safe_divide("reordered_items", "items").alias("reorder_rate"))


def reorder_rate_by_cart_position(fact_items: DataFrame) -> DataFrame:
    """Items, reordered items and reorder rate per add_to_cart_order position.

    Shows whether products put in the basket first are the habitual ones.
    """
    agg = fact_items.groupBy("add_to_cart_order").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("reordered").cast("bigint")).alias("reordered_items"))
    return agg.select("add_to_cart_order", "items", "reordered_items",
                      safe_divide("reordered_items", "items").alias("reorder_rate"))


def order_gap_distribution(fact_orders: DataFrame) -> DataFrame:
    """Orders per eval_set and whole-day gap to the user's previous order.

    First orders have no gap and form their own NULL row rather than a gap of 0.
    """
    return fact_orders.groupBy("eval_set", "days_since_prior_order").agg(
        F.count(F.lit(1)).alias("orders"))


# Sketch precision: relative standard deviation of the HyperLogLog++ estimates.
BUYERS_RSD = 0.02
HEADLINE_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_product_buyers(fact_items: DataFrame) -> DataFrame:
    """Exact items and HyperLogLog++ buyers per product (fixed-size sketch per group)."""
    return fact_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("user_id", BUYERS_RSD).alias("buyers"))


def approx_basket_size_quantiles(fact_orders: DataFrame) -> DataFrame:
    """Median, p90 and p99 basket size per set from a mergeable quantile sketch."""
    agg = fact_orders.where(F.col(ELIGIBLE)).groupBy("eval_set").agg(
        F.count(F.lit(1)).alias("eligible_orders"),
        F.percentile_approx("item_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("eval_set", "eligible_orders",
                      F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def approx_headline_distincts(fact_items: DataFrame) -> DataFrame:
    """Exact item rows; sketched distinct users, products and user-product pairs in one pass."""
    return fact_items.agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.approx_count_distinct("user_id", HEADLINE_RSD).alias("users"),
        F.approx_count_distinct("product_id", HEADLINE_RSD).alias("products_ordered"),
        F.approx_count_distinct(F.xxhash64("user_id", "product_id"), HEADLINE_RSD)
        .alias("user_product_pairs"))
