"""Orders with the day on which they were placed and the instant at which they arrived.

Late orders change figures that were already reported; the days between a user's orders tell how soon users return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveline.plans.star import ITEM_SETS

GROUP = ["scope", "user_id", "eval_set", "day"]


def with_arrival(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``orders`` with ``arrived_at`` and ``day`` of their first delivery; orders that never arrived are left out."""
    first = arrivals.groupBy("order_id").agg(F.min(F.struct("arrived_at", "arrival_id", "ordered_on")).alias("first"))
    return orders.join(first, "order_id").withColumn("arrived_at", F.col("first.arrived_at")) \
        .withColumn("day", F.col("first.ordered_on")).drop("first")


def late_order_impact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Figures of every user and set, and of every day, with a late order: without the late orders and with them.

    ``orders`` come from ``with_arrival``.  An order is late if one with a larger number of the same user arrived earlier.
    Item figures are NULL where no order with known items is left.
    """
    later = Window.partitionBy("user_id").orderBy(F.desc("order_number")).rangeBetween(Window.unboundedPreceding, -1)
    marked = orders.select("order_id", "user_id", "eval_set", "day",
                           F.coalesce(F.min("arrived_at").over(later) < F.col("arrived_at"), F.lit(False)).alias("late"))
    user = F.struct(F.lit("user").alias("scope"), "user_id", "eval_set", F.lit(None).cast("date").alias("day"))
    day = F.struct(F.lit("day").alias("scope"), F.lit(None).cast("bigint").alias("user_id"),
                   F.lit(None).cast("string").alias("eval_set"), "day")
    placed = marked.select("order_id", "late", F.col("eval_set").isin(*ITEM_SETS).alias("known"), F.explode(F.array(user, day)).alias("group")) \
        .select("order_id", "late", "known", "group.*")
    counts = placed.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.when(F.col("late"), F.col("order_id")))).alias("late_orders"),
        F.count_if(~F.col("late")).alias("orders_before"), F.count("*").alias("orders_after"),
        F.count_if(F.col("known") & ~F.col("late")).alias("known_before"), F.count_if("known").alias("known_after")) \
        .where(F.size("late_orders") > 0)
    # A product of a group is one row first, so that distinct ones are counted without gathering them.
    kept = ~F.col("late")
    products = placed.join(items.select("order_id", "product_id", "reordered"), "order_id").groupBy(*GROUP, "product_id").agg(
        F.count_if(kept).alias("before"), F.count("*").alias("after"),
        F.sum(F.when(kept, F.col("reordered")).otherwise(0)).alias("again_before"), F.sum("reordered").alias("again_after"))
    bought = products.groupBy(*GROUP).agg(
        *[F.sum(side).alias(f"total_items_{side}") for side in ("before", "after")],
        *[F.sum(f"again_{side}").alias(f"reordered_items_{side}") for side in ("before", "after")],
        *[F.count_if(F.col(side) > 0).alias(f"distinct_products_{side}") for side in ("before", "after")])
    same = [counts[c].eqNullSafe(bought[c]) for c in GROUP]
    measures = [F.when(counts[f"known_{side}"] > 0, F.coalesce(bought[f"{m}_{side}"], F.lit(0))).cast("bigint").alias(f"{m}_{side}")
                for m in ("total_items", "reordered_items", "distinct_products") for side in ("before", "after")]
    return counts.join(bought, same, "left").select(
        *[counts[c] for c in GROUP], "late_orders", "orders_before", "orders_after", *measures)


def purchase_cycle(orders: DataFrame) -> DataFrame:
    """Share of users who have ordered again after so many days, per order number (product-limit estimate).

    ``orders`` come from ``with_arrival``.  Users who have not come back count for as long as they were observed: until the last
    day of any order.  One row per number and day while somebody is still waited for.
    """
    numbered = orders.groupBy("user_id", "order_number").agg(F.min_by("day", "order_id").alias("day"))
    end = F.lit(orders.agg(F.max("day")).first()[0]).cast("date")
    after = F.lead("day").over(Window.partitionBy("user_id").orderBy("order_number"))
    waits = numbered.withColumn("next", after) \
        .select("order_number", F.col("next").isNotNull().alias("back"),
                F.date_diff(F.coalesce("next", end), "day").alias("wait")).where(F.col("wait") >= 0)
    days = waits.groupBy("order_number", "wait").agg(F.count("*").alias("ended"), F.count_if("back").alias("returned"))
    number = Window.partitionBy("order_number").orderBy("wait")  # at most one row per day
    days = days.select(
        "order_number", "wait", "returned",
        F.sum("ended").over(number.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce(F.lag("wait").over(number), F.lit(-1)).alias("before"))
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(number.rowsBetween(Window.unboundedPreceding, 0))
    # Between two of these days nothing happens: the same users are waited for, and the share stays that of the day before.
    shares = days.withColumn("share", 1 - kept)
    shares = shares.withColumn("last", F.coalesce(F.lag("share").over(number), F.lit(0.0)))
    ends = F.col("wait_days") == F.col("wait")
    return shares.select("*", F.explode(F.sequence(F.col("before") + 1, F.col("wait"))).alias("wait_days")).select(
        "order_number", "wait_days", "at_risk", F.when(ends, F.col("returned")).otherwise(0).cast("bigint").alias("returned"),
        F.when(ends, F.col("share")).otherwise(F.col("last")).alias("share_returned"))
