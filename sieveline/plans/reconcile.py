"""Reconciliations and audits of the star model, each returning result rows.

Nothing here raises by itself: every function returns a small DataFrame
that a caller can inspect or turn into guards.  Diffs are multiset diffs
(one shuffle each), recounts aggregate before comparing, and every
comparison is NULL-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveline.functions.ratios import safe_divide
from sieveline.operators.diff import diff_counts
from sieveline.operators.guards import key_profile
from sieveline.operators.frames import side_by_side, union_all
from sieveline.plans.grocery import ITEM_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from sieveline.plans.star import (DIM_PRODUCT, FACT_ORDER_ITEMS,
                                  FACT_ORDERS, GOLD_KEYS, GOLD_TABLES, USER_BEHAVIOR,
                                  basket_rollup)


def row_count_reconciliation(gold: Mapping[str, DataFrame],
                             expected: Mapping[str, DataFrame | None],
                             keys_guarded: Sequence[str] = ()) -> DataFrame:
    """One row per gold table: row_count, expected_rows, key_ok, passes.

    ``expected`` maps a table to the frame whose row count it must preserve
    (or None when it has no such source).  Tables in ``keys_guarded`` had their
    key proven by an earlier guard; their key_ok is taken as true without
    another shuffle of the key.
    """
    rows = []
    for table in GOLD_TABLES:
        frame = gold[table]
        if table in keys_guarded:
            prof = frame.sparkSession.range(1).select(F.lit(True).alias("key_ok"))
        else:
            prof = key_profile(frame, GOLD_KEYS[table]).select(
                ((F.col("null_key_rows") == 0) & (F.col("repeated_key_rows") == 0))
                .alias("key_ok"))
        counted = frame.agg(F.count(F.lit(1)).alias("row_count"))
        source = expected.get(table)
        exp = (source.agg(F.count(F.lit(1)).alias("expected_rows")) if source is not None
               else frame.sparkSession.range(1).select(F.lit(None).cast("bigint")
                                                       .alias("expected_rows")))
        rows.append(side_by_side(counted, exp, prof).select(
            F.lit(table).alias("table_name"), "row_count", "expected_rows", "key_ok",
            ((F.col("row_count") > 0) & F.col("key_ok")
             & F.coalesce(F.col("row_count") == F.col("expected_rows"), F.lit(True)))
            .alias("passes")))
    return union_all(rows)


def cross_grain_totals(items: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Totals of items, reorders, orders and eligible orders at the three grains, and whether they agree."""
    i = items.agg(F.count(F.lit(1)).alias("item_rows"),
                  F.sum(F.col("reordered").cast("bigint")).alias("item_reordered"))
    o = orders.agg(F.sum("item_count").alias("order_items"),
                   F.sum("reordered_item_count").alias("order_reordered"),
                   F.count(F.lit(1)).alias("order_rows"),
                   F.count_if(F.col("items_available")).alias("eligible_orders"))
    u = users.agg(F.sum("total_items").alias("user_items"),
                  F.sum("reordered_items").alias("user_reordered"),
                  F.sum("orders_observed").alias("user_orders"),
                  F.sum("orders_with_items").alias("user_orders_with_items"))
    j = side_by_side(i, o, u)
    c = F.col
    consistent = (c("item_rows").eqNullSafe(c("order_items"))
                  & c("order_items").eqNullSafe(c("user_items"))
                  & c("item_reordered").eqNullSafe(c("order_reordered"))
                  & c("order_reordered").eqNullSafe(c("user_reordered"))
                  & c("order_rows").eqNullSafe(c("user_orders"))
                  & c("eligible_orders").eqNullSafe(c("user_orders_with_items")))
    return j.select(
        *[c(n).cast("bigint").alias(n) for n in
          ("item_rows", "item_reordered", "order_items", "order_reordered", "user_items",
           "user_reordered", "order_rows", "user_orders", "eligible_orders",
           "user_orders_with_items")],
        consistent.alias("consistent"))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def attribute_mismatches(child: DataFrame, parent: DataFrame, keys: Sequence[str],
                         columns: Mapping[str, str], table_name: str) -> DataFrame:
    """Rows per copied column whose value differs NULL-safely from the parent's.

    ``columns`` maps child column to parent column.  The parent is reduced to
    one row per key before the join, so it multiplies nothing.
    """
    keys = list(keys)
    p = parent.select(*keys, *[F.col(pc).alias(f"_p_{cc}") for cc, pc in columns.items()]) \
        .dropDuplicates(keys)
    j = child.select(*keys, *columns.keys()).join(p, keys, "left")
    one = j.agg(*[F.count_if(_differs(F.col(cc), F.col(f"_p_{cc}"))).alias(cc)
                  for cc in columns])
    stack = ", ".join(f"'{cc}', `{cc}`" for cc in columns)
    return one.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, mismatched_rows)") \
        .select(F.lit(table_name).alias("table_name"), "column_name",
                F.col("mismatched_rows").cast("bigint").alias("mismatched_rows"))


def attribute_consistency(fact_items: DataFrame, orders: DataFrame, dim: DataFrame,
                          aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Copied order context on item rows and copied labels on the dimension, per column."""
    context = {c: c for c in ORDER_COLUMNS if c != "order_id"}
    items_part = attribute_mismatches(fact_items, orders, ["order_id"], context,
                                      FACT_ORDER_ITEMS)
    labels = dim.select("product_id", "aisle_id", "department_id", "aisle", "department")
    parents = labels.select("product_id", "aisle_id", "department_id") \
        .join(aisles.select("aisle_id", F.col("aisle").alias("_aisle")), "aisle_id", "left") \
        .join(departments.select("department_id", F.col("department").alias("_department")),
              "department_id", "left")
    dim_part = attribute_mismatches(labels, parents, ["product_id"],
                                    {"aisle": "_aisle", "department": "_department"},
                                    DIM_PRODUCT)
    return items_part.unionByName(dim_part)


def dimension_audit(dim: DataFrame, products: DataFrame, aisles: DataFrame,
                    departments: DataFrame) -> DataFrame:
    """The dimension equals the catalog exactly and carries present, correct labels."""
    diff = diff_counts(products.select(*PRODUCT_COLUMNS), dim.select(*PRODUCT_COLUMNS))
    label = dim.select("product_id", "aisle_id", "department_id", "aisle", "department") \
        .join(aisles.select("aisle_id", F.col("aisle").alias("_a")).dropDuplicates(["aisle_id"]),
              "aisle_id", "left") \
        .join(departments.select("department_id", F.col("department").alias("_d"))
              .dropDuplicates(["department_id"]), "department_id", "left") \
        .agg(F.count_if(_differs(F.col("aisle"), F.col("_a"))
                        | _differs(F.col("department"), F.col("_d"))).alias("label_mismatches"),
             F.count_if(F.col("aisle").isNull() | F.col("department").isNull())
             .alias("null_labels"))
    out = side_by_side(products.agg(F.count(F.lit(1)).alias("catalog_rows")),
                       dim.agg(F.count(F.lit(1)).alias("dim_rows")), diff, label)
    return out.select(
        "catalog_rows", "dim_rows", "missing_rows", "extra_rows",
        F.col("label_mismatches").cast("bigint").alias("label_mismatches"),
        F.col("null_labels").cast("bigint").alias("null_labels"),
        ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
         & (F.col("label_mismatches") == 0) & (F.col("null_labels") == 0)).alias("passes"))


def item_fact_audit(fact_items: DataFrame, prior: DataFrame, train: DataFrame,
                    orders: DataFrame, products: DataFrame) -> DataFrame:
    """Domains, exact equality with each source set, order context and parents of the item fact."""
    src = prior.select(F.lit("prior").alias("eval_set"), *ITEM_COLUMNS).unionByName(
        train.select(F.lit("train").alias("eval_set"), *ITEM_COLUMNS))
    cols = ["eval_set", *ITEM_COLUMNS]
    diff = diff_counts(src.select(*cols), fact_items.select(*cols))
    domain = fact_items.agg(F.count_if(
        ~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))
        | ~F.coalesce(F.col("item_count") == 1, F.lit(False))
        | F.col("order_id").isNull() | F.col("product_id").isNull()).alias("domain_failures"))
    o = orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
    renamed = o.select("order_id", *[F.col(c).alias(f"_o_{c}") for c in ORDER_COLUMNS
                                     if c != "order_id"], F.lit(True).alias("_order_found"))
    j = fact_items.join(renamed, "order_id", "left")
    # Items are counted per product, and per order found or not, before products are looked up:
    # a product in most baskets is a few rows there.
    p = products.select("product_id").distinct().withColumn("_product_found", F.lit(True))
    differs = F.lit(False)
    for c in ORDER_COLUMNS:
        if c != "order_id":
            differs = differs | _differs(F.col(c), F.col(f"_o_{c}"))
    counted = j.groupBy("product_id").agg(
        F.count_if(F.col("_order_found").isNotNull() & differs).alias("mismatches"),
        F.count_if(F.col("_order_found").isNull()).alias("without_order"),
        F.count(F.lit(1)).alias("items"))
    orphans = F.when(F.col("_product_found").isNull(), F.col("items")) \
        .otherwise(F.col("without_order"))
    checks = counted.join(p, "product_id", "left").agg(
        F.coalesce(F.sum("mismatches"), F.lit(0)).alias("context_mismatches"),
        F.coalesce(F.sum(orphans), F.lit(0)).alias("orphan_rows"))
    out = side_by_side(domain, diff, checks)
    counts = ("domain_failures", "missing_rows", "extra_rows", "context_mismatches", "orphan_rows")
    passes = F.lit(True)
    for c in counts:
        passes = passes & (F.col(c) == 0)
    return out.select(*[F.col(c).cast("bigint").alias(c) for c in counts],
                      passes.alias("passes"))


def order_fact_audit(fact_orders: DataFrame, orders: DataFrame, fact_source_items: DataFrame
                     ) -> DataFrame:
    """Orders preserved, eligible baskets consistent, test baskets NULL, baskets match a recount.

    ``fact_source_items`` are the item rows to recount from (order_id, reordered).
    """
    diff = diff_counts(orders.select(*ORDER_COLUMNS), fact_orders.select(*ORDER_COLUMNS))
    changed = diff.select((F.col("missing_rows") + F.col("extra_rows")).alias("orders_changed"))
    eligible = F.col("eval_set").isin("prior", "train")
    measures_null = (F.col("item_count").isNull() | F.col("reordered_item_count").isNull()
                     | F.col("has_reordered_item").isNull())
    measures_any = (F.col("item_count").isNotNull() | F.col("reordered_item_count").isNotNull()
                    | F.col("has_reordered_item").isNotNull())
    recount = basket_rollup(fact_source_items).select(
        "order_id", F.col("item_count").alias("_n"), F.col("reordered_item_count").alias("_r"))
    j = fact_orders.join(recount, "order_id", "left")
    stats = j.agg(
        F.count_if(eligible & (measures_null | ~F.coalesce(F.col("items_available"), F.lit(False))
                               | _differs(F.col("has_reordered_item"),
                                          F.col("reordered_item_count") > 0)))
        .alias("eligible_inconsistent"),
        F.count_if(~eligible & (measures_any | F.coalesce(F.col("items_available"), F.lit(True))))
        .alias("test_inconsistent"),
        F.count_if(eligible & (_differs(F.col("item_count"), F.col("_n"))
                               | _differs(F.col("reordered_item_count"), F.col("_r"))))
        .alias("recount_mismatches"))
    out = side_by_side(changed, stats)
    counts = ("orders_changed", "eligible_inconsistent", "test_inconsistent", "recount_mismatches")
    passes = F.lit(True)
    for c in counts:
        passes = passes & (F.col(c) == 0)
    return out.select(*[F.col(c).cast("bigint").alias(c) for c in counts], passes.alias("passes"))


def user_behavior_audit(users: DataFrame, fact_orders: DataFrame,
                        fact_items: DataFrame) -> DataFrame:
    """Bounds, NULL rules, ratio formulas and a recount of the user aggregate.

    The recount takes basket measures from the items themselves, not from the order fact.
    """
    c = F.col
    eligible = c("eval_set").isin("prior", "train")

    def ratio_bad(stored: str, num: str, den: str) -> Column:
        formula = safe_divide(num, den)
        both = c(stored).isNotNull() & formula.isNotNull()
        off = F.abs(c(stored) - formula) > F.lit(1e-9) * F.greatest(F.abs(formula), F.lit(1.0))
        return (c(stored).isNull() != formula.isNull()) | (both & off)

    per_row = users.agg(
        F.count_if((c("orders_with_items") > c("orders_observed"))
                   | (c("reordered_items") > c("total_items"))).alias("bound_failures"),
        F.count_if((~eligible & (c("total_items").isNotNull() | c("reordered_items").isNotNull()
                                 | c("distinct_products").isNotNull()))
                   | (eligible & (c("total_items").isNull() | c("reordered_items").isNull()
                                  | c("distinct_products").isNull())))
        .alias("null_rule_failures"),
        F.count_if(ratio_bad("reorder_rate", "reordered_items", "total_items")
                   | ratio_bad("avg_items_per_eligible_order", "total_items", "orders_with_items")
                   | ratio_bad("avg_days_since_prior_order", "days_since_prior_sum",
                               "days_since_prior_count")).alias("formula_mismatches"))
    base = ["orders_observed", "orders_with_items", "total_items", "reordered_items",
            "days_since_prior_sum", "days_since_prior_count", "distinct_products"]
    grain = ["user_id", "eval_set"]
    placed = fact_orders.groupBy(*grain).agg(
        F.count("order_id").alias("_r_orders_observed"),
        F.sum("days_since_prior_order").alias("_r_days_since_prior_sum"),
        F.count("days_since_prior_order").alias("_r_days_since_prior_count"))
    baskets = fact_items.groupBy(*grain, "order_id").agg(
        F.count("product_id").alias("n"), F.sum("reordered").alias("again")).groupBy(*grain).agg(
        F.count("order_id").alias("_orders"), F.sum("n").alias("_r_total_items"),
        F.sum("again").alias("_r_reordered_items"))
    bought = fact_items.select(*grain, "product_id").distinct().groupBy(*grain) \
        .agg(F.count("product_id").alias("_r_distinct_products"))
    recount = placed.join(baskets, grain, "left").join(bought, grain, "left") \
        .withColumn("_r_orders_with_items", F.coalesce("_orders", F.lit(0)))
    j = users.join(recount, ["user_id", "eval_set"], "full")
    differs = F.lit(False)
    for b in base:
        differs = differs | _differs(c(b), c(f"_r_{b}"))
    rec = j.agg(F.count_if(differs).alias("recount_mismatches"))
    out = side_by_side(per_row, rec)
    counts = ("bound_failures", "null_rule_failures", "formula_mismatches", "recount_mismatches")
    passes = F.lit(True)
    for n in counts:
        passes = passes & (c(n) == 0)
    return out.select(*[c(n).cast("bigint").alias(n) for n in counts], passes.alias("passes"))


def reorder_flag_audit(fact_items: DataFrame) -> DataFrame:
    """Item rows whose ``reordered`` flag disagrees with the user's earlier orders of the product.

    ``earlier_orders`` counts the user's orders of any set that hold the product and have a smaller
    order_number.  An item fact has one row per order and product, so rows are orders here, and
    a window holds no more rows than a user has orders.
    """
    before = Window.partitionBy("user_id", "product_id").orderBy("order_number") \
        .rangeBetween(Window.unboundedPreceding, -1)
    counted = fact_items.withColumn("earlier_orders", F.count("order_id").over(before))
    right = F.when(F.col("earlier_orders") > 0, 1).otherwise(0)
    return counted.where(_differs(F.col("reordered"), right)) \
        .select("order_id", "product_id", "user_id", "eval_set", "reordered", "earlier_orders")


def validation_guards(gold: Mapping[str, DataFrame],
                      expected: Mapping[str, DataFrame | None],
                      keys_guarded: Sequence[str] = ()) -> DataFrame:
    """Reconciliations of a gold build as guard rows (guard, rows, passes)."""
    recon = row_count_reconciliation(gold, expected, keys_guarded).select(
        F.concat(F.lit("reconcile_"), F.col("table_name")).alias("guard"),
        F.when(F.col("passes"), 0).otherwise(1).cast("bigint").alias("rows"))
    cross = cross_grain_totals(gold[FACT_ORDER_ITEMS], gold[FACT_ORDERS],
                               gold[USER_BEHAVIOR]).select(
        F.lit("cross_grain_totals").alias("guard"),
        F.when(F.col("consistent"), 0).otherwise(1).cast("bigint").alias("rows"))
    return recon.unionByName(cross).withColumn("passes", F.col("rows") == 0)
