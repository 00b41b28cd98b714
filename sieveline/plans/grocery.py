"""Contracts of the grocery-ordering model: datasets, schemas, row rules and dataset checks.

Six datasets arrive: orders, products, aisles, departments and the prior and
train basket lines.  The raw tables store ids as BIGINT; the landed CSV files
declare them INT.  Every rule here is ERROR severity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from sieveline.operators import rules as R
from sieveline.operators.checks import Key, KeyCheck

ORDERS = "orders"
PRODUCTS = "products"
AISLES = "aisles"
DEPARTMENTS = "departments"
PRIOR = "order_products_prior"
TRAIN = "order_products_train"
DATASETS = (ORDERS, PRODUCTS, AISLES, DEPARTMENTS, PRIOR, TRAIN)
ITEM_DATASETS = {PRIOR: "prior", TRAIN: "train"}
EVAL_SETS = ("prior", "train", "test")

# Table names of the raw inputs, by dataset.
RAW_TABLES = {ORDERS: "shop_orders", PRODUCTS: "products", AISLES: "aisles",
              DEPARTMENTS: "departments", PRIOR: "order_products_prior",
              TRAIN: "order_products_train"}

# File names of the six CSV sources, by dataset.
CSV_FILES = {ORDERS: "orders.csv", PRODUCTS: "products.csv", AISLES: "aisles.csv",
             DEPARTMENTS: "departments.csv", PRIOR: "order_products__prior.csv",
             TRAIN: "order_products__train.csv"}

ORDER_COLUMNS = ("order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order")
ITEM_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")
PRODUCT_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")

# Primary keys by dataset.
KEYS = {ORDERS: ("order_id",), PRODUCTS: ("product_id",), AISLES: ("aisle_id",),
        DEPARTMENTS: ("department_id",), PRIOR: ("order_id", "product_id"),
        TRAIN: ("order_id", "product_id")}


def _schema(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


# Declared schemas of the landed CSV files (ids are INT there).
CSV_SCHEMAS = {
    ORDERS: _schema([("order_id", IntegerType()), ("user_id", IntegerType()),
                     ("eval_set", StringType()), ("order_number", IntegerType()),
                     ("order_dow", IntegerType()), ("order_hour_of_day", IntegerType()),
                     ("days_since_prior_order", DoubleType())]),
    PRODUCTS: _schema([("product_id", IntegerType()), ("product_name", StringType()),
                       ("aisle_id", IntegerType()), ("department_id", IntegerType())]),
    AISLES: _schema([("aisle_id", IntegerType()), ("aisle", StringType())]),
    DEPARTMENTS: _schema([("department_id", IntegerType()), ("department", StringType())]),
    PRIOR: _schema([("order_id", IntegerType()), ("product_id", IntegerType()),
                    ("add_to_cart_order", IntegerType()), ("reordered", IntegerType())]),
    TRAIN: _schema([("order_id", IntegerType()), ("product_id", IntegerType()),
                    ("add_to_cart_order", IntegerType()), ("reordered", IntegerType())]),
}


def table_schema(schema: StructType, id_type=LongType()) -> StructType:
    """The same columns with INT ids widened to ``id_type`` (the stored tables use BIGINT)."""
    out = []
    for f in schema.fields:
        t = id_type if f.name.endswith("_id") and isinstance(f.dataType, IntegerType) \
            else f.dataType
        out.append(StructField(f.name, t, True))
    return StructType(out)


TABLE_SCHEMAS = {d: table_schema(s) for d, s in CSV_SCHEMAS.items()}


def _item_rules(dataset: str) -> tuple[R.Rule, ...]:
    return (
        R.required(dataset, "order_id"),
        R.positive(dataset, "order_id"),
        R.required(dataset, "product_id"),
        R.positive(dataset, "product_id"),
        R.at_least(dataset, "add_to_cart_order", 1, "add_to_cart_order_min"),
        R.allowed(dataset, "reordered", (0, 1), "reordered_allowed"),
    )


# The 35 catalog row rules, in declared order per dataset.
RULES: dict[str, tuple[R.Rule, ...]] = {
    ORDERS: (
        R.required(ORDERS, "order_id"),
        R.positive(ORDERS, "order_id"),
        R.required(ORDERS, "user_id"),
        R.positive(ORDERS, "user_id"),
        R.allowed(ORDERS, "eval_set", EVAL_SETS, "eval_set_allowed"),
        R.at_least(ORDERS, "order_number", 1, "order_number_min"),
        R.in_range(ORDERS, "order_dow", 0, 6, "order_dow_range"),
        R.in_range(ORDERS, "order_hour_of_day", 0, 23, "order_hour_range"),
        R.null_or_at_least(ORDERS, "days_since_prior_order", 0,
                           "days_since_prior_order_nonnegative"),
    ),
    PRODUCTS: (
        R.required(PRODUCTS, "product_id"),
        R.positive(PRODUCTS, "product_id"),
        R.required(PRODUCTS, "product_name"),
        R.not_blank(PRODUCTS, "product_name"),
        R.positive(PRODUCTS, "aisle_id"),
        R.positive(PRODUCTS, "department_id"),
    ),
    AISLES: (
        R.required(AISLES, "aisle_id"),
        R.positive(AISLES, "aisle_id"),
        R.required(AISLES, "aisle"),
        R.not_blank(AISLES, "aisle"),
    ),
    DEPARTMENTS: (
        R.required(DEPARTMENTS, "department_id"),
        R.positive(DEPARTMENTS, "department_id"),
        R.required(DEPARTMENTS, "department"),
        R.not_blank(DEPARTMENTS, "department"),
    ),
    PRIOR: _item_rules(PRIOR),
    TRAIN: _item_rules(TRAIN),
}


def rules_for(dataset: str) -> tuple[R.Rule, ...]:
    """Catalog rules of a dataset; an unknown dataset is an error."""
    try:
        return RULES[dataset]
    except KeyError:
        raise R.RuleConfigError(f"no catalog rules for dataset {dataset!r}") from None


def _refers(child: str, parent: str, name: str | None = None, among: str | None = None) -> KeyCheck:
    """Rows of ``child`` carry the key of ``parent`` under its own column name."""
    columns = KEYS[parent]
    return KeyCheck(name or f"{columns[0].removesuffix('_id')}_exists", Key(child, columns), Key(parent, columns), among)


REFERENTIAL_CHECKS = (_refers(PRODUCTS, AISLES), _refers(PRODUCTS, DEPARTMENTS), *(
    check for items, own_set in ITEM_DATASETS.items() for check in (
        _refers(items, PRODUCTS), _refers(items, ORDERS),
        _refers(items, ORDERS, "order_eval_set_matches", f"eval_set = '{own_set}'"))))

UNIQUENESS_CHECKS = tuple(KeyCheck("primary_key_unique", Key(d, KEYS[d])) for d in DATASETS)

# The 14 catalog dataset checks in declared order (ordinal 1 to 14).
CHECKS = REFERENTIAL_CHECKS + UNIQUENESS_CHECKS


def load_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Open the six raw Parquet tables of a directory, keyed by dataset name."""
    return {d: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet")
            for d, t in RAW_TABLES.items()}
