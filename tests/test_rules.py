import datetime as dt

import pytest
from pyspark.sql import functions as F

from sieveline.operators.rules import (ERROR, WARNING, Rule, RuleConfigError, annotate,
                                       quality_summary, rule_failure_counts, split_valid_invalid)
from sieveline.plans import grocery as g

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CRATES = (Rule("weighed", "crates", "kilos is not null", severity=ERROR),
          Rule("liftable", "crates", "kilos <= 25", severity=ERROR),
          Rule("sealed_before_dispatch", "crates", "sealed or not dispatched", severity=WARNING))


def crates(spark):
    return spark.createDataFrame(
        [("A", 12.5, True, True), ("B", 25.0, False, True), ("C", 31.0, True, False),
         ("D", None, None, True), ("E", 3.0, None, False)],
        "crate string, kilos double, sealed boolean, dispatched boolean")


def test_crates_are_annotated_split_and_summed(spark):
    frame = crates(spark)
    out = annotate(frame, "crates", CRATES, T0)
    assert out.columns[:4] == frame.columns
    found = {r["crate"]: (r["_dq_failed_rules"], r["_dq_error_count"], r["_dq_warning_count"])
             for r in out.collect()}
    assert found == {"A": ([], 0, 0), "B": (["sealed_before_dispatch"], 0, 1),
                     "C": (["liftable"], 1, 0),
                     "D": (["weighed", "liftable", "sealed_before_dispatch"], 2, 1),
                     "E": ([], 0, 0)}
    valid, invalid = split_valid_invalid(out)
    assert {r["crate"] for r in valid.collect()} == {"A", "B", "E"}
    assert {r["crate"] for r in invalid.collect()} == {"C", "D"}
    s = quality_summary(out, "crates").first()
    assert (s["total_rows"], s["valid_rows"], s["invalid_rows"], s["warning_rows"],
            s["error_rate"]) == (5, 3, 2, 2, 0.4)


def test_summary_of_an_empty_table_tells_its_instant(spark):
    empty = spark.createDataFrame([], "crate string, kilos double, sealed boolean, dispatched boolean")
    s = quality_summary(annotate(empty, "crates", CRATES, T0), "crates", T0).first()
    assert s["total_rows"] == 0 and s["error_rate"] == 0.0
    assert s["checked_at"] is not None


def test_null_fails_both_required_and_positive(spark):
    df = spark.createDataFrame([(None, 5)], "order_id bigint, x int")
    rules = (g.RULES[g.ORDERS][0], g.RULES[g.ORDERS][1])
    r = annotate(df, g.ORDERS, rules, T0).first()
    assert r["_dq_failed_rules"] == ["order_id_not_null", "order_id_positive"]
    assert r["_dq_error_count"] == 2


VALID_ORDER = (1, 1, "prior", 1, 0, 8, None)


@pytest.mark.parametrize("field,value,rule", [
    (4, 7, "order_dow_range"), (5, 24, "order_hour_range"), (3, 0, "order_number_min"),
    (2, "Prior", "eval_set_allowed"), (2, "prior ", "eval_set_allowed"),
    (6, -1.0, "days_since_prior_order_nonnegative"), (1, 0, "user_id_positive"),
])
def test_each_order_mutation_fails_exactly_one_rule(spark, field, value, rule):
    row = list(VALID_ORDER)
    row[field] = value
    df = spark.createDataFrame([tuple(VALID_ORDER), tuple(row)], g.TABLE_SCHEMAS[g.ORDERS])
    out = annotate(df, g.ORDERS, g.RULES[g.ORDERS], T0).collect()
    assert out[0]["_dq_failed_rules"] == []
    assert out[1]["_dq_failed_rules"] == [rule]


@pytest.mark.parametrize("name,failed", [("", True), ("   ", True), ("\t", False),
                                          (" a ", False), (None, True)])
def test_blank_names_only_trim_spaces(spark, name, failed):
    df = spark.createDataFrame([(1, name, 1, 1)], g.TABLE_SCHEMAS[g.PRODUCTS])
    r = annotate(df, g.PRODUCTS, g.RULES[g.PRODUCTS], T0).first()
    assert ("product_name_not_blank" in r["_dq_failed_rules"]) == failed


def test_item_rules(spark):
    df = spark.createDataFrame([(1, 1, 1, 2), (1, 2, 0, 1), (1, 3, 1, None)],
                               g.TABLE_SCHEMAS[g.PRIOR])
    out = [r["_dq_failed_rules"] for r in annotate(df, g.PRIOR, g.RULES[g.PRIOR], T0).collect()]
    assert out == [["reordered_allowed"], ["add_to_cart_order_min"], ["reordered_allowed"]]


def test_rule_failure_counts_count_rows_per_rule(spark):
    out = {r["rule_name"]: r["failed_rows"]
           for r in rule_failure_counts(crates(spark), "crates", CRATES).collect()}
    assert out == {"weighed": 1, "liftable": 2, "sealed_before_dispatch": 2}


def test_bad_configuration_is_refused(spark):
    with pytest.raises(RuleConfigError):
        annotate(crates(spark), "crates", ())
    with pytest.raises(RuleConfigError):
        annotate(crates(spark), "crates", CRATES + CRATES)
    with pytest.raises(RuleConfigError):
        annotate(crates(spark), "other", CRATES)
    with pytest.raises(RuleConfigError):
        annotate(annotate(crates(spark), "crates", CRATES), "crates", CRATES)
    with pytest.raises(RuleConfigError):
        Rule("x", "crates", "  ")
    with pytest.raises(RuleConfigError):
        g.rules_for("unknown")


def test_catalog_has_35_error_rules():
    assert sum(len(v) for v in g.RULES.values()) == 35
    assert all(r.severity == ERROR for v in g.RULES.values() for r in v)


def test_instant_is_shared(spark):
    out = annotate(crates(spark), "crates", CRATES)
    assert out.select(F.countDistinct("_dq_checked_at")).first()[0] == 1
