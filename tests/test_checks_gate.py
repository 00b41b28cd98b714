import datetime as dt

import pytest

from sieveline.operators.checks import CheckConfigError, Key, KeyCheck, run_checks
from sieveline.plans import grocery as g

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BERTH = KeyCheck("berth_known", Key("boats", ("pier", "berth")), Key("berths", ("pier", "number")))


def test_a_boat_needs_its_own_piers_berth(spark):
    berths = spark.createDataFrame([("north", 1), ("north", 2), ("north", 2), ("south", 7),
                                    (None, 4)], "pier string, number int")
    boats = spark.createDataFrame(
        [("north", 2)] * 3 + [("south", 2), ("south", 7), (None, 4), ("north", None)],
        "pier string, berth int")
    r = run_checks({"boats": boats, "berths": berths}, [BERTH], T0).first()
    # Berth 2 is not on the south pier, and half a key finds nothing.
    assert (r["failed_rows"], r["total_rows"], r["status"]) == (3, 7, "FAIL")
    moored = boats.where("pier = 'north' and berth = 2")
    assert run_checks({"boats": moored, "berths": berths}, [BERTH], T0).first()["status"] == "PASS"


def test_every_boat_with_a_taken_sail_number_counts(spark):
    unique = KeyCheck("sail_number_unique", Key("boats", ("nation", "sail")))
    boats = spark.createDataFrame([("DK", 5), ("DK", 5), ("DK", 5), ("SE", 5), ("SE", 8),
                                   ("SE", None), ("SE", None)], "nation string, sail int")
    r = run_checks({"boats": boats}, [unique], T0).first()
    assert (r["failed_rows"], r["total_rows"], r["status"]) == (5, 7, "FAIL")
    assert run_checks({"boats": boats.where("sail = 8")}, [unique], T0).first()["status"] == "PASS"


def test_suite_on_empty_tables_passes_with_zero_rate(spark):
    empty = {d: spark.createDataFrame([], g.TABLE_SCHEMAS[d]) for d in g.DATASETS}
    rows = run_checks(empty, g.CHECKS, T0).orderBy("ordinal").collect()
    assert len(rows) == 14
    assert all(r["status"] == "PASS" and r["failure_rate"] == 0.0 for r in rows)
    assert [r["check_name"] for r in rows][:5] == ["aisle_exists", "department_exists",
                                                   "product_exists", "order_exists",
                                                   "order_eval_set_matches"]


def test_unpaired_and_repeated_key_columns_are_refused():
    for own, parent in (((), None), (("a", "a"), None), (("a",), ("b", "c")), (("a", "b"), ("c", "c"))):
        with pytest.raises(CheckConfigError):
            KeyCheck("x", Key("t", own), parent and Key("p", parent))


def test_missing_dataset_is_an_error(spark):
    empty = {d: spark.createDataFrame([], g.TABLE_SCHEMAS[d]) for d in g.DATASETS[:-1]}
    with pytest.raises(CheckConfigError):
        run_checks(empty, g.CHECKS, T0)


def _summary(spark, invalid, total=1000, warned=0):
    rate = invalid / total if total else 0.0
    return spark.createDataFrame(
        [("d", total, total - invalid, invalid, rate, warned, T0)],
        "dataset string, total_rows long, valid_rows long, invalid_rows long, "
        "error_rate double, warning_rows long, checked_at timestamp")


def _checks(spark, rows):
    return spark.createDataFrame(rows, "ordinal int, dataset string, check_name string, "
                                       "check_type string, severity string, status string")
