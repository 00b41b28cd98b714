"""Past states of products, from files made up for the tests."""

import datetime as dt
import random

from sieveline.plans import grocery as g
from sieveline.plans.history import product_history, valid_on, versions

SCHEMA = "file_id long, dataset string, file_name string, batch_date date, landed_at timestamp, content string"
HEAD = "product_id,product_name,aisle_id,department_id\n"


def _day(n):
    return dt.date(2025, 3, 1) + dt.timedelta(n)


def test_last_line_of_a_day_counts_and_copies_do_not(spark):
    noon, later = dt.datetime(2025, 3, 9, 12), dt.datetime(2025, 3, 9, 13)
    files = [
        (1, g.PRODUCTS, "a.csv", _day(0), noon, HEAD + "1,Tea,1,1\n1,Green tea,1,1\n2,Rice,,1\n,Lost,1,1\n"),
        (2, g.PRODUCTS, "b.csv", _day(1), noon, HEAD + "2,Rice,,1\n1,green tea,1,1\n"),
        (3, g.PRODUCTS, "c.csv", _day(2), later, HEAD + "1,Late,1,1\n"),
        (4, g.PRODUCTS, "d.csv", _day(2), noon, HEAD + "1,Early,1,1\n2,Rice,5,1\n"),
        (5, g.PRODUCTS, "a.csv", _day(3), later, HEAD + "1,Copy,1,1\n"),
        (6, g.PRODUCTS, "e.csv", _day(4), noon, HEAD + "1,Broken\n"),
        (7, g.PRODUCTS, "f.csv", _day(5), noon, HEAD + "1,Green tea,1,1\n"),
        (8, g.AISLES, "g.csv", _day(5), noon, "aisle_id,aisle\n1,tea\n")]
    landing = spark.createDataFrame(files, SCHEMA)
    got = product_history(landing)
    assert {tuple(r) for r in got.collect()} == {
        (1, "Green tea", 1, 1, _day(0), _day(1)), (1, "green tea", 1, 1, _day(1), _day(2)),
        (1, "Late", 1, 1, _day(2), _day(5)), (1, "Green tea", 1, 1, _day(5), None),
        (2, "Rice", None, 1, _day(0), _day(2)), (2, "Rice", 5, 1, _day(2), None)}
    assert {r["product_name"] for r in valid_on(got, _day(4)).collect()} == {"Late", "Rice"}
    assert product_history(landing.limit(0)).count() == 0


def test_versions_equal_a_plain_walk_through_the_days(spark):
    draw = random.Random(4)
    days = {(key, day): (draw.choice(["a", "b", None]), draw.choice([1, None]))
            for key in range(20) for day in draw.sample(range(30), 12)}
    want, last = set(), {}
    for (key, day), state in sorted(days.items(), key=lambda item: item[0]):
        if key not in last or last[key][0] != state:
            if key in last:
                want.add((key, *last[key][0], last[key][1], _day(day)))
            last[key] = state, _day(day)
    want |= {(key, *state, start, None) for key, (state, start) in last.items()}
    rows = [(key, *state, _day(day)) for (key, day), state in days.items()]
    states = spark.createDataFrame(rows, "key int, name string, size int, day date").repartition(5)
    assert {tuple(r) for r in versions(states, "key", ["name", "size"], "day").collect()} == want
