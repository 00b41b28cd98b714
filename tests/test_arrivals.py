"""Late orders, waits between orders and run logs against plain calculations on made-up rows."""

import datetime as dt
import random

from sieveline.plans.arrivals import late_order_impact, purchase_cycle, with_arrival
from sieveline.plans.run_reports import run_log_report

DAY = dt.date(2025, 1, 1)


def _at(day, hour=0):
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(days=day, hours=hour)


def test_late_orders_change_their_user_and_day(spark):
    orders = spark.createDataFrame([(1, 7, "prior", 1), (2, 7, "prior", 2), (3, 7, "test", 3), (4, 8, "prior", 1), (5, 8, "prior", 2)],
                                   "order_id bigint, user_id bigint, eval_set string, order_number int")
    # Order 1 arrives after order 2; order 4 a second time, which changes nothing; order 5 never.
    arrivals = [(10, 1, 0, 9), (11, 2, 1, 2), (12, 3, 2, 3), (13, 4, 0, 1), (14, 4, 0, 30)]
    rows = spark.createDataFrame([(i, o, DAY + dt.timedelta(days=d), _at(a)) for i, o, d, a in arrivals],
                                 "arrival_id bigint, order_id bigint, ordered_on date, arrived_at timestamp")
    items = spark.createDataFrame([(1, 50, 0), (1, 51, 0), (2, 50, 1), (4, 50, 0)], "order_id bigint, product_id bigint, reordered int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in late_order_impact(with_arrival(orders, rows), items).collect()}
    assert got == {("user", 7, "prior", None): ([1], 1, 2, 1, 3, 1, 1, 1, 2),
                   ("day", None, None, DAY): ([1], 1, 2, 1, 3, 0, 0, 1, 2)}


def test_share_of_returned_users_equals_a_plain_estimate(spark):
    draw = random.Random(9)
    rows, waits, last = [], [], 80
    for user in range(150):
        day = draw.randint(0, 60)
        for number in range(1, draw.randint(1, 5) + 1):
            rows.append((len(rows), user, number, DAY + dt.timedelta(days=day)))
            step = draw.randint(0, 12)
            if day + step > last:
                break
            day += step
    end = max(r[3] for r in rows)
    for user in range(150):
        own = [r for r in rows if r[1] == user]
        waits += [(r[2], ((own[i + 1][3] if i + 1 < len(own) else end) - r[3]).days, i + 1 < len(own)) for i, r in enumerate(own)]
    want = {}
    for number in {w[0] for w in waits}:
        own, stay = [w[1:] for w in waits if w[0] == number], 1.0
        for day in range(max(w for w, _ in own) + 1):
            risk, back = sum(w >= day for w, _ in own), sum(w == day and b for w, b in own)
            stay *= 1 - back / risk
            want[number, day] = (risk, back, round(1 - stay, 9))
    orders = spark.createDataFrame(rows + [(9999, 0, 1, DAY + dt.timedelta(days=3))],  # the same number again: the smaller id counts
                                   "order_id bigint, user_id bigint, order_number int, day date")
    got = {tuple(r)[:2]: (r["at_risk"], r["returned"], round(r["share_returned"], 9)) for r in purchase_cycle(orders).collect()}
    assert got == want


def test_run_log_report_counts_what_failed_since(spark):
    log = [(1, "gold", "a", "STARTED", 0, None), (1, "gold", "a", "SUCCESS", 1, 5), (1, "gold", "b", "STARTED", 1, None),
           (1, "gold", "b", "FAILED", 2, None), (2, "gold", "a", "STARTED", 10, None), (2, "gold", "a", "FAILED", 11, None),
           (2, "gold", "a", "FAILED", 11, None), (3, "gold", "a", "STARTED", 20, None), (4, "silver", "a", "SUCCESS", 21, 3)]
    rows = spark.createDataFrame([(run, layer, t, s, _at(0, h), n) for run, layer, t, s, h, n in log],
                                 "run_id bigint, layer string, table_name string, state string, logged_at timestamp, row_count bigint")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in run_log_report(rows).collect()}
    assert got == {("gold", "a"): (1, _at(0, 1), 5, 20 * 3600, 1, _at(0, 11), 1),
                   ("gold", "b"): (None, None, None, None, 2, _at(0, 2), 1),
                   ("silver", "a"): (4, _at(0, 21), 3, 0, 0, None, 0)}
