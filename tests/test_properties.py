"""Invariants: splits give back their input, and gold results match a plain-Python recount
on generated data whatever the partitioning."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sieveline.operators.guards import enforce
from sieveline.operators.rules import annotate, split_valid_invalid
from sieveline.plans import grocery as g
from sieveline.plans import metrics as M
from sieveline.plans.star import build_gold


@pytest.mark.parametrize("dataset", g.DATASETS)
def test_valid_and_invalid_halves_give_back_every_row(spark, data_dir, dataset):
    raw = g.load_raw(spark, f"{data_dir}/odd")[dataset]
    valid, invalid = split_valid_invalid(annotate(raw, dataset, g.rules_for(dataset)))
    back = valid.unionByName(invalid).select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def generated_silver(seed: int):
    """Made-up clean grocery data: users with ordered histories, the last order train or test."""
    rnd = random.Random(seed)
    products = [(p, f"product {p}", 1 + p % 5, 1 + p % 3) for p in range(1, 41)]
    orders, prior, train = [], [], []
    oid = 100
    for user in range(1, 31):
        n = rnd.randint(2, 8)
        last = "train" if user % 3 else "test"
        for k in range(1, n + 1):
            oid += 1
            es = "prior" if k < n else last
            gap = None if k == 1 else float(rnd.choice([0, 1, 7, 30]))
            orders.append((oid, user, es, k, rnd.randint(0, 6), rnd.randint(0, 23), gap))
            if es == "test":
                continue
            basket = rnd.sample(range(1, 41), rnd.randint(1, 6))
            if rnd.random() < 0.5:
                basket = [24 if p == basket[0] else p for p in basket]
                basket = list(dict.fromkeys(basket))
            for pos, p in enumerate(basket, start=1):
                (prior if es == "prior" else train).append((oid, p, pos, rnd.randint(0, 1)))
    return {g.ORDERS: orders, g.PRIOR: prior, g.TRAIN: train, g.PRODUCTS: products,
            g.AISLES: [(a, f"aisle {a}") for a in range(1, 6)],
            g.DEPARTMENTS: [(d, f"department {d}") for d in range(1, 4)]}


def brute_user_behavior(data):
    order = {o[0]: o for o in data[g.ORDERS]}
    out = {}
    groups = defaultdict(list)
    for o in data[g.ORDERS]:
        groups[(o[1], o[2])].append(o)
    lines = defaultdict(list)
    for item in data[g.PRIOR] + data[g.TRAIN]:
        o = order[item[0]]
        lines[(o[1], o[2])].append(item)
    for key, os_ in groups.items():
        eligible = key[1] in ("prior", "train")
        items = lines.get(key, [])
        gaps = [o[6] for o in os_ if o[6] is not None]
        total = len(items) if eligible else None
        reordered = sum(i[3] for i in items) if eligible else None
        out[key] = (len(os_), sum(1 for _ in os_) if eligible else 0, total, reordered,
                    sum(gaps) if gaps else None, len(gaps),
                    len({i[1] for i in items}) if eligible else None)
    return out


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 5), (3, 11)])
def test_user_behavior_matches_brute_force_for_any_partitioning(spark, seed, parts):
    data = generated_silver(seed)
    silver = {d: spark.createDataFrame(rows, g.TABLE_SCHEMAS[d]).repartition(parts)
              for d, rows in data.items()}
    gold, guards = build_gold(silver)
    enforce(guards)
    got = {(r["user_id"], r["eval_set"]): (r["orders_observed"], r["orders_with_items"],
                                           r["total_items"], r["reordered_items"],
                                           r["days_since_prior_sum"],
                                           r["days_since_prior_count"], r["distinct_products"])
           for r in gold["gold_user_behavior"].collect()}
    assert got == brute_user_behavior(data)
    items = gold["gold_fact_order_items"]
    kpis = {r["product_id"]: (r["items"], r["buyers"])
            for r in M.product_item_kpis(items).collect()}
    order_user = {o[0]: o[1] for o in data[g.ORDERS]}
    want = defaultdict(lambda: [0, set()])
    for item in data[g.PRIOR] + data[g.TRAIN]:
        want[item[1]][0] += 1
        want[item[1]][1].add(order_user[item[0]])
    assert kpis == {p: (n, len(u)) for p, (n, u) in want.items()}
    per_dep = {r["department_id"]: r["orders"]
               for r in M.department_item_kpis(items, gold["gold_dim_product"]).collect()}
    dep_orders = defaultdict(set)
    for item in data[g.PRIOR] + data[g.TRAIN]:
        dep_orders[1 + item[1] % 3].add(item[0])
    assert per_dep == {d: len(o) for d, o in dep_orders.items()}
    assert items.where(F.col("item_count") != 1).count() == 0
