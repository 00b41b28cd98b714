"""Dependencies, foreign keys, similar names and sequences against plain searches of small made-up tables."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from pathlib import Path
from sieveline.plans.sequences import purchase_sequences
from sieveline.plans.similar import similar_products


def _kept(rows, own, other):
    groups = defaultdict(Counter)
    for row in rows:
        groups[tuple(row[c] for c in own)][row[other]] += 1
    return sum(max(counts.values()) for counts in groups.values())


def test_similar_names_equal_all_pairs(spark):
    draw = random.Random(1)
    words = ["Tea", "green", "tea", "Bio", "500g", "bag", "pack", "rice", "é"]
    names = {i: "  ".join(draw.choices(words, k=draw.randint(0, 7))) for i in range(250)} | {250: None, 251: " \t", 252: "tea"}
    sets = {i: {w.lower() for w in (name or "").split()} for i, name in names.items()}
    want = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(names), 2)
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * max(len(sets[a]), len(sets[b]))}
    got = similar_products(spark.createDataFrame(list(names.items()), "product_id bigint, product_name string")).collect()
    assert {(r["product_id"], r["other_product_id"]): r["shared_words"] for r in got} == want and len(got) == len(want)
    assert all(r["similarity"] == r["shared_words"] / max(len(sets[r["product_id"]]), len(sets[r["other_product_id"]])) for r in got)


def test_sequences_equal_a_plain_search(spark):
    draw = random.Random(2)
    rows = [(user, draw.randint(1, 6), draw.choice([1, 1, 2, 3, 4, 5, 6])) for user in range(60) for _ in range(9)]
    firsts = defaultdict(dict)
    for user, number, product in rows:
        firsts[user][product] = min(number, firsts[user].get(product, number))
    want = {}
    for size in range(2, 7):
        for sequence in permutations(range(1, 7), size):
            users = sum(all(p in own for p in sequence) and all(own[a] < own[b] for a, b in zip(sequence, sequence[1:], strict=False))
                        for own in firsts.values())
            if users >= 6:
                want[sequence] = users
    items = spark.createDataFrame(rows, "user_id bigint, order_number int, product_id bigint")
    got = purchase_sequences(items, share=0.1).collect()
    assert {tuple(r["sequence"]): r["users"] for r in got} == want and max(map(len, want)) > 2
    assert all(r["support"] == r["users"] / 60 for r in got)
    assert purchase_sequences(items.limit(0)).count() == 0


def test_sequences_store_no_row_per_user_and_sequence(spark):
    """2,000 made-up users who all follow the same 247 sequences: only their first purchases and counts are stored."""
    items = spark.range(16_000).selectExpr("id DIV 8 AS user_id", "CAST(id % 8 AS int) AS order_number", "id % 8 AS product_id")

    def size():
        folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    got = purchase_sequences(items).collect()
    assert len(got) == 247 and {r["users"] for r in got} == {2000}
    assert size() - before < 4_000_000
