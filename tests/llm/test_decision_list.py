"""Text statistics against plain Python, and rules learned from made-up labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sieveline.llm import decision_list

WORD = r"[^\x20\x09-\x0D]+"


def _plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(lines), sum(c.isupper() for c in text))


def test_statistics_equal_a_plain_count(spark, odd_docs, no_docs):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a ", "b ", "Ab ", "#x\n", "\t", "a b c d e\n", "É|\r\n", "\x0b"]) for _ in range(draw.randint(0, 60)))
             for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*texts, "a a a a a", "a a a a a a", " a b ", "\x1f\xa0 x"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in decision_list.with_statistics(docs).collect()}
    assert got == {i: _plain(t) for i, t in rows}
    odd = sorted(tuple(r) for r in decision_list.with_statistics(odd_docs).collect())
    assert odd == sorted((r["doc_id"], *_plain(r["text"])) for r in odd_docs.collect())
    assert decision_list.with_statistics(no_docs).count() == 0


def test_learned_rules_find_what_is_bad(spark):
    draw = random.Random(8)
    rows = []
    for i in range(3000):  # bad: many marks, or long words in few lines; labels of some rows are missing
        a, b, c = draw.random(), draw.random(), draw.random()
        rows.append((i, a, b, None if i % 50 == 0 else c, None if i % 17 == 0 else a > 0.8 or (b > 0.7 and c < 0.4)))
    frame = spark.createDataFrame(rows, "id long, a double, b double, c double, bad boolean")
    rules = decision_list.learn_rules(frame, F.col("bad"), F.col("id") % 3, {"marks": "a", "length": "b", "lines": "c"})
    assert 2 <= len(rules.rules) <= 6 and str(rules).startswith("CASE\nWHEN a >= 0.")
    found = frame.where("bad is not null and c is not null").select("bad", rules.column().isNotNull().alias("met")).collect()
    assert sum(r["bad"] == r["met"] for r in found) / len(found) > 0.96
    assert sum(r["met"] and not r["bad"] for r in found) / len(found) < 0.02


def test_no_rules_without_bad_texts(spark):
    frame = spark.range(100).selectExpr("id", "double(id) as a", "false as bad")
    for rows in (frame, frame.limit(0)):
        rules = decision_list.learn_rules(rows, F.col("bad"), F.col("id") % 3, {"a": "a"})
        assert not rules.rules and rows.where(rules.column().isNotNull()).count() == 0
