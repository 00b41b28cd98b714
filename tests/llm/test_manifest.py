"""The manifest of a table against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sieveline.llm import manifest


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes, proofs):
    """Root of (digest, members) nodes; what lies beside a member's nodes is added to its proof."""
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i, (_, members) in enumerate(pair):
                for member in members:
                    proofs[member].append(("".join(d for d, _ in pair[:i]), "".join(d for d, _ in pair[i + 1:])))
        nodes = [(_digest("".join(d for d, _ in pair)), [m for _, own in pair for m in own]) for pair in pairs]
    return nodes[0]


def _plain(rows):
    def leaf(row):
        return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    proofs, tops = {row[0]: [] for row in rows}, []
    for lang in sorted({row[2] for row in rows}, key=lambda name: (name is not None, (name or "").encode())):
        own = sorted(row for row in rows if row[2] == lang)
        tops.append(_tree([(leaf(row), [row[0]]) for row in own], proofs))
    subroots = {member: digest for digest, members in tops for member in members}
    root = _tree(tops, proofs)[0]
    return {row[0]: (leaf(row), subroots[row[0]], root, proofs[row[0]]) for row in rows}


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, levels):
    langs = ["en"] * 6 + [None, "Z", "a", "é"]
    rows = [(i * 7 % 331, None if i % 5 == 0 else f"s{i}", langs[i % 10], None if i % 9 == 0 else i,
             [None, "", "ü" * 3, f"text {i}"][i % 4]) for i in range(331)] + [(999, "s", "alone", 1, "t")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root int")
    got = manifest.manifest(docs, block_levels=levels).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got} == _plain(rows)
    assert all(r["folded"] == r["root"] for r in got)


def test_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'en' as lang", "id * 2 as size")
    other = docs.withColumn("other", manifest.leaf(F.col("doc_id"), F.col("size") + (F.col("doc_id") == 7).cast("int")))
    rows = manifest.manifest(other, ["doc_id", "size"], keep=["other"])
    wrong = rows.where(manifest.fold(F.col("other"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [7]


def test_manifest_of_odd_and_no_documents(odd_docs, no_docs):
    fields = ["doc_id", "source", "text"]
    docs = odd_docs.unionByName(odd_docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    got = manifest.manifest(docs, fields, group_column="source").collect()
    assert len(got) == 10 and len({r["root"] for r in got}) == 1
    again = manifest.manifest(docs.repartition(5), fields, group_column="source").collect()
    assert {r["root"] for r in again} == {got[0]["root"]}
    assert manifest.manifest(no_docs, fields, group_column="source").count() == 0
