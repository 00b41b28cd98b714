"""The corpus operators against plain Python, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sieveline.llm import bpe, merkle, mixing, quality, severity, shards, simhash, vectors, warc, wrappers
from sieveline.llm.components import connected_components
from sieveline.sources.store import scratch_dir

BLANK = r"[^\x20\x09-\x0D]+"


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "copy " * 40 if i % 3 == 0 else "t" * (i % 200)) for i in range(3000)]
    got = shards.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(3000))
    for shard in range(8):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in got) / 8) <= 2 * 201


def test_empty_texts_are_not_sorted_in_one_task(spark, monkeypatch):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, null, repeat(id, 50)) as text")
    monkeypatch.setattr(shards, "_placed", lambda keys, sizes, *_: sizes)
    rows = [r["rows"] for r in shards.shard_by_bytes(docs, 8)]
    assert sum(rows) == 6000 and max(rows) < 300


def test_shards_of_odd_and_no_documents(odd_docs, no_docs):
    got = shards.shard_by_bytes(odd_docs, 8).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 2, 3, 4, 5, 6, 6, 7, 8]
    assert {r["doc_id"]: r["size"] for r in got}[2] == 1
    assert shards.shard_by_bytes(no_docs, 8).count() == 0


def test_mix_meets_targets_with_whole_copies(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(1, 400), None if i % 11 == 0 else f"s{i % 4 if i % 2 else 0}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).drop("source").join(docs, "doc_id").toPandas()
    assert len(got) == 2000 and got["copies"].max() <= 2
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == dict(zip(got["doc_id"], got["copies"], strict=True))
    for _, own in got.groupby("source", dropna=False):
        assert ((own["copies"] % 1) != 0).sum() <= 1
        assert (own["copies"] * own["size"]).sum() == pytest.approx(own["target"].iloc[0], abs=1e-3)


def test_repeated_rows_are_mixed_alike(spark):
    rows = [(i // 3, "w " * (5 + i // 3 % 90), f"s{i % 2}") for i in range(1500)] + [(None, "w w", "s1")] * 400
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).toPandas()
    assert len(got) == len(rows)
    assert (got.groupby(["doc_id", "size", "source"], dropna=False)["copies"].nunique() == 1).all()
    for _, own in got.groupby("source"):
        assert (own["copies"] * own["size"]).sum() == pytest.approx(own["target"].iloc[0], abs=1e-3)
    assert sorted(got["copies"]) == sorted(r["copies"] for r in mixing.mix(docs.repartition(5)).collect())
    words = sum(len(r["text"].split()) for r in mixing.take(docs).collect())
    assert words == pytest.approx(got["copies"] @ got["size"], abs=900)


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 450 words by weights 5, 2, 1, 5: a is full at 20, the rest share 430, NULL is full at 180.
    assert got[None] == 180 and got["a"] == 20
    assert got["b"] == pytest.approx(250 * 2 / 3) and got["c"] == pytest.approx(250 / 3)


def test_taken_corpus_has_the_words_of_the_mix(odd_docs, no_docs):
    words = sum(r["copies"] * r["size"] for r in mixing.mix(odd_docs.dropDuplicates()).collect())
    taken = mixing.take(odd_docs.dropDuplicates())
    assert taken.columns == odd_docs.columns
    assert sum(len(re.findall(BLANK, r["text"])) for r in taken.collect()) == pytest.approx(words, abs=3)
    assert mixing.take(no_docs).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div id="cookie-notice">We use cookies</div>{0}<footer>Imprint</footer>"""


def test_page_text_is_the_article(spark):
    article = ("<article class='post'><h1>Fish &amp; chips</h1><p>One\n  <b>t</b>wo&nbsp;three<p>Four"
               "<div class='ad-slot'>Buy</div><p>Five<form>Mail</form></article>"
               "<section id='comments'><article class='comment'>First!</article></section>")
    rows = [(1, "https://a.example/1", PAGE.format(article)), (2, None, None), (3, "https://a.example/2", ""),
            (4, "x", "plain text"), (5, "https://a.example/3", "<p>cut <b")]
    got = {r["page_id"]: r["text"] for r in wrappers.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Fish & chips\nOne two three\nFour\nFive", 2: "", 3: "", 4: "plain text", 5: "cut"}


def test_wrapper_tells_the_hosts_own_text_from_articles(spark):
    rows = [(i, "https://plain.example/p", f"<div>Our daily letter</div><div>Story {i} begins</div><p>It ends {i}</p>")
            for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    assert {r["page_id"]: r["text"] for r in wrappers.main_text(pages).collect()} == \
        {i: f"Story {i} begins\nIt ends {i}" for i in range(12)}


def _main_texts(spark, pages):
    rows = [(i, f"https://made-up.example/{i}", page) for i, page in enumerate(pages)]
    got = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    return [r["text"] for r in got.orderBy("page_id").collect()]


def test_text_that_a_host_repeats_inside_articles_is_left_out(spark):
    # The notice stands after another number of paragraphs each time, and one page lacks it.
    pages = ["<article><h1>Story {0}</h1>{1}{2}</article>".format(
        i, "".join(f"<p>Part {i}.{k}</p><h2>Head {i}.{k}</h2>" for k in range(i % 4 + 1)),
        "<p>Get our letter</p>" if i else "") for i in range(12)]
    assert _main_texts(spark, pages) == [
        "\n".join([f"Story {i}", *(f"{what} {i}.{k}" for k in range(i % 4 + 1) for what in ("Part", "Head"))])
        for i in range(12)]


def test_text_around_an_article_is_kept(spark):
    lead = [f"<main><h1>Title {i}</h1><p>Lead {i}</p><article><p>Text {i}</p></article></main>" for i in range(8)]
    assert _main_texts(spark, lead) == [f"Title {i}\nLead {i}\nText {i}" for i in range(8)]
    for start in ("<div class='content'>", "<div>"):
        teaser = [f"{start}<p>A long enough text {i}</p></div><article><a href='/'>Also read</a></article>"
                  for i in range(8)]
        assert _main_texts(spark, teaser) == [f"A long enough text {i}" for i in range(8)]


def test_copies_of_a_page_keep_their_text(spark):
    copies = ["<h1>Title</h1><p>Short</p><p>" + "long " * 80 + "</p>"] * 9
    assert _main_texts(spark, copies) == ["Title\nShort\n" + ("long " * 80).strip()] * 9


def test_linked_text_is_kept_unless_it_is_a_menu(spark):
    menus = ["<ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul>", "<ul><li><a href='/s'>Sport</a></ul>"]
    pages = [f"{menus[i % 2]}<h1><a href='/{i}'>Title {i}</a></h1><p><a href='/x'>Linked {i}</a></p><p>Text {i}</p>"
             for i in range(12)]
    assert _main_texts(spark, pages) == [f"Title {i}\nLinked {i}\nText {i}" for i in range(12)]


def _made_up_page(i, names):
    """A page with a menu, an advert, an article and a footer that differ on every page; ``names`` gives class names."""
    parts = "".join(f"<p>Part {k} of story {i} has a good many words to say.</p>" for k in range(i % 5 + 1))
    return (f"<body><div class={names()}><a href=/{i}>Topic {i}</a></div><div class={names()}>Buy {i} now</div>"
            f"<div class={names()}><h1>Story {i}</h1>{parts}</div><div class={names()}>Seen {i} times</div>")


def test_wrapper_finds_articles_without_telling_names(spark):
    draw = np.random.default_rng(3)
    pages = [_made_up_page(i, lambda: "".join(draw.choice(list("bcdfgkz"), 6))) for i in range(25)]
    articles = ["\n".join([f"Story {i}", *(f"Part {k} of story {i} has a good many words to say." for k in range(i % 5 + 1))])
                for i in range(25)]
    assert _main_texts(spark, pages) == articles
    assert wrappers.extract(pages[0], wrappers.Wrapper(), {}) == f"Topic 0\nBuy 0 now\n{articles[0]}\nSeen 0 times"


def test_long_text_of_the_host_is_left_out(spark):
    notice = "You may read three more stories this month. " * 20
    pages = [f"<article><h1>Story {i}</h1><p>{notice}</p><h2>Head {i}</h2><p>Text {i}</p></article>" for i in range(9)]
    assert _main_texts(spark, pages) == [f"Story {i}\nHead {i}\nText {i}" for i in range(9)]


def test_names_of_furniture_are_not_believed_where_they_hold_all_text(spark):
    pages = [f"<div class='widget'><p>Story {i} is told here</p></div>" for i in range(9)]
    assert _main_texts(spark, pages) == [f"Story {i} is told here" for i in range(9)]


def test_odd_pages_have_a_text_and_clashing_columns_do_no_harm(spark):
    rows = [(1, None, None, "a"), (1, None, None, "a"), (None, "", "<p>x", None), (2, "http://", "<" * 3000, "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string") \
        .withColumn("host", F.lit("h")).withColumn("wrapper", F.lit("w"))
    got = wrappers.main_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r["page_id"] or 0, r["text"][:5]) for r in got.collect()) == [(0, "x"), (1, ""), (1, ""), (2, "<<<<<")]
    assert wrappers.main_text(pages.limit(0)).count() == 0


def test_wrapper_groups_are_optional_or_repeated():
    one = wrappers.Wrapper.of_page([("h1", "a"), ("p", "b"), ("p", "c"), ("footer", "d")])
    two = wrappers.Wrapper.of_page([("h1", "x"), ("ul", "y"), ("p", "z"), ("footer", "d")])
    assert one.merge(two).pattern() == "(h1)+ (ul)+? (p)+ (footer)+"


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(0)
    values = np.concatenate([draw.normal(size=(400, 20)), np.repeat(draw.normal(size=(1, 20)), 60, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [float("nan")] * 20), (1002, [None] * 20), (1003, [1.0, 2.0]), (1100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vectors.top_k(table, table.where("vec_id % 100 = 0"), 10).collect()
    whole = np.floor(values * 1024).astype(int)
    for query in range(0, 460, 100):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:10]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query) == \
            [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {r["query_id"] for r in got} == {0, 100, 200, 300, 400}


@pytest.mark.parametrize("split", [97, 5000, 1 << 24])
def test_archives_round_trip_in_any_ranges(spark, split):
    same = "é" * 700
    rows = [(i, f"http://h.example/{i} x\n", same if i % 3 == 0 else f"page {i} " * (i * 7)) for i in range(60)]
    rows += [(60, None, None), (61, "u", "small"), (62, "u", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(warc.plan_records(pages), scratch_dir(spark, "archives"))
    got = warc.read_archives(archives, split).withColumn("digest", warc.payload_digest()).collect()
    assert len(got) == len(rows)
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in got:
        text = texts[r["page_id"]]
        revisit = text == same.encode() and r["page_id"] != 57
        assert (r["record_type"], r["refers_to"]) == (("revisit", 57) if revisit else ("response", None))
        assert (r["payload_bytes"], r["digest"]) == (len(text), hashlib.sha1(text).hexdigest())
        assert revisit or r["payload"] == text


# Insults and syllables made up for the tests.
def _labelled(spark, n=900):
    draw = random.Random(5)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(["ba", "ne", "ti", "lo", "su"], k=draw.randint(1, 4))) for _ in range(60)]
        toxic, good = int(i % 5 == 0), int(i % 4 != 1)
        for _ in range(toxic * (1 + i % 6)):
            words.insert(draw.randrange(60), draw.choice(["zonkish", "zonkers", "blarg"]))
        rows.append((i, " ".join(words) if good else " | ".join(w + "###" for w in words), good, toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return frame.select("doc_id", "text"), frame.drop("text")


def test_severity_of_held_out_documents(spark, odd_docs, no_docs):
    docs, labels = _labelled(spark)
    model = severity.fit_severity(docs, labels.where("doc_id % 3 > 0"))
    assert (np.diff(model.thresholds) > 0).all()
    got = severity.score_severity(docs, model).join(labels, "doc_id").where("doc_id % 3 = 0").toPandas()
    assert ((got["toxic_probability"] >= 0.5) == (got["toxic"] == 1)).mean() > 0.97
    toxic = got[got["toxic"] == 1]
    assert toxic[toxic["doc_id"] % 6 >= 2]["severity"].mean() > toxic[toxic["doc_id"] % 6 < 2]["severity"].mean()
    assert severity.score_severity(odd_docs, model).where("toxic_probability < 0.5").count() == 9
    nothing = severity.fit_severity(no_docs, labels)
    assert severity.score_severity(odd_docs, nothing).where("grade = 0").count() == 9


def test_cumulative_link_probabilities_sum_to_one():
    found = severity.grade_probabilities(np.array([-3.0, 0.0, 9.0]), np.array([0.5, 2.0]))
    assert found.sum(1) == pytest.approx(1) and found.argmax(1).tolist() == [0, 0, 2]


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    docs, labels = _labelled(spark)
    model = quality.fit_quality(docs, labels.where("doc_id % 3 > 0"))
    got = quality.score_quality(docs, model).join(labels, "doc_id").where("doc_id % 3 = 0").toPandas()
    assert ((got["score"] >= 0.7) == (got["quality"] == 1)).mean() > 0.97
    scores = [r["score"] for r in quality.score_quality(odd_docs, model).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    blind = quality.fit_quality(no_docs, labels)
    assert {r["score"] for r in quality.score_quality(odd_docs, blind).collect()} == {0.5}


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    text = "\n".join(f"Paragraph {i} has some words. And a second sentence {i}." for i in range(20))
    rows = [(text, text), (text, text.replace("Paragraph 9", "Chapter 9")), (text, "something else"), (None, ""),
            (text, text + " "), ("", "a")]
    trees = spark.createDataFrame(rows, "a string, b string") \
        .select(merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b")) \
        .select(merkle.likeness(F.col("a"), F.col("b")).alias("near"), merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edited"), (merkle.as_text(F.col("a")) == merkle.as_text(F.col("b"))).alias("same"))
    got = trees.collect()
    assert [r["same"] for r in got] == [True, False, False, True, False, False]
    assert got[0]["near"] == got[3]["near"] == 1 and 0.9 < got[1]["near"] < 1 and got[2]["near"] == 0
    assert got[1]["edited"] == [9] and got[0]["edited"] == []


def test_edits_are_located_as_a_plain_comparison_does(spark):
    draw = random.Random(2)
    rows = [("", "a\n\nb"), ("a\na\nb", "b\na")]
    for _ in range(60):
        lines = [f"Line {draw.randrange(30)} of a text." for _ in range(draw.randrange(1, 40))]
        edited, at = list(lines), draw.randrange(len(lines))
        edited[at:at + draw.randrange(2)] = draw.choice([[], ["New."], ["New.", lines[0]]])
        rows.append(("\n".join(lines), "\n".join(edited)))
    got = spark.createDataFrame(rows, "a string, b string") \
        .select("a", "b", merkle.fingerprint(F.col("a")).alias("x"), merkle.fingerprint(F.col("b")).alias("y")) \
        .select("a", "b", merkle.edited_paragraphs(F.col("x"), F.col("y")).alias("gone"),
                merkle.edited_paragraphs(F.col("y"), F.col("x")).alias("new"),
                F.size(F.array_except("x.sections.hash", "y.sections.hash")).alias("branches")).collect()
    for r in got:
        a, b = r["a"].split("\n"), r["b"].split("\n")
        assert r["gone"] == [i for i, line in enumerate(a) if line not in b]
        assert r["new"] == [i for i, line in enumerate(b) if line not in a]
    assert max(r["branches"] for r in got[2:]) <= 2  # an edit leaves all other sections as they were


def _simhash(text):
    words = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_a_plain_count_of_bits(odd_docs):
    for r in odd_docs.select("text", simhash.simhash(F.col("text")).alias("f")).collect():
        assert r["f"] % 2**64 == _simhash(r["text"])


def test_near_pairs_connect_what_is_near(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 50)
    monkeypatch.setattr(simhash, "SHARD_TARGET", 8)
    draw = random.Random(1)
    points = {draw.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for _ in range(500):  # a dense group and chains of near copies
        points.add(draw.choice([12345, *points]) ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) % 2**64)
    points = sorted(points)
    root = {p: p for p in points}
    for _ in points:
        new = {p: min(root[q] for q in points if (p ^ q).bit_count() <= 3) for p in points}
        if new == root:
            break
        root = new
    frame = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in points], "fingerprint long")
    found = connected_components(simhash.near_pairs(frame, 3)).collect()
    groups = {}
    for r in found:
        groups.setdefault(r["root"], set()).add(r["node"] % 2**64)
    want = {}
    for p, r in root.items():
        want.setdefault(r, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 1, 6: 6, 7: 7, 8: 8}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6, 7, 8]
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_tokens_equal_the_tokenizers_library(odd_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    reference = Tokenizer.from_str(definition)
    draw = random.Random(2)
    parts = [*"aab eti \n\t'", "'s", "'ll", "<|endoftext|>", "é", "中", "😀", "́", "²", "\xa0", "\x1c", "_", "12"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    ids, counts = bpe._Encoder(bpe.BpeVocabulary(definition)).encode(texts)
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts, strict=True):
        assert ids[end - count:end].tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)
    trip = odd_docs.select("text", bpe.round_trip(F.col("text"), definition).alias("both")).collect()
    assert all(r["both"]["decoded"] == (r["text"] or "") and r["both"]["ids"] == reference.encode(r["text"] or "").ids for r in trip)
    both = odd_docs.select("text", bpe.encode(F.col("text"), definition).alias("ids")) \
        .withColumn("back", bpe.decode(F.col("ids"), definition)).collect()
    assert all(r["back"] == (r["text"] or "") for r in both)


def test_decoding_marks_bytes_that_are_no_text(spark):
    letters = bpe._byte_letters()
    definition = json.dumps({"added_tokens": [], "model": {"vocab": letters, "merges": []}})
    ids = spark.createDataFrame([([0xC3, 0xA9, 0x20, 0xC3],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(bpe.decode(F.col("ids"), definition)).collect()] == ["é \ufffd", ""]


def test_words_with_equal_hashes_keep_their_own_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    # The Thue-Morse word and its complement have the same hash modulo 2**64 under every odd factor.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    texts = [one, "x", one.translate({97: "b", 98: "a"}), one]
    ids, counts = bpe._Encoder(bpe.BpeVocabulary(definition)).encode(texts)
    reference = Tokenizer.from_str(definition)
    assert ids.tolist() == [i for text in texts for i in reference.encode(text, add_special_tokens=False).ids]
    assert len(counts) == 4


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "sha2(string(id), 512) || repeat(string(rand(3)), 90) as html")
    archives = warc.write_archives(warc.plan_records(pages), scratch_dir(spark, "archives"))
    back = warc.read_archives(archives, 20_000).withColumn("task", F.spark_partition_id())
    assert back.count() == 400 and back.select("task").distinct().count() > 1


def test_repeated_queries_are_asked_once(spark):
    rows = [(i, [float(i % 7), 1.0, -float(i)], 0) for i in range(60)]
    table = spark.createDataFrame([*rows, rows[20]], "vec_id long, embedding array<float>, score int")  # one query row twice
    got = vectors.top_k(table, table.where("vec_id = 20"), 10).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 11)) and len({r["vec_id"] for r in got}) == 10
    assert vectors.top_k(table.limit(0), table.limit(0), 10).count() == 0


def test_splitters_are_few_and_even(spark):
    keys = spark.range(40000).selectExpr("xxhash64(id) as text_hash", "id", "1 + id % 9 as size")
    total = keys.agg(F.sum("size")).first()[0]
    cuts = shards._splitters(keys, 20, F.col("size"), total)
    parts = [r[0] for r in shards._with_range(keys, cuts).groupBy("range").agg(F.sum("size")).collect()]
    assert len(parts) == 20 and max(parts) < 2 * total / 20
