"""Corpus jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import bpe, decision_list, mixing, quality, severity, shards, simhash, vectors, warc, whitening, wrappers
from sieveline.sources.store import scratch_dir

GOOD_SCORE = 0.7
TOXIC_PROBABILITY = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose quality labels are only for evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model that has not seen the labels held out for evaluation."""
    return quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, for loaders that read a shard each."""
    placed = shards.shard_by_bytes(_table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to fixed weights takes."""
    return mixing.mix(_table(spark, folder, "documents")) \
        .withColumn("taken", F.round(F.col("copies") * F.col("size")).cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its number of characters."""
    return wrappers.main_text(_table(spark, folder, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector among all others."""
    table = _table(spark, folder, "embeddings")
    return vectors.top_k(table, table.where(F.col("vec_id") % 100 == 0), 10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 leading principal components, scaled to unit variance."""
    table = _table(spark, folder, "embeddings")
    model, error = whitening.fit_whitening(table, 32)
    return whitening.whiten(table, model).select(
        "vec_id", "component", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with repeated payloads stored once, and list what is read back."""
    records = warc.plan_records(_table(spark, folder, "pages"))
    archives = warc.write_archives(records, scratch_dir(spark, "archives"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", warc.payload_digest().alias("payload_digest"), "record_type", "refers_to")


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    model = severity.fit_severity(docs, _table(spark, folder, "labels"))
    return severity.score_severity(docs, model) \
        .withColumn("toxic", (F.col("toxic_probability") >= TOXIC_PROBABILITY).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def documents_kept_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether fixed limits and then learned rules keep it.

    ``rule`` is the learned rule that a document meets.  Rules are learned from the labelled documents that
    the fixed limits keep.
    """
    counts = decision_list.with_statistics(_table(spark, folder, "documents")).checkpoint()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    labelled = counts.where(~failed).join(_table(spark, folder, "labels"), "doc_id")
    rules = decision_list.learn_rules(labelled, F.col("quality") == 0, F.crc32(F.col("doc_id").cast("string")) % 3)
    return counts.withColumn("base_failed", failed).withColumn("rule", rules.column()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(_table(spark, folder, "documents")) \
        .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    definition = tokenizer_definition()
    both = _table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), definition).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
