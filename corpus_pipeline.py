"""From raw documents to token ids: the stages that turn a corpus into training data.

Each stage is a function of (spark, docs, folder) and works on all documents that the one
before kept; ``folder`` holds the label table.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import bpe, mixing, queries, severity, simhash
from sieveline.sources.store import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.column(F.col("text")) >= queries.GOOD_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = severity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.column(F.col("text"))["toxic_probability"] < queries.TOXIC_PROBABILITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    definition = queries.tokenizer_definition()
    return docs.select("doc_id", "source", bpe.encode(F.col("text"), definition).alias("ids")) \
        .select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
