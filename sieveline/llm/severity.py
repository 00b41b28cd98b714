"""Toxicity severity of documents by ordinal regression with a cumulative link.

One weight per text feature is shared by all ordered thresholds:
``P(grade <= k) = logistic(threshold_k - score)``.  Features are the words of a
text and the beginnings of its words, so that inflected forms support each
other.  The model is fitted on a bounded sample of labelled documents and
applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.llm.words import WORD, token_slices

BUCKETS = 1 << 22
BEGINNINGS = (5, 7)  # bytes of a word that count as a feature of their own
SEVERITY = "severity double, toxic_probability double, grade int"


def _buckets(part) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of a slice of texts, with the text of each; repeats included."""
    words = part.kind == WORD
    texts, found = [part.text[words]], [part.hashes[words] % np.uint64(BUCKETS)]
    for size in BEGINNINGS:
        at, hashes = part.beginnings(size)
        texts.append(part.text[at])
        found.append(hashes % np.uint64(BUCKETS))
    return np.concatenate(texts), np.concatenate(found).astype(np.int64)


def _features(text: pa.Array, chosen: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: its number of texts and the distinct (text, bucket) pairs, sorted."""
    known = None
    if chosen is not None:
        known = np.zeros(BUCKETS, bool)
        known[chosen] = True
    for part in token_slices(text):
        texts, found = _buckets(part)
        if known is not None:
            keep = known[found]
            texts, found = texts[keep], found[keep]
        pairs = np.unique(texts * BUCKETS + found)
        yield part.texts, pairs // BUCKETS, pairs % BUCKETS


def feature_column(text: Column, chosen: np.ndarray | None = None) -> Column:
    """The distinct feature buckets of each text, of all or of the chosen ones only."""

    @F.arrow_udf("array<int>")
    def buckets(values: pa.Array) -> pa.Array:
        offsets, found, total = [np.zeros(1, np.int64)], [], 0
        for texts, text_of, bucket in _features(values, chosen):
            offsets.append(total + np.cumsum(np.bincount(text_of, minlength=texts)))
            found.append(bucket)
            total += len(bucket)
        return pa.ListArray.from_arrays(np.concatenate(offsets).astype(np.int32),
                                        np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int32))

    return buckets(text)


@dataclass
class SeverityModel:
    """Weights of the chosen feature buckets and the ordered thresholds between grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def column(self, text: Column) -> Column:
        """A struct per text: expected severity (0 to the highest grade), the probability
        of any grade above 0, and the likeliest grade.  NULL and empty texts score as
        texts without features."""
        buckets, weights, thresholds = self.buckets, self.weights, self.thresholds

        @F.arrow_udf(SEVERITY)
        def severity(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(BUCKETS, np.float32)
            table[buckets] = weights
            for texts in values:
                scores = [np.zeros(0)]
                for n, text_of, bucket in _features(texts, buckets):
                    scores.append(np.bincount(text_of, table[bucket], minlength=n))
                grades = grade_probabilities(np.concatenate(scores), thresholds)
                yield pa.StructArray.from_arrays(
                    [pa.array(grades @ np.arange(grades.shape[1])), pa.array(1 - grades[:, 0]),
                     pa.array(grades.argmax(1).astype(np.int32))],
                    names=["severity", "toxic_probability", "grade"])

        return severity(text)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """One row per score, one column per grade."""
    below = _logistic(thresholds[None, :] - scores[:, None])
    return np.diff(below, prepend=0.0, append=1.0, axis=1).clip(0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_cumulative_link(rows: np.ndarray, features: np.ndarray, n_features: int, grades: np.ndarray,
                        sample_weights: np.ndarray, penalty: float = 0.1,
                        steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of the grades.

    ``rows`` and ``features`` list the features that are present, ``grades`` run from 0.
    The gaps between thresholds are kept positive by fitting their logarithms.
    """
    top = int(grades.max(initial=1))
    share = np.array([sample_weights[grades <= k].sum() for k in range(top)]) / sample_weights.sum()
    share = share.clip(1e-3, 1 - 1e-3)
    first = np.log(share / (1 - share))
    params = np.concatenate([np.zeros(n_features), first[:1], np.log(np.diff(first).clip(0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, base, gaps = params[:n_features], params[n_features], np.exp(params[n_features + 1:])
        thresholds = base + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights[features], minlength=len(grades))
        below = _logistic(thresholds[None, :] - scores[:, None])
        edges = np.concatenate([np.zeros((len(grades), 1)), below, np.ones((len(grades), 1))], axis=1)
        slopes = edges * (1 - edges)
        every = np.arange(len(grades))
        chance = (edges[every, grades + 1] - edges[every, grades]).clip(1e-9)
        upper = sample_weights * slopes[every, grades + 1] / chance
        lower = sample_weights * slopes[every, grades] / chance
        by_threshold = np.array([upper[grades == k].sum() - lower[grades == k + 1].sum()
                                 for k in range(top)])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            -np.bincount(features, (upper - lower)[rows], minlength=n_features) - penalty * weights,
            tail[:1], tail[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params = params + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_severity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic", per_label: int = 6000,
                 max_features: int = 4000, seed: int = 7) -> SeverityModel:
    """Fit severity grades from documents that are only labelled toxic (1) or not (0).

    The labels say nothing of degree.  Toxic documents with more distinct marker
    words than the median toxic document are graded 2, the others 1, the rest 0.
    Up to ``per_label`` documents of each label are drawn by a hash of their id, and the
    ``max_features`` features whose document frequency differs most between the
    labels are kept.  Labels other than 0 and 1, and NULL ids, are ignored.  Without
    documents of both labels the model has no features and finds every text clean.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")) \
        .where(F.col("id").isNotNull())
    drawn = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(per_label)
        drawn = some if drawn is None else drawn.unionByName(some)
    # At most two times ``per_label`` ids, so they can go to every executor.
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(drawn.dropDuplicates(["id"])), "id").select("id", "label", "text").checkpoint()
    size = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(size) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([4.0, 6.0]))
    population = {r["label"]: r["n"] for r in known.where(F.col("label").isin(0, 1)).groupBy("label")
                  .agg(F.count("*").alias("n")).collect()}
    toxic, clean = F.sum("label") + 0.5, F.sum(1 - F.col("label")) + 0.5
    evidence = F.log((toxic / size[1]) / (clean / size[0])) / F.sqrt(1 / toxic + 1 / clean)
    chosen = sample.select("label", F.explode(feature_column(F.col("text"))).alias("bucket")) \
        .groupBy("bucket").agg(evidence.alias("evidence"), F.count("*").alias("n")) \
        .where((F.col("n") >= 3) & (F.abs("evidence") > 3)) \
        .orderBy(F.abs("evidence").desc(), "bucket").limit(max_features).collect()
    buckets = np.array([r["bucket"] for r in chosen], np.int64)
    marks = np.array([r["evidence"] > 0 for r in chosen], bool)
    order = np.argsort(buckets)
    buckets, marks = buckets[order], marks[order]
    found = sample.select("label", feature_column(F.col("text"), buckets).alias("buckets")) \
        .orderBy("id").collect()
    label = np.array([r["label"] for r in found])
    rows = np.repeat(np.arange(len(found)), [len(r["buckets"]) for r in found])
    features = np.searchsorted(buckets, np.array([b for r in found for b in r["buckets"]], np.int64))
    marked = np.bincount(rows, marks[features] if len(rows) else None, minlength=len(found))
    middle = np.median(marked[label == 1])
    grades = label + ((label == 1) & (marked > middle))
    weights = np.array([population[v] / size[v] for v in (0, 1)])[label]
    fitted, thresholds = fit_cumulative_link(rows, features, len(buckets), grades,
                                             weights / weights.mean())
    return SeverityModel(buckets, fitted, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id``, severity, toxic_probability and grade of every document, repeated rows included."""
    return docs.select(F.col(id_column).alias("doc_id"), model.column(F.col(text_column)).alias("s")) \
        .select("doc_id", "s.severity", "s.toxic_probability", "s.grade")
