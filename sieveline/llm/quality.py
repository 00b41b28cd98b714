"""Document quality from random-indexing word vectors and a small neural network.

Every token type owns a sparse random index vector; its word vector is the sum
of the index vectors of its neighbours over the whole corpus.  A document is the
mean of its word vectors, which a two-layer network turns into a probability
whose temperature is calibrated on labelled documents the network has not seen.

Token types are hashed words and punctuation marks.  Words written in capitals
share one type, and so do words that repeat the one before them: both say more
about the writing than the word itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.llm.words import WORD, TokenSlice, token_slices

TYPES = 1 << 13
SIZE = 32
MARKS = 2  # non-zero entries of an index vector
BLOCK = 256  # word vectors that travel together
CAPITALS, REPEATED = 0, 1
TRUST = 8  # with so many words, a text counts half as itself and half as a typical text


def _types(part: TokenSlice) -> np.ndarray:
    """The token type of each token: 0 for capitals, 1 for repeats, else from the hash."""
    types = (part.hashes % np.uint64(TYPES - 2)).astype(np.int64) + 2
    types[part.capitals] = CAPITALS
    again = np.zeros(len(types), bool)
    again[1:] = (part.hashes[1:] == part.hashes[:-1]) & (part.text[1:] == part.text[:-1])
    # Words may be parted by one mark, as in a list: compare with the token before it too.
    again[2:] |= (part.hashes[2:] == part.hashes[:-2]) & (part.text[2:] == part.text[:-2])
    types[again & (part.kind == WORD)] = REPEATED
    return types


def _index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each type, the places of its non-zero entries and their signs."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, SIZE, (TYPES, MARKS)), draw.choice([-1, 1], (TYPES, MARKS))


def word_vectors(docs: DataFrame, text_column: str = "text", seed: int = 11) -> np.ndarray:
    """Word vectors of all token types from every text of the corpus, each of length 1.

    A task adds up its own texts and hands on a table of fixed size; the tables are added
    block by block, in a stream.  The result always holds ``TYPES`` by ``SIZE`` numbers.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = _index_vectors(seed)
        total = np.zeros(TYPES * SIZE)
        for batch in batches:
            for part in token_slices(batch.column(0)):
                types = _types(part)
                near = part.text[1:] == part.text[:-1]
                left, right = types[:-1][near], types[1:][near]
                for one, other in ((left, right), (right, left)):
                    for mark in range(MARKS):
                        total += np.bincount(one * SIZE + place[other, mark],
                                             sign[other, mark], minlength=TYPES * SIZE)
        blocks = total.reshape(-1, BLOCK * SIZE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks])],
            names=["block", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_buffer())
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([v.tobytes() for v in sums.values()])],
                names=["block", "sums"])

    schema = "block int, sums binary"
    rows = docs.select(F.col(text_column)).mapInArrow(contexts, schema) \
        .repartition("block").mapInArrow(added, schema).collect()
    total = np.zeros((TYPES * SIZE // (BLOCK * SIZE), BLOCK * SIZE))
    for row in rows:
        total[row["block"]] = np.frombuffer(row["sums"])
    total = total.reshape(TYPES, SIZE)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return (total / np.where(length > 0, length, 1)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its word vectors, the shares of capitals and repeats,
    and last how far to trust them, which nears 1 as the text gets longer."""
    rows = [np.zeros((0, SIZE + 3), np.float32)]
    for part in token_slices(texts):
        types = _types(part)
        count = np.bincount(part.text, minlength=part.texts)
        sums = np.empty((part.texts, SIZE + 3), np.float32)
        for k in range(SIZE):
            sums[:, k] = np.bincount(part.text, vectors[types, k], minlength=part.texts)
        for k, kind in enumerate((CAPITALS, REPEATED)):
            sums[:, SIZE + k] = np.bincount(part.text, types == kind, minlength=part.texts)
        sums /= np.maximum(count, 1)[:, None]
        sums[:, -1] = count / (count + TRUST)
        rows.append(sums)
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """Word vectors, the layers of the network and the temperature of its output."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def inputs(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled[:, :-1] - self.centre) / self.spread * pooled[:, -1:]

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(self.inputs(pooled) @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def column(self, text: Column) -> Column:
        """The probability that a text is good.  NULL and empty texts score as texts without words."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(_logistic(self.logits(_pooled(texts, self.vectors)) / self.temperature)
                            .astype(np.float64))

        return quality(text)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality", max_labelled: int = 20000,
                hidden: int = 16, seed: int = 11) -> QualityModel:
    """Word vectors from all documents, the network from up to ``max_labelled`` labelled ones.

    The labelled documents are drawn by a hash of their id; every fifth of them only
    calibrates the temperature.  Labels other than 0 and 1, and NULL ids, are ignored.  Without
    documents of both labels every text gets the share of good labels (0.5 if there are none).
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")) \
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).dropDuplicates(["id"])
    # At most ``max_labelled`` ids, so they can go to every executor.
    drawn = known.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_labelled)
    vectors = word_vectors(docs, text_column, seed)

    @F.arrow_udf("array<float>")
    def pooled(texts: pa.Array) -> pa.Array:
        rows = _pooled(texts, vectors)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1],
                                        rows.ravel())

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(drawn), "id").select("id", "label", pooled("text").alias("pooled")) \
        .orderBy("id").collect()
    inputs = np.array([r["pooled"] for r in rows], np.float32).reshape(len(rows), SIZE + 3)
    return _fitted(vectors, inputs, np.array([r["label"] for r in rows], np.float64), hidden, seed)


def _fitted(vectors: np.ndarray, inputs: np.ndarray, label: np.ndarray, hidden: int,
            seed: int, steps: int = 600, penalty: float = 1e-4) -> QualityModel:
    draw = np.random.default_rng(seed)
    width = inputs.shape[1] - 1
    if len(set(label)) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width, hidden)),
                            np.zeros(hidden), np.zeros(hidden), float(np.log(share / (1 - share))))
    held = np.arange(len(label)) % 5 == 4
    x, y = inputs[~held], label[~held]
    model = QualityModel(vectors, x[:, :-1].mean(0), x[:, :-1].std(0) + 1e-3, draw.normal(0, width ** -0.5, (width, hidden)),
                         np.zeros(hidden), draw.normal(0, hidden ** -0.5, hidden), 0.0)
    z = model.inputs(x)
    params = [model.hidden, model.hidden_bias, model.out, np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        active = np.tanh(z @ params[0] + params[1])
        error = (_logistic(active @ params[2] + params[3]) - y) / len(y)
        back = error[:, None] * params[2] * (1 - active ** 2)
        gradients = [z.T @ back, back.sum(0), active.T @ error, error.sum(keepdims=True)]
        for i, g in enumerate(gradients):
            g = g + penalty * params[i]
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g ** 2
            params[i] = params[i] - 0.02 * (mean[i] / (1 - 0.9 ** step)) \
                / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    model.hidden, model.hidden_bias, model.out = params[:3]
    model.out_bias = float(params[3][0])
    model.temperature = _temperature(model.logits(inputs[held]), label[held])
    return model


def _temperature(logits: np.ndarray, label: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if len(label) == 0:
        return 1.0
    signed = np.where(label > 0, logits, -logits)
    tried = np.geomspace(0.5, 8, 60)
    return float(tried[np.argmin([np.logaddexp(0, -signed / t).mean() for t in tried])])


def score_quality(docs: DataFrame, model: QualityModel, *, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id`` and quality score (0 to 1) of every document, repeated rows included."""
    return docs.select(F.col(id_column).alias("doc_id"),
                       model.column(F.col(text_column)).alias("score"))
