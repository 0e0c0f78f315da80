"""Scores texts for quality: random-indexing word vectors, averaged per text, and a
two-layer network with calibrated probabilities.

In random indexing every context has a fixed sparse random vector, and a word's
vector is the sum of its contexts' vectors.  The contexts here are the word's own groups of
three bytes, blanks around it included, and whether the word just before it, or
one earlier in the text, is the same.  So unseen words get useful vectors too,
and no table of words has to be gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import Texts, mix, owner, slices, words

SIZE = 256
HIDDEN = 48
#: Labelled rows that the network is fitted on, at most.
TRAINING_ROWS = 12_000
ACCEPTED = 0.3
_DIRECTION = mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(77))


def text_vectors(column: pa.Array) -> np.ndarray:
    """The mean word vector of every text, and the logarithm of its word count.
    A text without words has the zero vector."""
    texts = Texts.of(column)
    found = words(texts)
    n = len(texts.bounds) - 1
    data = texts.data.astype(np.uint32)
    total = np.zeros(n * SIZE)
    if len(data) > 2:
        group = (data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA6B ^ data[2:] * 0xC2B2AE35) >> np.uint32(16)
        text = np.repeat(np.arange(n), np.diff(texts.bounds))
        inside = text[:-2] == text[2:]
        drawn = _DIRECTION[group[inside]]
        cell = text[:-2][inside] * SIZE + (drawn % np.uint64(SIZE - 2)).astype(np.int64)
        total += np.bincount(cell, np.where(drawn >> np.uint64(63), 1.0, -1.0), n * SIZE)
    vectors = total.reshape(n, SIZE)
    text = owner(found.bounds, np.arange(len(found.hashes)))
    again = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1]))[:len(text)]
    order = np.lexsort((found.hashes, text))
    seen = np.append(False, (found.hashes[order][1:] == found.hashes[order][:-1])
                     & (text[order][1:] == text[order][:-1]))[:len(text)]
    vectors[:, SIZE - 2] = 5 * np.bincount(text[again], minlength=n)
    vectors[:, SIZE - 1] = 5 * np.bincount(text[order][seen], minlength=n)
    count = np.diff(found.bounds)[:, None]
    return np.hstack([vectors / np.maximum(count, 1), np.log1p(count)]).astype(np.float32)


class Network(NamedTuple):
    """Two dense layers over standardised vectors, and the temperature that divides
    the final logit."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    temperature: float

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum((vectors - self.centre) / self.scale @ self.first + self.first_bias, 0)
        return (hidden @ self.second + self.second_bias)[:, 0]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(vectors) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(vectors: np.ndarray, good: np.ndarray, epochs: int = 30, seed: int = 3) -> Network:
    """Fit with Adam on four fifths of the rows; the rest choose the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(vectors))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    centre, scale = vectors.mean(axis=0), vectors.std(axis=0) + 1e-3
    size = vectors.shape[1]
    weights = [rng.normal(0, np.sqrt(2 / size), (size, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 1)), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    x, y = (vectors - centre) / scale, good.astype(float)[:, None]
    for _ in range(epochs):
        rng.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // 128)):
            hidden = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[rows]) / max(1, len(rows))
            back = error @ weights[2].T * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0),
                      hidden.T @ error + 1e-4 * weights[2], error.sum(axis=0)]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.002 * mean[i] / (1 - 0.9**step) / (
                    np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, *weights, 1.0)
    if not len(held):
        return network
    logits, truth = network.logits(vectors[held]), good[held]
    choices = np.geomspace(0.5, 10, 60)
    loss = [np.logaddexp(0, np.where(truth, -logits, logits) / t).mean() for t in choices]
    return network._replace(temperature=float(choices[int(np.argmin(loss))]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, by their id, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every document from 0 to 1; higher means good quality is likelier.

    Takes ``doc_id`` and ``text`` of ``docs``; ``doc_id``, ``text`` and ``quality`` (1
    good, 0 bad) of ``labelled``, of which at most ``TRAINING_ROWS`` rows are learned
    from.  They are those with the lowest hashes of ``doc_id``, so null texts and copies
    are among them in their share of the table.  Returns one row per input row:
    ``doc_id`` and ``score``.  Null and empty texts are scored as texts without words.
    Without labelled rows every score is 0.5.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_vectors(batch.column("text"))
            yield pa.record_batch({
                "place": batch.column("place"), "quality": batch.column("quality"),
                "vector": pa.array([v.tobytes() for v in found], pa.binary())})

    labelled = labelled.where("quality IS NOT NULL")
    total, with_id = labelled.agg(F.count(F.lit(1)), F.count("doc_id")).first()
    # Rows without an id would all get one hash, so their position stands in for it, but
    # only where there are such rows: Spark can't filter by position ahead of a join.
    key = F.col("doc_id") if with_id == total else F.coalesce("doc_id", F.monotonically_increasing_id())
    chosen = labelled.select("text", F.col("quality").cast("int").alias("quality"),
                             F.pmod(F.xxhash64(key), F.lit(1 << 40)).alias("place"))
    rows = (chosen.where(F.col("place") < int((1 << 40) * (1.2 * TRAINING_ROWS + 100) / max(1, total)))
            .mapInArrow(vectors, "place long, quality int, vector binary")
            .orderBy("place").limit(TRAINING_ROWS).toArrow())
    network = None
    if rows.num_rows:
        seen = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
        network = fit(seen, rows["quality"].to_numpy() == 1)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = (network.scores(text_vectors(batch.column("text"))).astype(float)
                     if network else np.full(batch.num_rows, 0.5))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": score})

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their quality labels, without the held-out fifth."""
    return (docs.select("doc_id", "text")
            .join(labels.select("doc_id", "quality").where(~held_out()), "doc_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return (score_quality(docs, labelled_texts(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
