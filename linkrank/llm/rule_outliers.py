"""Quality rules: statistics of every text, two fixed limits, and an isolation
forest that finds texts whose statistics are unlike the rest."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import IS_BLANK, Texts, slices, windows, words
from linkrank.session import fresh_output_dir

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
TREES = 200
TREE_ROWS = 256
#: Rows that the forest's trees draw from.  An isolation tree is built from few rows by design.
FOREST_ROWS = 20_000
EXTRA_WORDS, USUAL_LENGTH = 40, 6
#: Share of well-labelled texts that the forest may reject.
MOST_LOST = 0.005
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?;:=/\\_~^@{}[]", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` of every row; a null text has no words."""
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(_statistics, schema)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch.column("text"))
        found = words(texts)

        def count(mask: np.ndarray, bounds: np.ndarray = texts.bounds) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(mask))[bounds])

        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_words": np.diff(found.bounds),
            "word_chars": count(~(IS_BLANK | _CONTINUES)[texts.data]),
            "n_symbols": count(_SYMBOLS[texts.data]),
            "n_dup_lines": np.array([_repeated_lines(texts.data[a:b].tobytes()) for a, b in zip(
                texts.bounds[:-1], texts.bounds[1:], strict=True)], np.int64),
            "n_repeat_words": count(_in_repeated_window(found), found.bounds),
            "n_upper": count(_UPPER[texts.data]),
            "n_marks": count(_MARKS[texts.data])})


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _in_repeated_window(found: tuple) -> np.ndarray:
    """Marks the words that lie in a run of ``WINDOW`` words found twice in their text."""
    hashes, first = windows(found, WINDOW)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))[first]
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = first[order[np.append(same, False) | np.append(False, same)]]
    change = np.zeros(len(found.hashes) + WINDOW + 1, np.int64)
    change[twice] += 1
    change[twice + WINDOW] -= 1
    return np.cumsum(change)[:len(found.hashes)] > 0


class Forest(NamedTuple):
    """Isolation trees as complete binary trees: the feature and value that each
    inner node splits on, and the path length that each leaf stands for."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1; short paths score high."""
        total = np.zeros(len(points))
        rows = np.arange(len(points))
        for feature, value, length in zip(*self, strict=True):
            node = np.zeros(len(points), np.int64)
            while len(feature) > node.min(initial=len(feature)):
                node = 2 * node + 1 + (points[rows, feature[node]] >= value[node])
            total += length[node - len(feature)]
        return 2.0 ** (-total / len(self.feature) / _mean_path(TREE_ROWS))


def _mean_path(rows: int) -> float:
    """Mean depth at which a random search tree over ``rows`` rows ends."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def grow_forest(points: np.ndarray, seed: int = 5) -> Forest:
    """Split random rows at random values of random features until they are apart."""
    rng = np.random.default_rng(seed)
    depth = int(np.log2(TREE_ROWS))
    inner = 2**depth - 1
    feature = np.zeros((TREES, inner), np.int64)
    value = np.full((TREES, inner), np.inf)
    length = np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        held = {0: points[rng.integers(0, len(points), TREE_ROWS)]}
        reached = {0: 0}
        for node in range(inner):
            rows = held.pop(node)
            spread = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) > 1 else ()
            if len(spread):
                chosen = feature[tree, node] = rng.choice(spread)
                value[tree, node] = rng.uniform(rows[:, chosen].min(), rows[:, chosen].max())
            right = rows[:, feature[tree, node]] >= value[tree, node]
            for child, part in ((2 * node + 1, rows[~right]), (2 * node + 2, rows[right])):
                held[child] = part
                reached[child] = reached[node] + (len(spread) > 0)
        for leaf, rows in held.items():
            length[tree, leaf - inner] = reached[leaf] + _mean_path(len(rows))
    return Forest(feature, value, length)


def _features(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Statistics as shares of the text's words or characters.  Each share counts
    some extra usual words, so that a short text is not odd by chance."""
    n = {c: table[c].to_numpy().astype(float) for c in STATISTICS}
    n_words, chars = n["n_words"] + EXTRA_WORDS, n["word_chars"] + EXTRA_WORDS * USUAL_LENGTH
    return np.stack([chars / n_words, n["n_symbols"] / chars, n["n_dup_lines"] / n_words,
                     n["n_repeat_words"] / n_words, n["n_upper"] / chars, n["n_marks"] / chars], axis=1)


def judge_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Decide for every document whether to keep it.

    Takes ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``quality`` (1 good,
    0 bad) of ``labels``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``STATISTICS``, ``base_failed`` (fewer than 20 words, or over 30 % of
    them in repeated 8-word windows), ``anomaly`` and ``kept``.  The forest's threshold
    is the lowest anomaly that rejects at most ``MOST_LOST`` of the texts labelled
    good, over all labelled rows.  Without labels only the fixed limits reject.
    """
    spark = docs.sparkSession
    folder = fresh_output_dir(spark, "text-statistics")
    text_statistics(docs).withColumn(
        "base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    ).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    usual = statistics.where("NOT base_failed")
    sample = usual.orderBy(F.xxhash64("doc_id", F.lit("forest")), *STATISTICS).limit(FOREST_ROWS).toArrow()
    forest = grow_forest(_features(sample)) if sample.num_rows else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anomaly = forest.scores(_features(batch)) if forest else np.zeros(batch.num_rows)
            yield batch.append_column("anomaly", pa.array(anomaly))

    scored = statistics.mapInArrow(score, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in statistics.schema)}, anomaly double")
    good = labels.where("quality = 1").select("doc_id").distinct()
    step = F.ceil(F.col("anomaly") * 1000)
    counts = (scored.where("NOT base_failed").join(good, "doc_id", "left_semi")
              .groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect())
    allowed, threshold = MOST_LOST * sum(r["count"] for r in counts), 1001
    for row in counts:
        allowed -= row["count"]
        if allowed < 0:
            threshold = row["step"] + 1
            break
    return scored.withColumn("kept", ~F.col("base_failed") & (step < threshold))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of all documents, and whether the rules keep them."""
    return judge_by_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"))
