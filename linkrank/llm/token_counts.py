"""Counts the tokens of texts under a unigram vocabulary.

A word's tokens are its likeliest split into vocabulary pieces.  The forward score of
a prefix, the best log-probability of any split of it, depends on the prefix alone,
so words that begin alike share it.  New words are put into a trie, every prefix is
scored once, and the token count at a word's end is remembered for later texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.textbytes import RollingHash, slices
from linkrank.llm.vocabulary import Lookup, ranks, split

#: Distinct words whose counts a task remembers at most; beyond that it starts afresh.
REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts tokens, with piece probabilities that fall with the piece's rank (Zipf's law)."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        ranks = np.array(list(vocabulary.values()), float)
        score = -np.log(ranks + 1) - np.log((1 / (ranks + 1)).sum())
        self.score = Lookup(_piece_hashes(list(vocabulary)), score, -np.inf)
        self.longest = max(map(len, vocabulary))
        self.counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """The number of words and of tokens of each text."""
        words = [split(text) for text in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        self.learn(set().union(*words) - self.counts.keys())
        return [(len(found), sum(map(self.counts.__getitem__, found))) for found in words]

    def learn(self, words: set[str]) -> None:
        """Score the trie of ``words`` level by level.

        Among sorted words, those with a common prefix stand together.  The first of them
        owns the prefix's trie node and computes its score; the others copy it.  Of equally likely splits
        the one with the longest last piece counts.
        """
        keys = sorted((w.encode(), w) for w in words)
        data = np.frombuffer(b"".join(k for k, _ in keys), np.uint8)
        sizes = np.array([len(k) for k, _ in keys], np.int64)
        start = np.cumsum(sizes) - sizes
        rolling = RollingHash(data)
        begin = start + np.arange(len(keys))
        forward = np.zeros(len(data) + len(keys))
        tokens = np.zeros(len(data) + len(keys), np.int64)
        word = np.flatnonzero(sizes > 0)
        new = np.zeros(len(keys), bool)
        depth = 0
        while len(word):
            depth += 1
            letter = data[start[word] + depth - 1]
            new[word[1:]] |= (letter[1:] != letter[:-1]) | (np.diff(word) > 1)
            new[word[0]] = True
            owns = new[word]
            owner = word[owns]
            back = np.arange(min(depth, self.longest), 0, -1)
            ends = np.repeat(start[owner] + depth, len(back))
            score = self.score(rolling.ranges(ends - np.tile(back, len(owner)), ends).view(np.int64))
            score = score.reshape(len(owner), -1) + forward[begin[owner][:, None] + depth - back]
            best = np.argmax(score, axis=1)
            source = np.cumsum(owns) - 1
            forward[begin[word] + depth] = score[np.arange(len(owner)), best][source]
            tokens[begin[word] + depth] = (tokens[begin[owner] + depth - back[best]] + 1)[source]
            word = word[sizes[word] > depth]
        self.counts.update(zip((w for _, w in keys), tokens[begin + sizes].tolist(), strict=True))


def _piece_hashes(pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(p) for p in pieces])
    return RollingHash(np.frombuffer(b"".join(pieces), np.uint8)).ranges(
        np.append(0, ends[:-1]), ends).view(np.int64)


@lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    """One counter per Python worker and vocabulary."""
    return UnigramCounter(ranks(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count every text's tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_words`` (pieces of the split pattern) and ``n_tokens``.  Null and
    empty texts have none.  ``vocabulary`` is the path of a rank file that all
    executors can read; it must hold every single byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = counter(vocabulary).count(batch.column("text").fill_null("").to_pylist())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array([w for w, _ in found], pa.int64()),
                "n_tokens": pa.array([t for _, t in found], pa.int64())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
