"""Byte-level BPE encoding and decoding by a table of merge ranks.

A piece of text starts as single bytes; the neighbouring pair of lowest rank, leftmost
first, is merged until no pair has a rank.  A segment tree over the byte positions
holds the lowest (rank, position) below each node.  Its root names the next merge, and a
merge changes three leaves.  Many pieces are merged in step, one array row each, and
pieces seen before are looked up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import slices
from linkrank.llm.vocabulary import Lookup, ranks, split

#: Distinct pieces that a task remembers at most; beyond that it starts afresh.
REMEMBERED = 400_000
_NONE = np.int64(2**62)
_PLACE = np.int64(32)


class Encoder:
    """Encodes pieces of text into little-endian 32-bit token ids."""

    def __init__(self, path: str) -> None:
        self.tokens = {rank: token for token, rank in ranks(path).items()}
        self.whole = ranks(path)
        pairs = {}
        for token, rank in self.whole.items():
            for cut in range(1, len(token)):
                left, right = self.whole.get(token[:cut]), self.whole.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = Lookup(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64), _NONE)
        self.single = np.array([self.whole[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces) - self.known.keys())
        raw = [piece.encode() for piece in new]
        rest: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if piece in self.whole:
                self.known[new[i]] = self.whole[piece].to_bytes(4, "little")
            else:
                rest.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for width, group in rest.items():
            rows = max(1, (1 << 20) >> width)
            for a in range(0, len(group), rows):
                part = group[a:a + rows]
                for i, ids in zip(part, self.merge([raw[i] for i in part], 1 << width), strict=True):
                    self.known[new[i]] = ids
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes, a power of two, in step.

        All arrays are flat.  Piece r has its tokens from ``(width + 1) * r`` on, each at
        its first byte's position, and its tree from ``2 * width * r`` on, with the root at
        1 and the leaves from ``width`` on.
        """
        count, wide = len(pieces), width + 1
        sizes = np.array([len(p) for p in pieces])
        ids = np.full(count * wide, -1, np.int64)
        ids[np.flatnonzero(np.arange(wide) < sizes[:, None])] = self.single[
            np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), count)
        before = np.tile(np.arange(-1, width), count)
        tree = np.full(count * 2 * width, _NONE, np.int64)
        pair = np.flatnonzero(ids[1:] >= 0)
        tree[pair // wide * 2 * width + width + pair % wide] = self._leaf(ids[pair], ids[pair + 1], pair % wide)
        nodes, level = tree.reshape(count, 2 * width), width
        while level > 1:
            nodes[:, level // 2:level] = np.minimum(nodes[:, level:2 * level:2], nodes[:, level + 1:2 * level:2])
            level //= 2
        row = np.arange(count)
        while True:
            lowest = tree[row * (2 * width) + 1]
            going = lowest < _NONE
            row, lowest = row[going], lowest[going]
            if not len(row):
                break
            first, root = row * wide, row * (2 * width)
            at = lowest & ((np.int64(1) << _PLACE) - 1)
            merged = lowest >> _PLACE
            gone = after[first + at]
            following, previous = after[first + gone], before[first + at]
            ids[first + at], ids[first + gone] = merged, -1
            after[first + at], before[first + following] = following, at
            led = np.flatnonzero(previous >= 0)
            place = np.concatenate([at, previous[led]])
            left = np.concatenate([merged, ids[first[led] + previous[led]]])
            right = np.concatenate([ids[first + following], merged[led]])
            node = np.concatenate([gone, place]) + width
            base = np.concatenate([root, root, root[led]])
            tree[base[:len(row)] + node[:len(row)]] = _NONE
            tree[base[len(row):] + node[len(row):]] = self._leaf(left, right, place)
            for _ in range(width.bit_length() - 1):
                child = base + (node & -2)
                node >>= 1
                tree[base + node] = np.minimum(tree[child], tree[child + 1])
        kept = ids >= 0
        out = ids[kept].astype("<u4").tobytes()
        ends = np.append(0, np.cumsum(kept.reshape(count, wide).sum(axis=1))) * 4
        return [out[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A leaf's value: the rank of its pair, then its position."""
        rank = self.pairs(left << np.int64(32) | right)
        return np.where((rank < _NONE) & (right >= 0), rank << _PLACE | at, _NONE)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(path)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit token ids) of every row's whole
    ``text``.  Null and empty texts have no ids.  ``vocabulary`` is the path of a rank
    file that all executors can read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder(vocabulary).encode(batch.column("text").fill_null("").to_pylist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            back = [encoder(vocabulary).decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "ids")},
                                   "decoded": pa.array(back, pa.binary())})
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(encode(docs, path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
