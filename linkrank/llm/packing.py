"""Packs tokenised documents into training sequences without padding.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one for each binary digit of the rest.  Every piece is a
sequence of its own.  Training takes each batch from one length, so no sequence crosses
documents and none is padded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import slices
from linkrank.llm.vocabulary import SPLIT, ranks

LONGEST = 2048
END_ID = 1


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """One tokenizer per Python worker and vocabulary."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks(path), special_tokens={})


def binary_lengths(total: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, largest first, that add up to ``total``."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack(docs: DataFrame, vocabulary: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Cut every document into sequences.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens`` (the document's ids, ``end_id`` included),
    ``sequence_id`` and ``offset`` (0, as a piece fills its sequence).  A null or empty
    text has ``end_id`` as its only id.  Special tokens' strings in a text are ordinary
    text.  ``longest`` is a power of two, ``vocabulary`` the path of a rank file that all
    executors can read.  Sequence ids depend on how ``docs`` is read, so
    take them from stored tables.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(vocabulary, longest, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    ).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _pieces(vocabulary: str, longest: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary).encode_ordinary
        for batch in slices(batches):
            rows: dict[str, list] = {"row": [], "start": [], "length": [], "ids": [], "doc_tokens": []}
            for row, text in enumerate(batch.column("text").fill_null("").to_pylist()):
                ids = np.array([*encode(text), end_id], "<u4").tobytes()
                start = 0
                for length in binary_lengths(len(ids) // 4, longest):
                    for name, value in zip(rows, (row, start, length, ids[4 * start:4 * (start + length)],
                                                  len(ids) // 4), strict=True):
                        rows[name].append(value)
                    start += length
            doc_id = batch.column("doc_id").take(pa.array(rows.pop("row"), pa.int64()))
            yield pa.record_batch({"doc_id": doc_id, "start": pa.array(rows["start"], pa.int64()),
                                   "length": pa.array(rows["length"], pa.int64()),
                                   "ids": pa.array(rows["ids"], pa.binary()),
                                   "doc_tokens": pa.array(rows["doc_tokens"], pa.int64())})
    return run


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens, with their ids' checksums."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
