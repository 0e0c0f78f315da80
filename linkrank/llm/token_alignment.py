"""Aligns the tokens that two tokenizers make of the same text.

Both token lists spell the same bytes.  Wherever a token of each list ends at the same
byte, both lists are cut, so the pieces between two cuts are the smallest groups of
tokens that cover the same text.  Tokens of one group are linked.  How many documents
link two ids, over the whole corpus, tells which ids mean the same.

Documents are worked on in blocks of about a megabyte.  A block sends each of its id
pairs to the corpus-wide count once and gets the counts back, so a pair that every
document has costs one row per block and no task gathers more than one block.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.packing import tokenizer
from linkrank.llm.textbytes import slices
from linkrank.llm.vocabulary import ranks
from linkrank.session import fresh_output_dir

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
#: A pair of ids as one number: the first id's bits above the second's.  The number of
#: the document in its block has room above both.
PAIR_BITS = 24
#: Groups with more pairs than this are first reduced to their distinct ids.
WIDE_GROUP = 64

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
#: What a block needs to count its links: each document's pairs, as places in the block's
#: list, with their links; and that list with its documents, on the block's first row.
BLOCK = "block long, places array<int>, times array<long>, pairs array<long>, pair_documents array<int>"


class Tokens(NamedTuple):
    """Two id lists, and for each group the index after its last id in both."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


@lru_cache(maxsize=2)
def _rank_lengths(path: str) -> np.ndarray:
    """How many bytes every token of a rank file has, by id."""
    known = ranks(path)
    table = np.zeros(max(known.values()) + 1, np.int64)
    for token, number in known.items():
        table[number] = len(token)
    return table


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A piece model, and the bytes and lengths of its pieces, by id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
    return model, spelled, np.array([len(piece) for piece in spelled])


def common_ends(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut two spellings of the same bytes wherever a token of each ends: for each
    group the index after its last token, in both lists."""
    a_at, b_at = (dict(zip(np.cumsum(lengths).tolist(), range(1, len(lengths) + 1), strict=True))
                  for lengths in (a_lengths, b_lengths))
    # Dictionaries keep their order, so this is the sorted intersection of their keys.
    shared = list(filter(b_at.__contains__, a_at))
    a_cuts, b_cuts = (np.fromiter(map(at.__getitem__, shared), np.int64, len(shared)) for at in (a_at, b_at))
    return a_cuts, b_cuts


def links(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked id pairs of each group, as (group, pair, how many links of the group
    join these ids).  A pair may occur several times in a small group."""
    a_size, b_size = np.diff(tokens.a_cuts, prepend=0), np.diff(tokens.b_cuts, prepend=0)
    a_from, b_from = tokens.a_cuts - a_size, tokens.b_cuts - b_size
    a_ids = tokens.a_ids.astype(np.int64) << PAIR_BITS
    narrow = np.flatnonzero(a_size * b_size <= WIDE_GROUP)
    each = (a_size * b_size)[narrow]
    group = np.repeat(narrow, each)
    place = np.arange(len(group)) - np.repeat(np.cumsum(each) - each, each)
    down, across = np.divmod(place, b_size[group])
    found = [(group, a_ids[a_from[group] + down] | tokens.b_ids[b_from[group] + across], np.ones(len(group), np.int64))]
    for wide in np.flatnonzero(a_size * b_size > WIDE_GROUP).tolist():
        a, a_times = np.unique(a_ids[a_from[wide]:tokens.a_cuts[wide]], return_counts=True)
        b, b_times = np.unique(tokens.b_ids[b_from[wide]:tokens.b_cuts[wide]], return_counts=True)
        found.append((np.full(len(a) * len(b), wide), (a[:, None] | b).ravel(), np.outer(a_times, b_times).ravel()))
    group, pair, times = (np.concatenate(column) for column in zip(*found, strict=True))
    return group, pair, times


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Align the ids of a byte-pair vocabulary (A) with those of a piece model (B).

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the ids of
    every group as ``a,a|b;a|b,b``; and what ``count_links`` needs.

    The piece model puts a space before each text, so the other gets one too.  Special
    tokens' strings in a text are ordinary text.  A text that is null or empty, or that
    the piece model doesn't spell byte for byte, has no tokens: zeros and an empty string.
    Repeated rows and rows without ``doc_id`` count as documents of their own.  All
    executors must be able to read both files.
    """
    return docs.select("doc_id", "text").mapInArrow(_align(rank_file, piece_file), f"{ALIGNED}, {BLOCK}")


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to every row of ``align_tokens`` how common its links are in all of them.

    ``count_sum`` is the sum over the links of the number of documents that link the same
    two ids.  ``n_best`` is the number of links for which no other B id reaches that number with
    the same A id (ties count).  Columns may have been added or dropped before, so drop
    long ones that aren't needed: the table is stored once.
    """
    folder = fresh_output_dir(aligned.sparkSession, "aligned-tokens")
    aligned.write.parquet(folder)
    stored = aligned.sparkSession.read.schema(aligned.schema).parquet(folder)
    in_block = (stored.where("pairs IS NOT NULL")
                .select("block", F.posexplode(F.arrays_zip("pairs", "pair_documents")).alias("place", "of"))
                .select(F.col("block").alias("of_block"), "place", F.col("of.pairs").alias("pair"),
                        F.col("of.pair_documents").alias("documents")))
    counts = in_block.groupBy("pair").agg(F.sum("documents").alias("count"))
    first_id = F.shiftright("pair", PAIR_BITS)
    # At most one row per id of the first vocabulary.
    highest = counts.groupBy(first_id.alias("a_id")).agg(F.max("count").alias("highest"))
    judged = (counts.join(F.broadcast(highest), first_id == F.col("a_id"))
              .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    kept = stored.drop("pairs", "pair_documents")
    wanted = kept.drop("block", "places", "times").schema
    return (kept.groupBy("block")
            .cogroup(in_block.drop("documents").join(judged, "pair").drop("pair").groupBy("of_block"))
            .applyInArrow(_sum_counts, wanted.add("n_best", "long").add("count_sum", "long")))


def _align(rank_file: str, piece_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, a_lengths = tokenizer(rank_file).encode_to_numpy, _rank_lengths(rank_file)
        model, pieces, b_lengths = _pieces(piece_file)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, most_bytes=BLOCK_BYTES, most_rows=BLOCK_ROWS)):
            a_parts, b_parts, cuts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)], [np.zeros((2, 0), np.int64)]
            ends = np.zeros((2, batch.num_rows + 1), np.int64)
            for row, text in enumerate(batch.column("text").fill_null("").to_pylist()):
                ids = model.encode(text, num_threads=1) if text else []
                if ids and b"".join(map(pieces.__getitem__, ids)) == b" " + text.encode():
                    a_parts.append(encode(" " + text, disallowed_special=()))
                    b_parts.append(np.frombuffer(array("i", ids), np.int32))
                    found = common_ends(a_lengths[a_parts[-1]], b_lengths[b_parts[-1]])
                    cuts.append(np.add(found, ends[:, row, None]))
                    ends[:, row + 1] = len(a_parts[-1]), len(ids)
                ends[:, row + 1] += ends[:, row]
            a_end, b_end = ends
            tokens = Tokens(np.concatenate(a_parts), np.concatenate(b_parts), *np.concatenate(cuts, axis=1))
            group_end = np.searchsorted(tokens.a_cuts, a_end, side="right")
            group, pair, times = links(tokens)
            document = np.searchsorted(group_end, group, side="right") - 1

            key = document << 2 * PAIR_BITS | pair
            order = np.argsort(key)
            key, times = key[order], times[order]
            new = np.flatnonzero(np.diff(key, prepend=-1))
            document, pair = key[new] >> 2 * PAIR_BITS, key[new] & (1 << 2 * PAIR_BITS) - 1
            times = np.add.reduceat(times, new) if len(new) else times
            listed, places, documents = np.unique(pair, return_inverse=True, return_counts=True)
            listed_to = np.searchsorted(document, np.arange(batch.num_rows + 1)).astype(np.int32)
            once = pa.array(np.minimum(np.arange(batch.num_rows + 1), 1) * len(listed), pa.int32())
            rest = pa.array(np.arange(batch.num_rows) > 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_a": np.diff(a_end), "n_b": np.diff(b_end),
                "n_groups": np.diff(group_end),
                "n_links": np.diff(np.append(0, np.cumsum(times))[listed_to]),
                "groups": pa.array(written_groups(tokens, a_end + b_end), pa.string()),
                "block": np.full(batch.num_rows, first + number),
                "places": pa.ListArray.from_arrays(listed_to, places.astype(np.int32)),
                "times": pa.ListArray.from_arrays(listed_to, times),
                "pairs": pa.ListArray.from_arrays(once, listed, mask=rest),
                "pair_documents": pa.ListArray.from_arrays(once, documents.astype(np.int32), mask=rest)})
    return run


@lru_cache(maxsize=1)
def _numerals(size: int) -> np.ndarray:
    """The decimal numerals of ids, each followed by a comma, a bar or a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)


def written_groups(tokens: Tokens, ends: np.ndarray) -> list[str]:
    """The ids of every group, as ``a,a|b;a|b,b``, cut into texts before the ids number
    ``ends``, counted over both lists."""
    size = 1 << int(max(tokens.a_ids.max(initial=0), tokens.b_ids.max(initial=0), (1 << 16) - 1)).bit_length()
    a_mark, b_mark = np.zeros(len(tokens.a_ids), np.int64), np.zeros(len(tokens.b_ids), np.int64)
    a_mark[tokens.a_cuts - 1], b_mark[tokens.b_cuts - 1] = size, 2 * size
    # An A id follows the B ids of the groups before it, a B id the A ids up to its own group.
    a_group, b_group = (np.repeat(np.arange(len(cuts)), np.diff(cuts, prepend=0)) for cuts in tokens[2:])
    which = np.empty(len(a_mark) + len(b_mark), np.int64)
    which[np.arange(len(a_mark)) + np.append(0, tokens.b_cuts)[a_group]] = tokens.a_ids + a_mark
    which[np.arange(len(b_mark)) + tokens.a_cuts[b_group]] = tokens.b_ids + b_mark
    written = _numerals(size)[which].tolist()
    return ["".join(written[start:end])[:-1] for start, end in pairwise(ends.tolist())]


def _sum_counts(docs: pa.Table, judged: pa.Table) -> pa.Table:
    place, count, best = (judged.column(name).to_numpy() for name in ("place", "count", "best"))
    order = np.argsort(place)
    places, times = (docs.column(name).combine_chunks() for name in ("places", "times"))
    at, links_there = order[places.flatten().to_numpy()], times.flatten().to_numpy()
    ends = np.append(0, np.cumsum(places.value_lengths().to_numpy()))
    for name, each in (("n_best", links_there * best[at]), ("count_sum", links_there * count[at])):
        docs = docs.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(each))[ends])))
    return docs.drop(["block", "places", "times"])


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the ids of a byte-level vocabulary and of a piece model line up in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
