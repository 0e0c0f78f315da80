"""Spreads records over shards by rendezvous hashing, and numbers them gaplessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Each shard's rows are numbered in so many pieces, so no shard is one task.
PIECES = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins ``key``.

    Every shard draws an exponential waiting time from a hash of the key and its own
    number, divided by its weight; the shortest wait wins.  A shard's share of keys
    is its share of the weights.  A new shard only takes keys, it never moves one
    between two old shards.  All null keys go to one shard.
    """
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_rows(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each ``group``.

    Rows are counted per group and piece of the key's hash; a piece's rows are then
    numbered on from the rows before it.  The table of counts has at most ``PIECES``
    rows per group.  ``group`` must have few values, as shards do.
    """
    piece = F.pmod(F.xxhash64(F.col(key), F.lit("piece")), F.lit(PIECES))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.select(group, piece.alias("_piece")).groupBy(group, "_piece").count()
               .select(F.col(group).alias("_group"), F.col("_piece").alias("_of"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(key))
    return (rows.withColumn("_piece", piece)
            .join(F.broadcast(offsets), (F.col(group) == F.col("_group")) & (F.col("_piece") == F.col("_of")))
            .withColumn(name, F.col("_before") + place - 1)
            .drop("_piece", "_group", "_of", "_before"))


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Place every document by its ``doc_id`` alone.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``size`` (the text's UTF-8 bytes plus one), ``text_crc32``
    (a null text counts as empty), ``shard``, ``slot`` (numbers the shard's rows from
    0 without gaps) and ``grown_shard``, where the document would lie with one more
    shard of average weight.  Repeated rows stay, each with its own slot.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    average = sum(weights) / len(weights)
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, average]).alias("grown_shard"))
    return number_rows(placed, "shard", "doc_id", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over eight equal shards, placed by key."""
    return (shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), [1.0] * 8)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), "grown_shard"))
