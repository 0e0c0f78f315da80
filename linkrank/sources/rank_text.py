"""Final ranks as text: ``id<TAB>rank`` per line, no header.

Ranks print as Spark (and Java) print doubles: the shortest decimal that reads
back to the same value, switching to E-notation below 1e-3 or from 1e7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import strict_bigint, strict_double


def format_rank_lines(ranks: DataFrame) -> DataFrame:
    return ranks.select(F.concat(F.col("id").cast("string"), F.lit("\t"),
                                 F.col("rank").cast("string")).alias("line"))


def rank_sink(ranks: DataFrame, path: str, ordered: bool = True) -> None:
    """Write ``id<TAB>rank`` lines to ``path``; an existing folder is refused.

    With ``ordered`` the lines are sorted by id compared as text, and the part
    files, read in name order, follow that order.
    """
    frame = ranks.orderBy(F.col("id").cast("string")) if ordered else ranks
    format_rank_lines(frame).write.mode("errorifexists").text(path)


def read_rank_text(spark: SparkSession, path: str) -> DataFrame:
    """``id, rank`` from ``id<TAB>rank`` text files."""
    lines = spark.read.option("lineSep", "\n").text(path)
    key = F.substring_index(F.col("value"), "\t", 1)
    value = F.substring_index(F.col("value"), "\t", -1)
    return lines.where(F.col("value") != "").select(strict_bigint(key).alias("id"),
                                                    strict_double(value).alias("rank"))
