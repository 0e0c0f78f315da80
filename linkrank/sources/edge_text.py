"""Edge-list text: ``src dst [ignored ...]`` per line.

Lines are split on runs of white space; blank lines are skipped and tokens
after the second are ignored.  A line is malformed when it has one token
(``too_few_tokens``), when either of its first two tokens is not an optional
minus sign and base-10 digits (``not_integer``), or when such a token does not
fit a signed 64-bit integer (``out_of_range``).  Ids are numbers, so ``0123``
and ``123`` are one vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.text import first_token, is_int_token, second_token, strict_bigint

EDGE_REASONS = ("too_few_tokens", "not_integer", "out_of_range")


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``src``, ``dst`` and ``reason`` to a frame of text lines.

    ``reason`` is null for a good line, ``'blank'`` for a line without tokens
    and one of :data:`EDGE_REASONS` for a malformed line; ``src`` and ``dst``
    are set only on good lines.
    """
    line = F.col(line_col)
    t1, t2 = first_token(line), second_token(line)
    v1, v2 = strict_bigint(t1), strict_bigint(t2)
    reason = (F.when(t1 == "", F.lit("blank"))
              .when(t2 == "", F.lit("too_few_tokens"))
              .when(~is_int_token(t1) | ~is_int_token(t2), F.lit("not_integer"))
              .when(v1.isNull() | v2.isNull(), F.lit("out_of_range")))
    return (lines.withColumn("reason", reason)
            .withColumn("src", F.when(F.col("reason").isNull(), v1))
            .withColumn("dst", F.when(F.col("reason").isNull(), v2)))


def _malformed(reason):
    return reason.isNotNull() & (reason != "blank")


def edge_list_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src, dst`` per non-blank line, failing on any malformed line.

    The check is a filter that raises, so it runs inside the scan's own stage
    and cannot be pruned away by a later projection; the error quotes the
    offending line.
    """
    parsed = parse_edge_lines(lines, line_col)
    guard = F.when(_malformed(F.col("reason")),
                   F.raise_error(F.concat(F.lit("malformed edge line ("), F.col("reason"),
                                          F.lit("): "), F.col(line_col))))
    checked = parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    return checked.where(F.col("reason").isNull()).select("src", "dst")


def split_edge_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(edges, quarantine)``: good lines as ``src, dst`` plus every other
    input column, and malformed lines with every input column and ``reason``.
    Blank lines go to neither."""
    parsed = parse_edge_lines(lines, line_col)
    keep = [c for c in lines.columns]
    edges = parsed.where(F.col("reason").isNull()).select(*keep, "src", "dst")
    quarantine = parsed.where(_malformed(F.col("reason"))).select(*keep, "reason")
    return edges, quarantine


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file, line_no, line``.

    Only ``\\n`` ends a line, so a carriage return stays part of its line.
    Line numbers are exact and per file: each input split numbers its own lines
    and is shifted by the line counts of the earlier splits of the same file
    (one small count per split is aggregated), so no file is read in one task.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
                   F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line")))
    splits = raw.groupBy("file", "block").agg(F.min("seq").alias("first_seq"),
                                              F.count(F.lit(1)).alias("lines"))
    # one row per input split, so this window is small even for huge files
    before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "block", "first_seq",
                           F.coalesce(before, F.lit(0)).alias("lines_before"))
    return (raw.join(splits, ["file", "block"])
            .select("file", (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1)
                    .alias("line_no"), "line"))
