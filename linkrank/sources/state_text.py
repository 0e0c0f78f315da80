"""Saved ranking state as text: ``ID<TAB>ID RANK true T1 T2 ... `` per line.

The id appears twice, the rank is a decimal or E-notation number, the tag is
``true``, and every token after the tab is followed by exactly one space, so a
dangling vertex's line ends in ``true ``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import INT_TOKEN, strict_bigint, strict_double

#: Audit reasons, in the order the checks run; a line reports the first failure.
STATE_REASONS = ("no_final_space", "shape", "id_mismatch", "bad_rank", "bad_tag", "bad_target")

#: Both ids, the rank and the tag.  The targets behind them are split, not matched:
#: a pattern that repeats once per target overflows the stack on long lines.
_HEAD = r"\A(\S+)\t(\S+) (\S+) (\S+) "


def parse_state_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``rank``, ``adj`` and ``reason`` to a frame of state lines.

    ``reason`` is null for a valid line, else the first failing check of
    :data:`STATE_REASONS`; the parsed columns are set only on valid lines and
    ``adj`` keeps the written order, repeats included.
    """
    line = F.col(line_col)
    head, key_id, body_id, rank_text, tag = [F.regexp_extract(line, _HEAD, i) for i in range(5)]
    rest = F.substring(line, F.length(head) + 1, F.length(line))
    tokens = F.split(rest, " ", -1)
    targets = F.slice(tokens, F.lit(1), F.size(tokens) - 1)
    well_shaped = (head != "") & F.forall(targets, lambda t: t.rlike(r"\A\S+\z"))
    id1, id2 = strict_bigint(key_id), strict_bigint(body_id)
    rank = strict_double(rank_text)
    targets_ok = F.forall(targets, lambda t: t.rlike(INT_TOKEN) & t.try_cast("bigint").isNotNull())
    reason = (F.when(~line.endswith(" "), F.lit("no_final_space"))
              .when(~well_shaped, F.lit("shape"))
              .when(id1.isNull() | id2.isNull() | (id1 != id2), F.lit("id_mismatch"))
              .when(rank.isNull(), F.lit("bad_rank"))
              .when(tag != "true", F.lit("bad_tag"))
              .when(~targets_ok, F.lit("bad_target")))
    return (lines.withColumn("reason", reason)
            .withColumn("id", F.when(F.col("reason").isNull(), id1))
            .withColumn("rank", F.when(F.col("reason").isNull(), rank))
            .withColumn("adj", F.when(F.col("reason").isNull(),
                                      F.transform(targets, lambda t: t.cast("bigint")))))


def state_lines_audit(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines a restart cannot trust, with every input column and ``reason``."""
    keep = list(lines.columns)
    return parse_state_lines(lines, line_col).where(F.col("reason").isNotNull()).select(*keep, "reason")


def node_state_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id, rank, adj`` per line, failing with an error quoting a damaged line."""
    parsed = parse_state_lines(lines, line_col)
    guard = F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("damaged state line ("), F.col("reason"),
                                          F.lit("): "), F.col(line_col))))
    return (parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
            .select("id", "rank", "adj"))


def trusted_state(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(state, quarantine)`` for a restart.

    Valid lines that repeat exactly count once.  An id with two different valid
    lines cannot be trusted: all its lines move to the quarantine with reason
    ``conflict``.  ``state`` is ``id, rank, adj``; ``quarantine`` holds the
    input columns and ``reason``.
    """
    keep = list(lines.columns)
    parsed = parse_state_lines(lines, line_col)
    valid = parsed.where(F.col("reason").isNull())
    per_id = valid.groupBy("id").agg(F.countDistinct(F.col(line_col)).alias("versions"),
                                     F.first("rank").alias("rank"), F.first("adj").alias("adj"))
    state = per_id.where(F.col("versions") == 1).select("id", "rank", "adj")
    conflicts = per_id.where(F.col("versions") > 1).select("id")
    bad = parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
    clash = valid.join(conflicts, "id", "left_semi").select(*keep, F.lit("conflict").alias("reason"))
    return state, bad.unionByName(clash)


def format_state_lines(state: DataFrame) -> DataFrame:
    """``line`` per vertex of an ``id, rank, adj`` frame, in the saved-state
    format; ranks print in Java notation (``1.0``, ``1.5E-4``)."""
    targets = F.when(F.size("adj") > 0,
                     F.concat(F.array_join(F.col("adj").cast("array<string>"), " "), F.lit(" "))
                     ).otherwise(F.lit(""))
    idt = F.col("id").cast("string")
    return state.select(F.concat(idt, F.lit("\t"), idt, F.lit(" "), F.col("rank").cast("string"),
                                 F.lit(" true "), targets).alias("line"))


def node_state_sink(state: DataFrame, path: str) -> None:
    """Write the state as text lines into ``path``, which must not exist yet."""
    format_state_lines(state).write.mode("errorifexists").text(path)
