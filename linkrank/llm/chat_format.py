"""Turns logged conversations into training text, each conversation once.

Chat services often log a conversation again after every turn.  Only the longest
log is worth keeping.  A turn's hash covers its number, role and text, and a prefix's hash is
the sum of its turns' hashes.  A log is superseded if the hash of all its turns
equals the hash of a shorter prefix of another log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns that are summed and rendered together.  Longer conversations are rendered
#: in several consecutive parts, so no conversation has to fit into one task.
PART_TURNS = 1024


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that no other log continues.

    Of logs with equal turns the one with the smallest ``conv_id`` stays.
    """
    turns = _cleaned(turns)
    sums = [F.sum(c).alias(c) for c in ("low", "high")]
    per_turn = turns.groupBy("conv_id", "part", "turn").agg(*sums)
    per_part = turns.groupBy("conv_id", "part").agg(*sums)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    before = per_part.select("conv_id", "part", *(
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("low", "high")))
    last = turns.groupBy("conv_id").agg(F.max("turn").alias("last"))
    prefixes = (per_turn.select("conv_id", "part", "turn", *(F.sum(c).over(so_far).alias(c) for c in ("low", "high")))
                .join(before, ["conv_id", "part"]).join(last, "conv_id")
                .select("turn", "last", "conv_id", *(
                    (F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("low", "high"))))
    whole = (prefixes.where("turn = last").groupBy("turn", "low", "high")
             .agg(F.min("conv_id").alias("conv_id")))
    continued = prefixes.where("turn < last").select("turn", "low", "high").distinct()
    return whole.join(continued, ["turn", "low", "high"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """Render the maximal conversations with role markers.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``part`` (0, and on for every further ``PART_TURNS`` turn
    numbers), ``n_turns`` and ``rendered``.  Joined in order of ``part``, the parts are the whole
    conversation.  Rows repeated in all four columns count once; several texts
    for one turn follow each other in order of role and text.  Turns without a number come
    last.  A null role reads ``unknown``, a null text is empty.  Markers that occur in
    a text get a space after their first character, so a text can't pose as
    another turn.
    """
    text = F.col("text")
    for marker in (opening, closing):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    line = F.concat(F.lit(opening), "role", F.lit("\n"), text, F.lit(f"{closing}\n"))
    return (_cleaned(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
            .groupBy("conv_id", "part")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", "n_turns", F.concat_ws("", F.col("lines.line")).alias("rendered")))


def _cleaned(turns: DataFrame) -> DataFrame:
    """Distinct turns without nulls, with their part and two 40-bit hashes, whose
    sums over millions of turns stay within 64 bits."""
    turns = turns.select(
        "conv_id", F.coalesce("turn", F.lit(2**62)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    return turns.withColumns({
        "part": F.floor(F.col("turn") / PART_TURNS),
        "low": F.shiftrightunsigned(F.xxhash64("turn", "role", "text"), 24),
        "high": F.shiftrightunsigned(F.xxhash64("text", "turn", "role", F.lit(1)), 24)})


def conversation_training_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer log contains, as training text."""
    return format_conversations(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
