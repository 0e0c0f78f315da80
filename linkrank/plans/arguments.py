"""Validation of ranking-job arguments, before any data is read.

A submission carries ``alpha`` (jump probability), ``iterations``,
``threshold``, ``in_path`` and ``out_path`` as typed text.  The same rules
apply to one submission on the command line (:func:`parse_job_args`) and to a
table of submissions (:func:`job_args_check`).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.text import DECIMAL_NUMBER, matches_fully, trim_space

ITERATIONS_TEXT = r"[+-]?[0-9]+"
MAX_ITERATIONS = 2147483647
REASONS = ("alpha", "iterations", "threshold", "in_path", "out_path")


def parse_job_args(alpha: str, iterations: str, threshold: str, in_path: str,
                   out_path: str) -> tuple[float, int, float]:
    """Parsed ``(alpha, iterations, threshold)``; raises ``ValueError`` naming
    the first argument that fails."""
    a = (alpha or "").strip()
    if not re.fullmatch(DECIMAL_NUMBER, a) or not 0.0 <= float(a) <= 1.0:
        raise ValueError(f"alpha must be a number in [0, 1], got {alpha!r}")
    k = iterations or ""
    if not re.fullmatch(ITERATIONS_TEXT, k) or not 0 <= int(k) <= MAX_ITERATIONS:
        raise ValueError(f"iterations must be an integer from 0 to {MAX_ITERATIONS}, got {iterations!r}")
    t = (threshold or "").strip()
    if not re.fullmatch(DECIMAL_NUMBER, t) or not math.isfinite(float(t)):
        raise ValueError(f"threshold must be a finite number, got {threshold!r}")
    if not in_path:
        raise ValueError("in_path must not be empty")
    if not out_path or out_path == in_path:
        raise ValueError("out_path must be given and differ from in_path")
    return float(a), int(k), float(t)


def _decimal(text):
    trimmed = trim_space(text)
    value = trimmed.try_cast("double")
    return F.when(matches_fully(trimmed, DECIMAL_NUMBER), value)


def job_args_check(args: DataFrame) -> DataFrame:
    """One row per submission: ``run_id, accepted, reason, alpha_value,
    iterations_value, threshold_value``.

    ``reason`` is the first failing of alpha, iterations, threshold, in_path and
    out_path.  An ``out_path`` fails when it is missing, equals ``in_path`` or
    was already taken by an earlier (by ``submitted_at``, then ``run_id``)
    accepted submission; the earliest submission that passes every other check
    takes a folder, so acceptance needs no recursion.
    """
    alpha = _decimal(F.col("alpha"))
    alpha_ok = alpha.isNotNull() & (alpha >= 0) & (alpha <= 1)
    iters_text = F.col("iterations")
    iters = iters_text.try_cast("decimal(38,0)")
    iters_ok = (matches_fully(iters_text, ITERATIONS_TEXT) & iters.isNotNull()
                & (iters >= 0) & (iters <= MAX_ITERATIONS))
    thr = _decimal(F.col("threshold"))
    thr_ok = thr.isNotNull() & ~F.isnan(thr) & (F.abs(thr) < F.lit(float("inf")))
    in_ok = F.col("in_path").isNotNull() & (F.col("in_path") != "")
    out_basic = F.col("out_path").isNotNull() & (F.col("out_path") != F.col("in_path"))
    checked = args.select(
        "run_id", "submitted_at", "out_path",
        F.coalesce(alpha_ok, F.lit(False)).alias("alpha_ok"),
        F.coalesce(iters_ok, F.lit(False)).alias("iterations_ok"),
        F.coalesce(thr_ok, F.lit(False)).alias("threshold_ok"),
        F.coalesce(in_ok, F.lit(False)).alias("in_path_ok"),
        F.coalesce(out_basic, F.lit(False)).alias("out_basic_ok"),
        alpha.alias("alpha_v"), iters.alias("iterations_v"), thr.alias("threshold_v"))
    others = (F.col("alpha_ok") & F.col("iterations_ok") & F.col("threshold_ok")
              & F.col("in_path_ok") & F.col("out_basic_ok"))
    # Submissions sharing an out_path are few (one per folder name), so this
    # window per folder holds a handful of rows.
    order = Window.partitionBy("out_path").orderBy("submitted_at", "run_id")
    earlier_taker = F.max(F.when(others, 1)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    out_ok = F.col("out_basic_ok") & earlier_taker.isNull()
    reason = (F.when(~F.col("alpha_ok"), "alpha").when(~F.col("iterations_ok"), "iterations")
              .when(~F.col("threshold_ok"), "threshold").when(~F.col("in_path_ok"), "in_path")
              .when(~out_ok, "out_path"))
    return checked.select(
        "run_id", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(F.col("alpha_ok"), F.col("alpha_v")).alias("alpha_value"),
        F.when(F.col("iterations_ok"), F.col("iterations_v").cast("int")).alias("iterations_value"),
        F.when(F.col("threshold_ok"), F.col("threshold_v")).alias("threshold_value"))
