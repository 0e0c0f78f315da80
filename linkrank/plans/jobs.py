"""The ranking program and its phases as batch jobs, files in and files out.

``rank_job`` is the whole program: edge-list text in, ``id<TAB>rank`` lines
above a threshold out, ordered by id as text.  Its arguments are validated
before anything is read, an existing output folder is refused before any work,
and every failure (a malformed line included) surfaces while ranking, before
the output folder is created.

Run it with ``python -m linkrank.plans.jobs ALPHA ITERATIONS THRESHOLD IN OUT``, or
ship the package with ``spark-submit --py-files linkrank.zip linkrank/plans/jobs.py ...``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import engine, graph as g, rank
from linkrank.plans.arguments import parse_job_args
from linkrank.session import path_exists
from linkrank.sources import edge_text, rank_text, state_text


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if p and path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def rank_lines(lines: DataFrame, alpha: float, iterations: int, threshold: float,
               out_path: str, line_col: str = "line") -> DataFrame:
    """Rank an edge list given as text lines; write the ranks strictly above
    ``threshold`` to ``out_path`` and return them (read from the written ranks'
    checkpoint).  Fails, quoting a line, on any malformed line."""
    spark = lines.sparkSession
    refuse_existing(spark, out_path)
    graph = engine.build_graph(edge_text.edge_list_scan(lines, line_col))
    ranks = rank.rank_threshold(rank.pagerank(graph, alpha, iterations), threshold)
    rank_text.rank_sink(ranks, out_path)
    graph.release()
    return ranks


def rank_lines_quarantine(lines: DataFrame, alpha: float, iterations: int, threshold: float,
                          out_path: str, quarantine_path: str, line_col: str = "line") -> DataFrame:
    """Like :func:`rank_lines`, but malformed lines are written to a Parquet
    quarantine (every input column plus ``reason``) instead of failing."""
    spark = lines.sparkSession
    refuse_existing(spark, out_path, quarantine_path)
    good, bad = edge_text.split_edge_lines(lines, line_col)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    graph = engine.build_graph(good.select("src", "dst"))
    ranks = rank.rank_threshold(rank.pagerank(graph, alpha, iterations), threshold)
    rank_text.rank_sink(ranks, out_path)
    graph.release()
    return ranks


def rank_job(spark: SparkSession, alpha: str, iterations: str, threshold: str, in_path: str,
             out_path: str) -> DataFrame:
    """The whole program over a folder of edge-list text files."""
    a, k, t = parse_job_args(alpha, iterations, threshold, in_path, out_path)
    refuse_existing(spark, out_path)
    return rank_lines(edge_text.read_text_lines(spark, in_path), a, k, t, out_path)


def build_state(pairs: DataFrame, out_path: str) -> tuple[DataFrame, int]:
    """The graph-building phase alone: write the adjacency state with
    placeholder ranks as state text lines, and return it with the vertex count."""
    refuse_existing(pairs.sparkSession, out_path)
    state = g.adjacency_list(pairs).checkpoint(eager=True)
    state_text.node_state_sink(state, out_path)
    return state, state.count()


def resume_state(lines: DataFrame, alpha: float, rounds: int, out_path: str,
                 quarantine_path: str, line_col: str = "line") -> DataFrame:
    """Continue a stopped run from saved state lines for ``rounds`` more rounds.

    Damaged lines and ids with conflicting lines go to a Parquet quarantine.
    Ranks start at the saved values; targets without a line of their own start
    at 0 with no out-links, and N counts them.  The new state (rank and the
    same adjacency) is written in the state text format; the input is only read.
    """
    spark = lines.sparkSession
    refuse_existing(spark, out_path, quarantine_path)
    state, quarantine = state_text.trusted_state(lines, line_col)
    state = state.checkpoint(eager=True)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    pairs = state.select(F.col("id").alias("src"), F.explode("adj").alias("dst"))
    graph = engine.build_graph(pairs, no_edge_id=None,
                               extra_vertices=state.select("id"),
                               init=state.select("id", F.col("rank").alias("init")))
    ranks = rank.pagerank(graph, alpha, rounds)
    lists = state.select("id", "adj")
    new_state = ranks.join(lists, "id", "left").select(
        "id", "rank", F.coalesce(F.col("adj"), F.array().cast("array<bigint>")).alias("adj"))
    state_text.node_state_sink(new_state, out_path)
    return ranks


def main(argv: list[str]) -> int:
    if len(argv) != 5:
        print("usage: linkrank.plans.jobs ALPHA ITERATIONS THRESHOLD IN_PATH OUT_PATH",
              file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    rank_job(spark, *argv)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
