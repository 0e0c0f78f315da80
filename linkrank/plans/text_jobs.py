"""Text formats and the file-writing jobs, over a folder of Parquet tables.

Jobs that write files put them in a new folder under the session's checkpoint
folder (a shared location on a cluster) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g, rank
from linkrank.plans import arguments, jobs
from linkrank.plans.rank_runs import ALPHA, ROUNDS, link_graph
from linkrank.session import fresh_output_dir
from linkrank.sources import edge_text, rank_text, state_text, tables


def edge_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``src, dst`` of every checked edge line; fails quoting a malformed line."""
    return edge_text.edge_list_scan(tables.edge_lines(spark, folder, "clean_edge_lines"))


def edge_lines_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Split edge lines into an edge table (``{out}/edges``) and a quarantine
    (``{out}/quarantine``); returns the quarantine ``file, line_no, line, reason``."""
    out = out_path or fresh_output_dir(spark, "edge-lines")
    jobs.refuse_existing(spark, out)
    good, bad = edge_text.split_edge_lines(tables.edge_lines(spark, folder))
    good.select("file", "line_no", "src", "dst").write.parquet(f"{out}/edges")
    bad.select("file", "line_no", "line", "reason").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def node_state_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``id, rank, adj`` per saved-state line; fails quoting a damaged line."""
    return state_text.node_state_scan(tables.state_lines(spark, folder, "clean_state_lines"))


def state_lines_audit(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, file, reason`` of every state line a restart cannot trust."""
    return state_text.state_lines_audit(tables.state_lines(spark, folder)).select(
        "line_id", "file", "reason")


def node_state_sink(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the link graph's state (placeholder ranks) as state text lines and
    return the written ``line`` values."""
    out = out_path or fresh_output_dir(spark, "state")
    state_text.node_state_sink(g.adjacency_list(tables.graph_links(spark, folder)), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def rank_sink(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write one-round ranks as ``id<TAB>rank`` text and return them parsed back."""
    out = out_path or fresh_output_dir(spark, "ranks")
    rank_text.rank_sink(rank.pagerank(link_graph(spark, folder), ALPHA, 1), out)
    return rank_text.read_rank_text(spark, out)


def saved_state_ranks(spark: SparkSession, folder: str, threshold: float = 0.0,
                      out_path: str | None = None) -> DataFrame:
    """Export ``id, rank`` above ``threshold`` from saved state lines, as the
    program's last step run on a checkpoint: damaged lines go to
    ``{out}/quarantine``, ranks to ``{out}/ranks`` as id-ordered text."""
    out = out_path or fresh_output_dir(spark, "saved-ranks")
    jobs.refuse_existing(spark, out)
    state, quarantine = state_text.trusted_state(tables.state_lines(spark, folder))
    quarantine.write.parquet(f"{out}/quarantine")
    rank_text.rank_sink(rank.rank_threshold(state.select("id", "rank"), threshold), f"{out}/ranks")
    return rank_text.read_rank_text(spark, f"{out}/ranks")


def rank_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The whole program over the checked edge lines (alpha 0.1, 10 rounds, threshold 0)."""
    out = out_path or fresh_output_dir(spark, "rank-job")
    arguments.parse_job_args(str(ALPHA), str(ROUNDS), "0", folder, out)
    jobs.rank_lines(tables.edge_lines(spark, folder, "clean_edge_lines"), ALPHA, ROUNDS, 0.0, out)
    return rank_text.read_rank_text(spark, out)


def rank_job_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The whole program, setting malformed lines aside instead of failing."""
    out = out_path or fresh_output_dir(spark, "rank-job")
    jobs.rank_lines_quarantine(tables.edge_lines(spark, folder).select("file", "line_no", "line"),
                               ALPHA, ROUNDS, 0.0, f"{out}/ranks", f"{out}/quarantine")
    return rank_text.read_rank_text(spark, f"{out}/ranks")


def graph_build_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Build and save the adjacency state; ``id, rank, adj, n``."""
    out = out_path or fresh_output_dir(spark, "graph")
    state, n = jobs.build_state(tables.graph_links(spark, folder), out)
    return state.withColumn("n", F.lit(n).cast("long"))


def rank_links_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rank the link table; write the ranks above 0 as a Parquet table
    (``{out}/table``) and as id-ordered text (``{out}/text``)."""
    out = out_path or fresh_output_dir(spark, "rank-links")
    jobs.refuse_existing(spark, out)
    ranks = rank.rank_threshold(rank.pagerank(link_graph(spark, folder), ALPHA, ROUNDS), 0.0)
    ranks.write.parquet(f"{out}/table")
    rank_text.rank_sink(ranks, f"{out}/text")
    return spark.read.parquet(f"{out}/table")


def rank_resume_job(spark: SparkSession, folder: str, rounds: int = 4,
                    out_path: str | None = None) -> DataFrame:
    """Resume a stopped run from the saved state lines for four more rounds."""
    out = out_path or fresh_output_dir(spark, "resume")
    return jobs.resume_state(tables.state_lines(spark, folder), ALPHA, rounds,
                             f"{out}/state", f"{out}/quarantine")


def job_args_check(spark: SparkSession, folder: str) -> DataFrame:
    return arguments.job_args_check(tables.job_args(spark, folder))

