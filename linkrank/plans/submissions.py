"""Runs every accepted submission of the ranking program.

Submissions over the same input folder share one graph and its rounds: there is one ranking
per ``alpha``, all advance together, each to the largest number of rounds asked of it,
and each submission takes its ranks after its own.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import engine, rank, shared_rounds
from linkrank.plans.arguments import job_args_check
from linkrank.plans.jobs import refuse_existing
from linkrank.session import fresh_output_dir
from linkrank.sources import edge_text, rank_text, tables


def run_submissions(args: DataFrame, lines: DataFrame, out_path: str) -> DataFrame:
    """Rank the edge lines below each accepted submission's ``in_path`` with its own
    arguments: ``run_id, id, rank``, above its threshold.

    ``out_path`` must be new.  It gets ``runs/{run_id}`` with each run's id-ordered
    text lines, ``table`` with all rows, ``parsed`` with the edges read, and ``problems`` (``run_id, problem``)
    with every submission that was rejected, failed on a malformed line or found no lines.
    Such a submission has no other output and stops no other one.
    """
    spark = args.sparkSession
    refuse_existing(spark, out_path)
    table = f"{out_path}/table"
    spark.createDataFrame([], "run_id BIGINT, id BIGINT, rank DOUBLE").write.parquet(table)
    checked = job_args_check(args).join(args.select("run_id", "in_path"), "run_id").collect()
    problems = [(run.run_id, f"rejected: {run.reason}") for run in checked if not run.accepted]
    folders = defaultdict(list)
    for run in checked:
        if run.accepted:
            folders[run.in_path].append(run)

    def save(run: Row, ranks: DataFrame) -> None:
        above = rank.rank_threshold(ranks, run.threshold_value)
        rank_text.rank_sink(above, f"{out_path}/runs/{run.run_id}")
        (above.select(F.lit(run.run_id).cast("long").alias("run_id"), "id", "rank")
         .write.mode("append").parquet(table))

    parsed = parse_by_folder(lines, list(folders), f"{out_path}/parsed")
    for number, runs in enumerate(folders.values()):
        below = parsed.where(F.col("folder") == number)
        bad = below.where("reason IS NOT NULL").orderBy("line").first()
        if bad:
            problems += [(run.run_id, f"failed: malformed edge line ({bad.reason}): {bad.line}") for run in runs]
            continue
        graph = engine.build_graph(below.select("src", "dst"))
        if graph.n:
            _rank_all(graph, runs, save)
        else:
            problems += [(run.run_id, "no edge lines") for run in runs]
        graph.release()
    spark.createDataFrame(problems, "run_id BIGINT, problem STRING").write.parquet(f"{out_path}/problems")
    return spark.read.parquet(table)


def parse_by_folder(lines: DataFrame, folders: list[str], out: str) -> DataFrame:
    """Parse the edge lines once and store them in ``out`` by the folder they are for:
    ``src, dst, reason, line, folder``, the last as a position in ``folders``.

    Malformed lines have a ``reason`` and keep their ``line``; blank ones are left out.
    A line below two of the folders is stored for both."""
    found = F.array_compact(F.array(*(
        F.when(F.startswith(F.col("file"), F.lit(f"{path}/")), F.lit(number)) for number, path in enumerate(folders))))
    (edge_text.parse_edge_lines(lines).where("NOT reason <=> 'blank'")
     .select("src", "dst", "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
             F.explode(found.cast("array<int>")).alias("folder"))
     .write.partitionBy("folder").parquet(out))
    return lines.sparkSession.read.schema(
        "src BIGINT, dst BIGINT, reason STRING, line STRING, folder INT").parquet(out)


def _rank_all(graph: engine.LinkGraph, runs: list[Row], save) -> None:
    """Call ``save`` with every run and its final ranks."""
    rounds = defaultdict(int)
    for run in runs:
        if run.iterations_value == 0:
            save(run, rank.pagerank(graph, run.alpha_value, 0))
        else:
            rounds[run.alpha_value] = max(rounds[run.alpha_value], run.iterations_value)
    if not rounds:
        return
    alphas = list(rounds)
    for number, ranks in shared_rounds.ranks_by_round(graph, alphas, list(rounds.values())):
        for run in runs:
            if run.iterations_value == number:
                save(run, ranks.select("id", F.col(f"rank_{alphas.index(run.alpha_value)}").alias("rank")))


def submitted_runs_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Run the submissions in ``job_args`` over the checked edge lines."""
    return run_submissions(tables.job_args(spark, folder), tables.edge_lines(spark, folder, "clean_edge_lines"),
                           out_path or fresh_output_dir(spark, "submitted-runs"))
