"""Streaming jobs run over a folder of tables until the available rows are in.

Each function streams a table with an available-now trigger, waits for the
stream to drain, and returns the job's durable result read back.  Output and
checkpoint folders are new folders under the session's checkpoint folder;
restarting a job on the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import fresh_output_dir
from linkrank.streaming import links as s


def _drain(query) -> None:
    query.awaitTermination()


def link_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "link-ingest")
    _drain(s.start_link_ingest(s.table_stream(spark, folder, "links"), f"{base}/edges",
                               f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/edges")


def stream_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "degrees")
    _drain(s.start_degree_counts(s.table_stream(spark, folder, "links"), f"{base}/counts",
                                 f"{base}/checkpoint", available_now=True))
    return s.read_latest(spark, f"{base}/counts", ["id"]).select("id", "out_degree", "in_degree")


def stream_first_seen_pages(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "first-seen")
    _drain(s.start_first_seen(s.table_stream(spark, folder, "links"), f"{base}/seen",
                              f"{base}/checkpoint", available_now=True))
    return s.read_latest(spark, f"{base}/seen", ["id"]).select("id", "first_ingested_at")


def stream_late_links(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "late-links")
    _drain(s.start_late_links(s.table_stream(spark, folder, "links"), f"{base}/late",
                              f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/late")


def stream_links_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "per-hour")
    _drain(s.start_links_per_hour(s.table_stream(spark, folder, "links"), f"{base}/counts",
                                  f"{base}/links", f"{base}/checkpoint", available_now=True))
    return s.read_links_per_hour(spark, f"{base}/counts")


def stream_edge_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "edge-ingest")
    _drain(s.start_edge_lines_ingest(s.table_stream(spark, folder, "edge_lines"), f"{base}/edges",
                                     f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/edges").select("file", "line_no", "src", "dst")


def stream_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_output_dir(spark, "rank-refresh")
    _drain(s.start_rank_refresh(s.table_stream(spark, folder, "links"), f"{base}/links",
                                f"{base}/ranks", f"{base}/checkpoint", available_now=True))
    return s.read_latest(spark, f"{base}/ranks", ["id"]).select("id", F.col("rank"))
