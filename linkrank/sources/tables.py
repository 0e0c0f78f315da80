"""Readers for the crawl tables, one Parquet table per name in a folder.

Each reader selects only the columns its callers use, so the Parquet scan
prunes the rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINK_COLUMNS = ("link_id", "src", "dst", "anchor", "rel", "fetched_at", "ingested_at")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def links(spark: SparkSession, folder: str) -> DataFrame:
    """Raw link rows as ingested, replays included."""
    return read_table(spark, folder, "links").select(*LINK_COLUMNS)


def distinct_links(rows: DataFrame) -> DataFrame:
    """One row per link id.

    Rows sharing a link id are exact replays, so any copy will do.  The
    de-duplication shuffles on ``link_id`` only; link ids are near-unique, so
    the shuffle is even no matter how skewed sources or targets are, and
    partial aggregation drops replays inside each map task first.
    """
    return rows.dropDuplicates(["link_id"])


def graph_links(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` of every distinct link id: the input of the link graph,
    with no-link marker rows still present.

    Replays share their ends too, so they meet when rows are dealt by those.  Counting
    the links between two pages then needs no further shuffle."""
    rows = links(spark, folder).select("link_id", "src", "dst").repartition("src", "dst")
    return rows.dropDuplicates(["src", "dst", "link_id"]).select("src", "dst")


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vertices")


def edge_lines(spark: SparkSession, folder: str, name: str = "edge_lines") -> DataFrame:
    """Lines of edge-list files; ``clean_edge_lines`` holds files checked before delivery."""
    return read_table(spark, folder, name).select("line_id", "file", "line_no", "line")


def state_lines(spark: SparkSession, folder: str, name: str = "state_lines") -> DataFrame:
    """Lines of a saved state; ``clean_state_lines`` comes from a writer that finished."""
    return read_table(spark, folder, name).select("line_id", "file", "line")


def topic_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_pages").select("topic", "node_id", "weight")


def job_args(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_args")


def utc_wall_clock(ts_col: str):
    """The timestamp shifted so that its wall clock in the session time zone is
    its UTC wall clock; dates, months and hours taken from it are UTC ones."""
    return F.to_utc_timestamp(F.col(ts_col), F.current_timezone())


def utc_date(ts_col: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts_col))
