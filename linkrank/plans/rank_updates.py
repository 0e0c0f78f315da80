"""Keeps saved ranks current while the crawl goes on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import engine, push
from linkrank.operators.fetches import latest_fetch_rows
from linkrank.session import fresh_output_dir
from linkrank.sources import tables

CRAWL_UPDATE = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def save_ranks(ranks: DataFrame, name: str) -> DataFrame:
    """Store ranks with what the next update needs to start from them, and read them back."""
    path = fresh_output_dir(ranks.sparkSession, name)
    ranks.write.parquet(path)
    return ranks.sparkSession.read.parquet(path)


def update_ranks(saved: DataFrame, rows: DataFrame, since: dt.datetime, alpha: float) -> DataFrame:
    """Saved ranks brought up to date with the link rows ingested from ``since`` on.

    Only pages with such rows can have other links now, so only their links are compared
    with the ones before."""
    touched = rows.where(F.col("ingested_at") >= F.lit(since)).select("src").distinct()
    of_touched = rows.join(touched, "src", "left_semi")
    before, after = (latest_fetch_rows(part).select("src", "dst")
                     for part in (of_touched.where(F.col("ingested_at") < F.lit(since)), of_touched))
    change = push.changed_residuals(saved, before, after, alpha)
    graph = engine.build_graph(latest_fetch_rows(rows).select("src", "dst"))
    updated = push.settle(graph, alpha, saved, change)
    graph.release()
    return updated


def rank_push_update(spark: SparkSession, folder: str, since: dt.datetime = CRAWL_UPDATE,
                     alpha: float = 0.1) -> DataFrame:
    """Ranks over each page's latest fetch, brought up to date after a crawl update from
    the ranks saved before it: ``id, rank``, within 1 % of the exact ranks."""
    rows = tables.links(spark, folder).select("link_id", "src", "dst", "fetched_at", "ingested_at")
    old = engine.build_graph(latest_fetch_rows(rows.where(F.col("ingested_at") < F.lit(since))).select("src", "dst"))
    saved = save_ranks(push.settle(old, alpha), "ranks-before-update")
    old.release()
    return save_ranks(update_ranks(saved, rows, since, alpha), "ranks-after-update").select("id", "rank")
