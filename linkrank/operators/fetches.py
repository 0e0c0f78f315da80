"""The current link graph: each page's links as seen by its latest fetch.

A fetch is a ``(src, fetched_at)`` pair; re-fetching a page lists its links
again, possibly changed.  The current-links table keeps, per page, the rows of
its newest fetch only.  Merging a new batch keeps whichever fetch is newer per
page and unites the rows of equal fetches, so applying batches in any order or
grouping gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_fetch_rows(rows: DataFrame) -> DataFrame:
    """Distinct-link rows (``link_id, src, dst, fetched_at, ...``) of each
    page's latest fetch; rows without a fetch time are ignored.

    The newest time per page comes from an aggregation (partial aggregation
    absorbs pages with very many rows) and is matched back by a semi-join on
    ``(src, fetched_at)``.  Replays can't change it, so they are dropped last, when
    only rows of latest fetches are left to shuffle."""
    rows = rows.where(F.col("fetched_at").isNotNull())
    latest = rows.groupBy("src").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(latest, ["src", "fetched_at"], "left_semi").dropDuplicates(["link_id"])


def merge_current_links(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current-links table after a batch: a newer fetch of a page replaces
    its rows, an older one never does, and rows of the same fetch unite."""
    return latest_fetch_rows(current.unionByName(batch.select(*current.columns)))


def store_merged(batch: DataFrame, current: str | None, target: str) -> str:
    """Merge ``batch`` into the current-links table stored in ``current`` (None: there
    is none yet) and store the result in the new folder ``target``, which is returned.
    The old table stays as it is, so its readers and a failed merge never see half a table."""
    batch = batch.select("link_id", "src", "dst", "fetched_at")
    merged = (latest_fetch_rows(batch) if current is None else
              merge_current_links(batch.sparkSession.read.parquet(current), batch))
    merged.write.parquet(target)
    return target


def current_adjacency(current: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """``id, fetched_at, adj, n_links`` per page of a current-links table: the
    ascending targets of its latest fetch (repeats kept, marker rows dropped)."""
    target = F.when(F.col("dst") != F.lit(no_edge_id), F.col("dst")) if no_edge_id is not None \
        else F.col("dst")
    grouped = current.groupBy(F.col("src").alias("id"), "fetched_at").agg(
        F.sort_array(F.collect_list(target)).alias("adj"))
    return grouped.select("id", "fetched_at", "adj", F.size("adj").cast("int").alias("n_links"))


def link_periods(rows: DataFrame) -> DataFrame:
    """``src, dst, links, held_from, held_until`` of every link that a fetch saw.

    What a fetch saw holds from then until the page's next fetch, and for good
    (``held_until`` null) after its last.  A fetch without links, which leaves only marker rows,
    ends the one before as well.  ``rows`` may hold replays and come in any order;
    those without a fetch time are ignored."""
    rows = (rows.where("fetched_at IS NOT NULL").select("link_id", "src", "dst", "fetched_at")
            .dropDuplicates(["link_id"]))
    until = F.lead("fetched_at").over(Window.partitionBy("src").orderBy("fetched_at"))
    fetches = rows.select("src", "fetched_at").distinct().withColumn("held_until", until)
    return (rows.where("dst <> -1").groupBy("src", "dst", "fetched_at").agg(F.count(F.lit(1)).alias("links"))
            .join(fetches, ["src", "fetched_at"])
            .select("src", "dst", "links", F.col("fetched_at").alias("held_from"), "held_until"))


def links_at(periods: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """``as_of, src, dst, links``: the links of a ``link_periods`` table that held at each time."""
    asked = F.array(*(F.lit(time) for time in times))
    held = F.filter(asked, lambda t: (t >= F.col("held_from")) & (F.col("held_until").isNull() | (t < F.col("held_until"))))
    return (periods.where(F.col("held_from") <= F.lit(max(times)))
            .select(F.explode(held).alias("as_of"), "src", "dst", "links"))
