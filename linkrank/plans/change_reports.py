"""What changed between fetches of a page and between ranking runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators import fetches
from linkrank.session import fresh_output_dir
from linkrank.sources import tables

RANK_DIFF = """
WITH runs AS (SELECT DISTINCT run FROM saved_ranks ORDER BY run DESC LIMIT 2),
saved AS (SELECT DISTINCT run, node_id, rank FROM saved_ranks),
new AS (SELECT * FROM saved WHERE run = (SELECT max(run) FROM runs)),
old AS (SELECT * FROM saved WHERE run = (SELECT min(run) FROM runs) AND run < (SELECT max(run) FROM runs))
SELECT coalesce(new.node_id, old.node_id) AS id, old.rank AS rank_before, new.rank AS rank_after,
       coalesce(new.rank, 0) - coalesce(old.rank, 0) AS change
FROM new FULL JOIN old ON new.node_id = old.node_id
"""

LINK_CHANGES = """
WITH fetches AS (
  SELECT src, fetched_at, lag(fetched_at) OVER (PARTITION BY src ORDER BY fetched_at) AS earlier
  FROM (SELECT DISTINCT src, fetched_at FROM links WHERE fetched_at IS NOT NULL)),
targets AS (SELECT DISTINCT src, fetched_at, dst FROM links WHERE fetched_at IS NOT NULL AND dst <> -1),
now AS (SELECT src, fetched_at, dst FROM fetches JOIN targets USING (src, fetched_at) WHERE earlier IS NOT NULL),
before AS (SELECT f.src, f.fetched_at, t.dst FROM fetches f JOIN targets t ON t.src = f.src AND t.fetched_at = f.earlier)
SELECT *, 'added' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
"""

LINKS_AS_OF = """
WITH distinct_links AS (SELECT DISTINCT link_id, src, dst, fetched_at FROM links WHERE fetched_at IS NOT NULL),
times AS (SELECT unnest([TIMESTAMPTZ '2026-11-01 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00',
                         TIMESTAMPTZ '2027-01-01 00:00:00+00']) AS as_of),
latest AS (SELECT as_of, src, max(fetched_at) AS fetched_at FROM times JOIN distinct_links ON fetched_at <= as_of
           GROUP BY as_of, src)
SELECT as_of, src, dst, count(*) AS links FROM latest JOIN distinct_links USING (src, fetched_at)
WHERE dst <> -1 GROUP BY as_of, src, dst
"""
#: Midnights (UTC) for which the stored links are read back.
AS_OF = tuple(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for year, month in ((2026, 11), (2026, 12), (2027, 1)))


def rank_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How each page's rank moved between the last two saved runs:
    ``id, rank_before, rank_after, change``.  A missing rank counts as 0 in the change."""
    saved = tables.read_table(spark, folder, "saved_ranks")
    runs = [r["run"] for r in saved.select("run").distinct().orderBy(F.desc("run")).limit(2).collect()]
    before, after = (F.max(F.when(F.col("run") == F.lit(run).cast("long"), F.col("rank")))
                     for run in ((runs + [None, None])[1], (runs + [None])[0]))
    return (saved.where(F.col("run").isin(runs)).groupBy(F.col("node_id").alias("id"))
            .agg(before.alias("rank_before"), after.alias("rank_after"))
            .withColumn("change", F.coalesce("rank_after", F.lit(0.0)) - F.coalesce("rank_before", F.lit(0.0))))


def link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Targets that a page gained or lost from one fetch to the next:
    ``src, fetched_at, dst, change``.

    A link is new if its target's last sighting on the page is not the fetch before,
    and gone if the next sighting is not the fetch after.  Sightings are ordered per
    page and target, so a page with very many links is spread over tasks."""
    rows = tables.links(spark, folder).where("fetched_at IS NOT NULL").select("src", "fetched_at", "dst")
    of_page = Window.partitionBy("src").orderBy("fetched_at")
    of_target = Window.partitionBy("src", "dst").orderBy("fetched_at")
    visits = rows.select("src", "fetched_at").distinct().select(
        "src", "fetched_at", F.lag("fetched_at").over(of_page).alias("earlier"),
        F.lead("fetched_at").over(of_page).alias("later"))
    seen = rows.where("dst <> -1").distinct().withColumns({
        "last_seen": F.lag("fetched_at").over(of_target), "next_seen": F.lead("fetched_at").over(of_target)})
    added = F.when(F.expr("earlier IS NOT NULL AND NOT last_seen <=> earlier"),
                   F.struct("fetched_at", F.lit("added").alias("change")))
    removed = F.when(F.expr("later IS NOT NULL AND NOT next_seen <=> later"),
                     F.struct(F.col("later").alias("fetched_at"), F.lit("removed").alias("change")))
    return (seen.join(visits, ["src", "fetched_at"])
            .select("src", "dst", F.explode(F.array_compact(F.array(added, removed))).alias("c"))
            .select("src", "c.fetched_at", "dst", "c.change"))


def links_as_of(spark: SparkSession, folder: str, times: tuple[dt.datetime, ...] = AS_OF) -> DataFrame:
    """The link graph as it stood at past times: ``as_of, src, dst, links``.

    All links are stored with the period in which each held, sorted by its beginning, so
    that any other time can be read from the same table."""
    path = fresh_output_dir(spark, "link-periods")
    (fetches.link_periods(tables.links(spark, folder))
     .repartitionByRange("held_from", "src").sortWithinPartitions("held_from").write.parquet(path))
    return fetches.links_at(spark.read.parquet(path), list(times))
