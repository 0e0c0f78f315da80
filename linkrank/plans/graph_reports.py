"""Structure reports over the crawled link table in a folder of Parquet tables.

Every function takes ``(spark, folder)`` and returns a DataFrame; links that
replay an earlier ``link_id`` count once throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.text import first_token, second_token
from linkrank.functions.urls import url_key
from linkrank.operators import graph as g
from linkrank.sources import tables
from linkrank.sources.edge_text import parse_edge_lines


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.graph_links(spark, folder)


def _raw_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Replays included, for reports that they cannot change."""
    return tables.links(spark, folder).select("src", "dst")


def link_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per link id with every column as recorded."""
    return tables.distinct_links(tables.links(spark, folder))


def link_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw link row except those whose target is the no-link marker."""
    return g.link_filter(tables.links(spark, folder))


def vertex_set(spark: SparkSession, folder: str) -> DataFrame:
    return g.vertex_set(_raw_pairs(spark, folder))


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    return g.vertex_count(_raw_pairs(spark, folder))


def adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    return g.adjacency_list(_pairs(spark, folder))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return g.out_degree(_pairs(spark, folder))


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return g.in_degree(_pairs(spark, folder))


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return g.dangling_vertices(_raw_pairs(spark, folder))


def source_only_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return g.source_only_vertices(_pairs(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.links(spark, folder).select("link_id", "src", "dst")
    return g.self_links(tables.distinct_links(rows.where("src = dst")))


def repeated_links(spark: SparkSession, folder: str) -> DataFrame:
    return g.repeated_links(_pairs(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return g.degree_histogram(_pairs(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    return g.graph_profile(_pairs(spark, folder))


def top_in_degree(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most linked-to pages: ``position, id, in_degree, share``.

    The limit runs as a per-partition top-k followed by one small merge, never a
    full sort; the edge total is a scalar subquery over the same degrees."""
    d = g.degrees(_pairs(spark, folder))
    total = d.agg(F.sum("in_degree")).scalar()
    top = d.orderBy(F.col("in_degree").desc(), F.col("id")).limit(k)
    order = Window.orderBy(F.col("in_degree").desc(), F.col("id"))
    return top.select(F.row_number().over(order).cast("int").alias("position"), "id",
                      "in_degree", (F.col("in_degree") / total).alias("share"))


def unknown_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets without a page record: ``id, links``.  Links are counted per
    target first (partial aggregation absorbs hubs), then matched against the
    page table on unique ids."""
    counts = (_pairs(spark, folder).where(F.col("dst") != -1)
              .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("links")))
    known = tables.vertices(spark, folder).select(F.col("node_id").alias("id"))
    return counts.join(known, "id", "left_anti")


def url_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Page ids sharing one address key: ``url_key, node_ids, pages``."""
    pages = tables.vertices(spark, folder).select("node_id", url_key(F.col("url")).alias("url_key"))
    groups = pages.groupBy("url_key").agg(F.sort_array(F.collect_list("node_id")).alias("node_ids"),
                                          F.count(F.lit(1)).alias("pages"))
    return groups.where(F.col("pages") >= 2)


def id_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ids written in more than one way in edge-list text:
    ``id, spellings, occurrences``.  Token spellings are counted first, so each
    value's list holds only its distinct spellings."""
    lines = parse_edge_lines(tables.edge_lines(spark, folder))
    good = lines.where(F.col("reason").isNull())
    tokens = good.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), first_token(F.col("line")).alias("text")),
        F.struct(F.col("dst").alias("id"), second_token(F.col("line")).alias("text")))).alias("t"))
    spelled = tokens.groupBy("t.id", "t.text").agg(F.count(F.lit(1)).alias("n"))
    per_id = spelled.groupBy("id").agg(F.sort_array(F.collect_list("text")).alias("spellings"),
                                       F.sum("n").alias("occurrences"))
    return per_id.where(F.size("spellings") >= 2)
