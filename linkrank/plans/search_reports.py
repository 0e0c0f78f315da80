"""Rankings prepared for publishing and search: one rank per web address, and an
index from the words of link texts to the pages they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.urls import url_key
from linkrank.operators import engine, rank
from linkrank.plans.rank_runs import ALPHA, ROUNDS, link_graph
from linkrank.session import fresh_output_dir
from linkrank.sources import tables


def pages_of_aliases(vertices: DataFrame) -> DataFrame:
    """``node_id, page, ids`` of every id that shares its address with another one:
    the smallest such id stands for the page, which unites ``ids`` of them."""
    known = vertices.where("node_id <> -1").select("node_id", url_key(F.col("url")).alias("url_key"))
    shared = known.groupBy("url_key").agg(F.min("node_id").alias("page"), F.count(F.lit(1)).alias("ids"))
    return known.join(shared.where("ids > 1"), "url_key").select("node_id", "page", "ids")


def merged_pages_rank_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rank web addresses instead of page ids: ``id, rank, ids, url``.

    Ids with one address become one page before the ranking, so its links and its rank
    aren't split over spellings.  Writes ``pages`` (from each merged id to its page) and
    ``ranks`` to ``out_path``.  Links are counted per pair of ids first; a hub then meets
    the few merged ids once per linking page."""
    out = out_path or fresh_output_dir(spark, "merged-pages")
    vertices = tables.vertices(spark, folder).select("node_id", "url")
    pages_of_aliases(vertices).write.parquet(f"{out}/pages")
    merged = spark.read.parquet(f"{out}/pages")

    links = tables.graph_links(spark, folder).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    for end in ("src", "dst"):
        links = (links.join(merged.select(F.col("node_id").alias(end), "page"), end, "left")
                 .withColumn(end, F.coalesce("page", end)).drop("page"))
    ranks = rank.pagerank(engine.build_graph(links, weight="links"), ALPHA, ROUNDS)
    sizes = merged.where("node_id = page").select(F.col("page").alias("id"), "ids")
    (ranks.join(sizes, "id", "left").join(vertices.withColumnRenamed("node_id", "id"), "id", "left")
     .select("id", "rank", F.coalesce("ids", F.lit(1)).cast("long").alias("ids"), "url").write.parquet(f"{out}/ranks"))
    return spark.read.parquet(f"{out}/ranks")


def anchor_words(anchor):
    """The distinct words of a link text, in lower case; none for null and blank texts."""
    pieces = F.split(F.lower(anchor), r"[ \t\r\n]+")
    return F.array_distinct(F.filter(pieces, lambda word: word != ""))


def anchor_search_index(spark: SparkSession, folder: str, k: int = 10, out_path: str | None = None) -> DataFrame:
    """The ``k`` pages that get most rank over links with a word in their text, for each word:
    ``word, position, id, links, weight``.

    Stored in order of the words, so that looking one up reads only the row groups whose
    range holds it.  Rank is summed per word and page before pages are compared, and only
    each task's first ``k`` pages of a word are shuffled for that."""
    state = engine.iterate(link_graph(spark, folder), ALPHA, ROUNDS)
    passed = state.frame.where("deg > 0").select(F.col("id").alias("src"), (state.rank() / F.col("deg")).alias("each"))
    links = tables.distinct_links(tables.links(spark, folder).select("link_id", "src", "dst", "anchor"))
    named = (links.where("dst <> -1").select("src", "dst", F.explode(anchor_words(F.col("anchor"))).alias("word"))
             .groupBy("src", "dst", "word").agg(F.count(F.lit(1)).alias("links")))
    weights = named.join(passed, "src").groupBy("word", F.col("dst").alias("id")).agg(
        F.sum("links").alias("links"), F.sum(F.col("links") * F.col("each")).alias("weight"))
    order = Window.partitionBy("word").orderBy(F.desc("weight"), "id")
    out = out_path or fresh_output_dir(spark, "anchor-index")
    (weights.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
     .select("word", "position", "id", "links", "weight")
     .repartitionByRange("word").sortWithinPartitions("word", "position").write.parquet(out))
    return spark.read.parquet(out)
