"""Structured Streaming jobs over arriving link rows and edge-list lines.

Every job checkpoints its progress to a ``checkpoint`` folder and can be
stopped and restarted from it without losing or repeating rows:

* appends go to Spark's file sink, whose commit log makes them exactly-once;
* keyed running results (degrees, first sightings, hourly counts) are written
  per micro-batch into ``{out}/batch_id=N`` with overwrite, so a replayed batch
  replaces its own output; the current value of a key is its row from the
  latest batch (:func:`read_latest`), and older batches are merged;
* replays of a link id are dropped by streaming de-duplication, whose state
  lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators import engine
from linkrank.session import is_folder, names_in, path_exists
from linkrank.sources import edge_text
from linkrank.sources.tables import LINK_COLUMNS

#: Stored batches of running results that may pile up before they are merged.
MERGE_AFTER = 16


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``{folder}/{name}.parquet``.  A table that is a folder
    of part files delivers new files as they arrive."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_writer(out: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, out, keys, batch_id)
    return write


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.removeprefix("batch_id=")) for name in names_in(spark, folder) if name.startswith("batch_id="))


def unmerged_batches(spark: SparkSession, out: str) -> tuple[int | None, list[int]]:
    """The last batch that the newest merged table covers, if there is one, and the batches after it."""
    merged = [n for n in _batch_ids(spark, f"{out}/_merged") if path_exists(spark, f"{out}/_merged/batch_id={n}/_SUCCESS")]
    last = max(merged, default=None)
    return last, [n for n in _batch_ids(spark, out) if last is None or n > last]


def store_batch(batch: DataFrame, out: str, keys: list[str], batch_id: int) -> None:
    """Store the changed rows of a batch, replacing those of an earlier attempt at it.

    Once :data:`MERGE_AFTER` finished batches have piled up, they are merged into one table
    with the current row of each key, so that a read never opens more than that."""
    spark = batch.sparkSession
    last, later = unmerged_batches(spark, out)
    finished = [n for n in later if n < batch_id]
    if len(finished) >= MERGE_AFTER:
        (_latest_rows(spark, out, keys, last, finished)
         .write.mode("overwrite").parquet(f"{out}/_merged/batch_id={finished[-1]}"))
    batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def _latest_rows(spark: SparkSession, out: str, keys: list[str], last: int | None, later: list[int]) -> DataFrame:
    log = spark.read.option("basePath", out).parquet(*(f"{out}/batch_id={n}" for n in later)) if later else None
    if last is not None:
        merged = spark.read.parquet(f"{out}/_merged/batch_id={last}").withColumn("batch_id", F.lit(last))
        log = merged if log is None else log.unionByName(merged)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current value of each key in a per-batch changelog: its latest row."""
    return _latest_rows(spark, out, keys, *unmerged_batches(spark, out))


def start_link_ingest(links: DataFrame, out: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Append each link id once to a Parquet edge table, however late a replay."""
    deduped = links.select(*LINK_COLUMNS).dropDuplicates(["link_id"])
    return _run(deduped.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", out), available_now)


def start_degree_counts(links: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep ``out_degree`` and ``in_degree`` of every vertex current."""
    deduped = links.select("link_id", "src", "dst").dropDuplicates(["link_id"])
    edge = (F.col("dst") != -1).cast("long")
    ends = deduped.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), edge.alias("o"), F.lit(0).cast("long").alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).cast("long").alias("o"), edge.alias("i")))
    ).alias("e")).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
    return _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out, ["id"]))
                .option("checkpointLocation", checkpoint), available_now)


def start_first_seen(links: DataFrame, out: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Record the earliest ``ingested_at`` at which each page appeared as a
    source or a target (the marker -1 is not a page)."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"), "ingested_at")
    first = ends.where(F.col("id") != -1).groupBy("id").agg(
        F.min("ingested_at").alias("first_ingested_at"))
    return _run(first.writeStream.outputMode("update").foreachBatch(_batch_writer(out, ["id"]))
                .option("checkpointLocation", checkpoint), available_now)


def start_late_links(links: DataFrame, out: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Append link rows that arrived more than a day after their fetch, each
    link id once.  Rows may come in any order, so no watermark ends the
    de-duplication; its state holds the late links alone."""
    lag = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("fetched_at"))
    late = (links.where(F.col("fetched_at").isNotNull() & (lag > F.lit(86_400 * 1_000_000)))
            .dropDuplicates(["link_id"])
            .select("link_id", "src", "dst", "fetched_at", "ingested_at",
                    F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")))
    return _run(late.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", out), available_now)


def _append_new_links(batch: DataFrame, table: str, partition: str | None = None) -> DataFrame:
    """Append to ``table`` the rows of ``batch`` whose link id it lacks, and
    return them.  Re-running a batch appends nothing twice."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["link_id"])
    if path_exists(spark, table):
        known = spark.read.parquet(table)
        if partition:
            touched = [r[partition] for r in fresh.select(partition).distinct().collect()]
            known = known.where(F.col(partition).isin(touched))
        fresh = fresh.join(known.select("link_id"), "link_id", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    if partition:
        # a salt keeps one busy partition value from landing in a single task
        salt = F.pmod(F.xxhash64("link_id"), F.lit(16))
        (fresh.repartition(partition, salt).write.mode("append").partitionBy(partition)
         .parquet(table))
    else:
        fresh.write.mode("append").parquet(table)
    return fresh


def start_links_per_hour(links: DataFrame, out: str, table: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Hourly ``links, links_out, pages`` by fetch time, corrected by late rows.

    De-duplicated rows are kept in a table partitioned by fetch day, so a row
    arriving days late still finds (and updates) its hour; each batch recounts
    only the hours it touched, reading only their days, with a distributed
    aggregation.  The hours come from the batch itself, so a batch that was stored
    before a stop is still counted when it is run again."""
    hour = F.floor(F.unix_seconds(F.col("fetched_at")) / 3600).cast("long")
    rows = links.where(F.col("fetched_at").isNotNull()).select(
        "link_id", "src", "dst", hour.alias("hour"), F.floor(hour / 24).cast("long").alias("day"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_new_links(batch, table, partition="day")
        touched = batch.select("day", "hour").distinct().collect()
        if not touched:
            return
        days = sorted({r["day"] for r in touched})
        hours = sorted({r["hour"] for r in touched})
        counts = (spark.read.parquet(table).where(F.col("day").isin(days))
                  .where(F.col("hour").isin(hours)).groupBy("hour")
                  .agg(F.count(F.lit(1)).alias("links"),
                       F.sum((F.col("dst") != -1).cast("long")).alias("links_out"),
                       F.countDistinct("src").alias("pages")))
        store_batch(counts, out, ["hour"], batch_id)

    return _run(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                available_now)


def read_links_per_hour(spark: SparkSession, out: str) -> DataFrame:
    current = read_latest(spark, out, ["hour"])
    return current.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
                          "links", "links_out", "pages")


def start_edge_lines_ingest(lines: DataFrame, edges_out: str, quarantine_out: str,
                            checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Parse arriving edge-list lines; append good lines to an edge table and
    malformed ones (``file, line_no, line, reason``) to a quarantine.  Both
    writes of a batch go to that batch's own folders, replaced on replay."""
    def process(batch: DataFrame, batch_id: int) -> None:
        good, bad = edge_text.split_edge_lines(batch.select("file", "line_no", "line"))
        good.select("file", "line_no", "src", "dst").write.mode("overwrite").parquet(
            f"{edges_out}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}")

    return _run(lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                available_now)


def start_rank_refresh(links: DataFrame, table: str, out: str, checkpoint: str, *,
                       alpha: float = 0.1, rounds: int = 10, tolerance: float | None = 1e-9,
                       available_now: bool = False) -> StreamingQuery:
    """Re-rank the whole link graph after each batch of new links.

    New link ids are appended to a durable link table; the graph is rebuilt
    from it and ranked starting from the previously published ranks (new pages
    start at 0 and the missing mass makes the total one again), stopping once
    a round changes ranks by less than ``tolerance`` or after ``rounds``.  A batch
    whose links are already stored is ranked all the same: an earlier attempt may
    have stopped before it published."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        _append_new_links(batch.select("link_id", "src", "dst"), table)
        pairs = spark.read.parquet(table).select("src", "dst")
        init = None
        if path_exists(spark, out):
            init = read_latest(spark, out, ["id"]).select("id", F.col("rank").alias("init"))
        graph = engine.build_graph(pairs, init=init)
        state = engine.iterate(graph, alpha, rounds, tolerance=tolerance)
        store_batch(state.ranks(), out, ["id"], batch_id)
        graph.release()

    return _run(links.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                available_now)
