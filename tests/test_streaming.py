"""Streaming jobs fed in several batches, stopped and restarted, equal the
batch results."""

import datetime as dt
import os

from conftest import sf
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.sources import tables
from linkrank.streaming import links as s

SCHEMA = ("link_id BIGINT, src BIGINT, dst BIGINT, anchor STRING, rel STRING, "
          "fetched_at TIMESTAMP, ingested_at TIMESTAMP")


def _rows():
    """Made-up link rows: replays of link 1 arrive in later batches, link 5
    arrives two days after its fetch, -1 marks a page without links."""
    t0 = dt.datetime(2026, 10, 1, 0, 30)
    hour = dt.timedelta(hours=1)
    return [
        [(1, 10, 20, None, None, t0, t0 + hour), (2, 10, 30, "a", "nofollow", t0, t0 + hour),
         (3, 20, 10, None, None, t0 + hour, t0 + 2 * hour)],
        [(1, 10, 20, None, None, t0, t0 + hour), (4, 30, -1, None, None, t0 + hour, t0 + 3 * hour),
         (6, 20, 20, None, None, t0 + 2 * hour, t0 + 3 * hour)],
        [(5, 40, 10, None, None, t0, t0 + 48 * hour), (1, 10, 20, None, None, t0, t0 + hour),
         (7, 40, 30, None, None, None, t0 + 49 * hour)],
    ]


def _feed(spark, folder, batch):
    spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "links.parquet"))


def test_streams_resume_and_match_batch(spark, scratch):
    src = os.path.join(scratch, "tables")
    os.makedirs(src)
    outs = {k: os.path.join(scratch, k) for k in ("ingest", "deg", "seen", "late", "hour", "table")}
    batches = _rows()
    for i, batch in enumerate(batches):
        _feed(spark, src, batch)
        stream = lambda: spark.readStream.schema(SCHEMA).parquet(os.path.join(src, "links.parquet"))
        for q in (s.start_link_ingest(stream(), outs["ingest"], outs["ingest"] + "_ck", True),
                  s.start_degree_counts(stream(), outs["deg"], outs["deg"] + "_ck", True),
                  s.start_first_seen(stream(), outs["seen"], outs["seen"] + "_ck", True),
                  s.start_late_links(stream(), outs["late"], outs["late"] + "_ck",
                                     available_now=True),
                  s.start_links_per_hour(stream(), outs["hour"], outs["table"], outs["hour"] + "_ck",
                                         True)):
            q.awaitTermination()
    every = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    ingested = spark.read.parquet(outs["ingest"])
    assert sorted(r["link_id"] for r in ingested.collect()) == [1, 2, 3, 4, 5, 6, 7]
    degrees = {r["id"]: (r["out_degree"], r["in_degree"])
               for r in s.read_latest(spark, outs["deg"], ["id"]).collect()}
    pairs = tables.distinct_links(every).select("src", "dst")
    expected = {r["id"]: (r["out_degree"], r["in_degree"]) for r in g.degrees(pairs).collect()}
    assert degrees == expected
    seen = {r["id"]: r["first_ingested_at"] for r in s.read_latest(spark, outs["seen"], ["id"]).collect()}
    assert -1 not in seen and seen[10] == dt.datetime(2026, 10, 1, 1, 30)
    late = [r["link_id"] for r in spark.read.parquet(outs["late"]).collect()]
    assert late == [5]
    hourly = {r["window_start"]: (r["links"], r["links_out"], r["pages"])
              for r in s.read_links_per_hour(spark, outs["hour"]).collect()}
    assert hourly == {dt.datetime(2026, 10, 1, 0): (3, 3, 2), dt.datetime(2026, 10, 1, 1): (2, 1, 2),
                      dt.datetime(2026, 10, 1, 2): (1, 1, 1)}


def test_edge_lines_stream_matches_batch_split(spark, scratch):
    folder = sf("sf0.001")
    out = os.path.join(scratch, "e")
    q = s.start_edge_lines_ingest(s.table_stream(spark, folder, "edge_lines"), out + "/edges",
                                  out + "/quarantine", out + "/ck", available_now=True)
    q.awaitTermination()
    from linkrank.sources import edge_text
    good, bad = edge_text.split_edge_lines(tables.edge_lines(spark, folder))
    streamed = spark.read.parquet(out + "/edges").select("file", "line_no", "src", "dst")
    assert streamed.exceptAll(good.select("file", "line_no", "src", "dst")).count() == 0
    assert streamed.count() == good.count()
    assert spark.read.parquet(out + "/quarantine").count() == bad.count()


def test_nothing_is_lost_after_a_stop_or_out_of_order(spark, scratch):
    """The second run finds all links stored, as after a stop before the counts were
    written; late rows arrive newest first, in a table of several files."""
    rows = [row for batch in _rows() for row in batch]
    t0 = rows[0][5]
    late = [(100 + day, 1, 2, None, None, t0, t0 + dt.timedelta(days=day)) for day in (9, 5, 2)]
    for row in late:
        _feed(spark, scratch, [row])
    out = {name: os.path.join(scratch, name) for name in ("late", "table", "first", "second")}
    stream = lambda: s.table_stream(spark, scratch, "links", max_files=1)
    s.start_late_links(stream(), out["late"], out["late"] + "_ck", available_now=True).awaitTermination()
    assert sorted(r["link_id"] for r in spark.read.parquet(out["late"]).collect()) == [102, 105, 109]
    for name in ("first", "second"):
        s.start_links_per_hour(stream(), out[name], out["table"], out[name] + "_ck", True).awaitTermination()
        hourly = s.read_links_per_hour(spark, out[name]).collect()
        assert [(r["links"], r["links_out"], r["pages"]) for r in hourly] == [(3, 3, 1)]


def test_reads_open_few_batches(spark, scratch):
    """Merging stored batches changes no value, also when the last batch is run again."""
    out = f"{scratch}/log"
    expected = {}
    for batch_id in [*range(s.MERGE_AFTER + 2), s.MERGE_AFTER + 1]:
        rows = {key: batch_id for key in (0, batch_id % 5, 100 + batch_id)}
        expected |= rows
        frame = spark.createDataFrame(list(rows.items()), "id BIGINT, n BIGINT").coalesce(1)
        s.store_batch(frame, out, ["id"], batch_id)
    last, later = s.unmerged_batches(spark, out)
    assert last == s.MERGE_AFTER - 1 and len(later) == 2
    assert {r.id: r.n for r in s.read_latest(spark, out, ["id"]).collect()} == expected
