"""Removes passages that documents repeat from earlier documents.

A byte goes when a string of ``MATCH`` bytes that covers it also starts in a
document with a smaller ``doc_id``.  The search is a distributed suffix array:

1. *Sampled suffixes.*  Of the suffixes that start inside a ``MATCH``-byte
   string, the one whose first ``LEAD`` bytes hash lowest stands for the string.
   The choice depends on the string alone, so equal strings in two documents
   choose the same suffix, and about one suffix in seventeen is kept.
2. *Range partitioning.*  Sampled splitters cut the sorted order of suffixes
   (leading bytes, surroundings, document) into buckets.  A splitter is itself a
   suffix of the corpus, so a passage that a third of all documents hold is
   spread over many buckets, and each bucket settles its first run by comparing
   it with the splitter on its border.
3. *Sorting.*  Each bucket sorts its suffixes key by key.  Where an earlier
   document has the same bytes all around the suffix, the whole surroundings are
   repeated.  Where only the leading bytes and their nearest neighbours on one
   side recur, steps 2 and 3 run once more over every ``MATCH``-byte string that the suffix stands for.  The first
   document that holds a string always takes part in that second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import RollingHash, Texts, owner, slices
from linkrank.session import fresh_output_dir, shuffle_partitions

MATCH = 50
LEAD = 16
SIDE = MATCH - LEAD
#: A string through the leading bytes reaches at least so far to the left or right of them.
NEAR = SIDE // 2
#: Splitters are drawn from at least so many documents and at least this share of them,
#: which gives every bucket a few draws however many there are.  One suffix in
#: ``SPLITTER_SHARE`` is drawn.  All this decides how evenly buckets fill, never what is found.
SPLITTER_DOCUMENTS = 8_000
LEAST_SHARE = 1e-4
SPLITTER_SHARE = 16
BUCKET_ENTRIES = 700_000
#: Text that is searched at once.
SLICE_BYTES = 1 << 19

_PACKED = "bucket int, lead binary, around binary, doc binary, place binary"
_FOUND = "doc_id long, place int, open boolean"


def remove_repeated(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Cut out of every text the bytes it repeats from documents with smaller ids.

    Takes ``doc_id`` and ``text``; other columns are ignored, but those named in
    ``carried`` are returned as they are.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (the remaining UTF-8 bytes) and ``kept_text`` (the same as
    text, without characters of which a cut has left only some bytes).  A null text counts as
    empty.  A row without ``doc_id`` has no place in the order: it is returned
    uncut and causes no cuts.  Rows that share a ``doc_id`` never cut each other
    and must hold the same text.
    """
    spark = docs.sparkSession
    whole = docs.select("doc_id", "text", F.struct(F.lit(0), *carried).alias("carried"))
    parts = shuffle_partitions(spark)
    texts = whole.select("doc_id", "text").where("doc_id IS NOT NULL")
    share = min(1.0, max(LEAST_SHARE, SPLITTER_DOCUMENTS / max(1, texts.count())))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000) + 1

    first = _splitters(texts.where(chosen).mapInArrow(_suffixes(None), _PACKED), share, parts)
    found = fresh_output_dir(spark, "repeated-suffixes")
    _sorted_runs(texts.mapInArrow(_suffixes(first), _PACKED), first).write.parquet(found)
    marks = spark.read.parquet(found)

    unsettled = (marks.where("open").groupBy("doc_id")
                 .agg(F.collect_set("place").alias("places")))
    second = _splitters(
        texts.where(chosen).join(unsettled.where(chosen), "doc_id")
        .mapInArrow(_strings(None), _PACKED), share, parts)
    strings = texts.join(unsettled, "doc_id").mapInArrow(_strings(second), _PACKED)
    spans = (
        marks.where("NOT open").select(
            "doc_id", (F.col("place") - SIDE).alias("start"), (F.col("place") + MATCH).alias("end"))
        .unionByName(_sorted_runs(strings, second).where("NOT open").select(
            "doc_id", F.col("place").alias("start"), (F.col("place") + MATCH).alias("end")))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    nothing = F.lit(None).cast("array<int>")
    kind = whole.schema["carried"].dataType.simpleString()
    return (whole.where("doc_id IS NOT NULL").join(spans, "doc_id", "left")
            .unionByName(whole.where("doc_id IS NULL").withColumns({"starts": nothing, "ends": nothing}))
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_text string, "
                              f"carried {kind}")
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_text",
                    *(F.col("carried")[name].alias(name) for name in carried)))


def representatives(texts: Texts, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """For every ``MATCH``-byte string inside one text: where it starts, and where
    the suffix that stands for it starts."""
    count = len(texts.data) - MATCH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranked = rolling.every(LEAD) & np.uint64(0xFFFFFFFF00000000)
    ranked |= np.arange(len(ranked), dtype=np.uint64)
    width = SIDE + 1
    size = 1
    lowest = ranked
    while size * 2 <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    lowest = np.minimum(lowest[:count], lowest[width - size:width - size + count])
    inside = np.zeros(len(texts.data) + 1, np.int32)
    long_enough = np.diff(texts.bounds) >= MATCH
    np.add.at(inside, texts.bounds[:-1][long_enough], 1)
    np.add.at(inside, texts.bounds[1:][long_enough] - MATCH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:count])
    return starts, (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Splitters:
    """Borders between buckets in the order (lead, around, doc)."""

    def __init__(self, lead: np.ndarray, around: np.ndarray, doc: np.ndarray) -> None:
        self.lead, self.around, self.doc = lead, around, doc

    def bucket(self, lead: np.ndarray, around: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """How many borders lie before each entry; an entry equal to one lies left of it."""
        low = np.searchsorted(self.lead, lead, side="left")
        high = np.searchsorted(self.lead, lead, side="right")
        tied = np.flatnonzero(high > low)
        for border in np.unique(np.concatenate(
                [np.arange(a, b) for a, b in set(zip(low[tied].tolist(), high[tied].tolist(), strict=True))]
                or [np.zeros(0, np.int64)])):
            same = tied[lead[tied] == self.lead[border]]
            beyond = (around[same] > self.around[border]) | (
                (around[same] == self.around[border]) & (doc[same] > self.doc[border]))
            low[same[beyond]] += 1
        return low


def _pack(splitters: Splitters | None, lead: np.ndarray, around: np.ndarray,
          doc: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket, holding its entries as arrays."""
    if splitters is None:
        bucket = np.zeros(len(lead), np.int64)
    else:
        bucket = splitters.bucket(lead, around, doc)
    order = np.argsort(bucket, kind="stable")
    used, at = np.unique(bucket[order], return_index=True)
    cuts = np.split(order, at[1:]) if len(used) else []
    place = place.astype(np.int32)
    yield pa.record_batch({
        "bucket": pa.array(used, pa.int32()),
        "lead": pa.array([lead[c].tobytes() for c in cuts], pa.binary()),
        "around": pa.array([_planes(around[c]) for c in cuts], pa.binary()),
        "doc": pa.array([_planes(doc[c]) for c in cuts], pa.binary()),
        "place": pa.array([_planes(place[c]) for c in cuts], pa.binary())})


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte: all lowest bytes first, so equal high bytes compress."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _suffixes(splitters: Splitters | None) -> Callable:
    """Each text's sampled suffixes, with a hash of all bytes around each that a
    ``MATCH``-byte string through its leading bytes can reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=SLICE_BYTES):
            texts = Texts.of(batch.column("text"))
            rolling = RollingHash(texts.data)
            at = np.unique(representatives(texts, rolling)[1])
            text = owner(texts.bounds, at)
            left = np.maximum(at - SIDE, texts.bounds[text])
            right = np.minimum(at + MATCH, texts.bounds[text + 1])
            lead = rolling.ranges(at, at + LEAD) >> np.uint64(16)
            lead |= texts.data[at].astype(np.uint64) << np.uint64(56)
            lead |= texts.data[at + 1].astype(np.uint64) << np.uint64(48)
            around = (rolling.ranges(left, right) + (at - left).astype(np.uint64)) & ~np.uint64(0xFFFF)
            around |= rolling.ranges(np.maximum(at - NEAR, left), at) & np.uint64(0xFF)
            around |= (rolling.ranges(at + LEAD, np.minimum(at + LEAD + NEAR, right)) & np.uint64(0xFF)) << np.uint64(8)
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
            yield from _pack(splitters, lead, around, doc, at - texts.bounds[text])
    return run


def _strings(splitters: Splitters | None) -> Callable:
    """Every ``MATCH``-byte string whose suffix is listed in ``places``, by two hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=SLICE_BYTES):
            texts = Texts.of(batch.column("text"))
            rolling = RollingHash(texts.data)
            starts, stands = representatives(texts, rolling)
            places = batch.column("places")
            wanted = np.zeros(len(texts.data) + 1, bool)
            wanted[places.flatten().to_numpy()
                   + np.repeat(texts.bounds[:-1], places.value_lengths().to_numpy())] = True
            starts = starts[wanted[stands]]
            text = owner(texts.bounds, starts)
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
            # 64 and 24 bits tell a trillion strings apart, and a table stores the empty bits for nothing.
            second = RollingHash(texts.data, base=1).ranges(starts, starts + MATCH) >> np.uint64(40)
            yield from _pack(splitters, rolling.ranges(starts, starts + MATCH), second, doc,
                             starts - texts.bounds[text])
    return run


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows of ``_pack`` and sort their entries key by key."""
    lead = np.frombuffer(b"".join(rows["lead"].to_pylist()), np.uint64)
    around, doc, place = (
        np.concatenate([_from_planes(x, kind) for x in rows[c].to_pylist()] or [np.zeros(0, kind)])
        for c, kind in (("around", np.uint64), ("doc", np.int64), ("place", np.int32)))
    order = np.lexsort((doc, around, lead))
    return lead[order], around[order], doc[order], place[order]


def _splitters(sample: DataFrame, share: float, least: int) -> Splitters:
    """Draw evenly spaced borders from the packed entries of sampled documents."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, around, doc, place = _entries(pa.Table.from_batches([batch]))
            taken = np.random.default_rng(len(lead)).random(len(lead)) * SPLITTER_SHARE < 1
            yield pa.record_batch({
                "lead": lead[taken].view(np.int64), "around": around[taken].view(np.int64),
                "doc": doc[taken]})

    drawn = sample.mapInArrow(draw, "lead long, around long, doc long").toArrow()
    lead, around = (drawn[c].to_numpy().view(np.uint64) for c in ("lead", "around"))
    doc = drawn["doc"].to_numpy()
    order = np.lexsort((doc, around, lead))
    buckets = max(least, int(len(order) * SPLITTER_SHARE / share / BUCKET_ENTRIES) + 1)
    if len(order):
        order = order[np.linspace(0, len(order), buckets + 1)[1:-1].astype(int)]
    return Splitters(lead[order], around[order], doc[order])


def _sorted_runs(packed: DataFrame, splitters: Splitters) -> DataFrame:
    """Sort every bucket and tell repeated entries (``open`` false: an earlier
    document has the same bytes all around) from those still to settle (``open``
    true: only the leading bytes and one side's neighbours recur, as far as 8-bit
    hashes of the neighbours tell)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        bucket = table["bucket"][0].as_py()
        lead, around, doc, place = _entries(table)
        if not len(lead):
            return
        new_lead = np.append(True, lead[1:] != lead[:-1])
        new_run = new_lead | np.append(True, around[1:] != around[:-1])
        run_of = np.cumsum(new_run) - 1
        repeated = doc > doc[new_run][run_of]
        group_of = np.cumsum(new_lead) - 1
        several = np.bincount(group_of[new_run]) > 1
        split = np.zeros(len(lead), bool)
        if bucket > 0:
            split = lead == splitters.lead[bucket - 1]
            repeated |= split & (around == splitters.around[bucket - 1])
        if bucket < len(splitters.lead):
            split |= lead == splitters.lead[bucket]
        unsettled = split & ~repeated
        rest = np.flatnonzero(several[group_of] & ~repeated & ~split)
        for side in (0, 8):
            near = group_of[rest] << 8 | (around[rest] >> np.uint64(side) & np.uint64(0xFF)).astype(np.int64)
            _, which, times = np.unique(near, return_inverse=True, return_counts=True)
            unsettled[rest[times[which] > 1]] = True
        out = np.flatnonzero(repeated | unsettled)
        out = out[np.lexsort((place[out], doc[out]))]
        for a in range(0, len(out), 100_000):
            part = out[a:a + 100_000]
            yield pa.record_batch({
                "doc_id": doc[part], "place": place[part], "open": unsettled[part]})

    return packed.repartitionById(len(splitters.lead) + 1, F.col("bucket")).mapInArrow(run, _FOUND)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch.column("text"))
        sizes = np.diff(texts.bounds)
        change = np.zeros(len(texts.data) + 1, np.int32)
        starts, ends = batch.column("starts"), batch.column("ends")
        of = np.repeat(np.arange(batch.num_rows), starts.value_lengths().fill_null(0).to_numpy())
        np.add.at(change, texts.bounds[of] + np.maximum(starts.flatten().to_numpy(), 0), 1)
        np.add.at(change, texts.bounds[of] + np.minimum(ends.flatten().to_numpy(), sizes[of]), -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = texts.bounds[:-1][sizes > 0]
        opens[first] = gone[first]
        total = np.append(0, np.cumsum(gone))
        spans = np.append(0, np.cumsum(opens))
        kept = texts.data[~gone].tobytes()
        at = texts.bounds - total[texts.bounds]
        left = [kept[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": sizes,
            "n_removed": np.diff(total[texts.bounds]), "n_spans": np.diff(spans[texts.bounds]),
            "kept": pa.array(left, pa.binary()),
            "kept_text": pa.array([text.decode(errors="ignore") for text in left], pa.string()),
            "carried": batch.column("carried")})


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's byte counts and digest after its repeated passages are cut."""
    return (remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept", "kept_text"))
