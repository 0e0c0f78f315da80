"""Groups near-duplicate documents by the Jaccard similarity of their word shingles.

1. *Sketch.*  Every document's shingle set becomes a SetSketch: 256 registers, each
   the exponentially spaced level of the smallest of the set's random values that
   fall on it.  Sketches of parts merge by maximum, and two registers agree with
   a probability near the similarity of the sets.
2. *Classes.*  Documents with equal shingle sets form one class, which its smallest
   ``doc_id`` represents from here on.  A group of exact copies costs one row.
3. *Bands.*  Representatives that agree on all eight registers of one of 64 bands
   become candidates.  At similarity 0.8 a pair escapes all bands about once in
   17,000 times (measured); at 0.4 it meets in one about once in 25.
4. *Crowds.*  Bands with more than 32 members come from large groups of similar texts,
   which share many bands.  Such bands with common members unite to a crowd, so
   that each of its texts moves a few times and not once per band.  A crowd is dealt over
   tiles of a few megabytes, which compare whole shingle sets by matrix products and
   return one link per member at most.  First some pivots meet all members.  That
   joins most of a group of close copies.  Then only members outside the crowd's
   largest component meet the others.
5. *Pairs.*  Members of smaller bands are compared pair by pair, unless their components or
   crowds are the same or their set sizes rule the similarity out.  The joint likelihood
   of both sketches rules out clearly lower similarities; the rest are decided
   on the full shingle sets.

In a crowd whose texts are near the limit, so that few of them link, all pairs have to be
compared.  That work grows with the square of the crowd, but a tile's memory doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import merge_labels
from linkrank.llm.textbytes import Texts, mix, shingle_sets, slices, words
from linkrank.session import checkpoint_dir, fresh_output_dir

REGISTERS = 256
BASE = 1.001
RATE = 20.0
LEVELS = (1 << 16) - 2
BANDS, BAND_ROWS = 64, 8
#: Bands with more members than this belong to a crowd.
CROWDED = 32
#: Expected number of members that all others of their crowd meet first.
PIVOTS = 32
#: A tile compares two blocks of about this size at most.
BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1024
SHINGLES_AT_ONCE = 2048
#: Log-likelihood ratio beyond which a pair counts as clearly below the wanted
#: similarity (six standard deviations).
CLEARLY = 18.0

_random = np.random.default_rng(11)
_BAND_REGISTERS = np.stack([
    _random.permutation(REGISTERS).reshape(-1, BAND_ROWS) for _ in range(BANDS * BAND_ROWS // REGISTERS)
]).reshape(BANDS, BAND_ROWS)
_BAND_CODES = _random.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` % of their union.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links) and ``kept`` (whether the row is its component's
    smallest).  A-Z count as a-z.  A text with fewer than ``shingle_words`` words
    has its whole word sequence as its one shingle.  Null, empty and blank texts have no shingles
    and link with nothing, as do rows without ``doc_id`` (their component is null
    and they are kept).  Rows that share a ``doc_id`` share a component.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    folder = fresh_output_dir(spark, "near-duplicates")
    (docs.mapInArrow(_sketches(shingle_words),
                     "doc_id long, n_shingles long, set_id binary, registers binary, bands array<long>")
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = (sketches.where("set_id IS NOT NULL").groupBy("set_id")
               .agg(F.min("doc_id").alias("node")))
    nodes = sketches.join(classes.withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"], "left_semi")

    banded = nodes.select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("first")).where("size > 1")
    banded.join(shared, "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    linkable = members.select("node").distinct()
    (docs.join(nodes.select("doc_id", "registers", "n_shingles")
               .join(linkable, F.col("doc_id") == F.col("node"), "left_semi"), "doc_id")
     .withColumnRenamed("doc_id", "node").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    labels = linkable.withColumn("label", F.col("node")).checkpoint()
    crowded = members.where(F.col("size") > CROWDED)
    crowds = merge_labels(crowded.select("node").distinct().withColumn("label", F.col("node")),
                          crowded.select(F.col("node").alias("a"), F.col("first").alias("b"))
                          ).withColumnRenamed("label", "crowd")
    if not crowds.isEmpty():
        labels = merge_labels(labels, _pivot_links(crowds, texts, shingle_words, percent))
        labels = merge_labels(labels, _outsider_links(crowds, labels, texts, shingle_words, percent))

    small = members.where(F.col("size") <= CROWDED).join(crowds, "node", "left")
    is_first = F.pmod(F.xxhash64("node"), "size") == 0
    for first in (True, False):
        placed = small.join(labels, "node").select(
            "band", F.struct("node", "n_shingles", "label", "crowd").alias("a"), is_first.alias("leads"))
        others = placed.where("leads") if first else placed
        pairs = (placed.join(others.select("band", F.col("a").alias("b")), "band")
                 .where(f"a.label <> b.label AND NOT (a.crowd <=> b.crowd AND a.crowd IS NOT NULL) "
                        f"AND 100 * least(a.n_shingles, b.n_shingles) >= {percent} * greatest(a.n_shingles, b.n_shingles)"
                        + ("" if first else " AND a.node < b.node"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .select("a.node", "b.node", "a.label", "b.label").toDF("a", "b", "label_a", "label_b")
                 .distinct())
        labels = merge_labels(labels, _verified(pairs, texts, shingle_words, percent))

    linked = (sketches.join(classes, "set_id", "left")
              .join(labels.withColumnRenamed("node", "labelled"), F.col("node") == F.col("labelled"), "left"))
    component = F.coalesce("label", "node", "doc_id")
    return linked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def registers_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set ``hashes[bounds[i]:bounds[i + 1]]``.

    Every element is the start of a random sequence of ascending values, each
    falling on a random register; a register keeps the smallest value.  Large sets
    fill their registers with small values, so only values up to a limit
    are drawn, and the limit doubles for the few sets that it leaves incomplete.
    """
    sizes = np.diff(bounds)
    smallest = np.full((len(sizes), REGISTERS), np.inf)
    limit = (np.log(REGISTERS) + 7) / np.maximum(sizes, 1)
    todo = np.flatnonzero(sizes)
    while len(todo):
        steps = np.ceil(np.log2(REGISTERS * limit[todo] + 1)).astype(int)
        for step in np.unique(steps):
            group = todo[steps == step]
            element = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in group])
            text = np.repeat(group, sizes[group])
            _draw(hashes[element], text, limit, 1 << int(step), smallest)
        todo = todo[np.isinf(smallest[todo]).any(axis=1)]
        limit[todo] *= 2
    filled = np.where(np.isinf(smallest), 1.0, smallest)
    levels = np.clip(np.floor(1 - np.log(filled / RATE) / np.log(BASE)), 0, LEVELS + 1)
    return levels.astype(np.uint16)


def _draw(seed: np.ndarray, text: np.ndarray, limit: np.ndarray, width: int, smallest: np.ndarray) -> None:
    """Draw the elements' values up to their sets' limits, ``width`` at a time."""
    value = np.zeros(len(seed))
    drawn = 0
    flat = smallest.reshape(-1)
    while len(seed):
        number = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64)
        bits = mix(seed[:, None] + number * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / REGISTERS
        values = value[:, None] + np.cumsum(gaps, axis=1)
        row, column = np.nonzero(values <= limit[text][:, None])
        register = (bits[row, column] % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(flat, text[row] * REGISTERS + register, values[row, column])
        going = values[:, -1] <= limit[text]
        seed, text, value = seed[going], text[going], values[going, -1]
        drawn += width


def bands_of(registers: np.ndarray) -> np.ndarray:
    """One hash per band and sketch; equal where all registers of the band agree."""
    picked = registers[:, _BAND_REGISTERS].astype(np.uint64) + np.uint64(1)
    return mix((picked * _BAND_CODES).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def likely_similar(first: np.ndarray, second: np.ndarray, sizes: tuple[np.ndarray, np.ndarray],
                   similarity: float) -> np.ndarray:
    """Whether two sketches' registers leave ``similarity`` or more plausible.

    The numbers of registers where the first is higher, lower and equal follow
    from the two set sizes and the similarity.  The likelihood is compared at the
    wanted similarity and at its best lower value.
    """
    higher = (first > second).sum(axis=1)[:, None]
    lower = (first < second).sum(axis=1)[:, None]
    share = (sizes[0] / (sizes[0] + sizes[1]))[:, None]
    grid = np.append(np.linspace(0, similarity, 40, endpoint=False), similarity)[None, :]

    def ahead(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    up = np.maximum(ahead(share - (1 - share) * grid), 1e-9)
    down = np.maximum(ahead((1 - share) - share * grid), 1e-9)
    fit = (higher * np.log(up) + lower * np.log(down)
           + (REGISTERS - higher - lower) * np.log(np.maximum(1 - up - down, 1e-9)))
    return fit.max(axis=1) - fit[:, -1] <= CLEARLY


def _sketches(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingle_sets(words(Texts.of(batch.column("text")), lower=True), shingle_words)
            registers = registers_of(hashes, bounds)
            spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
            known = batch.column("doc_id").is_valid().to_pylist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": np.diff(bounds),
                "set_id": pa.array([
                    hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a and k else None
                    for (a, b), k in zip(spans, known, strict=True)], pa.binary()),
                "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(spans) + 1, dtype=np.int32) * BANDS,
                    bands_of(registers).view(np.int64).ravel())})
    return run


def _pivot_links(crowds: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between a few members of each crowd, picked by hash, and all its members."""
    sizes = crowds.groupBy("crowd").agg(F.count(F.lit(1)).alias("members"))
    picked = F.pmod(F.xxhash64("node", F.lit("pivot")), "members") < PIVOTS
    placed = crowds.join(sizes, "crowd").select("crowd", "node", F.col("node").alias("label"), picked.alias("seeks"))
    return _tiled_links(placed, texts, shingle_words, percent)


def _outsider_links(crowds: DataFrame, labels: DataFrame, texts: DataFrame, shingle_words: int,
                    percent: int) -> DataFrame:
    """Links between the members outside each crowd's largest component and all its members."""
    placed = crowds.join(labels, "node")
    largest = (placed.groupBy("crowd", "label").count()
               .groupBy("crowd").agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1"))
    seeks = (F.col("label") != F.col("largest")).alias("seeks")
    return _tiled_links(placed.join(largest, "crowd").select("crowd", "node", "label", seeks), texts, shingle_words,
                        percent)


def _tiled_links(placed: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links, as pairs of labels ``a`` and ``b``, between the members that seek and all
    members of their crowd.

    A crowd's members are dealt over blocks by hash, seeking ones first.  Each pair of
    blocks with a seeking one is a tile.
    """
    texts = texts.select("node", "text")
    placed = placed.join(texts, "node")
    blocks = placed.groupBy("crowd").agg(*(
        F.coalesce(F.ceil(F.sum(F.when(mine, F.greatest(F.octet_length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS))))),
                   F.lit(0)).cast("int").alias(name) for name, mine in (("seeking", F.col("seeks")), ("rest", ~F.col("seeks")))))
    dealt = F.when(F.col("seeks"), F.pmod(F.xxhash64("node"), "seeking")).otherwise(
        F.col("seeking") + F.pmod(F.xxhash64("node"), "rest")).cast("int")
    met = F.sequence(F.lit(0), F.when(F.col("seeks"), F.col("seeking") + F.col("rest")).otherwise(F.col("seeking")) - 1)
    tiles = (placed.join(blocks, "crowd").withColumn("block", dealt).withColumn("other", F.explode(met))
             .select("crowd", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     (F.col("block") > F.col("other")).alias("behind"), "label", "text"))

    def compare(tile: pa.Table) -> pa.Table:
        behind, label = tile.column("behind").to_numpy(), tile.column("label").to_numpy()
        within = tile.column("first")[0].as_py() == tile.column("second")[0].as_py()
        parts = [shingle_sets(words(Texts.of(part.column("text")), lower=True), shingle_words)
                 for part in slices(tile.select(["text"]).to_batches())]
        bounds = np.append(0, np.cumsum(np.concatenate([np.diff(ends) for _, ends in parts])))
        similar = similar_sets(np.concatenate([hashes for hashes, _ in parts]), bounds,
                               np.flatnonzero(~behind), np.flatnonzero(behind | within), percent)
        return pa.table(dict(zip("ab", _spanning_links(label, *similar), strict=True)))

    return tiles.groupBy("crowd", "first", "second").applyInArrow(compare, "a long, b long")


def similar_sets(hashes: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a set of ``left`` and one of ``right`` that share ``percent`` % of their
    union or more.  Set i is ``hashes[bounds[i]:bounds[i + 1]]``."""
    sizes = np.diff(bounds)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    owner_of = np.repeat(np.arange(len(sizes)), sizes)
    shared = count[column] > 1
    owner_of, column = owner_of[shared], number[column[shared]]
    order = np.argsort(column)
    owner_of, column = owner_of[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        here = slice(*np.searchsorted(column, [start, start + SHINGLES_AT_ONCE]))
        holds = np.zeros((len(sizes), SHINGLES_AT_ONCE), np.float32)
        holds[owner_of[here], column[here] - start] = 1
        common += holds[left] @ holds[right].T
    union = sizes[left][:, None] + sizes[right] - common
    row, other = np.nonzero((100 * common >= percent * union) & (common > 0))
    return left[row], right[other]


def _spanning_links(label: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per label that joins the same labels as all the given links."""
    names, at = np.unique(label, return_inverse=True)
    first, second = at[first], at[second]
    lowest = np.arange(len(names))
    while (lowest[first] != lowest[second]).any():
        meets = np.minimum(lowest[first], lowest[second])
        np.minimum.at(lowest, lowest[first], meets)
        np.minimum.at(lowest, lowest[second], meets)
        lowest = lowest[lowest]
    moved = np.flatnonzero(lowest != np.arange(len(names)))
    return names[moved], names[lowest[moved]]


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The labels, as ``a`` and ``b``, of the pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            first, second = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b"))
            sizes = tuple(batch.column(c).to_numpy().astype(float) for c in ("n_shingles_a", "n_shingles_b"))
            batch = batch.take(pa.array(np.flatnonzero(
                likely_similar(first, second, sizes, percent / 100))))
            (left, left_at), (right, right_at) = (
                shingle_sets(words(Texts.of(batch.column(c)), lower=True), shingle_words)
                for c in ("text_a", "text_b"))
            similar = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                one, two = left[left_at[i]:left_at[i + 1]], right[right_at[i]:right_at[i + 1]]
                common = len(np.intersect1d(one, two, assume_unique=True))
                similar[i] = 100 * common >= percent * (len(one) + len(two) - common)
            yield pa.record_batch({"a": batch.column("label_a"), "b": batch.column("label_b")}).filter(pa.array(similar))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(*(F.col(c).alias(f"{c}_{end}") for c in texts.columns)),
                           F.col(end) == F.col(f"node_{end}"))
    return pairs.mapInArrow(run, "a long, b long")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share at least 80 % of their two-word shingles, grouped."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
