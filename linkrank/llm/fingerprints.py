"""Text fingerprints that stay alike under edits.

A random walk reads each text: at every step it notes the current character, and
a random bit, shared by all texts, that depends on the step and the character
decides whether to move on.  Two walks that an edit has put out of step soon fall into
step again, so a small edit distance becomes a small Hamming distance between the
notes.  A fingerprint samples four bits of the notes at each of 128 steps.  The steps
are chosen by consistent hashing of the walk's length, so texts of similar length mostly
sample the same ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import mix, slices
from linkrank.session import shuffle_partitions

SLOTS = 128
CLASSES, PERIOD = 256, 1024
WALK_BYTES = 8 << 20
IDS_PER_BORDER = 100
_random = np.random.default_rng(17)
_MOVES = _random.integers(0, 2, (CLASSES, PERIOD), dtype=np.uint8)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _waits() -> np.ndarray:
    """Steps that the walk spends on a character of each class, from each step on."""
    wait = np.ones((CLASSES, PERIOD), np.int64)
    going = _MOVES == 0
    for ahead in range(1, PERIOD):
        if not going.any():
            break
        wait += going
        going &= np.roll(_MOVES, -ahead, axis=1) == 0
    return wait.ravel()


def _jumps(slot: int) -> np.ndarray:
    """Steps that a slot samples in turn as walks get longer: among the first n steps
    each is equally likely, and one more step changes the choice with chance 1/n."""
    rng = np.random.default_rng([slot, 23])
    step, steps = 0, []
    while step < 2**40:
        steps.append(step)
        step = int((step + 1) / (1 - rng.random()))
        step += step == steps[-1]
    return np.array(steps)


_WAITS = _waits()
_JUMPS = [_jumps(slot) for slot in range(SLOTS)]


class Walks:
    """Walks over a run of texts, given as code points and bounds."""

    def __init__(self, points: np.ndarray, bounds: np.ndarray, start: np.ndarray | None = None) -> None:
        self.points, self.bounds = points, bounds
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        kinds = (points * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.int64) * PERIOD
        self.arrivals = np.zeros(len(points), np.int64)
        step = (np.zeros(len(lengths), np.int64) if start is None else start.copy())[order]
        place = bounds[:-1][order]
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(going.tolist()):
            at = place[:n] + i
            now = step[:n]
            self.arrivals[at] = now
            now += _WAITS[kinds[at] + (now & (PERIOD - 1))]
        self.ends = np.empty_like(step)
        self.ends[order] = step

    def notes(self, text: int, steps: np.ndarray) -> np.ndarray:
        """The characters under the walk at the given steps."""
        a, b = self.bounds[text], self.bounds[text + 1]
        return self.points[a + np.searchsorted(self.arrivals[a:b], steps, side="right") - 1]


def _sampled_steps(ends: np.ndarray) -> np.ndarray:
    return np.stack([jumps[np.searchsorted(jumps, ends, side="left") - 1] for jumps in _JUMPS], axis=1)


def _printed(notes: np.ndarray) -> str:
    return _HEX[(mix(notes.astype(np.uint64)) & np.uint64(15)).astype(np.int64)].tobytes().decode()


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
            np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64))


def fingerprints(texts: list[str]) -> tuple[Walks, list[str]]:
    """Walks over the texts, and their fingerprints; an empty text has an empty one."""
    walks = Walks(*_points(texts))
    steps = _sampled_steps(walks.ends)
    return walks, [_printed(walks.notes(i, steps[i])) if t else "" for i, t in enumerate(texts)]


def samples(texts: list[str], walk: int) -> np.ndarray:
    """The four-bit samples of each text, none of them empty, along one of several
    independent walks; walk 0 is the one that ``fingerprints`` prints."""
    start = np.full(len(texts), 211 * walk, np.int64)
    walks = Walks(*_points(texts), start)
    steps = _sampled_steps(walks.ends - start) + 211 * walk
    notes = np.stack([walks.notes(i, steps[i]) for i in range(len(texts))])
    return (mix(notes.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)


def edited_fingerprints(texts: list[str], walks: Walks, tails: list[str]) -> list[str]:
    """Fingerprints of the texts with their last thirds replaced by ``tails``.  The
    walk goes on from where it stood at the end of the part that stays."""
    sizes = np.array([len(t) for t in texts], np.int64)
    stay = sizes - sizes // 3
    start = np.array([walks.arrivals[walks.bounds[i] + k] if k < n else walks.ends[i]
                      for i, (k, n) in enumerate(zip(stay.tolist(), sizes.tolist(), strict=True))], np.int64)
    rest = Walks(*_points(tails), start)
    out = []
    for i, steps in enumerate(_sampled_steps(rest.ends)):
        if not texts[i]:
            out.append("")
            continue
        kept = steps < start[i]
        notes = np.zeros(SLOTS, np.uint32)
        if kept.any():
            notes[kept] = walks.notes(i, steps[kept])
        if not kept.all():
            notes[~kept] = rest.notes(i, steps[~kept])
        out.append(_printed(notes))
    return out


def likeness(first: str, second: str) -> float:
    """Share of equal samples, 0 to 1; two empty texts are alike."""
    if not first or not second:
        return float(first == second)
    return float((np.frombuffer(first.encode(), np.uint8) == np.frombuffer(second.encode(), np.uint8)).mean())


def with_next_rows(docs: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` over ``doc_id`` and ``text`` in descending order of ``doc_id``.

    ``work`` gets an iterator over lists of rows (doc_id, text), each list starting with the row that
    ended the one before, so every row meets its successor.  Rows are placed
    between borders that are ids of the table, and each border row is sent to
    both sides.  The very first row also follows the last one.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    parts = shuffle_partitions(docs.sparkSession)
    drawn = sorted({r[0] for r in ids.orderBy(F.xxhash64("doc_id")).limit(parts * IDS_PER_BORDER).collect()},
                   reverse=True)
    top = ids.agg(F.max("doc_id")).first()[0]
    heads = sorted({top, *drawn[IDS_PER_BORDER::IDS_PER_BORDER]}, reverse=True) if drawn else [0]
    borders = -np.array(heads[1:], np.int64)
    before = {head: (i - 1) % len(heads) for i, head in enumerate(heads)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id = batch.column("doc_id")
            values = doc_id.fill_null(0).to_numpy()
            part = np.where(doc_id.is_valid().to_numpy(zero_copy_only=False),
                            np.searchsorted(borders, -values, side="right"), len(heads) - 1)
            yield pa.record_batch({"doc_id": doc_id, "text": batch.column("text"),
                                   "part": part.astype(np.int32), "guest": np.zeros(len(part), bool)})
            heading = np.flatnonzero(np.isin(values, heads) & doc_id.is_valid().to_numpy(zero_copy_only=False))
            if len(heading):
                yield pa.record_batch({
                    "doc_id": doc_id.take(pa.array(heading)), "text": batch.column("text").take(pa.array(heading)),
                    "part": np.array([before[v] for v in values[heading].tolist()], np.int32),
                    "guest": np.ones(len(heading), bool)})

    return (docs.select("doc_id", "text").mapInArrow(place, "doc_id long, text string, part int, guest boolean")
            .repartitionById(len(heads), F.col("part"))
            .sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
            .mapInArrow(work, schema))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row's text and edited text, and compare with the next row's."""
    held: list[tuple] = []
    for batch in slices(batches, most_bytes=WALK_BYTES, most_rows=10_000):
        rows = held + list(zip(batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist(),
                               batch.column("guest").to_pylist(), strict=True))
        guest = next((i for i, row in enumerate(rows) if row[2]), None)
        rows = rows if guest is None else rows[:guest + 1]
        if len(rows) > 1:
            yield _compared(rows)
        held = rows[-1:]
        if guest is not None:
            return
    if held:  # only rows without an id: the last one follows itself
        yield _compared(held * 2)


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    texts = [text for _, text, _ in rows]
    walks, prints = fingerprints(texts)
    thirds = [len(t) // 3 for t in texts[:-1]]
    tails = [following[:third] for following, third in zip(texts[1:], thirds, strict=True)]
    edited = edited_fingerprints(texts[:-1], walks, tails)
    digests = [hashlib.sha256((t[:len(t) - third] + tail).encode()).hexdigest()
               for t, third, tail in zip(texts, thirds, tails, strict=False)]
    return pa.record_batch({
        "doc_id": pa.array([r[0] for r in rows[:-1]], pa.int64()),
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": digests, "fingerprint": prints[:-1], "edited_fingerprint": edited,
        "near_edited": [likeness(a, b) for a, b in zip(prints, edited, strict=False)],
        "near_next": [likeness(a, b) for a, b in zip(prints[:-1], prints[1:], strict=True)]})


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it.

    Takes ``doc_id`` and ``text``; other columns are ignored.  The edited text has its
    last third replaced by the beginning of the next document's text, in descending order
    of ``doc_id``; the first document follows the last.  Returns one row per input row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited
    text's and the next document's fingerprint).  A null text counts as empty and has
    an empty fingerprint.  Rows without ``doc_id`` come last in the order, and rows
    with equal ids in order of a hash of their texts.
    """
    return with_next_rows(docs, _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edit from another text."""
    return fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
