import hashlib
import random
from statistics import mean

from linkrank.llm.fingerprints import fingerprint_edits, fingerprints, likeness


def test_edits_next_rows_and_odd_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefghij klmnoprstuéß😀") for _ in range(rng.choice([1, 2, 3, 50, 3000])))
             for _ in range(300)] + [None, "", "same", "same", "x" * 50_000]
    rng.shuffle(texts)
    rows = [(3 * i - 40, t, "clash", i) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprint_edits(
        spark.createDataFrame(rows, "doc_id long, text string, part string, guest int").repartition(7)).collect()}
    assert len(got) == len(rows)
    prints = {}
    order = sorted(rows, reverse=True)
    for row, following in zip(order, order[1:] + order[:1], strict=True):
        text, after = row[1] or "", following[1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        out = got[row[0]]
        assert (out.n_chars, out.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert out.fingerprint == fingerprints([text])[1][0]
        assert out.edited_fingerprint == fingerprints([edited])[1][0]
        assert out.near_edited == likeness(out.fingerprint, out.edited_fingerprint)
        assert out.near_next == likeness(out.fingerprint, got[following[0]].fingerprint)
        assert prints.setdefault(text, out.fingerprint) == out.fingerprint
    long = [r for r in got.values() if r.n_chars == 3000]
    assert mean(r.near_edited for r in long) > 0.6 and mean(r.near_next for r in long) < 0.2


def test_inserted_and_deleted_characters_keep_likeness():
    rng = random.Random(4)
    found = []
    for _ in range(30):
        text = "".join(rng.choice("abcdefgh ijklm") for _ in range(2000))
        a, b = fingerprints([text, text[:1000] + "xy" + text[1001:]])[1]
        found.append(likeness(a, b))
    assert mean(found) > 0.7


def test_no_rows_one_row_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert fingerprint_edits(spark.createDataFrame([], schema)).count() == 0
    one, = fingerprint_edits(spark.createDataFrame([(7, "abcdef")], schema)).collect()
    assert one.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and one.near_next == 1
    rows = [(None, "abc"), (None, None), (5, "abc"), (5, "abc")]
    assert fingerprint_edits(spark.createDataFrame(rows, schema)).count() == 4
    assert fingerprint_edits(spark.createDataFrame(rows[:2], schema)).count() == 2
