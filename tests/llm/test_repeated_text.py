import hashlib
import random

from linkrank.llm import repeated_text
from linkrank.llm.repeated_text import MATCH, remove_repeated


def cut_by_hand(rows):
    """(n_removed, n_spans, kept) per doc_id, from a table of every 50-byte string."""
    first = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for p in range(len(texts[i]) - MATCH + 1):
            first.setdefault(texts[i][p:p + MATCH], i)
    out = {}
    for i, text in texts.items():
        gone = [False] * len(text)
        for p in range(len(text) - MATCH + 1):
            if first[text[p:p + MATCH]] < i:
                gone[p:p + MATCH] = [True] * MATCH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return out


def prose(rng, n, words=("of", "the", "and", "été", "lantern", "a", "harbour", "on", "quiet", "ß")):
    return " ".join(rng.choice(words) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(n))


def made_up_texts():
    rng = random.Random(5)
    shared, longer = prose(rng, 12), prose(rng, 200)
    texts = [prose(rng, rng.choice([3, 20, 120])) for _ in range(60)]
    texts += [f"{prose(rng, 8)} {shared} {prose(rng, 8)}" for _ in range(60)]
    for _ in range(40):
        words = longer.split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [longer] * 20 + [None, "", " " * 300, "a" * 400, "a" * 49, "a" * 50, shared + shared]
    rng.shuffle(texts)
    return [(i * 3 - 50, t) for i, t in enumerate(texts)]


def check(spark, rows, docs=None):
    docs = docs or spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated(docs).collect()}
    assert got == cut_by_hand(rows)


def test_equals_a_table_of_every_string(spark):
    check(spark, made_up_texts())


def test_passages_spread_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_ENTRIES", 40)
    check(spark, made_up_texts())


def test_given_documents(spark):
    from conftest import sf
    docs = spark.read.parquet(sf("sf0.001") + "/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    check(spark, rows, docs)
    digests = {r.doc_id: r.kept_sha256
               for r in repeated_text.remove_repeated_passages(spark, sf("sf0.001")).collect()}
    assert digests == {i: hashlib.sha256(k).hexdigest() for i, (_, _, k) in cut_by_hand(rows).items()}


def test_no_rows_no_ids_and_repeated_rows(spark):
    text = "the same long sentence stands in every one of these made-up rows, word for word"
    schema = "doc_id long, text string, starts string, n_bytes int"
    assert remove_repeated(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, text, "x", 1), (4, text, "x", 1), (4, text, "y", 2), (9, text, None, None)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in
                 remove_repeated(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (9, len(text))]
