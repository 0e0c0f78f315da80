import hashlib
import math
import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pytest
import tiktoken
from conftest import sf
from linkrank.llm import byte_bpe, packing, token_counts
from linkrank.llm.vocabulary import SPLIT, Lookup, ranks, split
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
MULTI = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PLAIN = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, ids string, start int, length int"


def odd_texts():
    """Made-up texts, many of them not in any language."""
    rng = random.Random(8)
    letters = "abcdeth  \n\t'0129.,!?éüñ中文😀ـ ́A"
    texts = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 5, 60, 2000]))) for _ in range(80)]
    return texts + ["", None, "a" * 3000, " " * 5000, "<|endoftext|>", "don't WON'T", "the the", "the the"]


@pytest.fixture
def odd_rows(spark):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(odd_texts())], SCHEMA)


def test_encoding_equals_the_public_tokenizer(spark, odd_rows):
    public = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks(MULTI), special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(odd_rows, MULTI), MULTI).collect()}
    for i, text in enumerate(odd_texts()):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_encoded_documents(spark):
    texts = dict(spark.read.parquet(sf("sf0.001") + "/documents.parquet").select("doc_id", "text").collect())
    public = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks(MULTI), special_tokens={})
    for row in byte_bpe.document_tokens(spark, sf("sf0.001")).collect():
        text = texts.pop(row.doc_id) or ""
        ids = public.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())
    assert not texts


def likeliest_split(word, scores):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(max((best[a][0] + scores[word[a:end]], -a, best[a][1] + 1)
                        for a in range(end) if word[a:end] in scores)[::2])
    return best[-1][1]


def test_token_counts_equal_scoring_every_word_alone(spark, odd_rows):
    vocabulary = ranks(MULTI)
    total = math.log(sum(1 / (r + 1) for r in vocabulary.values()))
    scores = {p: -math.log(r + 1) - total for p, r in vocabulary.items()}
    got = {r.doc_id: r for r in token_counts.count_tokens(odd_rows, MULTI).collect()}
    for i, text in enumerate(odd_texts()):
        found = split((text or "")[:]) if len(text or "") < 2500 else []
        if found or not text:
            assert (got[i].n_words, got[i].n_tokens) == (
                len(found), sum(likeliest_split(w.encode(), scores) for w in found))
    assert token_counts.document_token_counts(spark, sf("sf0.001")).where("n_tokens < n_words").count() == 0


def test_sequences_hold_every_token_once(spark, odd_rows):
    public = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    pieces = packing.pack(odd_rows, PLAIN, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(odd_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [x for p in own for x in np.frombuffer(p.ids, "<u4").tolist()]
        assert ids == public.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1].tolist()]
        assert all(p.length in (1, 2, 4, 8, 16, 32, 64) and p.offset == 0 and p.doc_tokens == len(ids) for p in own)
        assert all(a.length > b.length for a, b in pairwise(own) if a.length < 64)


def test_packed_documents(spark):
    rows = packing.packed_documents(spark, sf("sf0.001")).collect()
    public = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for doc_id, text in spark.read.parquet(sf("sf0.001") + "/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(public.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for r in (r for r in rows if r.doc_id == doc_id):
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.decode(byte_bpe.encode(none, MULTI), MULTI).count() == 0
    assert token_counts.count_tokens(none, MULTI).count() == packing.pack(none, PLAIN).count() == 0


def test_lookup_finds_what_it_holds():
    keys = np.append(np.arange(5000) * 2**32, [0x7FFFFFFFFFFFFFFF])
    table = Lookup(keys, np.arange(5001), -1)
    assert (table(keys) == np.arange(5001)).all() and (table(keys[1:-1] + 1) == -1).all()
