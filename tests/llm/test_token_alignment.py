import os
from collections import Counter

import numpy as np
import sentencepiece
from linkrank.llm.token_alignment import align_tokens, common_ends, count_links
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

#: Made-up texts, some of them spelled differently by the two tokenizers.
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", " two  spaces\n\nand lines ", "ÄÖ 中文 😀😀 ़", "=" * 700,
         "<s> <|endoftext|> </s> <0x41>", "a▁b", "nul\x00byte", "", None, "internationalisation's 12345", "\t" * 90 + "x"]


def byte_letters():
    """The character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def grouped(text, byte_level, pieces):
    """Groups of ids by walking both lists side by side, and None without tokens."""
    letters = byte_letters()
    a_ids, b_ids = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a_ids]
    b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
         else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a) != b"".join(b) or b"".join(a) != (" " + text).encode():
        return None
    groups, i, j = [], 0, 0
    while i < len(a):
        i0, j0, ends = i, j, [len(a[i]), len(b[j])]
        i, j = i + 1, j + 1
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                ends[0], i = ends[0] + len(a[i]), i + 1
            else:
                ends[1], j = ends[1] + len(b[j]), j + 1
        groups.append((a_ids[i0:i], b_ids[j0:j]))
    return groups


def test_equals_links_counted_one_by_one(spark):
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    groups = {i: grouped(text or "", byte_level, pieces) for i, text in enumerate(TEXTS)}
    links = {i: [(a, b) for left, right in found or [] for a in left for b in right] for i, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}

    docs = spark.createDataFrame([(i, text, i, "x") for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, block int, pairs string")
    rows = {r.doc_id: r for r in count_links(align_tokens(docs.repartition(3), RANKS, PIECES)).collect()}
    assert len(rows) == len(TEXTS)
    assert [i for i in groups if groups[i] is None] == [6, 8, 9]
    for i, found in links.items():
        row = rows[i]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i] or [])
        assert row.groups == written
        assert (row.n_groups, row.n_links) == (len(groups[i] or []), len(found))
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups[i] or []) for side in (0, 1))
        assert row.n_best == sum(counts[pair] == highest[pair[0]] for pair in found)
        assert row.count_sum == sum(counts[pair] for pair in found)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "to be"), (1, "to be"), (None, "to be"), (2, None)], schema)
    rows = count_links(align_tokens(docs, RANKS, PIECES)).collect()
    assert Counter((r.doc_id, r.n_a, r.count_sum) for r in rows) == {(1, 2, 6): 2, (None, 2, 6): 1, (2, 0, 0): 1}
    assert count_links(align_tokens(spark.createDataFrame([], schema), RANKS, PIECES)).collect() == []


def test_cuts_lie_where_tokens_end_together():
    found = common_ends(np.array([2, 1, 2]), np.array([1, 2, 1, 1]))
    assert [cuts.tolist() for cuts in found] == [[2, 3], [2, 4]]
