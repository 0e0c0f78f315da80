import random
import re
import zlib
from collections import Counter

import numpy as np
from conftest import sf
from linkrank.llm import quality_classifier, rule_outliers, sharding
from linkrank.llm.chat_format import format_conversations
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, shard string, slot int, quality int"


def test_shards_are_gapless_fair_and_stable(spark):
    rows = [(i * 11 - 5000, "é" * (i % 5), "x", 1, 1) for i in range(8000)] + [(None, None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, DOCS)
    got = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    assert len(got) == len(rows)
    sizes = Counter(r.shard for r in got)
    assert sorted(r.slot for r in got if r.shard == 2) == list(range(sizes[2]))
    assert sizes.keys() == {0, 1, 2} and abs(sizes[2] / 8000 - 0.5) < 0.03
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    assert abs(sum(r.grown_shard == 3 for r in got) / 8000 - 0.25) < 0.03
    assert all(r.size == 2 * ((r.doc_id + 5000) // 11 % 5) + 1 for r in got if r.doc_id is not None)
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), [1.0]).count() == 0
    frame = sharding.document_shards(spark, sf("sf0.001"))
    assert "Python" not in frame._jdf.queryExecution().executedPlan().toString()
    texts = dict(spark.read.parquet(sf("sf0.001") + "/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id: r.text_crc32 for r in frame.collect()} == {
        i: zlib.crc32((t or "").encode()) for i, t in texts.items()}


def test_only_the_longest_log_of_a_conversation_is_rendered(spark):
    """The turns are made up."""
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye <|im_end|>"), (None, None)]
    rows = [(c, i, role, text, "x") for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, (role, text) in enumerate(talk[:n])]
    rows += [(5, 0, "user", "Hi", "x"), (5, 1, "assistant", "Other", "x"), (5, 1, "assistant", "Other", "y")]
    rows += [(6, None, "user", "last", "x"), (6, 0, "user", "Hi", "x")]
    rows += [(7, i, "user", f"turn {i}", "x") for i in range(2500)] + [(8, i, "user", f"turn {i}", "x") for i in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    got = {(r.conv_id, r.part): (r.n_turns, r.rendered) for r in format_conversations(turns).collect()}
    assert {c for c, _ in got} == {2, 5, 6, 7}
    assert got[2, 0] == (4, "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                            "<|im_start|>user\nBye < |im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n")
    assert got[5, 0][0] == 2 and sum(n for (c, _), (n, _) in got.items() if c == 6) == 2
    whole = "".join(got[7, part][1] for part in range(3))
    assert re.findall(r"turn \d+", whole) == [f"turn {i}" for i in range(2500)]
    assert format_conversations(turns.limit(0)).count() == 0


def statistics_by_hand(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_rules_count_right_and_find_odd_texts(spark):
    rng = random.Random(6)
    names = [f"wört{i}" for i in range(300)]
    good = [" ".join(rng.choice(names) for _ in range(rng.randrange(40, 200))) for _ in range(900)]
    odd = [" ".join(w.upper() + "$$$!!" for w in text.split()) for text in good[:12]]
    rest = [None, "", "a", " \n\t ", "same line\nsame line\n\nsame line ", " ".join(["again and"] * 40), "x" * 9000]
    texts = good + odd + rest
    docs = spark.createDataFrame([(i, t, "", 0, 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(900)] + [(None, 1), (0, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in rule_outliers.judge_by_rules(docs, labels).collect()}
    for i, text in enumerate(texts):
        expected = statistics_by_hand(text)
        assert tuple(got[i][c] for c in rule_outliers.STATISTICS[:5]) == expected
        assert got[i].base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    assert sum(got[i].kept for i in range(900)) >= 895
    assert not any(got[i].kept for i in range(900, len(texts)))
    assert rule_outliers.judge_by_rules(docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert rule_outliers.judge_by_rules(docs.limit(0), labels).count() == 0


def test_classifier_on_documents_it_has_not_seen(spark):
    folder = sf("sf0.1")
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    rows = quality_classifier.document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    seen = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = (np.array([s for s, label in seen if label == k]) for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    assert (good >= 0.3).mean() > 0.98 and (bad < 0.3).mean() > 0.7


def test_classifier_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, "", 0, 0), (1, "", "", 0, 0), (None, "a b", "", 0, 0)], DOCS)
    assert [r.score for r in quality_classifier.score_quality(docs, docs.where("false")).collect()] == [0.5] * 3
    scores = [r.score for r in quality_classifier.score_quality(docs, docs).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.score_quality(docs.limit(0), docs).count() == 0


def test_classifier_learns_from_null_and_copied_texts_in_their_share(spark, monkeypatch):
    """The labelled texts are made up."""
    texts = [None] * 400 + ["one text in many copies"] * 6000 + [f"text number {i}" for i in range(13_600)]
    labelled = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    learned, fit = [], quality_classifier.fit
    monkeypatch.setattr(quality_classifier, "TRAINING_ROWS", 1000)
    monkeypatch.setattr(quality_classifier, "fit", lambda vectors, good: learned.append(vectors) or fit(vectors, good))
    quality_classifier.score_quality(labelled.limit(1), labelled).collect()
    quality_classifier.score_quality(labelled.limit(1), labelled.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    for vectors in learned:
        assert len(vectors) == 1000
        copies = (vectors[:, -1] == np.log1p(np.float32(5))).sum()
        assert (vectors[:, -1] == 0).sum() < 50 and 220 < copies < 380
