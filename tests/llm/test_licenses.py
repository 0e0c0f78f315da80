import random
import re

from conftest import sf
from linkrank.llm.license_scan import NOTICES, PHRASES, document_licenses, scan_licenses

SCHEMA = "doc_id long, text string, words string, places int, labels string"
A_TO_Z = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def phrase_places(text):
    """Every phrase's places, by comparing it with the words at each position."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))
    return len(words), sorted((number, i) for i in range(len(words)) for number, phrase in enumerate(PHRASES)
                              if words[i:i + len(phrase.text.split())] == phrase.text.split())


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, text, "x", 1, "y") for i, text in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in scan_licenses(docs).collect()}


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    parts = ["cc", "by", "CC-BY", "all", "rights", "reserved", "General", "public", "license", "x", "é", "ALL RIGHTS",
             "K", "reserved."]
    # Made-up word salad, so that phrases overlap, break off and repeat.
    texts = [rng.choice([" ", "\n", "--", " (c) "]).join(rng.choices(parts, k=rng.choice([0, 1, 2, 9, 400])))
             for _ in range(150)]
    texts += [None, "", " ", "cc by " * 5000, "ccby", "ccKby cc by"]
    rows = scanned(spark, texts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = sorted((p.template, p.start) for p in rows[i].places if p.template < len(PHRASES))
        assert (rows[i].n_words, found) == phrase_places(text)
        assert {PHRASES[number].label for number, _ in found} <= set(rows[i].labels)


def test_notices_are_found_with_words_changed_but_not_without_their_phrases(spark):
    for notice in NOTICES:
        words = notice.text.split()
        rows = scanned(spark, [f"Head. {notice.text.title()}, end.", " ".join(reversed(words)), notice.text])
        assert notice.label in rows[0].labels and notice.label in rows[2].labels
        assert notice.label not in rows[1].labels
        assert {1.0} == {p.share for p in rows[2].places if p.template >= len(PHRASES)
                         and NOTICES[p.template - len(PHRASES)] == notice}
    edited = ("Redistribution and use in source and binary forms, with or without changes, are permitted provided "
              "that the listed conditions are met")
    lacking = edited.replace("are permitted", "is allowed")
    rows = scanned(spark, [edited, lacking, "Permission to copy is granted, free of charge, in source form"])
    assert [rows[i].labels for i in range(3)] == [["bsd"], [], []]


def test_documents(spark):
    texts = dict(spark.read.parquet(sf("odd") + "/documents.parquet").select("doc_id", "text").collect())
    for row in document_licenses(spark, sf("odd")).collect():
        n_words, places = phrase_places(texts[row.doc_id])
        starts = [start for _, start in places]
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({PHRASES[number].label for number, _ in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_nothing_is_shuffled_or_sent_to_python(spark):
    plan = document_licenses(spark, sf("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
