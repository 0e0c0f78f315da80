"""Finds licence notices in texts by their rare words and where these stand.

Every known notice is a template: its text and the phrases that it can't do without.
An index holds each template's rarest words (those in the fewest templates), with the
template and the word's position there.  A document's words are looked up in it.
Each hit says where the template would have to begin in the document, and a template
on whose beginning enough of its rare words agree is a candidate.  It counts
if its mandatory phrases stand in the words that it would cover.

All of it is Spark's own expressions over one row at a time, so nothing is shuffled, and
the time grows with the length of a text, whatever it repeats.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What lies between words once A-Z are lower case: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that each template has in the index, at most.
INDEXED_WORDS = 6
#: Share of them that must agree on where the template begins.
AGREEING = 0.6


class Template(NamedTuple):
    """A notice: its label, its words, and phrases that must all occur in it."""

    label: str
    text: str
    phrases: tuple[str, ...]


def phrase(label: str, text: str) -> Template:
    """A template that counts only word for word."""
    return Template(label, text, (text,))


#: Phrases that each mark a licence or a reservation by themselves.
PHRASES = (
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
)

#: The usual notices of common licences, without punctuation.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", ("free of charge", "obtaining a copy")),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "licensed under the mit license", ("mit license",)),
    Template("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", ("source and binary forms", "are permitted")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", ("with or without fee",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software "
             "foundation", ("lesser general public license",)),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free software "
             "foundation", ("affero general public license",)),
    Template("cc", "this work is licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution",)),
    Template("cc-by-nc", "cc by nc", ("cc by nc",)),
    Template("unlicense", "free and unencumbered software", ("free and unencumbered",)),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the "
             "authors be held liable for any damages", ("as is", "held liable")),
)


def rare_words(templates: Sequence[Template], most: int = INDEXED_WORDS) -> list[dict[int, str]]:
    """For each template the positions and words that go into the index: those with the
    highest inverse frequency over all templates, longer ones first among equals, but no
    more than a third of its words (rounded up), so that everyday words stay out."""
    frequency = Counter(word for template in templates for word in set(template.text.split()))
    picked = []
    for template in templates:
        words = template.text.split()
        rarest = sorted(range(len(words)), key=lambda i: (
            -math.log(len(templates) / frequency[words[i]]), -len(words[i]), i))
        picked.append({i: words[i] for i in rarest[:min(most, math.ceil(len(words) / 3))]})
    return picked


def scan_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES,
                  notices: Sequence[Template] = NOTICES) -> DataFrame:
    """Label every text with the licences it names.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``; ``n_words``; ``places``, an array of ``template`` (its number in
    ``phrases`` and then ``notices``), ``start`` (the first word that it covers, counted
    from 0; below 0 if the text sets in later than the notice) and ``share`` (how many of
    its indexed words are in place); and ``labels``, distinct and sorted.

    A-Z count as a-z.  Words consist of digits, letters and all that isn't ASCII.  Null and
    empty texts have no words, places or labels.  Repeated rows each get their result.
    Every occurrence of a phrase is found.  A notice may have some of its words changed.
    """
    templates = (*phrases, *notices)
    indexed = rare_words(templates)
    needed = [math.ceil(len(words) * (1 if i < len(phrases) else AGREEING)) for i, words in enumerate(indexed)]
    postings: dict[str, list[Column]] = {}
    for number, words in enumerate(indexed):
        for position, word in words.items():
            postings.setdefault(word, []).append(
                F.struct(F.lit(number).alias("template"), F.lit(position).alias("position")))
    index = F.create_map(*(part for word, found in postings.items() for part in (F.lit(word), F.array(*found))))

    # The Kelvin sign isn't one of A-Z, but lower() would make it a plain k.
    lower = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("\u0137")))
    rows = (docs.select("doc_id", F.array_remove(F.split(lower, SEPARATORS), "").alias("words"))
            .withColumn("known", F.array_intersect(F.array(*map(F.lit, postings)), "words")))

    hits = F.filter(F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
                    lambda hit: F.array_contains("known", hit["word"]))
    rows = rows.withColumn("hits", _if_any("known", hits))

    begins = F.sort_array(F.flatten(F.transform("hits", lambda hit: F.transform(
        F.element_at(index, hit["word"]),
        lambda p: F.struct(p["template"].alias("template"), (hit["at"] - p["position"]).alias("start"))))))
    rows = rows.withColumn("begins", _if_any("hits", begins))

    def agreeing(place: Column, i: Column) -> Column:
        # Equal beginnings are neighbours now; the first of them counts the rest.
        same = F.size(F.filter(F.slice("begins", i + 1, INDEXED_WORDS), lambda other: other == place))
        first = (i == 0) | (F.get("begins", i - 1) != place)
        return F.struct(place["template"].alias("template"), place["start"].alias("start"),
                        F.when(first, same).otherwise(0).alias("same"))

    candidates = F.filter(F.transform("begins", agreeing), lambda c: c["same"] >= _of_template(needed, c))
    rows = rows.withColumn("candidates", _if_any("begins", candidates))

    lengths = [len(t.text.split()) for t in templates]
    mandatory = [[f" {p} " for p in t.phrases] for t in templates]

    def complete(place: Column) -> Column:
        before = F.least(place["start"], F.lit(0))
        words = F.slice("words", place["start"] - before + 1, _of_template(lengths, place) + before)
        covered = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.forall(_of_template(mandatory, place), lambda wanted: F.contains(covered, wanted))

    places = F.transform(F.filter("candidates", complete), lambda c: F.struct(
        c["template"].alias("template"), c["start"].alias("start"),
        (c["same"] / _of_template([len(words) for words in indexed], c)).alias("share")))
    none = F.array().cast("array<struct<template:int,start:int,share:double>>")
    rows = rows.withColumn("places", F.coalesce(_if_any("candidates", places), none))
    names = F.transform("places", lambda place: _of_template([t.label for t in templates], place))
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"), "places",
                       F.array_sort(F.array_distinct(names)).alias("labels"))


def _of_template(values: Sequence, place: Column) -> Column:
    """The entry of ``values`` that belongs to the template of ``place``."""
    literals = (F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v) for v in values)
    return F.get(F.array(*literals), place["template"])


def _if_any(column: str, value: Column) -> Column:
    """``value`` where the array ``column`` has entries, else null."""
    return F.when(F.size(column) > 0, value)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that all documents name, and where the plain phrases stand."""
    found = (scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
             .withColumn("base", F.filter("places", lambda place: place["template"] < len(PHRASES))))
    names = F.transform("base", lambda place: _of_template([t.label for t in PHRASES], place))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
