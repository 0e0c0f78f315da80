"""Turns raw documents into training sequences, stage by stage.

Each stage gets the documents that its predecessor kept, as a stored table, and returns
the documents that it keeps, with the columns of ``documents``.  The last one returns
token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import near_duplicates, packing, quality_classifier, repeated_text, rule_outliers
from linkrank.session import fresh_output_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = quality_classifier.score_quality(docs, quality_classifier.labelled_texts(docs, labels))
    return _without(docs, scores.where(F.col("score") < quality_classifier.ACCEPTED))


def keep_usual_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdicts = rule_outliers.judge_by_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, verdicts.where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has as well.  Every document stays, even
    if none of its text does, also without an id or with another's."""
    return (repeated_text.remove_repeated(docs, carried=("lang", "source"))
            .withColumn("text", F.col("kept_text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_usual_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.  Every stage's result is stored in
    a new folder of the checkpoint folder, so a lost executor never costs more than
    the stage at hand."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        folder = fresh_output_dir(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
