import corpus_pipeline
import numpy as np
from conftest import sf
from linkrank.llm import near_duplicates, quality_classifier


def test_stages_pass_documents_on(spark):
    folder = sf("sf0.01")
    source = spark.read.parquet(f"{folder}/documents.parquet")
    docs, left = source, [source.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == source.columns
        left.append(docs.count())
    assert left[0] > left[1] >= left[2] > left[3] > left[0] / 2
    scores = quality_classifier.document_quality(spark, folder)
    assert near_duplicates.near_duplicates(docs).where("NOT kept").isEmpty()
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").join(scores, "doc_id")
    assert good.where("predicted = 0").count() < 0.03 * good.count()


def test_whole_run(spark):
    sequences = corpus_pipeline.run(spark, sf("sf0.001"))
    rows = sequences.select("length", "ids").collect()
    assert rows and all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in rows)


def test_last_stages_keep_every_row(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = "the same long made-up sentence stands in several of these rows, word for word"
    rows = [(1, text, "en", "a", 1), (2, text, "en", "b", 1), (2, text, "de", "b", 1), (None, text, None, "c", 1),
            (None, None, "en", None, None), (3, "", "en", "d", 0), (4, None, "en", "e", None)]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, schema), "")
    assert cut.columns == [name.split()[0] for name in schema.split(", ")]
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted([
        (1, text, "en", "a", len(text)), (2, "", "en", "b", 0), (2, "", "de", "b", 0), (None, text, None, "c", len(text)),
        (None, "", "en", None, 0), (3, "", "en", "d", 0), (4, "", "en", "e", 0)], key=repr)
    sequences = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, schema), "").where("start = 0")
    assert sorted(repr(r.doc_id) for r in sequences.collect()) == sorted(repr(row[0]) for row in rows)
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.pack_sequences):
        assert stage(spark, spark.createDataFrame([], schema), "").collect() == []
