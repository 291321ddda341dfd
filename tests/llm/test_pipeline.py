"""The steps of the corpus pipeline on rows without ids, with repeated ids and repeated as a whole."""

import numpy as np

import corpus_pipeline
from orderlens.llm import queries, toxicity
from tests.llm.conftest import QUESTION


def kept(spark, step, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    left = step(spark, queries.table(spark, folder, "documents"), folder)
    assert left.columns == docs.columns
    return sorted(map(tuple, left.collect()), key=str)


def test_one_row_of_equal_texts_stays_whatever_the_ids(spark, no_ids, scratch):
    want = [(3, None), (7, "one two three four"), (7, "other words")]
    assert kept(spark, corpus_pipeline.drop_copies, no_ids, scratch) == want


def test_one_row_of_near_copies_stays_whatever_the_ids(spark, no_ids, scratch):
    want = [(3, None), (7, "one two three four"), (7, "other words"), (None, None)]
    assert kept(spark, corpus_pipeline.drop_near_copies, no_ids, scratch) == want


def test_a_copy_with_an_added_paragraph_goes(spark, scratch):
    """13 % of the longer text is new, which leaves 86 % of all five-word shingles shared."""
    words = [f"w{i}" for i in range(115)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[50:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert kept(spark, corpus_pipeline.drop_near_copies, docs, scratch) == [rows[0], rows[2]]


def test_only_toxic_rows_of_an_id_go(spark, no_ids, scratch, monkeypatch):
    """The made-up model finds nothing but the word "three" toxic."""
    model = toxicity.FactorizationMachine(-5.0, np.zeros(toxicity.TERMS), np.zeros((toxicity.TERMS, 0)))
    model.weights[toxicity.terms(b"three")] = 10
    monkeypatch.setattr(queries, "toxicity_model", lambda spark, data_dir: model)
    assert kept(spark, corpus_pipeline.drop_toxic, no_ids, scratch) == [(3, None), (7, "other words"), (None, None)]


def test_only_rows_with_a_benchmark_item_go(spark, scratch):
    spark.createDataFrame([("q1", QUESTION)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, QUESTION), (7, QUESTION), (7, "other words"), (None, "more words")], "doc_id long, text string")
    assert kept(spark, corpus_pipeline.drop_benchmark_leaks, docs, scratch) == [(7, "other words"), (None, "more words")]
