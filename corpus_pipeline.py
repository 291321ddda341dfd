"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode the documents.

``STAGES`` lists the steps in order. Every step takes ``(spark, docs, data_dir)`` and returns the
documents that it keeps with their columns; the last returns their token ids. :func:`run` writes what
each step returns as Parquet and reads it back for the next, so a failed run costs one step.

``docs`` is a Parquet table as read. Its ids may be null or repeated: steps decide on rows, which they
know by their place in the table's files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, decontamination, exact_dedup, ngram_join, queries, toxicity
from orderlens.llm.storage import save


ROW = "_row"


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose ``ROW`` key isn't in what ``dropped`` returns for the keyed table.

    Keys are distinct and stay the same however often the table is read. They sort like the document
    ids, null ids last.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")]
    keyed = docs.withColumn(ROW, F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), *place))
    return keyed.join(dropped(keyed).select(ROW), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = queries.toxicity_model(spark, data_dir)
    return _without(docs, lambda rows: toxicity.score(rows, model, id_col=ROW).where(F.col("score") >= queries.TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest id."""
    return _without(docs, lambda rows: exact_dedup.exact_copies(rows, id_col=ROW).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that similar sets of five-word shingles connect: that with the smallest id."""
    linked = lambda rows: ngram_join.link_similar(rows, percent=80, size=5, id_col=ROW)
    return _without(docs, lambda rows: linked(rows).where(F.col(ROW) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    items = queries.table(spark, data_dir, "benchmark")
    return _without(docs, lambda rows: decontamination.find_contamination(rows, items, id_col=ROW))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with the byte offsets at which tokens end."""
    return byte_bpe.encode(docs, queries.vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
