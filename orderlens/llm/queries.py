"""The text operators with production settings over the tables of one folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``, ``labels``,
``benchmark`` and ``pages`` as Parquet, and returns one result for every row of its table. Files of
vocabularies are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    exact_dedup,
    license_scan,
    merkle_manifest,
    ngram_join,
    personal_data,
    phrase_mining,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
)

URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]
TOXIC_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode(table(spark, data_dir, "documents"), path, decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """The model learned from the labelled documents that aren't held out."""
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    return toxicity.train(table(spark, data_dir, "documents"), labels)


def held_out(id_col: str) -> F.Column:
    """A quarter of all ids, whose labels are kept for measuring."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the rows held out of training marked."""
    scored = toxicity.score(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, changed numbers, names and units included."""
    return decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group that similar three-word shingles connect it to."""
    return ngram_join.link_similar(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices stand in documents."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"), license_scan.default_notices(spark))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand in an earlier one."""
    kept = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal ones."""
    return exact_dedup.exact_copies(table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of e-mail and IP addresses, cards and phone numbers in every document, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's address."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two and three words that stand out, per language."""
    return phrase_mining.mine_phrases(table(spark, data_dir, "documents"))


def manifest_check(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Every document's place in a manifest and whether the document still agrees with it."""
    checked = merkle_manifest.verify(manifest, docs)
    return checked.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text to learn, both read back from the formatted conversations."""
    done = chat_format.format_conversations(turns)
    done = done.select("conv_id", chat_format.formatted(F.col("segments")).alias("formatted"), chat_format.loss_text(F.col("segments")).alias("loss"))
    read = done.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
