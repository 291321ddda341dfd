"""Exact deduplication of whole texts by deterministic block naming.

Texts are cut into blocks of fixed size. Distinct blocks are sorted and numbered, so every block
is known by an integer; then neighbouring integers are paired and the distinct pairs numbered in
the same way, level by level, until one integer stands for the whole text. Two texts have the
same number of levels and the same final integer exactly when they are equal: a hash only routes
blocks, and blocks that share a hash are told apart by their text. All steps are DataFrame
functions, and copies are combined before every shuffle, so a text that makes up a third of the
table costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import save

BLOCK_CHARS = 4096

#: The same result for one folder of documents, for a database that holds each text whole.
EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS text FROM documents
), groups AS (SELECT text, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts JOIN groups USING (text)
"""


def single_spaced(text: F.Column) -> F.Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: F.Column) -> F.Column:
    cut = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % BLOCK_CHARS), F.lit(0))
    return F.when(F.length(text) > BLOCK_CHARS, cut).otherwise(F.array(text))


def _name_blocks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers of the distinct blocks by hash, and of those blocks that share their hash, by text."""
    blocks = texts.select(F.explode(_blocks(F.col("text"))).alias("block")).withColumn("hash", F.xxhash64("block"))
    named = (
        blocks.groupBy("hash")
        .agg(F.sort_array(F.collect_set("block")).alias("same_hash"))
        .select("hash", (F.size("same_hash") > 1).alias("shared"), F.explode("same_hash").alias("block"))
        .select("hash", F.monotonically_increasing_id().alias("name"), F.when(F.col("shared"), F.col("block")).alias("block"))
    )
    named = save(named, "block-names")
    alone = named.where(F.col("block").isNull()).select("hash", "name")
    return alone, save(named.where(F.col("block").isNotNull()), "blocks-sharing-a-hash")


def _name_texts(rows: DataFrame) -> DataFrame:
    """Pair neighbouring names until one is left per row: ``row, level, name``."""
    rows, done, level = save(rows, "names"), None, 0
    while not rows.isEmpty():
        pairs = save(
            rows.groupBy("row", F.shiftright("at", 1).alias("at")).agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
                F.max("blocks").alias("blocks"),
            ),
            "name-pairs",
        )
        names = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
        names = save(names.withColumn("name", F.monotonically_increasing_id()), "pair-names")
        level += 1
        rows = pairs.join(names, ["left", "right"]).select(
            "row", "at", "name", F.expr("(blocks + 1) div 2").cast("int").alias("blocks")
        )
        rows = save(rows, "names")
        ended = rows.where("blocks = 1").select("row", F.lit(level).alias("level"), "name")
        done = ended if done is None else done.unionByName(ended)
        rows = rows.where("blocks > 1")
    return done if done is not None else rows.select("row", F.lit(0).alias("level"), "name")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the row that stays for its text.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when
    identical after :func:`single_spaced`. The smallest id stays; a null id stays only when all ids
    of the text are null, and of rows repeated with one id a single one is kept. Other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("text"))
    alone, sharing = _name_blocks(texts)
    blocks = texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("sha"), _blocks(F.col("text")).alias("parts")
    ).select("row", "id", "sha", F.size("parts").alias("blocks"), F.posexplode("parts").alias("at", "block"))
    exact = sharing.select(F.col("name").alias("exact_name"), F.col("hash").alias("h"), F.col("block").alias("b"))
    keyed = (
        blocks.withColumn("hash", F.xxhash64("block"))
        .join(exact, (F.col("hash") == F.col("h")) & (F.col("block") == F.col("b")), "left")
        .select("row", "id", F.when(F.col("at") == 0, F.col("sha")).alias("sha"), "blocks", "at", "hash", "exact_name")
    )
    keyed = save(keyed, "hashed-blocks").join(alone, "hash", "left")
    keyed = keyed.withColumn("name", F.coalesce("exact_name", "name"))
    long = _name_texts(keyed.where("blocks > 1").select("row", "at", "name", "blocks"))
    long = long.select("row", "level", F.col("name").alias("whole_name"))
    rows = (
        keyed.where("at = 0")
        .join(long, "row", "left")
        .select("row", "id", "sha", F.coalesce("level", F.lit(0)).alias("level"), F.coalesce("whole_name", "name").alias("name"))
    )
    rows = save(rows, "text-names")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    groups = rows.groupBy("level", "name").agg(first, F.count("*").alias("group_size"))
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
