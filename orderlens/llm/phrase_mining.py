"""Find phrases whose words occur together more often than apart, with exact counts.

Counting every run of words in a large corpus is wasteful, as most are rare, and a frequent phrase has only
frequent parts. So a sample of the documents proposes frequent words and word pairs. A pass over all
documents then counts every phrase whose parts were all proposed: the proposed ones and their border, the
shortest phrases that were not. Where a phrase of the border is frequent after all, the sample missed
it; it joins the proposals, and a further pass counts the phrases that this adds. When no
frequent phrase is missing any more, every frequent phrase has been counted.

Proposals are kept as bits at hashed places. Two phrases may share a place, which makes a pass count more
than it needs to, never less. Counts belong to the phrases themselves, not to hashes. Each pass adds a table of
bits for what the one before it missed; the earlier tables are already with the workers and stay there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.storage import save

LONGEST = 3
CHUNK_BYTES = 4_000_000
WAITING_BYTES = 4 * CHUNK_BYTES
LONG_TEXT = 500  # bytes; Spark sends texts by the number of rows, so longer ones go in several rows
BATCH_ROWS = 1 << 16  # most rows that a worker returns at once; Spark holds a batch outside its heap
BITMAP_BITS = 32_768  # what Spark's bitmap aggregate holds
LEAST_PLACES, MOST_PLACES = 1 << 20, 1 << 29
_BREAKS = ".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS.encode(), b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS)
)
_BREAK = b"\xff"  # stands for the end of a piece among the words; never a byte of UTF-8 text


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    total = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (total ^ (total >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _hashes(words: list[bytes]) -> np.ndarray:
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


class Proposals:
    """A set of words and word pairs as bits at hashed places, in one or more tables; without tables it holds everything."""

    def __init__(self, tables: list[Broadcast]):
        self.tables = tables

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), not self.tables)
        for table in self.tables:
            bits = table.value
            places = hashes & np.uint64(8 * len(bits) - 1)
            found |= (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def _distinct(columns: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of columns of ``bits``-bit numbers, column by column, and how often each occurs."""
    if bits * len(columns) > 63:
        return np.unique(np.stack(columns), axis=1, return_counts=True)
    packed = columns[0]
    for column in columns[1:]:
        packed = packed << bits | column
    found, counts = np.unique(packed, return_counts=True)
    return np.stack([found >> bits * i & (1 << bits) - 1 for i in reversed(range(len(columns)))]), counts


def _chunks(texts: list[bytes]) -> Iterator[bytes]:
    """The cleaned texts in parts of about ``CHUNK_BYTES``, cut only where a piece ends."""
    data = b"\n".join(texts).translate(_CLEAN)
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + CHUNK_BYTES) if start + CHUNK_BYTES < len(data) else len(data)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def count_phrases(data: bytes, lang: int, now: Proposals, before: Proposals | None, longest: int = LONGEST) -> Iterator[tuple]:
    """Phrases of cleaned text that are due in this pass: arrays of phrases, counts, and which were proposed.

    Due are those whose parts are all in ``now``, except where they were all in ``before`` already. The first
    pass, without ``before``, also counts every word, and under the empty phrase all words together.
    """
    words = pc.split_pattern(pa.array([data.replace(b"\n", b" " + _BREAK + b" ")], pa.binary()), " ").flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    names, at = words.dictionary, words.indices.to_numpy().astype(np.int64)
    if not len(at):
        return
    hashes = _mixed(_hashes(names.to_pylist()), np.uint64([lang]))
    is_word = np.asarray(pc.not_equal(names, pa.scalar(_BREAK, pa.binary())))
    if before is None:
        counts = np.bincount(at, minlength=len(names)) * is_word
        yield pa.array([b""], pa.binary()), counts[counts > 0].sum(keepdims=True), np.ones(1, bool)
        yield names.filter(pa.array(counts > 0)), counts[counts > 0], now.has(hashes)[counts > 0]
    whole, bits = is_word[at], len(names).bit_length()
    due, done = (p.has(hashes)[at] if p else np.zeros(len(at), bool) for p in (now, before))
    for size in range(2, longest + 1):  # from here on, place i stands for the phrase that starts there
        whole = whole[:-1] & is_word[at[size - 1 :]]
        due, done = due[:-1] & due[1:], done[:-1] & done[1:]
        chosen = whole & due & ~done
        parts, counts = _distinct([at[i : len(whole) + i][chosen] for i in range(size)], bits)
        phrases = pc.binary_join_element_wise(*(names.take(pa.array(p)) for p in parts), pa.scalar(b" ", pa.binary()))
        proposed = np.ones(len(counts), bool)
        if size < longest:
            pairs = _mixed(hashes[at[:-1]], hashes[at[1:]])
            proposed = now.has(_mixed(hashes[parts[0]], hashes[parts[1]]))
            due, done = due & now.has(pairs), done & before.has(pairs) if before else done
        yield phrases, counts, proposed


def _in_parts(texts: DataFrame) -> DataFrame:
    """``texts`` with long ones in several rows, cut where a piece ends, so that a batch of rows is small."""
    text = F.col("text").cast("string")
    cut = (F.octet_length("text") > LONG_TEXT) & F.is_valid_utf8(text)
    parts = F.when(cut, F.split(text, "[.!?\n]")).otherwise(F.array(text))
    return texts.select("lang", F.explode(parts).alias("text")).withColumn("text", F.col("text").cast("binary"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of one language after the other, always of the one with most text waiting."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            for piece in slices(batch.filter(pc.equal(langs.indices, code)), "text", CHUNK_BYTES):
                together = pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column(1))
                waiting[lang].append(pc.binary_join(together, b"\n")[0].as_py())
                sizes[lang] += len(waiting[lang][-1])
                while sizes.total() > WAITING_BYTES:
                    most = max(sizes, key=sizes.get)
                    del sizes[most]
                    yield most, waiting.pop(most)
    yield from waiting.items()


def _pass(texts: DataFrame, least: int, now: Proposals, before: Proposals | None, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, n, proposed`` of the phrases due in this pass that occur ``least`` times, and of the empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in _gathered(batches):
            code = int(_hashes([lang.encode()])[0])
            for data in _chunks(some):
                for phrases, counts, proposed in count_phrases(data, code, now, before, longest):
                    if len(phrases):
                        columns = [pa.repeat(lang, len(phrases)), phrases, pa.array(counts), pa.array(proposed)]
                        yield from pa.table(columns, names=["lang", "phrase", "n", "proposed"]).to_batches(BATCH_ROWS)

    counted = _in_parts(texts).mapInArrow(run, "lang string, phrase binary, n bigint, proposed boolean")
    counted = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.any_value("proposed").alias("proposed"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == F.lit(b"")))


def _table(phrases: DataFrame) -> Broadcast:
    """The bits of ``phrases`` (``lang``, ``phrase``) at hashed places, at most ``MOST_PLACES``."""
    places = 1 << max(64 * phrases.count(), 1).bit_length()
    places = min(max(places, LEAST_PLACES), MOST_PLACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _hashes([lang.encode() for lang in batch.column(0).to_pylist()])
            words = [phrase.split(b" ") for phrase in batch.column(1).to_pylist()]
            first, last = (_mixed(_hashes([w[i] for w in words]), langs) for i in (0, -1))
            hashes = np.where([len(w) > 1 for w in words], _mixed(first, last), first)
            yield pa.RecordBatch.from_arrays([pa.array((hashes & np.uint64(places - 1)).astype(np.int64))], names=["place"])

    placed = phrases.select("lang", "phrase").mapInArrow(run, "place bigint")
    maps = placed.groupBy(F.expr(f"place div {BITMAP_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits")
    )
    bits = np.zeros(places // 8, np.uint8)
    for part, some in maps.collect():
        bits[part * BITMAP_BITS // 8 : (part + 1) * BITMAP_BITS // 8] = np.frombuffer(some, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(texts: DataFrame, least: int, share: float = 0.125) -> DataFrame:
    """``lang, phrase, n`` of every word and phrase of up to three words that occurs ``least`` times or more.

    The empty phrase has the number of all words. ``texts`` has ``lang`` and ``text``, the latter as bytes.
    ``share`` of the documents is drawn for the proposals; it decides how much the passes cost, not what
    they find.
    """
    sample = _pass(texts.sample(share, seed=1), max(2, int(least * share)), Proposals([]), None, longest=2)
    sample = save(sample.where(F.col("phrase") != F.lit(b"")), "sampled-phrases")
    now, before, counted = Proposals([_table(sample)]), None, None
    while True:
        found = save(_pass(texts, least, now, before), "counted-phrases")
        counted = found if counted is None else counted.unionByName(found)
        missed = found.where(~F.col("proposed"))
        if missed.isEmpty():
            return counted.select("lang", "phrase", "n")
        now, before = Proposals([*now.tables, _table(missed)]), now


def mine_phrases(
    docs: DataFrame, least: int = 10, keep: int = 2000, inside_percent: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``keep`` best phrases of two and three words per language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its
    two parts), ``n`` (all words of the language) and ``score``, a million times ``a * a / (l * r)`` rounded
    down. A phrase is cut where that is lowest. Ties go to the more frequent phrase, then to the first in
    byte order. A phrase is left out if a longer frequent one holds it in ``inside_percent`` of its
    occurrences or more.

    A-Z are lower-cased; phrases don't run across line breaks or ``.,;:!?``. Null texts are empty, rows without
    a language are counted under ``und``, repeated rows count each time. Texts may be of any length,
    other columns are not read, and an empty table has no phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counted = save(frequent_phrases(texts, least), "frequent-phrases")
    counted = counted.select("lang", F.col("phrase").cast("string").alias("phrase"), "n")
    words = F.split("phrase", " ")
    some = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    candidates = counted.where(F.size(words) > 1).withColumnRenamed("n", "a")

    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", cut).select(
        "*", some(1, F.col("k")).alias("left"), some(F.col("k") + 1, F.size(words)).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000 div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest)

    longer = candidates.where(F.size(words) == LONGEST)
    inside = longer.select("lang", "a", F.explode(F.array(some(1, 2), some(2, 2))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    totals = counted.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
