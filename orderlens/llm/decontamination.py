"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Words are canonicalised: numbers, names and units become typed placeholders. Windows of canonical
words are joined by hash with those of the benchmark. Where enough windows of a question are in a
document, the texts are compared: a changed question counts only if every changed value is
replaced by the same other value wherever it occurs. Scripts without spaces are taken character by
character, and a question shorter than a window is one window of its own length.
"""

from __future__ import annotations

import bisect
import collections
import functools
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices
from orderlens.llm.pair_merging import Cache
from orderlens.llm.storage import save

WINDOW = 5
#: Measurement units and their usual abbreviations.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons gram grams kilogram kilograms pound pounds"
    " ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week"
    " weeks month months year years meter meters metre metres kilometer kilometers dollar dollars euro euros cent cents"
    " percent degree degrees km/h mph watt watts volt volts joule joules newton newtons".split()
)
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|"
# UTF-8 of Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, and of East Asian punctuation.
_UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]"
    rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)
_WIDE_MARKS = re.compile(rb"\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")
_MAYBE_UNSPACED = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")
_NAME, _END = 1, 2
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 4, 8, 12


def _canonical(word: bytes) -> int:
    """The word's number, with flags in the two lowest bits: could be a name, ends a sentence."""
    text = word.decode("utf-8", "replace")
    bare = text.strip(_EDGES)
    ends = _END if text.rstrip("\"')]*#$%&").endswith((".", "!", "?")) else 0
    if bare[:1].isdigit():
        return NUMBER_SLOT | ends
    if bare.lower() in UNITS:
        return UNIT_SLOT | ends
    number = int.from_bytes(hashlib.blake2b(bare.lower().encode(), digest_size=8).digest(), "little") >> 1
    return number & ~15 | 16 | ends | (_NAME if bare[:1].isupper() and not bare.isupper() else 0)


_words = Cache(_canonical)


def split_words(text: bytes | None) -> list[bytes]:
    """Words between white space; each character of a script without spaces is a word."""
    text = text or b""
    if not text.isascii() and _MAYBE_UNSPACED.search(text):
        text = _UNSPACED.sub(rb" \g<0> ", _WIDE_MARKS.sub(b" ", text))
    return text.split()


def canonical_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number per word, twice: with names as placeholders and with names as the words that they are.

    A capitalised word inside a sentence counts as a name.
    """
    found = np.fromiter(map(_words.__getitem__, words), np.int64, len(words))
    inside = np.append(True, found[:-1] & _END)[: len(found)] == 0
    plain = np.where(found < 16, found & ~3, found & ~15 | 16)
    return np.where(inside & (found & _NAME > 0) & (found >= 16), NAME_SLOT, plain), plain


def windows(canonical: np.ndarray, size: int = WINDOW, first: np.ndarray | None = None) -> np.ndarray:
    """A hash of every ``size`` words in a row, their first word taken from ``first``; nothing when there are fewer."""
    n = len(canonical) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        word = canonical if i or first is None else first
        total = total * np.uint64(0x9E3779B97F4A7C15) + word[i : i + n].astype(np.uint64)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _item_windows(items: DataFrame) -> DataFrame:
    """``item, hash, size, places``: the distinct windows of every item and how often each is in it."""

    def run(batch: pa.RecordBatch) -> list:
        found = [np.unique(_question(t)[1], return_counts=True) for t in batch.column(1).to_pylist()]
        sizes = [min(WINDOW, len(_question(t)[0])) for t in batch.column(1).to_pylist()]
        counts = [len(hashes) for hashes, _ in found]
        rows = np.repeat(np.arange(len(found)), counts)
        columns = [np.concatenate([f[k] for f in found]) for k in (0, 1)]
        return [batch.column(0).take(pa.array(rows)), columns[0], np.repeat(sizes, counts).astype(np.int32), columns[1]]

    kind = items.schema["id"].dataType.simpleString()
    return map_slices(items, "text", run, [("item", kind), ("hash", "bigint"), ("size", "int"), ("places", "bigint")])


def _text_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """``id, hash``: the distinct windows of ``sizes`` words; one that begins with a name is there in both forms."""

    def every(text: bytes | None) -> np.ndarray:
        slots, plain = canonical_words(split_words(text))
        named = slots == NAME_SLOT
        both = [(windows(slots, n), windows(slots, n, plain)[named[: max(0, len(slots) - n + 1)]]) for n in sizes]
        return np.unique(np.concatenate([np.zeros(0, np.int64), *(w for pair in both for w in pair)]))

    def run(batch: pa.RecordBatch) -> list:
        found = [every(t) for t in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))]

    # An id may be much longer than a hash, so it leaves the worker once for all windows of its text.
    found = map_slices(texts, "text", run, [("id", texts.schema["id"].dataType.simpleString()), ("hashes", "array<bigint>")])
    return found.select("id", F.explode("hashes").alias("hash"))


@functools.lru_cache(maxsize=1000)
def _question(item: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    words = split_words(item)
    canonical = canonical_words(words)[0]
    return canonical, windows(canonical, min(WINDOW, len(words))) if words else canonical, _bare(words)


def _bare(words: list[bytes]) -> list[bytes]:
    return [w.lower().strip(_EDGES.encode()) for w in words]


def compare(doc: bytes, item: bytes) -> tuple[float, int, bool]:
    """The share of the item's windows found in one stretch of ``doc``, changed values, and their consistency.

    Of several stretches the best counts. An item of values only must be there with the same values.
    """
    canonical, wanted, item_words = _question(item)
    if not len(wanted):
        return 0.0, 0, True
    size, doc_words = min(WINDOW, len(canonical)), split_words(doc)
    slots, plain = canonical_words(doc_words)
    have, words = windows(slots, size), _bare(doc_words)
    places = collections.defaultdict(list)
    for i, h in enumerate(wanted.tolist()):
        places[h].append(i)
    hits = {(p - i, i) for p in np.flatnonzero(np.isin(have, wanted)).tolist() for i in places[int(have[p])]}
    # Whether an item's first word looks like a name depends on what stands before it.
    hits = sorted(hits | {(p, 0) for p in np.flatnonzero(windows(slots, size, plain) == wanted[0]).tolist()})
    shifts = collections.Counter(shift for shift, _ in hits).most_common()
    best = (False, 0.0, 0)
    for shift, count in shifts:
        if 2 * count < shifts[0][1] or best == (True, 1.0, 0):
            break
        reach = WINDOW if len(wanted) > 1 else 0
        near = hits[bisect.bisect_left(hits, (shift - reach, -1)) : bisect.bisect_left(hits, (shift + reach + 1, -1))]
        pairs = _align(near, shift, size, item_words, words)
        values = collections.defaultdict(set)
        for i, p in pairs.items():
            if canonical[i] < 16:
                values[item_words[i]].add(words[p])
        changed = sum(value not in others for value, others in values.items())
        consistent = all(len(others) == 1 for others in values.values()) and not (changed and canonical.max() < 16)
        best = max(best, (consistent, len({i for _, i in near}) / len(wanted), -changed))
    return best[1], -best[2], best[0] or not hits


def _align(near: list[tuple[int, int]], shift: int, size: int, item: list[bytes], doc: list[bytes]) -> dict[int, int]:
    """One place in the document for each place of the item: windows with most equal words first, then the nearest."""
    equal = lambda off, i: sum(item[i + k] == doc[off + i + k] for k in range(size))
    pairs, used = {}, {}
    for _, i, _, off in sorted((-equal(off, i), i, abs(off - shift), off) for off, i in near):
        if all(pairs.get(k, k + off) == k + off and used.get(k + off, k) == k for k in range(i, i + size)):
            for k in range(i, i + size):
                pairs[k], used[k + off] = k + off, k
    return pairs


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.8, broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``share`` and ``changed_values``.

    An item is found when at least ``least_share`` of its windows are in one stretch of the document
    and changed values are consistent. An item of fewer than five words must be there as a whole. Null and
    empty texts match nothing. Rows repeated under one id give one result; a null id is matched like any
    other. The benchmark's windows are broadcast up to ``broadcast_windows`` rows and joined by a
    shuffle beyond.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    items = items.where(F.col("text").isNotNull()).distinct()
    wanted = save(_item_windows(items).distinct(), "benchmark-windows")
    sizes = wanted.groupBy("item").agg(F.sum("places").alias("windows"))
    side = F.broadcast(wanted) if wanted.count() <= broadcast_windows else wanted
    lengths = sorted(r["size"] for r in wanted.select("size").distinct().collect())  # one to five
    met = _text_windows(texts, lengths).join(side, "hash").groupBy("id", "item", "hash").agg(F.max("places").alias("places"))
    counted = met.groupBy("id", "item").agg(F.sum("places").alias("found"))
    likely = counted.join(sizes, counted["item"].eqNullSafe(sizes["item"])).where(F.col("found") >= least_share * F.col("windows"))
    likely = likely.select(F.col("id").alias("doc"), counted["item"])
    pairs = save(
        likely.join(items.select(F.col("id").alias("item_id"), F.col("text").alias("item_text")), F.col("item").eqNullSafe(F.col("item_id"))),
        "likely-contamination",
    ).select("doc", "item", "item_text")
    pairs = texts.join(pairs, F.col("id").eqNullSafe(F.col("doc"))).select("id", "item", "text", "item_text")

    def verify(batch: pa.RecordBatch) -> list | None:
        compared = [compare(d, i) for d, i in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        keep = [k for k, (share, _, consistent) in enumerate(compared) if share >= least_share and consistent]
        chosen = pa.array(keep, pa.int64())
        share, changed = (pa.array([compared[k][c] for k in keep], kind) for c, kind in ((0, pa.float64()), (1, pa.int32())))
        return [batch.column(0).take(chosen), batch.column(1).take(chosen), share, changed]

    kinds = [("id", texts.schema["id"].dataType.simpleString()), ("item", items.schema["id"].dataType.simpleString())]
    found = map_slices(pairs, "text", verify, [*kinds, ("share", "double"), ("changed_values", "int")])
    found = found.groupBy("id", "item").agg(F.max("share").alias("share"), F.min("changed_values").alias("changed_values"))
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col if item_id_col != id_col else "item_" + item_id_col})
