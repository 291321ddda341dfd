"""Remove passages that also stand in a document with a smaller id, byte for byte.

Every string of 50 bytes has a signature: the smallest hash of its 24-byte parts. Equal strings have
equal signatures, and neighbouring strings mostly share theirs, so a text falls into short runs that
can be sent to the shard of their signature. Runs whose signature occurs in one document only never
leave it. In a shard, whole runs seen before are recognised at once; the others go into a suffix
array, refined by doubling the sorted prefix as Larsson and Sadakane do, in which equal strings are
neighbours with a common prefix of at least 50 bytes. A signature with more text than a shard holds
spans several, and later ones look strings up in the earlier ones by binary search.

The runs around a very frequent part would all meet in one shard. Their strings are sent one by one
instead, by their own hash. Equal strings meet in groups of documents first, where all but the first
document's are removed, so that only one string of each group goes on to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices
from orderlens.llm.storage import save

LENGTH, PART = 50, 24
FILTER_BITS = 27
SHARD_BYTES = 8_000_000
FREQUENT_RUNS = 200_000  # a signature with more runs is spread over shards string by string
DOC_GROUPS = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)


def signatures(data: np.ndarray) -> np.ndarray:
    """The signature of the string of ``LENGTH`` bytes that starts at each position."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    sums = {1: data.astype(np.uint64) + np.uint64(1)}
    for n in (1, 2, 4, 8):
        s = sums[n]
        sums[2 * n] = s[:-n] * (_MIX ** np.uint64(n)) + s[n:]
    h = sums[16][:-8] * (_MIX ** np.uint64(8)) + sums[8][16:]  # 24 bytes
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    least = h >> np.uint64(16)
    for n in (1, 2, 4, 8):
        least = np.minimum(least[:-n], least[n:])
    return np.minimum(least[:-11], least[11:]).view(np.int64)  # over 27 parts


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, first and last start of each run of neighbouring strings with one signature."""
    found = signatures(np.frombuffer(text, np.uint8))
    if not len(found):
        return found, found, found
    begins = np.append(0, np.flatnonzero(np.diff(found)) + 1)
    return found[begins], begins, np.append(begins[1:], len(found)) - 1


def refine(rank: np.ndarray, places: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Split groups of places with one rank by ``key``, which sorts by rank first; return those still in a group.

    A rank is the index of the group's first place in the order of all, so groups keep their order
    and a place alone in its group needs no more sorting.
    """
    if not len(places):
        return places
    order = np.argsort(key)
    places, key = places[order], key[order]
    old, index = rank[places], np.arange(len(places))
    begins = np.append(True, key[1:] != key[:-1])
    old_begins = np.append(True, old[1:] != old[:-1])
    first, old_first = (np.maximum.accumulate(np.where(b, index, 0)) for b in (begins, old_begins))
    rank[places] = old + first - old_first
    return places[~(begins & np.append(begins[1:], True))]


def earlier_owner(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each start in each text, the smallest owner of a text with the same ``LENGTH`` bytes."""
    joined = b"".join(texts) + bytes(LENGTH)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    # Prefixes double from 8 to 16 and 32 bytes; two of 32 bytes, 18 apart, cover 50. A step sorts only
    # the places that later steps look at.
    wanted = np.zeros(len(joined), bool)
    wanted[: len(joined) - LENGTH] = True
    for i in range(1, LENGTH):
        wanted[begins + lengths - i] = False
    steps = [(18, wanted)]
    for depth, following in ((16, 18), (8, 16), (0, 8)):
        wanted = wanted.copy()
        wanted[following:] |= steps[-1][1][:-following]
        steps.append((depth, wanted))
    rank = np.zeros(len(joined), np.int64)
    places = np.flatnonzero(wanted)
    places = refine(rank, places, np.ndarray(len(joined) - 7, ">u8", joined, 0, (1,))[places].astype(np.uint64))
    for depth, wanted in steps[-2::-1]:
        places = places[wanted[places]]
        places = refine(rank, places, rank[places] * len(joined) + rank[places + depth])
    owner = np.repeat(owners, lengths)
    least = owner.copy()
    if len(places):
        groups = np.flatnonzero(np.append(True, np.diff(rank[places]) != 0))
        smallest = np.minimum.reduceat(owner[places], groups)
        least[places] = np.repeat(smallest, np.diff(np.append(groups, len(places))))
    return [least[b : b + n - LENGTH + 1] for b, n in zip(begins.tolist(), lengths.tolist())]


class Shard:
    """Finds removed starts among runs that arrive by signature and then by document rank."""

    def __init__(self) -> None:
        self.out: list[tuple[int, int, int, int]] = []
        self.fresh: list[tuple[bytes, int, list[tuple[int, int]]]] = []  # runs not seen before, in whole signatures
        self.size, self.signature = 0, None
        self.group: dict[bytes, tuple[int, list[tuple[int, int]]]] = {}
        self.group_size = 0
        self.forget()

    def forget(self) -> None:
        """Start without strings from earlier shards; they are kept in order, each with its first document."""
        self.known, self.known_docs = np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64)

    def add(self, signature: int, doc: int, key: int, start: int, text: bytes) -> None:
        if signature != self.signature:
            self.close_group()
            self.signature = signature
            self.forget()
        elif self.group_size > SHARD_BYTES and len(self.group) > 1000:
            self.spill()
        seen = self.group.get(text)
        if seen is None:
            self.group[text] = (doc, [(key, start)])
            self.group_size += len(text)
        elif seen[0] == doc:
            seen[1].append((key, start))
        else:
            self.out.append((doc, key, start, start + len(text)))

    def close_group(self) -> None:
        if len(self.group) > 1 or len(self.known):
            self.fresh += [(text, doc, places) for text, (doc, places) in self.group.items()]
            self.size += self.group_size
        self.group, self.group_size = {}, 0
        if self.size > SHARD_BYTES or len(self.known):
            self.finish()

    def spill(self) -> None:
        """Settle a signature's runs so far and keep their strings in order for the runs to come."""
        docs = np.array([doc for doc, _ in self.group.values()], np.int64)
        strings = [np.ndarray(len(text) - LENGTH + 1, f"S{LENGTH}", text, 0, (1,)) for text in self.group]
        docs = np.concatenate([self.known_docs, np.repeat(docs, [len(s) for s in strings])])
        strings = np.concatenate([self.known, *strings])
        self.close_group()
        # Runs arrive by document, so the first of equal strings has the smallest one.
        self.known, first = np.unique(strings, return_index=True)
        self.known_docs = docs[first]

    def finish(self) -> None:
        if not self.fresh:
            return
        owners = np.array([doc for _, doc, _ in self.fresh], np.int64)
        for (text, doc, places), least in zip(self.fresh, earlier_owner([t for t, _, _ in self.fresh], owners)):
            removed = least < doc
            if len(self.known):
                strings = np.ndarray(len(removed), f"S{LENGTH}", text, 0, (1,))
                at = np.minimum(np.searchsorted(self.known, strings), len(self.known) - 1)
                removed |= (self.known[at] == strings) & (self.known_docs[at] < doc)
            count = np.count_nonzero(removed)
            if not count:
                continue
            edges = [0, count]
            if count < len(removed):
                edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0)).tolist()
            for key, start in places:
                self.out += [(doc, key, start + a, start + b - 1 + LENGTH) for a, b in zip(edges[::2], edges[1::2])]
        self.fresh, self.size = [], 0


def _find_removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, names = Shard(), ["doc", "key", "start", "stop"]
    emit = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            shard.add(*row)
        if shard.out:
            yield emit(shard.out)
            shard.out = []
    shard.close_group()
    shard.finish()
    if shard.out:
        yield emit(shard.out)


def _signature_filters(ends: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of bits, of one size for any corpus: for shared signatures and for very frequent ones."""
    slot = F.col("signature").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(signature & 63 AS int))")
    frequent = F.when(F.col("runs") > FREQUENT_RUNS, bit).otherwise(F.lit(0).cast("bigint"))
    words = ends.where("first < last").select(F.shiftright(slot, 6).cast("int").alias("word"), bit.alias("bit"), frequent.alias("frequent"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits"), F.bit_or("frequent").alias("frequent")).toArrow()
    tables = np.zeros((2, 1 << FILTER_BITS - 6), np.int64)
    for table, column in zip(tables, ("bits", "frequent")):
        table[found.column("word").to_numpy()] = found.column(column).to_numpy()
    return tables[0], tables[1]


def _has(table: np.ndarray, signature: np.ndarray) -> np.ndarray:
    slot = signature & (1 << FILTER_BITS) - 1
    return table[slot >> 6] >> (slot & 63) & 1 > 0


def _frequent_strings(searched: DataFrame, frequent: Broadcast) -> DataFrame:
    """Each string with a very frequent signature; ``run`` is null where a document of its group has it earlier."""

    def cut(batch: pa.RecordBatch) -> list:
        starts, strings = [], []
        for text in batch.column(2).to_pylist():
            signature = signatures(np.frombuffer(text, np.uint8))
            starts.append(np.flatnonzero(_has(frequent.value, signature)))
            strings.append(np.ndarray(len(signature), f"V{LENGTH}", text, 0, (1,))[starts[-1]])
        row = np.repeat(np.arange(batch.num_rows), [len(s) for s in starts])
        found = pa.py_buffer(np.concatenate(strings).tobytes())
        found = pa.Array.from_buffers(pa.binary(LENGTH), len(row), [None, found]).cast(pa.binary())
        return [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), np.concatenate(starts), found]

    kinds = [("doc", "bigint"), ("key", "bigint"), ("start", "bigint"), ("run", "binary")]
    strings = map_slices(searched.select("doc", "key", "text"), "text", cut, kinds)
    group = F.pmod(F.xxhash64("doc"), F.lit(DOC_GROUPS))
    first = F.min("doc").over(Window.partitionBy("run", group))
    strings = strings.withColumn("first", first)
    return save(strings.withColumn("run", F.when(F.col("doc") == F.col("first"), F.col("run"))).drop("first"), "frequent-strings")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", broadcast_rows: int = 1_000_000) -> DataFrame:
    """One row per input row: the id, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is every byte covered by a string of 50 bytes that also starts in a document with a smaller
    id; overlaps count, and strings are judged on the input. Null and empty texts, and texts under 50
    bytes, stay as they are. Rows with one id don't remove each other's passages; null ids count as
    larger than all others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    doc = F.coalesce(F.col("id").cast("bigint"), F.lit((1 << 63) - 1))
    texts = texts.select("id", doc.alias("doc"), F.xxhash64("text").alias("key"), "text")

    # Copies of a whole text lose all of it; they needn't be searched.
    copies = texts.select("doc", "key", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("digest"))
    firsts = copies.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = copies.where(F.col("size") >= LENGTH).join(firsts, "digest").where("doc > first")
    copies = save(copies.select("doc", "key", "size").distinct(), "later-copies")
    listed = copies.select("doc", "key")
    listed = F.broadcast(listed) if copies.count() <= broadcast_rows else listed
    searched = texts.join(listed, ["doc", "key"], "left_anti")

    def sign(batch: pa.RecordBatch) -> list:
        found, times = zip(*(np.unique(runs(t)[0], return_counts=True) for t in batch.column(1).to_pylist()))
        owner = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
        return [np.concatenate(found), owner, np.concatenate(times)]

    signed = map_slices(searched.select("doc", "text"), "text", sign, [("signature", "bigint"), ("doc", "bigint"), ("runs", "bigint")])
    ends = signed.groupBy("signature").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.sum("runs").alias("runs"))
    context = docs.sparkSession.sparkContext
    all_shared, all_frequent = _signature_filters(ends)
    shared = context.broadcast(all_shared & ~all_frequent)

    def cut(batch: pa.RecordBatch) -> list | None:
        columns: list[list] = [[], [], [], [], []]
        for doc, key, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
            signature, first, last = runs(text)
            keep = _has(shared.value, signature)
            first, last = first[keep].tolist(), last[keep].tolist()
            for column, values in zip(columns, (signature[keep].tolist(), [doc] * len(first), [key] * len(first), first)):
                column += values
            columns[4] += [text[a : b + LENGTH] for a, b in zip(first, last)]
        return [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())]

    schema = [("signature", "bigint"), ("doc", "bigint"), ("key", "bigint"), ("start", "bigint"), ("run", "binary")]
    pieces = map_slices(searched.select("doc", "key", "text"), "text", cut, schema)
    settled = copies.select("doc", "key", F.lit(0).cast("bigint").alias("start"), F.col("size").cast("bigint").alias("stop"))
    if all_frequent.any():
        strings = _frequent_strings(searched, context.broadcast(all_frequent))
        ahead = strings.where("run IS NOT NULL").select(F.xxhash64("run").alias("signature"), "doc", "key", "start", "run")
        pieces = pieces.unionByName(ahead)
        settled = settled.unionByName(strings.where("run IS NULL").select("doc", "key", "start", (F.col("start") + LENGTH).alias("stop")))
    pieces = pieces.repartition("signature").sortWithinPartitions("signature", "doc")
    removed = save(pieces.mapInArrow(_find_removed, "doc bigint, key bigint, start bigint, stop bigint"), "removed-passages")
    removed = removed.unionByName(settled).groupBy("doc", "key").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))

    def rest(batch: pa.RecordBatch) -> list:
        kept, removed_bytes, spans = [], [], []
        for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            merged: list[list[int]] = []
            for start, stop in sorted((c["start"], c["stop"]) for c in cuts or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            edges = [0, *(e for span in merged for e in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed_bytes.append(sum(b - a for a, b in merged))
            spans.append(len(merged))
        sizes = pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())
        return [batch.column(0), pa.array(kept, pa.binary()), sizes, pa.array(removed_bytes, pa.int64()), pa.array(spans, pa.int64())]

    joined = texts.join(removed, ["doc", "key"], "left").select("id", "text", "cuts")
    counts = [("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint")]
    kinds = [("id", texts.schema["id"].dataType.simpleString()), ("kept", "binary"), *counts]
    return map_slices(joined, "text", rest, kinds).withColumnRenamed("id", id_col)
