"""Link documents whose sets of word n-grams have a high Jaccard similarity, exactly.

All n-grams have one global order, rare ones first. Every set is dealt by hash into more parts than two
sets as similar as asked can differ in n-grams, so such sets have a part in common, whole. Unrelated texts
that share a passage differ in every part. Documents with a common part whose n-gram counts by hash
value don't rule out a link are gathered in candidate groups, and each group's ordered sets go into a
prefix tree: sets with the same beginning are compared once for that beginning, and a branch is left as
soon as what remains of it can't reach the overlap needed. Groups over a size limit are compared
block against block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices
from orderlens.llm.pair_merging import Cache
from orderlens.llm.storage import save
from orderlens.operators.components import connected_components

SLOTS, CHUNK = 1 << 20, 1 << 10
BITMAP_BITS = 32_768  # what Spark's bitmap aggregate holds
_HASH = (1 << 56) - 1
_words = Cache(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little", signed=True))


def shingles(text: bytes | None, size: int = 3) -> np.ndarray:
    """56-bit hashes of the distinct n-grams of a text; a shorter text is one n-gram, an empty one has none.

    A-Z are lower-cased and words lie between ASCII white space.
    """
    words = (text or b"").lower().split()
    numbers = np.fromiter(map(_words.__getitem__, words), np.int64, len(words)).view(np.uint64)
    width = min(size, len(words))
    if not width:
        return np.zeros(0, np.int64)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + numbers[i : i + len(total)]
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((total >> np.uint64(8)).view(np.int64))


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common each slot of hashed n-grams is, as a power of two, over all documents.

    The table of counts has a fixed size: common n-grams stand out in it whatever the corpus holds,
    and any order is right as long as all documents use the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(total, shingles(text, size) & (SLOTS - 1), 1)
        yield from _chunks(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[chunk] = sums.get(chunk, 0) + counts.values.to_numpy()
        if sums:
            yield _chunk_rows(list(sums), np.concatenate(list(sums.values())))

    schema = "chunk int, counts array<bigint>"
    counted = texts.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    total = np.zeros(SLOTS)
    for chunk, counts in counted.collect():
        total[chunk * CHUNK : (chunk + 1) * CHUNK] = counts
    return np.ceil(np.log2(total + 1)).astype(np.int64)


def _chunk_rows(chunks: list[int], counts: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(0, len(counts) + 1, CHUNK), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(chunks, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(counts))], names=["chunk", "counts"]
    )


def _chunks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = np.flatnonzero(total.reshape(-1, CHUNK).any(1))
    if len(used):
        yield _chunk_rows(used.tolist(), total.reshape(-1, CHUNK)[used].ravel())


def ordered_set(text: bytes | None, size: int, levels: np.ndarray) -> np.ndarray:
    """The text's n-grams in the global order, which is the order of the returned numbers."""
    found = shingles(text, size)
    return np.sort(levels[found & (SLOTS - 1)] << 56 | found)


@cache
def _part_load(percent: int) -> float:
    """The most n-grams per part that leave more parts with two or more than two similar sets can differ in."""
    differ = 1.05 * 2 * (100 - percent) / (100 + percent)
    loads = np.arange(0.5, 200, 0.05)
    return float(loads[(1 - np.exp(-loads) * (1 + loads)) / loads > differ].max(initial=2))


def shared_keys(tokens: np.ndarray, percent: int) -> list[int]:
    """Keys of an ordered set, one of which it has in common with every set that is similar enough.

    A key stands for all n-grams of one part, two at least: single ones are shared by chance too often.
    Sets in one range of sizes are dealt into the same number of parts; a set near the upper end is also
    dealt like those in the next range. Small sets may fill so few parts that a common one isn't
    certain. They also get their rarest n-grams as keys, of which two similar sets always share one.
    """
    size = len(tokens)
    if not size:
        return []
    ratio, keys, sure = (100 / percent) ** 2, [], True
    hashes = (tokens & _HASH).view(np.uint64)
    mixed = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x9E3779B97F4A7C15)
    step = int(math.log(size) / math.log(ratio)) if percent < 100 else 0
    ranges = [k for k in range(max(step - 1, 0), step + 3) if _start(k + 1, ratio) > size] if percent < 100 else []
    for k in ranges[:2]:
        partner = min(size * 100 // percent, _start(k + 1, ratio) - 1)
        if partner < _start(k, ratio):
            break
        count = int(_start(k + 1, ratio) / _part_load(percent)) + 1
        part = mixed % np.uint64(count)
        order = np.argsort(part, kind="stable")
        first = np.flatnonzero(np.diff(part[order], prepend=np.uint64(count)))
        total = np.add.reduceat((mixed ^ (mixed >> np.uint64(31)))[order] * np.uint64(0xBF58476D1CE4E5B9), first)
        filled = np.diff(first, append=size) > 1
        total = (total + part[order][first])[filled] * np.uint64(0x94D049BB133111EB) + np.uint64(count)
        keys += (total ^ (total >> np.uint64(32))).view(np.int64).tolist()
        sure &= (100 + percent) * len(total) > (100 - percent) * (size + partner)
    if not (sure and ranges):
        keys += tokens[: size - -(-percent * size // 100) + 1].tolist()
    return keys


@cache
def _start(k: int, ratio: float) -> int:
    """The smallest set size of the ``k``-th range."""
    return math.ceil(ratio**k - 1e-9)


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


class PrefixTree:
    """Ordered sets in a tree whose edges hold runs of n-grams; every node knows the set sizes below it."""

    __slots__ = ("edge", "children", "least", "most", "ends")

    def __init__(self, edge: np.ndarray, size: int):
        self.edge, self.children, self.least, self.most, self.ends = edge, {}, size, size, []

    def insert(self, tokens: np.ndarray, name: int) -> None:
        node, at, size = self, 0, len(tokens)
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if at == size:
                node.ends.append(name)
                return
            child = node.children.get(tokens[at])
            if child is None:
                child = node.children[tokens[at]] = PrefixTree(tokens[at:], size)
                child.ends.append(name)
                return
            n = min(len(child.edge), size - at)
            differ = np.flatnonzero(child.edge[:n] != tokens[at : at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.edge):  # split the edge where the sets part
                upper = PrefixTree(child.edge[:same], child.least)
                upper.most = child.most
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                node.children[tokens[at]] = child = upper
            node, at = child, at + same

    def search(self, size: int, member: np.ndarray, percent: int, skip) -> Iterator[int]:
        """Names of the sets similar enough to the set of ``size`` n-grams marked in ``member``."""
        stack = [(self, 0, 0)]
        while stack:
            node, shared, depth = stack.pop()
            for child in node.children.values():
                if 100 * child.most < percent * size or percent * child.least > 100 * size:
                    continue
                if not child.children and skip(child.ends[0]):
                    continue
                overlap, at = shared + int(np.count_nonzero(member[child.edge])), depth + len(child.edge)
                reach = overlap + min(child.most - at, size - overlap)
                if (100 + percent) * reach < percent * (size + child.least):
                    continue
                if child.ends and (100 + percent) * overlap >= percent * (size + at):
                    yield from child.ends
                if child.children:
                    stack.append((child, overlap, at))


def similar_sets(sets: list[np.ndarray], blocks: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which similar pairs connect, without listing every pair.

    With two different numbers in ``blocks`` only pairs between the two blocks are compared. Sets that
    are already connected are not compared again.
    """
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    local = np.split(flat, np.cumsum([len(s) for s in sets])[:-1])
    parent = list(range(len(sets)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    two = len(set(blocks)) > 1
    first = blocks[0]
    tree, links, member = PrefixTree(flat[:0], len(sets[0])), [], np.zeros(len(tokens), bool)
    order = sorted(range(len(sets)), key=lambda i: (two and blocks[i] != first, len(sets[i])))
    for i in order:
        if not two or blocks[i] != first:
            member[local[i]] = True
            for j in tree.search(len(local[i]), member, percent, lambda j: find(j) == find(i)):
                if find(i) != find(j):
                    parent[find(i)] = find(j)
                    links.append((i, j))
            member[local[i]] = False
        if not two or blocks[i] == first:
            tree.insert(local[i], i)
    return links


def _profile(tokens: np.ndarray) -> bytes:
    """How many n-grams fall to each of 128 hash values, up to 255."""
    return np.minimum(np.bincount(tokens >> 20 & 127, minlength=128), 255).astype(np.uint8).tobytes()


def _possible_links(postings: DataFrame, percent: int) -> DataFrame:
    """Edges that connect the sets with one common key wherever their profiles allow the similarity asked.

    Profiles differ by no more than the sets do, so no similar pair is ruled out. Each set is compared
    with those not yet connected, which are few when many sets are alike.
    """

    def connected(rows: list[int], sizes: np.ndarray, profiles: np.ndarray) -> Iterator[tuple[int, int]]:
        left = np.arange(len(rows))
        while len(left) > 1:
            reached, left = [int(left[0])], left[1:]
            while reached and len(left):
                i = reached.pop()
                differ = np.abs(profiles[left] - profiles[i]).sum(1)
                near = (100 + percent) * differ <= (100 - percent) * (sizes[left] + sizes[i])
                yield from ((rows[i], rows[j]) for j in left[near].tolist())
                reached += left[near].tolist()
                left = left[~near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, rows = None, []

        def edges() -> list[tuple[int, int]]:
            if len(rows) < 2:
                return []
            nodes, sizes, profiles = zip(*rows)
            table = np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, 128).astype(np.int16)
            return list(connected(nodes, np.array(sizes), table))

        for batch in batches:
            found = []
            for t, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if t != token:
                    found += edges()
                    token, rows = t, []
                rows.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])
        if found := edges():
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    rows = postings.select("token", "row", "n_shingles", "profile").repartition("token").sortWithinPartitions("token")
    return rows.mapInArrow(run, "a bigint, b bigint")


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """Verified links between the sets of each ``task``; a task's rows come together through a sort."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes, blocks, sets = None, [], [], []

        def compared() -> pa.RecordBatch:
            links = similar_sets(sets, blocks, percent) if len(sets) > 1 else []
            ends = [pa.array([nodes[pair[k]] for pair in links], pa.int64()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

        for batch in batches:
            for t, node, block, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                if t != task:
                    if sets:
                        yield compared()
                    task, nodes, blocks, sets = t, [], [], []
                nodes.append(node)
                blocks.append(block)
                sets.append(np.frombuffer(tokens, np.int64))
        if sets:
            yield compared()

    rows = candidates.select("task", "node", "block", "tokens").repartition("task").sortWithinPartitions("task", "block")
    return rows.mapInArrow(run, "a bigint, b bigint")


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose number ``row`` is in ``wanted``.

    Tasks get the wanted numbers as one bit per row, so the rows with their long lists of keys stay where they are.
    """
    part, place = F.expr(f"row div {BITMAP_BITS}"), F.col("row") % BITMAP_BITS
    bits = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", part).join(F.broadcast(bits), "part")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def link_similar(
    docs: DataFrame, percent: int = 90, size: int = 3, id_col: str = "doc_id", text_col: str = "text",
    block_tokens: int = 2_000_000, broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``.

    Texts link when their n-gram sets overlap by at least ``percent`` per cent of the union, and
    ``component_id`` is the smallest id reachable by links. Null and empty texts have no n-grams and
    link with nothing. A null id never becomes a component's id unless all its ids are null; rows
    repeated under one id are compared like any others. ``block_tokens`` bounds what one task holds.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(texts, size))  # fixed size: SLOTS numbers
    id_type = texts.schema["id"].dataType.simpleString()

    def describe(batch: pa.RecordBatch) -> list:
        sets = [ordered_set(t, size, levels.value) for t in batch.column(1).to_pylist()]
        keys = pa.array([shared_keys(s, percent) for s in sets], pa.list_(pa.int64()))
        return [batch.column(0), [len(s) for s in sets], [_digest(s) for s in sets], [_profile(s) for s in sets], keys]

    columns = [("id", id_type), ("n_shingles", "bigint"), ("digest", "binary"), ("profile", "binary"), ("keys", "array<bigint>")]
    rows = map_slices(texts, "text", describe, columns).withColumn("row", F.monotonically_increasing_id())
    rows = save(rows, "ngram-sets")
    classes = save(
        rows.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("least_id")), "ngram-classes"
    )
    nodes = _only(rows, classes.select(F.col("node").alias("row")))

    # One shuffle by key both counts a key's rows and keeps them.
    tokens = nodes.select("row", F.explode("keys").alias("token"))
    shared = tokens.withColumn("rows", F.count("*").over(Window.partitionBy("token"))).where("rows > 1").select("row", "token")
    postings = save(shared, "shared-keys").join(nodes.select("row", "n_shingles", "profile"), "row")
    candidates = connected_components(_possible_links(postings, percent))
    candidates = candidates.select(F.col("node").alias("row"), F.col("root").alias("group")).join(
        nodes.select("row", "id", "digest", "n_shingles"), "row"
    )
    candidates = save(candidates, "ngram-candidates")
    blocks = candidates.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_tokens).cast("int").alias("blocks"))
    wanted = candidates.join(blocks, "group").select(
        "group", "blocks", "digest", F.col("row").alias("node"), F.col("id").alias("wanted_id"),
        F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int").alias("block"),
    )
    wanted = F.broadcast(wanted) if candidates.count() <= broadcast_rows else wanted
    matched = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id"))).select("group", "blocks", "block", "node", "digest", "text")

    def load(batch: pa.RecordBatch) -> list:
        sets = [ordered_set(t, size, levels.value) for t in batch.column(5).to_pylist()]
        same = [k for k, (s, d) in enumerate(zip(sets, batch.column(4).to_pylist())) if _digest(s) == d]
        kept = [batch.column(c).take(pa.array(same, pa.int64())) for c in range(4)]
        return [*kept, pa.array([sets[k].tobytes() for k in same], pa.binary())]

    columns = [("group", "bigint"), ("blocks", "int"), ("block", "int"), ("node", "bigint"), ("tokens", "binary")]
    loaded = map_slices(matched, "text", load, columns)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = loaded.select("*", other).withColumn(
        "task", F.concat_ws(":", "group", F.least("block", "other"), F.greatest("block", "other"))
    )
    linked = connected_components(_links(tasks, percent))
    roots = classes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = roots.join(least, "root").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
