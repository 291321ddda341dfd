"""Near copies, repeated passages and exact copies against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import exact_dedup, ngram_join, queries, suffix_dedup


def brute_components(rows, percent=90):
    sets = {}
    for i, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def near_copies(seed: int, groups: int, size: int):
    """Groups of texts that each differ from another by a few words, so that chains arise."""
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 30, 90]))]
        for _ in range(rng.randrange(1, size)):
            if rng.random() < 0.7:
                words = list(words)
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


def linked(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_near_copies_equal_brute_force(spark, odd_folder, odd_rows):
    assert linked(queries.document_near_copies(spark, odd_folder)) == brute_components(odd_rows)


def test_chains_of_near_copies_in_whole_and_in_blocks(spark):
    rows = near_copies(3, groups=30, size=12)
    docs, want = spark.createDataFrame(rows, "doc_id long, text string"), brute_components(rows)
    assert linked(ngram_join.link_similar(docs)) == want
    assert linked(ngram_join.link_similar(docs, block_tokens=150, broadcast_rows=0)) == want


def brute_repeats(rows):
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        for k, s in enumerate(strings):
            if first.get(s, i) < i:
                gone[k : k + 50] = b"\1" * 50
        for s in strings:
            first.setdefault(s, i)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def repeats(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect()}


def test_repeated_passages_equal_brute_force(spark, odd_folder, odd_rows):
    assert repeats(queries.document_repeats(spark, odd_folder)) == brute_repeats(odd_rows)


def test_passages_around_very_frequent_parts(spark, odd_folder, odd_rows, tmp_path, monkeypatch):
    """With a low limit many parts count as frequent; one phrase stands in all texts, in changing surroundings."""
    monkeypatch.setattr(suffix_dedup, "FREQUENT_RUNS", 3)
    monkeypatch.setattr(suffix_dedup, "DOC_GROUPS", 5)
    assert repeats(queries.document_repeats(spark, odd_folder)) == brute_repeats(odd_rows)
    rng = random.Random(4)
    rows = [(i, f"{rng.choice('abc') * 20} the ferry leaves the old harbour at noon {rng.choice('xyz') * 30} {i}") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repeats(queries.document_repeats(spark, str(tmp_path))) == brute_repeats(rows)


def test_passages_that_span_several_shards(spark, tmp_path, monkeypatch):
    """Periodic texts give every string the same few signatures, so one signature fills many shards."""
    rng = random.Random(9)
    words = ["ab" * 40 + rng.choice("xyz") for _ in range(4)]
    rows = [(i, "".join(rng.choice(words) for _ in range(rng.randrange(1, 9)))) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repeats(queries.document_repeats(spark, str(tmp_path))) == brute_repeats(rows)

    shard, want = suffix_dedup.Shard(), defaultdict(set)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    texts = [(i, bytes(rng.choice(b"ab") for _ in range(52))) for i in range(1500)] * 2
    texts = sorted((i // 2, t) for i, (_, t) in enumerate(sorted(texts, key=lambda x: x[1][:7])))
    seen = {}
    for doc, text in texts:
        for k in range(3):
            if seen.setdefault(text[k : k + 50], doc) < doc:
                want[doc, text].update(range(k, k + 50))
        shard.add(1, doc, hash(text), 0, text)
    shard.close_group()
    shard.finish()
    got = defaultdict(set)
    by_key = {(doc, hash(text)): text for doc, text in texts}
    for doc, key, start, stop in shard.out:
        got[doc, by_key[doc, key]].update(range(start, stop))
    assert got == want


def test_exact_copies_equal_brute_force(spark, odd_folder, odd_rows):
    texts = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in odd_rows}
    sizes, first = Counter(texts.values()), {}
    for i in sorted(texts):
        first.setdefault(texts[i], i)
    want = {i: (first[t], sizes[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    got = queries.document_copies(spark, odd_folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_long_texts_that_differ_in_one_block(spark):
    block = "0123456789abcdef" * 256
    texts = [block * 5, block * 5, block * 4 + block[:-1] + "x", block * 6, block[1:] + "0" + block * 4, block * 5 + "x"]
    got = exact_dedup.exact_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.keep_id for r in got.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}


def test_empty_tables_and_odd_ids(no_docs, no_ids):
    for operator in (ngram_join.link_similar, suffix_dedup.remove_repeats, exact_dedup.exact_copies):
        assert operator(no_docs).collect() == []
        assert operator(no_ids).count() == 6
    kept = [r for r in exact_dedup.exact_copies(no_ids).collect() if r.kept]
    assert sorted(r.doc_id for r in kept) == [3, 7, 7]
    assert {r.component_id for r in ngram_join.link_similar(no_ids).collect() if r.n_shingles == 2} == {7}


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_share_a_key(percent):
    """Pairs at the very limit of the similarity asked, small and large."""
    rng = np.random.default_rng(percent)
    for size in [*range(1, 41), 100, 333, 2000]:
        for _ in range(20):
            tokens = np.unique(rng.integers(0, 1 << 56, size))
            gone = rng.integers(0, size * (100 - percent) // 100 + 1)
            kept = rng.permutation(tokens)[gone:]
            more = rng.integers(0, 1 << 56, max(len(kept) * 100 // percent - size, 0))
            other = np.unique(np.concatenate([kept, more]))
            if 100 * len(kept) >= percent * len(np.union1d(tokens, other)):
                assert set(ngram_join.shared_keys(tokens, percent)) & set(ngram_join.shared_keys(other, percent)), size


def test_unrelated_long_texts_with_a_common_passage_share_no_key():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 1 << 56, 300)
    seen = set()
    for _ in range(60):
        tokens = np.unique(np.concatenate([passage, rng.integers(0, 1 << 56, rng.integers(3000, 9000))]))
        keys = set(ngram_join.shared_keys(tokens, 80))
        assert len(seen & keys) <= 10
        seen |= keys


def test_sets_are_told_from_copies_without_a_shuffle_of_their_keys(spark, odd_folder, monkeypatch):
    plans, save, threshold = {}, ngram_join.save, "spark.sql.autoBroadcastJoinThreshold"
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(ngram_join, "save", lambda df, name: plans.update({name: plan(df)}) or save(df, name))
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to be sent to every task
    try:
        ngram_join.link_similar(spark.read.parquet(f"{odd_folder}/documents.parquet"))
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning(token" in plans["shared-keys"] and "hashpartitioning(row" not in plans["shared-keys"]


def test_rows_are_chosen_by_their_numbers(spark):
    rows = spark.range(0, 70_000, 1, 3).selectExpr("id", "monotonically_increasing_id() row").localCheckpoint()
    wanted = lambda df: df.where("id % 7 = 3 or id in (0, 69999)")
    found = ngram_join._only(rows, wanted(rows).select("row"))
    assert sorted(found.collect()) == sorted(wanted(rows).collect()) and found.columns == rows.columns
