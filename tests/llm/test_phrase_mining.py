"""Phrase mining against counting every phrase with plain Python; all texts are made up."""

import pickle
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from orderlens.llm import phrase_mining


def brute_force(rows, least, keep=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    longer = defaultdict(int)
    for (lang, words), n in frequent.items():
        for part in (words[:2], words[1:]) if len(words) == 3 else ():
            longer[lang, part] = max(longer[lang, part], n)
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if not longer[lang, words] or 100 * longer[lang, words] < 50 * a:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, some in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(some)[:keep], start=1)
    }


def rows_of(found):
    return {tuple(row) for row in found.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = ["Kettle", "kettle", "of", "the", "Öl", "öl", "new\tyork", "b", "b b", "\x1c", " ", "x.y", "<|a|>", "end!\n", "lake;", "low"]
    made = [" ".join(rng.choice(words, size=rng.integers(1, 60))) for _ in range(400)]
    langs = ["en", "fr", None, ""]
    return [(langs[i % 7 % 4], text) for i, text in enumerate(made)] + [("en", None), ("en", ""), ("de", ". ,"), ("en", made[0]), ("en", made[0])]


@pytest.mark.parametrize("least,keep", [(10, 2000), (2, 7)])
def test_same_phrases_as_counting_everything(spark, texts, least, keep):
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in texts], "lang string, text string, n long, phrase string, a int")
    assert rows_of(phrase_mining.mine_phrases(docs.repartition(5), least, keep)) == brute_force(texts, least, keep)


def test_phrases_that_the_sample_missed_are_found_in_further_passes(spark, texts):
    """Without a sample nothing is proposed, so words, pairs and triples are found one pass after the other."""
    docs = spark.createDataFrame(texts, "lang string, text string").selectExpr("coalesce(lang, 'und') lang", "cast(coalesce(text, '') as binary) text")
    count = lambda share: rows_of(phrase_mining.frequent_phrases(docs, 10, share).selectExpr("lang", "string(phrase)", "n"))
    assert count(0.0) == count(1.0) == count(0.3)


def test_a_further_pass_sends_workers_only_what_it_adds(spark, texts, monkeypatch):
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or broadcast(self, value))
    docs = spark.createDataFrame(texts, "lang string, text string").selectExpr("coalesce(lang, 'und') lang", "cast(coalesce(text, '') as binary) text")
    phrase_mining.frequent_phrases(docs, 10, 0.0).collect()
    assert len(sent) >= 3 and max(sent) < phrase_mining.LEAST_PLACES // 8 + 1000


def test_a_piece_with_more_words_than_fit_into_one_number():
    columns = [np.array([5, 1 << 40, 5]), np.array([7, 3, 7]), np.array([1, 1, 1])]
    found, counts = phrase_mining._distinct(columns, 41)
    assert found.T.tolist() == [[5, 7, 1], [1 << 40, 3, 1]] and counts.tolist() == [2, 1]
    small, _ = phrase_mining._distinct([c % 1000 for c in columns], 10)
    assert small.T.tolist() == sorted(map(list, {tuple(row) for row in np.stack([c % 1000 for c in columns]).T.tolist()}))


def test_a_long_text_is_cut_between_pieces(spark, monkeypatch):
    text = "one two three. four five " * 300
    monkeypatch.setattr(phrase_mining, "CHUNK_BYTES", 50)
    assert len(list(phrase_mining._chunks([text.encode()]))) > 100
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    assert rows_of(phrase_mining.mine_phrases(docs)) == brute_force([("en", text)], 10)


def test_workers_get_long_texts_in_short_rows(spark, monkeypatch):
    """Spark fills batches by the number of rows, so long rows would take much memory at once."""
    docs = spark.createDataFrame([("en", "one two three. four, five\n" * 3000), ("en", "six seven")], "lang string, text string")
    sent, frame = [], type(docs)
    map_in_arrow = frame.mapInArrow

    def watched(self, *args, **kwargs):
        if "text" in self.columns:
            sent.append(self.selectExpr("max(octet_length(text))").first()[0])
        return map_in_arrow(self, *args, **kwargs)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    assert rows_of(phrase_mining.mine_phrases(docs)) == brute_force([tuple(row) for row in docs.collect()], 10)
    assert max(n for n in sent if n) <= 1000


def test_text_waits_by_language_up_to_a_limit(monkeypatch):
    monkeypatch.setattr(phrase_mining, "WAITING_BYTES", 20)
    rows = [("en", b"one two"), ("fr", b"un"), ("en", b"three four"), ("fr", b"deux"), ("en", b"five")]
    batches = [pa.RecordBatch.from_pydict({"lang": [r[0] for r in some], "text": [r[1] for r in some]}) for some in (rows[:2], rows[2:4], rows[4:])]
    assert list(phrase_mining._gathered(iter(batches))) == [("en", [b"one two", b"three four"]), ("fr", [b"un", b"deux"]), ("en", [b"five"])]


def test_no_documents(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
