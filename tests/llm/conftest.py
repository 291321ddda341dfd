"""A small folder of tables with odd rows; all texts are made up for the tests."""

import random

import pytest

COPIED = "The ferry leaves the old harbour at noon and reaches the northern island before the evening tide turns again. "
QUESTION = "A baker sells 12 loaves for 30 dollars each morning. How much money does Maria earn when she sells 7 loaves?"
CHANGED = "A baker sells 15 loaves for 45 dollars each morning. How much money does Peter earn when she sells 9 loaves?"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("amber birch cedar delta ember fjord grove heath inlet jetty knoll larch".split()) + str(rng.randrange(40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = sentence(rng, 200).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (5, 90, 150)]
    return [
        None, "", " ", "\n\t ", "a", "A", "one two", "one  two", "one\ttwo ", "one two three", "ONE two Three",
        " ".join(base), *near, " ".join(base).upper(), " ".join(base),
        COPIED, "Before it. " + COPIED + "After it.", COPIED * 3, COPIED[:49], COPIED[:50], COPIED[1:51],
        "ab" * 300, "ba" * 200, "x" * 5000, "x" * 5000, sentence(rng, 30_000),
        "It's we'll they've I'm 'tis ''s 's  don't  \u00a0 x\u3000y  12ab34 ___ ?!  \n\n z", "<|endoftext|> a<|endoftext|>b <|endof",
        "Gr\u00fc\u00dfe \u4f60\u597d\uff0c\u4e16\u754c \U0001f600\U0001f600 \u0915\u094d\u0937 e\u0301 \u0661\u0662 \x00 \u2028 \x85 \x1c end", "'", "  ", " 's", "\u0130stanbul \u017f",
        "Write to a.b@c.example.org or x@y@z.org, call +1 (202) 555-0147 now; 10.0.0.256 and 10.0.0.25.1.2.3.4",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, phone (017) 555-7713 and +49 30 5550 199 0000 0000",
        QUESTION, "Some words before. " + CHANGED + " Some words after.",
        "Copyright 2020. Licensed under the Apache License, Version 2.0 by its authors.", "the license of the apache version",
    ]


@pytest.fixture(scope="session")
def odd_rows():
    return list(enumerate(odd_texts(), start=100))[::-1]


@pytest.fixture(scope="session")
def odd_folder(spark, odd_rows, tmp_path_factory):
    """``documents`` with columns whose names the operators also use, ``benchmark`` and ``labels``."""
    folder = str(tmp_path_factory.mktemp("odd-texts"))
    clashing = [(i, t, None, "x", "y", i, "z", 1, "w") for i, t in odd_rows]
    names = "doc_id long, text string, id long, hash string, token string, row long, digest string, n_shingles int, item string"
    spark.createDataFrame(clashing, names).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [("q1", QUESTION), ("q2", None), ("q3", ""), ("q4", "too few words"), ("q1", QUESTION)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, None if i % 5 == 0 else i % 2) for i, _ in odd_rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return folder


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def no_ids(spark):
    """Null ids, repeated ids and repeated rows."""
    rows = [(None, "one two three four"), (None, None), (7, "one two three four"), (7, "one two three four"), (7, "other words"), (3, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")
