"""Formatted conversations read back; all turns are made up for the tests, control strings included."""

from pyspark.sql import functions as F

from orderlens.llm import chat_format

MARKERS = ["###", "<next/>", "</turn>", "\\", "\\\\", "\n", " ", "a", "</turn>\n", "\n<next/>\n", "### user\n"]
SCHEMA = "conv_id long, turn long, role string, text string, segments int, last string"


def read(spark, rows, learned="assistant"):
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    done = chat_format.format_conversations(turns, learned)
    done = done.select("conv_id", chat_format.formatted(F.col("segments")).alias("text"), chat_format.loss_text(F.col("segments")).alias("loss"))
    return {r["conv_id"]: r for r in done.withColumn("turns", chat_format.read_turns(F.col("text"))).collect()}


def test_every_mix_of_markers_and_backslashes_comes_back(spark):
    texts = [a + b + c for a in MARKERS for b in MARKERS for c in MARKERS]
    rows = [(i % 50, i, ("user", "assistant", "assistant")[i % 3], text) for i, text in enumerate(texts)]
    found = read(spark, rows)
    assert len(found) == 50
    for conv, row in found.items():
        want = [(role, text) for c, _, role, text in rows if c == conv]
        assert [tuple(turn) for turn in row["turns"]] == want
        assert row["loss"] == "".join(text for role, text in want if role == "assistant")


def test_neighbouring_turns_of_one_role_share_a_block(spark):
    row = read(spark, [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 3, "assistant", "</turn>")])[1]
    assert row["text"] == "### user\na\n<next/>\nb\n</turn>\n### assistant\n\\</turn>\n</turn>\n"


def test_nulls_ties_odd_roles_and_repeated_rows(spark):
    rows = [(None, None, "user", "last"), (None, 0, None, None), (None, 0, "tool: x\n###é", "t"), (None, 0, "tool: x\n###é", "t"), (None, 0, None, "b")]
    turns = [tuple(turn) for turn in read(spark, rows)[None]["turns"]]
    assert turns == [("", ""), ("", "b"), ("tool: x\n###é", "t"), ("tool: x\n###é", "t"), ("user", "last")]


def test_long_texts_and_many_turns(spark):
    """A long run of backslashes must not take time that grows with its square."""
    rows = [(1, 0, "user", "\\" * 1_000_000), (1, 1, "assistant", "word </turn> " * 50_000)] + [(2, i, "user" if i % 2 else "assistant", str(i)) for i in range(3000)]
    found = read(spark, rows)
    assert [tuple(t) for t in found[1]["turns"]] == [row[2:] for row in rows[:2]]
    assert [t["text"] for t in found[2]["turns"]] == [str(i) for i in range(3000)]


def test_no_turns(spark):
    assert read(spark, []) == {}
