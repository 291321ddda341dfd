"""The manifest against a tree built in plain Python; all rows are made up."""

import hashlib

import pytest

from orderlens.llm import merkle_manifest
from orderlens.llm.merkle_manifest import FIELDS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, at int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def tree(nodes):
    """The root over ``nodes`` and every node's siblings, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for proof, place in zip(proofs, places):
            run = runs[place // 3]
            proof.append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        nodes, places = [digest(*run) for run in runs], [place // 3 for place in places]
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda row: (row[0] is None, row[0], leaf(row)))
        trees[name] = tree([leaf(row) for row in sources[name]])
    root, upper = tree([trees[name][0] for name in names])
    return sorted(
        (leaf(row), trees[name][0], root, proof + above)
        for name, above in zip(names, upper)
        for row, proof in zip(sources[name], trees[name][1])
    )


def listed(manifest):
    return sorted((r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["proof"]]) for r in manifest.collect())


@pytest.fixture(scope="module")
def rows():
    """Sources of many sizes, one without a name, and rows with nulls, a long text and repeated ids."""
    sizes = {None: 4, "": 1, "a": 3, "b": 10, "é": 2, "z": 700, "Z": 28}
    rows, at = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            at += 1
            rows.append((at * 7 % 1009, source, None if at % 5 == 0 else "en", at, None if at % 11 == 0 else f"line é {at}\nend", "x", 1))
    return rows + [(5000, "b", "en", 1, "x" * 200_000, None, 2), (5001, "b", None, None, "", None, 2), (5001, "b", None, None, None, None, 2), (5001, "b", None, None, None, None, 2)]


@pytest.mark.parametrize("levels", [2, 7])
def test_same_tree_as_in_plain_python(spark, rows, monkeypatch, levels):
    """With two levels a pass, the largest source takes several passes."""
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**levels)
    manifest = merkle_manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert listed(manifest) == expected(rows)


def test_only_changed_rows_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle_manifest.build_manifest(docs)
    now = [row if row[0] % 3 else (*row[:4], (row[4] or "") + "!", *row[5:]) for row in rows if row[0] != 5000]
    checked = merkle_manifest.verify(manifest, spark.createDataFrame(now, SCHEMA)).collect()
    assert len(checked) == len(rows)
    for row in checked:
        assert row["verified"] == (row["folded_root"] == row["root"]) == bool(row["doc_id"] % 3 and row["doc_id"] != 5000)
        assert (row["folded_root"] is None) == (row["doc_id"] == 5000)


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a", None, 1, "x"), (None, "a", None, 1, "y"), (None, "a", None, 1, "y"), (3, "a", None, 1, "z")], ", ".join(SCHEMA.split(", ")[:5]))
    manifest = merkle_manifest.build_manifest(docs)
    assert listed(manifest) == expected([tuple(row) for row in docs.collect()])
    assert [r["verified"] for r in merkle_manifest.verify(manifest, docs).collect()] == [True] * 4
    assert sum(r["verified"] for r in merkle_manifest.verify(manifest, docs.where("text != 'x'")).collect()) == 3


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = merkle_manifest.build_manifest(docs)
    assert manifest.collect() == [] and merkle_manifest.verify(manifest, docs).collect() == []
    assert FIELDS == ("doc_id", "source", "lang", "n_chars", "text")
