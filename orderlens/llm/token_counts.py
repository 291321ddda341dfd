"""Count the tokens of documents under a byte-level BPE vocabulary without producing identifiers."""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices
from orderlens.llm.pair_merging import Cache, merge, pair_table
from orderlens.llm.pretokens import split


COLUMNS = [("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, read where the session runs; such files are a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabulary files write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens: the bytes of a piece minus the merges that its pairs allow."""

    def __init__(self, vocabulary: str):
        spec, letters = json.loads(vocabulary), byte_letters()
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.pairs = pair_table((ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges))
        self.symbols = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.counts = Cache(self._count)

    def _count(self, piece: str) -> int:
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "replace")]
        return len(symbols) - merge(symbols, self.pairs)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token written in a text counts as one."""
        total = np.zeros(len(texts), np.int64)
        parts, owner = texts, np.arange(len(texts))
        for token in self.special:
            cut = [part.split(token) for part in parts]
            pieces = np.array([len(c) for c in cut])
            np.add.at(total, owner, pieces - 1)
            parts, owner = [p for c in cut for p in c], np.repeat(owner, pieces)
        pieces, per_part = split(parts)
        sums = np.append(0, np.cumsum(np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces))))
        ends = np.cumsum(per_part)
        np.add.at(total, owner, sums[ends] - sums[ends - per_part])
        return total


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty; a null id and repeated rows are kept as they are; other columns
    are not read. Texts are never cut.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary_path))

    def count(batch: pa.RecordBatch) -> list:
        texts = pc.fill_null(batch.column(1), "")
        tokens = _counter(vocabulary.value).count(texts.to_pylist())
        return [batch.column(0), pc.cast(pc.binary_length(texts), pa.int64()), tokens, tokens > limit]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = map_slices(rows, "text", count, [("id", id_type), *COLUMNS])
    return counted.withColumnRenamed("id", id_col)
