"""Encode documents with a byte-level BPE rank file and decode them again."""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices
from orderlens.llm.pair_merging import CACHE_ENTRIES, merge, pair_table
from orderlens.llm.pretokens import split
from orderlens.llm.token_counts import read_vocabulary


class Numbers(dict):
    """A number for every piece, given when it is first seen."""

    def __init__(self, add: Callable[[str], int]):
        super().__init__()
        self.add = add

    def __missing__(self, piece: str) -> int:
        self[piece] = number = self.add(piece)
        return number


class ByteBpe:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, vocabulary: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, vocabulary.splitlines())}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.pairs = pair_table(
            (a, b, rank, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (a := self.ranks.get(token[:cut])) is not None and (b := self.ranks.get(token[cut:])) is not None
        )
        self._forget()

    def _forget(self) -> None:
        """Start with no known pieces: ``pool`` holds the ids of all pieces, ``stops`` where each one's end."""
        self.pool, self.stops, self.known = array("i"), array("q", [0]), Numbers(self._add)

    def _add(self, piece: str) -> int:
        self.pool.extend(self._encode(piece))
        self.stops.append(len(self.pool))
        return len(self.stops) - 2

    def _encode(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        if (whole := self.ranks.get(data)) is not None:
            return (whole,)
        symbols = [self.ranks[data[i : i + 1]] for i in range(len(data))]
        merge(symbols, self.pairs)
        return tuple(s for s in symbols if s >= 0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids end."""
        if len(self.known) > CACHE_ENTRIES:
            self._forget()
        pieces, per_text = split(texts)
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        stops = np.array(self.stops, np.int64)
        lengths = stops[which + 1] - stops[which]
        ends = np.cumsum(lengths)
        places = np.repeat(stops[which] - ends + lengths, lengths) + np.arange(lengths.sum())
        return np.array(self.pool, np.int32)[places], np.append(0, ends)[np.cumsum(per_text)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where the bytes of each id end when all are written one after another."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, written at the offsets kept from the encoding."""
        if not len(ids):
            return np.zeros(0, np.uint8)
        lengths = self.lengths[ids]
        shift = np.repeat(self.begins[ids] - (ends - lengths), lengths)
        return self.letters[shift + np.arange(ends[-1])]


@functools.lru_cache(maxsize=2)
def _coder(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def _binary(data: np.ndarray, stops: np.ndarray) -> pa.Array:
    """A column whose values lie one after another in ``data``."""
    offsets = np.append(0, stops).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """One row per input row: the id, ``ids`` (token ids) and ``ends`` (byte offset at which each token ends).

    With ``decoded`` the ids are decoded again in the same pass, and ``data`` has the resulting bytes.

    A null text counts as empty and gives empty arrays; a null id and repeated rows are kept;
    other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary_path))

    def run(batch: pa.RecordBatch) -> list:
        coder = _coder(vocabulary.value)
        ids, stops = coder.encode(pc.fill_null(batch.column(1), "").to_pylist())
        offsets = np.append(0, stops).astype(np.int32)
        through = coder.offsets(ids)
        ends = np.append(0, through)
        data = [_binary(coder.decode(ids, through), ends[stops])] if decoded else []
        ends = ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
        return [
            batch.column(0),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(ends.astype(np.int32))),
            *data,
        ]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    columns = [("id", id_type), ("ids", "array<int>"), ("ends", "array<int>"), *[("data", "binary")] * decoded]
    return map_slices(rows, "text", run, columns).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``data``, the bytes that ``ids`` stand for, to the rows that :func:`encode` returns."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(encoded.sparkSession, vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                piece = batch.slice(at, 100)
                ids, ends = piece.column(1), piece.column(2)
                stops = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
                flat = ids.flatten().to_numpy()
                through = coder.offsets(flat)
                data = _binary(coder.decode(flat, through), np.append(0, through)[stops])
                yield pa.RecordBatch.from_arrays([piece.column(0), ids, ends, data], names=["id", "ids", "ends", "data"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids", "ends")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, ends array<int>, data binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
