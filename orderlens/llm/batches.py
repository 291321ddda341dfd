"""Feed text columns to Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, column: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the text of ``column`` adds up to about ``chunk_bytes``; one long text stays whole."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // chunk_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame, column: str, fn: Callable[[pa.RecordBatch], list | None], schema: list[tuple[str, str]]
) -> DataFrame:
    """Apply ``fn`` to every slice of ``df``; it returns the output columns in the order of ``schema``, or None."""
    names = [name for name, _ in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column):
                arrays = fn(piece)
                if arrays is not None and len(arrays[0]):
                    yield pa.RecordBatch.from_arrays(
                        [a if isinstance(a, pa.Array) else pa.array(a) for a in arrays], names=names
                    )

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in schema))
