"""Corpus-wide counts in a table of fixed size, added up on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PARTS = 64
_SCHEMA = "part int, counts binary"


def hashed_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """How often the low ``bits`` bits of all hashes take each value.

    ``hashes`` turns a batch of rows into arrays of 64-bit hashes. Each task counts
    its rows into one table and passes that on in 64 parts; the same parts of all
    tasks are added as they stream by. The driver gets one table of 2^bits counts.
    """
    size = 2**bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            for h in hashes(batch):
                table += np.bincount((h & np.uint64(size - 1)).astype(np.int64), minlength=size)
        yield from _rows(dict(enumerate(np.split(table, _PARTS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from _rows(sums)

    parts = df.mapInArrow(count, _SCHEMA).repartition(_PARTS, "part").mapInArrow(add, _SCHEMA)
    table = np.zeros((_PARTS, size // _PARTS), np.int64)
    for r in parts.collect():
        table[r["part"]] += np.frombuffer(r["counts"], np.int64)
    return table.ravel()


def _rows(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part, counts in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])
