"""Tables of cells that tasks mark by hash, merged part by part into one bit for each cell.

The size of the merged bits depends on the number of cells alone, never on the rows behind them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import column

_PART = 16  # a part has 2 ** 16 cells, so a cell's place in it takes two bytes
MARKS = "part int, cells binary"


def marks(cells: np.ndarray) -> pa.RecordBatch:
    """One row for each part with marked cells; a cell can be marked several times."""
    cells = np.sort(cells)
    parts, first = np.unique(cells >> _PART, return_index=True)
    ends = np.append(first, len(cells)).astype(np.int32) * 2
    data = (cells & ((1 << _PART) - 1)).astype("<u2")
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.BinaryArray.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(ends), pa.py_buffer(data)])], ["part", "cells"])


def merge(marked: DataFrame, bits: int, least: int) -> bytes:
    """Of 2 ** bits cells, one bit each: whether all rows of marks together mark it `least` times."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, None
        for batch in batches:
            parts, cells = column(batch, "part").to_numpy(), column(batch, "cells")
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)] if len(parts) else []
            for a, b in zip(edges, edges[1:], strict=False):
                if parts[a] != part:
                    if part is not None:
                        yield row(part, counts)
                    part, counts = parts[a], np.zeros(1 << _PART, np.uint8)
                found = np.frombuffer(b"".join(cells[a:b].to_pylist()), "<u2")
                counts = np.minimum(np.bincount(found, minlength=1 << _PART) + counts, least).astype(np.uint8)
        if part is not None:
            yield row(part, counts)

    def row(part: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(counts >= least).tobytes()], pa.binary())], ["part", "bits"])

    table = np.zeros((1 << bits >> _PART, (1 << _PART) // 8), np.uint8)
    rows = marked.repartition("part").sortWithinPartitions("part").mapInArrow(merged, "part int, bits binary")
    for part, found in rows.toLocalIterator(prefetchPartitions=True):
        table[part] = np.frombuffer(found, np.uint8)
    return table.tobytes()


def is_set(table: bytes, cells: np.ndarray) -> np.ndarray:
    return (np.frombuffer(table, np.uint8)[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
