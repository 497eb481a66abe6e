"""Small array helpers for code that works on whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The batch's column of that name; an empty batch may come as chunks."""
    values = batch.column(batch.schema.get_field_index(name))
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def bounded(batches: Iterator[pa.RecordBatch], text_col: str, size: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `size` bytes of text, or one row where that alone has more.

    Working arrays take many times the room of the text, so this bounds a task's memory.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(column(batch, text_col)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths lie one after another."""
    starts = np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1], out=starts[1:])
    return starts


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Concatenate the runs values[starts[i] : starts[i] + lengths[i]] for i in order."""
    n = lengths[order]
    shift = starts[order] - starts_of(n) if len(n) else n
    return values[np.repeat(shift, n) + np.arange(n.sum())]


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of values; an empty run sums to zero."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
