"""Remove passages that an earlier document already has, word for word.

Every window of 50 words is looked at. Counting all of them exactly would shuffle each, so a
count-min sketch goes first. A window occurs at most as often as any half of it, so every task marks
the cells of its half windows, the tasks' sketches are added up, and only windows with two or more
in all cells of their halves can be repeated. These are grouped exactly. The sketch can overestimate but never underestimate, so no repeated window is lost; with
more windows than cells it merely lets more of them through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import bounded, column, starts_of, utf8
from .cells import MARKS, is_set, marks, merge
from .shingles import least_of_runs, run_hashes, word_hashes

#: The sketch has two rows of this many cells, kept as one bit each once merged: 64 MB in all.
ROW_BITS = 28
_ANCHOR = 8  # words whose least hash decides where a window is grouped


def _windows(words: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: its hash, its anchor, the number of its text, the word where it starts there, and its place among all words."""
    hashes = run_hashes(words, size)
    inside = np.repeat(np.arange(len(n)), np.maximum(n - size + 1, 0))
    start = np.arange(len(inside)) - np.repeat(starts_of(np.maximum(n - size + 1, 0)), np.maximum(n - size + 1, 0)) if len(inside) else inside
    at = starts_of(n)[inside] + start if len(inside) else inside
    gram = min(_ANCHOR, size)
    anchors = least_of_runs(run_hashes(words, gram), size - gram + 1) if len(inside) else hashes
    return hashes[at], anchors[at], inside, start, at


def _half(size: int) -> int:
    return -(-size // 2)


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A half window's cell in either row of the sketch."""
    mask = np.uint64((1 << ROW_BITS) - 1)
    return (hashes & mask).astype(np.uint32), ((hashes >> np.uint64(32)) & mask).astype(np.uint32) | np.uint32(1 << ROW_BITS)


def build_sketch(docs: DataFrame, size: int, text_col: str) -> bytes:
    """Which cells count two or more over all half windows of docs, as bits."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            words, n = word_hashes(utf8(column(batch, text_col)))
            yield marks(np.concatenate(_cells(run_hashes(words[np.repeat(n >= size, n)], _half(size)))))

    return merge(docs.select(text_col).mapInArrow(marked, MARKS), ROW_BITS + 1, least=2)


def _later(doc: np.ndarray, key: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same window."""
    order = np.lexsort((doc, key, anchor))
    doc, key, anchor = doc[order], key[order], anchor[order]
    first = np.ones(len(doc), bool)
    first[1:] = (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])
    later = np.empty(len(doc), bool)
    later[order] = doc > doc[np.flatnonzero(first)][np.cumsum(first) - 1] if len(doc) else False
    return later


def _runs(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs in which all but the last array stay equal and the last goes up by one."""
    *same, step = breaks
    new = np.diff(step) != 1
    for values in same:
        new |= values[1:] != values[:-1]
    edges = np.flatnonzero(new) + 1
    return np.concatenate([[0], edges]), np.append(edges, len(step))


_RUN = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("hashes", pa.binary())])


def repeated_runs(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of words (doc, start, stop) that windows shared with a smaller id cover; they may overlap."""
    sketch = build_sketch(docs, size, text_col)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            ids = column(batch, id_col).cast(pa.int64()).to_numpy()
            words, n = word_hashes(utf8(column(batch, text_col)))
            key, anchor, text, start, at = _windows(words, n, size)
            halves, twice = run_hashes(words, half := _half(size)), np.ones(len(key), bool)
            for offset in {0, (size - half) // 2, size - half}:
                for cells in _cells(halves):
                    twice &= is_set(sketch, cells[at + offset])
            key, anchor, text, start = (x[twice] for x in (key, anchor, text, start))
            doc = ids[text]
            # What this batch alone can tell need not be sent, so many copies become few rows.
            known = _later(doc, key, anchor)
            for chosen in (known, ~known):
                a, d, s, k = anchor[chosen], doc[chosen], start[chosen], key[chosen]
                if not len(d):
                    continue
                begin, end = _runs(d, s) if chosen is known else _runs(d, a, s)
                offsets = (np.append(begin, len(k)) * 8).astype(np.int32)
                hashes = pa.nulls(len(begin), pa.binary()) if chosen is known else pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(k)])
                yield pa.RecordBatch.from_arrays([pa.array(a[begin].view(np.int64)), pa.array(d[begin]), pa.array(s[begin].astype(np.int32)), pa.array((s[end - 1] + size).astype(np.int32)), hashes], schema=_RUN)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in (1, 2, 3)], ["doc", "start", "stop"]).filter(batch.column(4).is_null())
            rows = pa.Table.from_batches([batch.filter(batch.column(4).is_valid())]).combine_chunks()
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
            # The last anchor may go on in the next batch.
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            yield from decided(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None:
            yield from decided(rest)

    def decided(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        key = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
        start, stop = rows["start"].to_numpy().astype(np.int64), rows["stop"].to_numpy()
        n = stop - size + 1 - start
        row = np.repeat(np.arange(len(n)), n)
        at = start[row] + np.arange(len(row)) - starts_of(n)[row]
        doc = rows["doc"].to_numpy()[row]
        later = _later(doc, key, rows["anchor"].to_numpy()[row])
        if later.any():
            doc, row, at = doc[later], row[later], at[later]
            begin, end = _runs(row, at)
            yield pa.RecordBatch.from_arrays([pa.array(doc[begin]), pa.array(at[begin].astype(np.int32)), pa.array((at[end - 1] + size).astype(np.int32))], ["doc", "start", "stop"])

    named = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
    sent = named.mapInArrow(candidates, "anchor long, doc long, start int, stop int, hashes binary")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(grouped, "doc long, start int, stop int")


def remove_repeated_passages(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_words, n_removed and kept, the remaining words with single spaces.

    A word goes if a window of `size` words over it also starts in a document with a smaller id; all
    windows are judged on the given texts. An id stands for one text: repeated rows are treated alike.
    Rows without an id keep all their words and take none from others. Null texts have no words.
    """
    runs = repeated_runs(docs, size, id_col, text_col).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    runs = runs.select(F.col("doc").alias("id"), F.flatten(F.transform("runs", lambda r: F.array(r["start"], r["stop"]))).alias("runs"))
    kind = docs.schema[id_col].dataType.simpleString()
    both = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(runs, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            n, gone, kept = [], [], []
            for text, runs in zip(utf8(column(batch, "text")), column(batch, "runs"), strict=True):
                words, left, at = text.split(), [], 0
                n.append(len(words))
                if runs.is_valid:
                    flat = runs.values.to_pylist()
                    for start, stop in zip(flat[::2], flat[1::2], strict=True):
                        left += words[at:start]
                        at = max(at, stop)
                    words = left + words[at:]
                gone.append(n[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return both.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
