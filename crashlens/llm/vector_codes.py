"""Compress vectors to a few bytes each: cut them into parts and name each part's nearest codebook entry.

The codebooks are learned in whole numbers, so their result does not depend on how the rows are dealt
to tasks. A task finds a part's nearest entry with bitmasks: along each dimension, the entries sorted by
their coordinate carry masks of all entries before them. The distance to any one entry bounds how far the
nearest can lie away in each dimension, which is a slice of that order; the slices' masks, intersected,
leave the few entries that need an exact distance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import column

#: Whole numbers below this are squared and added up in 64 bits; others as Python's own integers.
_PLAIN = 1 << 27
#: Larger components (in steps) count as this large, so that sums over all rows fit into 38 digits.
_LARGEST = 2.0**90
#: The rows of one label are spread over this many keys when its error is joined to them.
_SALTS = 64


class NearestEntry:
    """Finds the nearest of at most 64 codebook entries, ties to the first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.by_sum = np.argsort(entries.sum(axis=1), kind="stable")

    def _distance(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        apart = points - self.entries[entry]
        return (apart * apart).sum(axis=1)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and its squared distance from it."""
        sums = self.entries.sum(axis=1)[self.by_sum]
        best = self.by_sum[np.minimum(np.searchsorted(sums, points.sum(axis=1)), len(sums) - 1)]
        least = self._distance(points, best)
        reach = np.sqrt(least).astype(np.int64) + 1 if least.dtype != object else np.array([math.isqrt(x) + 1 for x in least], object)
        left = np.full(len(points), np.uint64(2**64 - 1))
        for j in range(points.shape[1]):
            end = np.searchsorted(self.sorted[:, j], points[:, j] + reach, side="right")
            start = np.searchsorted(self.sorted[:, j], points[:, j] - reach)
            left &= self.before[end, j] ^ self.before[start, j]
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(left >> np.uint64(entry) & np.uint64(1))
            far = self._distance(points[rows], entry)
            closer = (far < least[rows]) | ((far == least[rows]) & (entry < best[rows]))
            best[rows[closer]], least[rows[closer]] = entry, far[closer]
        return best, least


@dataclass
class Codebooks:
    """One table of entries for each part of a vector, in steps of 1 / scale."""

    entries: list[np.ndarray]
    scale: int

    @property
    def dimensions(self) -> int:
        return sum(part.shape[1] for part in self.entries)

    def parts(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        end = 0
        for part in self.entries:
            start, end = end, end + part.shape[1]
            yield vectors[:, start:end]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's entry in every part, and the squared distances of the parts."""
        found = [_searcher(book, part).find(part) for book, part in zip(self.entries, self.parts(vectors), strict=True)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def decode(self, code: str) -> list[float]:
        """The vector that a code stands for."""
        chosen = bytes.fromhex(code)
        return [float(x) / self.scale for book, entry in zip(self.entries, chosen, strict=True) for x in book[entry]]

    def sha256(self) -> str:
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.ravel()).encode()).hexdigest()


def _searcher(book: np.ndarray, part: np.ndarray) -> NearestEntry:
    return NearestEntry(book.astype(object) if part.dtype == object else book)


def _whole(values: np.ndarray) -> np.ndarray:
    """Whole numbers as 64-bit integers, or as Python's where squares might not fit."""
    if not values.size or np.abs(values).max() < _PLAIN:
        return values.astype(np.int64)
    return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)


def _steps(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    return _whole(np.clip(np.floor(values * scale), -_LARGEST, _LARGEST))


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _first_rows(vectors: DataFrame, n: int, id_col: str, vector_col: str) -> list[list[float]]:
    """The vectors of the n smallest ids; of a repeated id, its least vector."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = column(batch, "id")
            yield batch.filter(pa.array(np.isin(ids.to_numpy(zero_copy_only=False), np.unique(ids)[:n])))

    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    few = rows.mapInArrow(smallest, rows.schema).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").limit(n)
    return [r["vector"] for r in few.collect()]


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Learn each part's codebook from all vectors; None if there are none.

    Codebooks start as the vectors of the smallest ids. Each round assigns every part to its nearest entry
    and moves the entries to the mean of their parts, rounded down; entries without parts stay. Only the
    sums of each entry reach the driver. Vectors that are null, empty or hold null or non-finite values
    take no part, nor do those of another length than the vector of the smallest id.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    kept = vectors.where(_usable(vector_col))
    start = _first_rows(kept, entries, id_col, vector_col)
    if not start:
        return None
    n = len(start[0])
    first = _steps(pa.array([v for v in start if len(v) == n], pa.list_(pa.float64())), n, scale)
    cuts = [n * k // parts for k in range(parts + 1)]
    books = Codebooks([first[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)], scale)
    widest = max(part.shape[1] for part in books.entries)
    rows = kept.where(F.size(vector_col) == n).select(F.col(vector_col).alias("vector"))
    for _ in range(rounds):
        sums = rows.mapInArrow(_entry_sums(books), "part int, entry int, n long, sums array<string>")
        totals = sums.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(j)).cast("decimal(38,0)")) for j in range(widest)))
        moved = [part.astype(object) for part in books.entries]
        for part, entry, count, *total in totals.collect():
            width = moved[part].shape[1]
            moved[part][entry] = [int(x) // count for x in total[:width]]
        books = Codebooks([_whole(part) for part in moved], scale)
    return books


def _entry_sums(books: Codebooks):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books.entries), len(books.entries[0])), np.int64)
        sums = [np.zeros(part.shape, object) for part in books.entries]
        for batch in batches:
            vectors = _steps(column(batch, "vector"), books.dimensions, books.scale)
            chosen, _ = books.assign(vectors)
            for k, part in enumerate(books.parts(vectors)):
                counts[k] += np.bincount(chosen[:, k], minlength=len(counts[k]))
                for entry in np.unique(chosen[:, k]):
                    sums[k][entry] += part[chosen[:, k] == entry].sum(axis=0)
        part, entry = np.nonzero(counts)
        lists = [[str(x) for x in sums[p][e]] for p, e in zip(part, entry, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(lists, pa.list_(pa.string()))], ["part", "entry", "n", "sums"])

    return summed


def encode(vectors: DataFrame, books: Codebooks | None, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: its id and label, code (two hex digits for each part) and error.

    error is the squared distance from what the code stands for, in steps; null if it exceeds 64 bits.
    Rows with a null or repeated id are coded each for itself. Without codebooks there are no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    if books is None:
        return rows.limit(0).select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, far = books.assign(_steps(column(batch, "vector"), books.dimensions, books.scale))
            digits, width = chosen.astype(np.uint8).tobytes().hex(), 2 * chosen.shape[1]
            codes = [digits[k : k + width] for k in range(0, len(digits), width)]
            error = far.sum(axis=1)
            errors = pa.array(error) if error.dtype != object else pa.array([x if x < 1 << 63 else None for x in error], pa.int64())
            yield pa.RecordBatch.from_arrays([column(batch, "id"), column(batch, "label"), pa.array(codes, pa.string()), errors], ["id", "label", "code", "error"])

    usable = rows.where(_usable("vector") & (F.size("vector") == books.dimensions))
    done = usable.mapInArrow(coded, f"{kinds}, code string, error long")
    return done.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error")


def with_label_error(coded: DataFrame, id_col: str = "vec_id", label_col: str = "label") -> DataFrame:
    """coded with label_error, the sum of error over all rows with the same label (nulls together).

    A label may hold most of the rows: they are summed before they are shuffled, and joined under many keys.
    """
    totals = coded.groupBy(F.col(label_col).alias("_of")).agg(F.try_sum("error").alias("label_error"))
    totals = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = coded.withColumn("_salt", F.pmod(F.xxhash64(id_col, "code"), F.lit(_SALTS)).cast("int"))
    same = salted[label_col].eqNullSafe(totals["_of"]) & (salted["_salt"] == totals["_salt"])
    return salted.join(totals, same).select(*(salted[c] for c in coded.columns), "label_error")
