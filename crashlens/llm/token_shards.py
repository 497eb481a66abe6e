"""Token ids of a corpus in compressed shard files that can be searched without unpacking.

Documents are ordered by id over a range of tasks. Each task encodes its documents, puts an end
id after each, and writes the ids as wavelet matrices into one shard file. Spark writes and commits
the files, so they can lie in any store and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrays import bounded, column, starts_of
from .pretokens import shared_encoder
from .wavelet import WaveletMatrix

#: A block takes whole documents until it has so many ids.
BLOCK_IDS = 1 << 20

_SCHEMA = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, depth int, planes binary, ones binary"


def write_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode docs and write them to path, replacing what an earlier call wrote there.

    Shards are numbered in ascending id order, and blocks follow each other within a shard. A null
    text is empty: only its end id is written. Null ids come first; repeated ids are kept as rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in bounded(batches, text_col, 24 << 20):
            ids, n = encoder.encode(column(batch, text_col))
            ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
            names, ends, at = column(batch, id_col).cast(pa.int64()), np.cumsum(n), 0
            while at < len(n):
                begin = ends[at] - n[at]
                stop = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_IDS, side="right")))
                matrix = WaveletMatrix.build(ids[begin : ends[stop - 1]])
                planes, ones = matrix.to_bytes()
                row = {"shard": shard, "first": first, "n_ids": matrix.n, "doc_ids": names[at:stop].to_pylist(), "lengths": n[at:stop], "depth": len(matrix.planes), "planes": planes, "ones": ones}
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in _ARROW], schema=_ARROW)
                first, at = first + matrix.n, stop

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(encoded, _SCHEMA).write.mode("overwrite").option("compression", "zstd").parquet(path)


_ARROW = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("depth", pa.int32()), ("planes", pa.binary()), ("ones", pa.binary()),
])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
            yield row, WaveletMatrix.from_bytes(row["n_ids"].as_py(), row["depth"].as_py(), row["planes"].as_py(), row["ones"].as_py())


def shard_starts(shards: DataFrame) -> DataFrame:
    """The ids before each shard. The table has a row per shard file, so one task can sum it up."""
    sizes = shards.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the shards in path: doc_id, start (ids before it), n_tokens and ids_crc32.

    ids_crc32 is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            ids, n = matrix.ids().astype("<u4"), row["lengths"].values.to_numpy()
            starts = starts_of(n)
            sums = np.array([zlib.crc32(ids[a : a + k]) for a, k in zip(starts, n, strict=True)], np.int64)
            shard = np.full(len(n), row["shard"].as_py(), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), row["doc_ids"].values, pa.array(starts + row["first"].as_py()), pa.array(n), pa.array(sums)], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = shards.mapInArrow(decoded, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(shard_starts(shards)), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of a token: doc_id and position in the document, found by rank and select only."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            at = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], np.int64)
            starts = starts_of(row["lengths"].values.to_numpy())
            doc = np.searchsorted(starts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values.take(pa.array(doc)), pa.array(at - starts[doc])], ["doc_id", "position"])

    return spark.read.parquet(path).mapInArrow(found, "doc_id long, position long")
