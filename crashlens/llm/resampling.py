"""Draw the documents that read most like a target text, by importance weights of hashed word features.

Features are single words and pairs of neighbours, hashed into buckets by their CRC. How much more often
a bucket occurs in the target than in the documents is its gain; a document's weight is the mean gain of
its features. Adding Gumbel noise to the weights and taking the highest sums draws without replacement
in proportion to the weights.

Few words and pairs make up most of a text. Their buckets, and the words' CRC states from which a pair's
CRC goes on, are worked out once and sent to all tasks; the long tail is hashed where it occurs. Both ways
give the same buckets, so the totals are exact whatever is in the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ordering import POSITION, with_global_position
from crashlens.session import releasing_scratch, scratch_folder

from .arrays import bounded, column, starts_of, sum_runs, utf8

#: A word or pair is frequent if it makes up this share of all, so there are at most 50,000 of each.
FREQUENT = 1 / 50_000
#: Longer features are never sent to tasks, so the table's size is bounded.
_LONGEST = 64
_LETTERS = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


@dataclass
class Words:
    """A batch of texts as numbers of distinct words."""

    distinct: list[bytes]
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        split = pc.split_pattern(pa.array([t.translate(_LETTERS) for t in utf8(texts)], pa.large_binary()), b" ")
        parts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.list_flatten(split).dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        filled = np.array([len(w) > 0 for w in distinct], bool)[codes] if len(distinct) else np.zeros(0, bool)
        return cls(distinct, codes[filled].astype(np.int64), sum_runs(filled, parts))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of each pair, and the number of pairs of each text."""
        same = np.ones(len(self.codes), bool)
        same[starts_of(self.lengths)[self.lengths > 0]] = False
        second = np.flatnonzero(same)
        return self.codes[second - 1], self.codes[second], np.maximum(self.lengths - 1, 0)


class FeatureBuckets:
    """Buckets of words and pairs: frequent ones from a table, all others by their CRC."""

    def __init__(self, frequent: list[bytes], buckets: int):
        self.buckets = buckets
        words = sorted({w for f in frequent for w in f.split(b" ")})
        self.numbers = {w: k for k, w in enumerate(words)}
        own = np.array([zlib.crc32(w) for w in words], np.int64)
        self.bucket, self.state = own % buckets, np.array([zlib.crc32(b" ", int(c)) for c in own], np.int64)
        pairs = [(self.numbers[a] * len(words) + self.numbers[b], zlib.crc32(f) % buckets) for f in frequent if b" " in f for a, b in [f.split(b" ")]]
        self.pair_keys = pd.Index(np.array([k for k, _ in pairs], np.int64))
        self.pair_bucket = np.array([b for _, b in pairs], np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of every word, then of every pair, and the number of pairs of each text."""
        number = np.array([self.numbers.get(w, -1) for w in words.distinct], np.int64)
        known, n = number >= 0, len(self.numbers)
        bucket, state = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        bucket[known], state[known] = self.bucket[number[known]], self.state[number[known]]
        for k in np.flatnonzero(~known):
            crc = zlib.crc32(words.distinct[k])
            bucket[k], state[k] = crc % self.buckets, zlib.crc32(b" ", crc)
        first, second, n_pairs = words.pairs()
        a, b = number[first] if len(first) else first, number[second] if len(second) else second
        place = self.pair_keys.get_indexer(np.where((a >= 0) & (b >= 0), a * n + b, -1))
        of_pairs = np.zeros(len(first), np.int64)
        of_pairs[place >= 0] = self.pair_bucket[place[place >= 0]]
        tail = np.flatnonzero(place < 0)
        codes, distinct = pd.factorize(first[tail] * len(number) + second[tail])
        ends = [words.distinct[k] for k in distinct % max(len(number), 1)]
        crcs = [zlib.crc32(word, s) % self.buckets for word, s in zip(ends, state[distinct // max(len(number), 1)].tolist(), strict=True)]
        of_pairs[tail] = np.array(crcs, np.int64)[codes]
        return bucket[words.codes] if len(words.codes) else words.codes, of_pairs, n_pairs


def frequent_features(docs: DataFrame, text_col: str = "text") -> list[bytes]:
    """Words and pairs that are frequent in docs; found from all texts, a few MB at a time.

    What is frequent in few places only may be missed, which costs time and changes no result.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            words = Words.of(column(batch, text_col))
            first, second, _ = words.pairs()
            pairs, n_pair = np.unique(first * len(words.distinct) + second, return_counts=True)
            n_word = np.bincount(words.codes, minlength=len(words.distinct))
            top, often = np.flatnonzero(n_word > len(words.codes) * FREQUENT), n_pair > len(first) * FREQUENT
            a, b = np.divmod(pairs[often], max(len(words.distinct), 1))
            found = [words.distinct[k] for k in top] + [words.distinct[x] + b" " + words.distinct[y] for x, y in zip(a, b, strict=True)]
            is_pair = np.repeat([False, True], [len(top), len(a)])
            share = np.concatenate([n_word[top], n_pair[often]])
            yield pa.RecordBatch.from_arrays([pa.array([b"", *found], pa.binary()), pa.array([False, *is_pair]), pa.array([len(words.codes), *share])], ["feature", "pair", "n"])

    counts = docs.select(text_col).mapInArrow(common, "feature binary, pair boolean, n long").where(F.length("feature") <= _LONGEST)
    counts = counts.groupBy("feature", "pair").agg(F.sum("n").alias("n"))
    with releasing_scratch(docs.sparkSession):
        path = scratch_folder(docs.sparkSession, "frequent")
        counts.write.parquet(path)
        counts = docs.sparkSession.read.parquet(path)
        total = counts.where(F.length("feature") == 0).agg(F.sum("n")).first()[0] or 0
        rows = counts.where((F.length("feature") > 0) & (F.col("n") > total * FREQUENT)).select("feature").collect()
    return sorted(bytes(r["feature"]) for r in rows)


def bucket_totals(texts: DataFrame, features: FeatureBuckets, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in bounded(batches, text_col):
            of_words, of_pairs, _ = features.find(Words.of(column(batch, text_col)))
            total += np.bincount(of_words, minlength=len(total)) + np.bincount(of_pairs, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    total = np.zeros(features.buckets, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much more a bucket occurs in the target: the logarithm of the smoothed ratio, in steps of 1/1000."""
    ratio = (target + 1.0) * (docs.sum() + len(docs)) / ((docs + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigher(features: FeatureBuckets, gains: np.ndarray, text_col: str) -> Callable:
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            words = Words.of(column(batch, text_col))
            of_words, of_pairs, n_pairs = features.find(words)
            gain, n = sum_runs(gains[of_words], words.lengths) + sum_runs(gains[of_pairs], n_pairs), words.lengths + n_pairs
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(words.lengths), pa.array(n), pa.array(gain // np.maximum(n, 1))], ["id", "n_words", "n_features", "weight"])

    return weighed


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_words, n_features, weight, score and rank.

    Of the documents with at least min_words words, the given percentage (rounded down) with the highest
    scores is drawn; rank is their order from 1, ties to the smaller id, and null for all others. The noise
    in a score depends on the seed and the id alone. Null and empty texts have no features and the weight 0;
    rows with a null or repeated id take part each for itself. An empty target gives each bucket the same
    chance. Other columns are not read.
    """
    spark = docs.sparkSession
    features = FeatureBuckets(frequent_features(docs, text_col), buckets)
    gains = bucket_gains(bucket_totals(docs, features, text_col), bucket_totals(target, features, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    path = scratch_folder(spark, "resampled")
    with releasing_scratch(spark):
        weights = scratch_folder(spark, "weights")
        rows.mapInArrow(_weigher(features, gains, "text"), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long").write.parquet(weights)
        scored = spark.read.parquet(weights).withColumn("score", F.col("weight") + noise)
        takes_part = F.col("n_words") >= min_words
        n_drawn = scored.where(takes_part).count() * percent // 100
        ranked = with_global_position(scored, [(~takes_part).cast("int"), -F.col("score"), F.col("id")])
        rank = F.when(takes_part & (F.col(POSITION) <= n_drawn), F.col(POSITION))
        ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank")).write.parquet(path)
    return spark.read.parquet(path)
