"""Resampled documents against a plain-Python version of the same draw."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from crashlens.llm import queries, resampling
from crashlens.sources.tables import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def drawn(docs, items):
    """{(id, text): (n_features, weight, score, rank)}"""
    source, target = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in items:
        target.update(features(text)[1])
    S, T = source.total(), target.total()
    gain = [math.floor(1000 * math.log((target[b] + 1) * (S + 10_000) / ((source[b] + 1) * (T + 10_000)))) for b in range(10_000)]
    rows = []
    for k, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        rows.append((n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), k, len(found), weight))
    order = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2]))[: sum(r[0] for r in rows) * 25 // 100]
    rank = {r[2]: n + 1 for n, r in enumerate(order)}
    return Counter((k, n, weight, score, rank.get(k)) for _, score, k, n, weight in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_draw_equals_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    items = [r["text"] for r in read_table(spark, tables, "benchmark").collect()]
    got = queries.document_resampling(spark, tables)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == drawn(docs, items)


def test_odd_rows_and_clashing_columns(spark):
    texts = {1: None, 2: "", 3: "  .. ", 4: "One", 5: "a b " * 40, 6: "x" * 100_000, 7: "É é 9z, " * 30, 8: "a b " * 40}
    docs = spark.createDataFrame([(k, t, "n", 1, 2) for k, t in texts.items()] + [(None, "a b " * 9, "n", 1, 2)], "doc_id long, text string, id string, rank int, score int")
    items = spark.createDataFrame([("a b a b",), (None,)], "text string")
    got = Counter(tuple(r[c] for c in ("doc_id", "n_features", "weight", "score", "rank")) for r in resampling.resample(docs, items).collect())
    assert got == drawn([*texts.items(), (None, "a b " * 9)], ["a b a b", None])
    assert resampling.resample(docs.limit(0), items).count() == 0
    assert resampling.resample(docs, items.limit(0)).count() == 9


def test_buckets_do_not_depend_on_the_table_of_frequent_features():
    words = resampling.Words.of(pa.array(["the cat, the dog and THE cat", None, "", "dog", "the cat"]))
    expected = [[b for t in ("the", "cat", "the", "dog", "and", "the", "cat", "dog", "the", "cat") for b in [zlib.crc32(t.encode()) % 97]]]
    expected.append([zlib.crc32(t.encode()) % 97 for t in ("the cat", "cat the", "the dog", "dog and", "and the", "the cat", "the cat")])
    for frequent in ([], [b"the"], [b"the cat"], [b"the", b"cat", b"dog", b"the dog", b"and the", b"no such"]):
        of_words, of_pairs, n_pairs = resampling.FeatureBuckets(frequent, 97).find(words)
        assert [of_words.tolist(), of_pairs.tolist()] == expected and n_pairs.tolist() == [6, 0, 0, 0, 1]
