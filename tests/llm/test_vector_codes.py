"""Vector codes against plain Python that compares every part with every entry."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from crashlens.llm import queries, vector_codes
from crashlens.sources.tables import read_table


def coded(rows, parts=8, rounds=6):
    """{id: (code, error, label_error, sha256)} of (id, vector, label) rows, all vectors usable."""
    steps = {k: [math.floor(4096 * x) for x in v] for k, v, _ in rows}
    width = len(next(iter(steps.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in steps.items()}
    books = [[cut[k][p] for k in sorted(cut)[:16]] for p in range(parts)]
    nearest = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(p, v[p])[1]].append(v[p])
            for n, found in members.items():
                books[p][n] = [sum(x) // len(found) for x in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    final = {k: [nearest(p, v[p]) for p in range(parts)] for k, v in cut.items()}
    error, by_label = {k: sum(d for d, _ in f) for k, f in final.items()}, defaultdict(int)
    for k, _, label in rows:
        by_label[label] += error[k]
    return {k: ("".join(f"{n:02x}" for _, n in final[k]), error[k], by_label[label], digest) for k, _, label in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_codes_equal_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in read_table(spark, tables, "embeddings").collect()]
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    got = queries.embedding_codes(spark, tables).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == coded(rows)


def made_up_vectors():
    draw = np.random.default_rng(2)
    rows = [(k, v.tolist(), k % 3 or None) for k, v in enumerate(draw.normal(size=(60, 16)))]
    return rows + [(100 + k, rows[5][1], 1) for k in range(40)] + [(200, [1e9] * 16, 2), (201, [3e22, -3e22] * 8, 2), (202, [-1e9] * 15 + [0.0], 2)]


def test_large_components_ties_and_odd_rows(spark):
    kinds = "vec_id long, embedding array<double>, label int, code string, error int, id int"
    odd = [(300, None), (301, []), (302, [1.0, None] * 8), (303, [float("nan")] * 16), (304, [float("inf")] * 16), (305, [1.0] * 9)]
    rows = [(*r, "x", 1, 1) for r in made_up_vectors()] + [(*r, 2, "x", 1, 1) for r in odd]
    vectors = spark.createDataFrame(rows, kinds).repartition(7)
    books = vector_codes.train_codebooks(vectors)
    got = {r["vec_id"]: r for r in vector_codes.with_label_error(vector_codes.encode(vectors, books)).collect()}
    fits = lambda x: x if x < 1 << 63 else None
    expected = coded(made_up_vectors())
    assert {k: (r["code"], r["error"], books.sha256()) for k, r in got.items()} == {k: (c, fits(e), s) for k, (c, e, _, s) in expected.items()}
    assert all(got[k]["label_error"] == expected[k][2] for k, _, label in made_up_vectors() if label is None)


def test_codes_decode_to_within_their_error(spark):
    rows = [r for r in made_up_vectors() if r[0] < 200]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    books = vector_codes.train_codebooks(vectors, parts=5, entries=9)
    for r in vector_codes.encode(vectors, books).collect():
        steps = np.floor(4096 * np.array(dict((k, v) for k, v, _ in rows)[r["vec_id"]]))
        assert ((steps - 4096 * np.array(books.decode(r["code"]))) ** 2).sum() == r["error"]


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 8, None), (1, [0.25] * 8, None), (None, [0.5] * 8, 1)], "vec_id long, embedding array<float>, label string")
    assert vector_codes.encode(vectors, vector_codes.train_codebooks(vectors)).count() == 3
    none = vectors.limit(0)
    assert vector_codes.train_codebooks(none) is None
    assert vector_codes.with_label_error(vector_codes.encode(none, None)).columns == ["vec_id", "label", "code", "error", "label_error"]
