"""Secrets in texts against a plain-Python version. All keys and tokens here are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np

from crashlens.llm import queries, secrets
from crashlens.sources.tables import read_table

ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_patterns_equal_plain_python_on_odd_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    expected, got = Counter(), queries.document_secrets(spark, tables).collect()
    for k, text in texts:
        spans = base_spans(text or "")
        expected[(k, *(sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")), hashlib.sha256(",".join(spans).encode()).hexdigest())] += 1
    assert Counter((r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got) == expected
    assert sum(r["n_assign"] for r in got) > 0


def test_random_strings_are_found_and_known_forms_are_not(spark):
    draw = random.Random(3)
    of = lambda chars, n: "".join(draw.choice(chars) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    hidden = [of(letters, 40), of(letters + "+/", 64), of("0123456789ABCDEF", 32), "word/" * 9 + of(letters, 30)]
    clean = ["a-long-name-of-many-words-2024", "Donaudampfschifffahrtsgesellschaft", "10-20-30-40-50-60-70-80-90-100", "x1" * 20_000,
             "123E4567-E89B-12D3-A456-426614174000", "home/user/data/file12/part-0001/of-20", "key-example-" + of(letters, 30), "A" * 30 + "1", "----------------------------------"]
    clashing = "doc_id long, text string, id string, spans string"
    docs = spark.createDataFrame([(k, f"é {s} 🎉", "x", "y") for k, s in enumerate(hidden + clean)] + [(99, None, None, None), (99, "", None, None)], clashing)
    got = {(r["doc_id"], *(tuple(s) for s in r["spans"])) for r in secrets.find_secrets(docs).collect()}
    assert got == {(k, ("entropy", 2, 2 + len(s))) for k, s in enumerate(hidden)} | {(len(hidden) + k,) for k in range(len(clean))} | {(99,)}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_failed_matches_are_not_tried_again(spark):
    texts = ['token=token:abcdefgh', 'API_KEY : "abc.def" PaSsWd=\'12345', "tokens=abcdefgh", "apikey=éabcdefgh", "ſecret=abcdefgh toKen=abcdefgh", "AKIA" * 5 + "a AKIASHORT", "é" * 5 + "deadbeef" * 4 + "g" + "secret:" + "0a" * 12]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"]] for r in got} == {k: base_spans(t) for k, t in enumerate(texts)}


def test_peak_entropy_equals_counting_each_window():
    draw, n = random.Random(1), 24
    strings = ["".join(draw.choice("abcdefgh0123456789XYZ+/"[: draw.randint(1, 23)]) for _ in range(draw.choice((3, 24, 25, 63, 64, 65, 105, 400)))) for _ in range(80)]
    entropy = lambda s: -sum(c / n * math.log2(c / n) for c in Counter(s).values())
    expected = [max((entropy(s[k : k + n]) for k in range(len(s) - n + 1)), default=0.0) for s in strings]
    assert np.allclose(secrets.peak_entropy([s.encode() for s in strings]), expected)
