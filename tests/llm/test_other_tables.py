"""URL verdicts, vector search, components and the wavelet matrix on small inputs."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm import cover_tree, quality, queries, url_filter
from crashlens.llm.components import connected_components
from crashlens.llm.wavelet import WaveletMatrix
from crashlens.sources.tables import read_table


def test_url_rules_and_models(spark):
    urls = {
        1: ("http://WWW.A.org/x?y", "www.a.org", "/x", "org/", "allow"),
        2: ("https://m.example.org/es/1#t", "m.example.org", "/es/1", "example.org/es/", "block"),
        3: ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        4: ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        5: ("http://a.org", "a.org", "", None, None),
        6: (None, "", "", None, "allow"),
        7: ("no scheme/es/", "", "", None, "allow"),
        8: ("x://É.com/fr/://b?", "É.com", "/fr/://b", "com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(k, v[0], "n") for k, v in urls.items()] * 2, "page_id long, url string, name string")
    got = url_filter.judge_urls(pages).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        _, host, path, rule, verdict = urls[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] in ({verdict} if verdict else {"allow", "block"})
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_urls_that_read_like_rejected_ones_are_blocked(spark):
    rules = (url_filter.Rule("good.test", "/", True), url_filter.Rule("bad.test", "/", False))
    rows = [f"http://good.test/news/story-{k}" for k in range(200)] + [f"http://bad.test/win/casino{k}" for k in range(200)]
    rows += ["http://other.test/news/story-7", "http://other.test/win/casino9"]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()}
    assert (got[400], got[401]) == ("allow", "block")


def test_urls_without_a_rule_are_told_apart_by_digits(spark):
    hosts = [f"{a}{b}" for a in ("ka", "lo", "mi", "re") for b in ("n", "tor", "va")]
    rows = [f"http://{h}.example.org/en/{k}" for h in hosts for k in range(100, 1000, 7)]
    new = {f"http://{h}.example.net/en/{k}": "block" if k < 200 else "allow" for h in ("kava", "mitor") for k in (101, 155, 303, 808, 950)}
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame([(u, u) for u in [*rows, *new]], "page_id string, url string")).collect()}
    assert {u: got[u]["verdict"] for u in new} == new
    assert all((got[u]["score"] < 0) == (got[u]["verdict"] == "block") for u in rows)


def test_search_equals_comparing_all(spark):
    draw = np.random.default_rng(5)
    points = np.vstack([draw.normal(size=(900, 8)), np.repeat(draw.normal(size=(1, 8)), 300, axis=0)])
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(2000, None), (2020, [1.0, None] * 4), (2040, [float("nan")] * 8), (2060, [float("inf")] * 8), (None, [1.0] * 8), (2080, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cover_tree.nearest(vectors, F.col("vec_id") % 20 == 0).collect()
    steps, ids, expected = np.floor(64 * points), np.arange(len(points)), set()
    for q in ids[::20]:
        scores = steps @ steps[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:20]
        expected |= {(int(q), n + 1, int(k), int(scores[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    few = cover_tree.nearest(vectors.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and cover_tree.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_search_over_clusters_equal_rows_and_large_components(monkeypatch):
    monkeypatch.setattr(cover_tree, "_LEAF", 64)
    draw = np.random.default_rng(6)
    clusters = np.floor(draw.normal(size=(12, 6)).repeat(200, axis=0) * 900 + draw.normal(size=(2400, 6)) * 9)
    equal = np.tile(clusters[:1], (700, 1))
    large = np.floor(draw.normal(size=(9, 6)) * 2.0**30)
    data = draw.permutation(np.concatenate([clusters, equal, large]))
    ids = draw.permutation(len(data)) * 3
    asked = np.flatnonzero(ids % 20 == 0)
    scores, found = cover_tree.top_k(data[asked], ids[asked], data, ids, 20)
    exact = data.astype(object) @ data[asked].astype(object).T
    for n, row in enumerate(asked):
        best = sorted((-int(exact[k, n]), int(ids[k])) for k in range(len(data)) if k != row)[:20]
        assert [(-int(s), int(i)) for s, i in zip(scores[n], found[n])] == best


def test_search_takes_any_finite_component(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)] + [(40, [1e9, 0.5]), (60, [1e300, -1e300]), (61, [3e38, 3e38])]
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in cover_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=2).collect()}
    assert got[20, 1] == (60, 2**63 - 1) and got[40, 1] == (60, 2**63 - 1) and len(got) == 8


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(201, 200), (202, 201), (200, 202), (300, 300)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)} | {201: 200, 202: 200}


def test_wavelet_matrix_access_rank_and_select():
    draw = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.array([5]), draw.integers(0, 9, 20_000), draw.integers(0, 70_000, 5000)):
        made = WaveletMatrix.build(ids)
        matrix = WaveletMatrix.from_bytes(made.n, len(made.planes), *made.to_bytes())
        assert (matrix.ids() == ids).all()
        for at in range(0, len(ids), 997):
            token = int(ids[at])
            assert matrix.access(at) == token and matrix.rank(token, at) == (ids[:at] == token).sum()
            assert matrix.select(token, matrix.rank(token, at)) == at
        assert matrix.rank(123_456) == 0


def test_pipeline_keeps_the_documents_predicted_good(spark, monkeypatch):
    tables, n = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), quality.text_features(pa.array(["x"])).shape[1]
    docs = read_table(spark, tables, "documents")
    for score in (0.6, 0.8):  # of every text
        model = quality.QualityModel(np.zeros((n, 1)), np.eye(1, 1 + n, dtype=np.float32)[0] * np.float32(np.log(score / (1 - score))))
        monkeypatch.setattr(quality, "train", lambda *_, model=model, **__: model)
        good = queries.document_quality(spark, tables).where("predicted = 1").count()
        assert corpus_pipeline.keep_good_documents(spark, docs, tables).count() == good == (docs.count() if score > 0.7 else 0)


def test_pipeline_runs_over_odd_rows(spark):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert got.where("not round_trip").count() == 0 and 500 < got.count() < 1000
