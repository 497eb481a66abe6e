"""Odds, risk ranking, delivery scoring, repairs and the overview, against other ways to the same figures."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from crashlens.operators.nearest_time import nearest_readings
from crashlens.plans import incidents, models, overview, repairs, risk, scoring
from crashlens.plans.cleaning import clean_rows, time_features
from crashlens.schema import WEATHER_MEASURES
from crashlens.sources.report_csv import parse_report_lines
from tests.conftest import sf_dir
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (incidents.concurrent_accidents, incidents.CONCURRENT_ACCIDENTS_SQL),
    (repairs.station_weather_fill, repairs.STATION_WEATHER_FILL_SQL),
], ids=["concurrent", "fill"])
def test_matches_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, tables), duck(tables), sql)


def test_repaired_reports_keep_what_they_had(spark, tmp_path):
    tables, out = sf_dir("0.001"), str(tmp_path / "repaired")
    fills = {(r.ID, r.measure): r.value for r in repairs.station_weather_fill(spark, tables, output=out).collect()}
    before = {r.ID: r for r in spark.read.parquet(os.path.join(tables, "accident_reports.parquet")).collect()}
    after = spark.read.parquet(out).collect()
    assert len(after) == len(before)
    for r in after:
        old = before[r.ID]
        assert all(r[c] == old[c] or r[c] != r[c] for c in old.asDict() if c not in WEATHER_MEASURES)
        for m in WEATHER_MEASURES:
            missing = old[m] is None or old[m] != old[m]
            expected = fills[r.ID, m] if missing and fills[r.ID, m] is not None else old[m]
            assert r[m] == expected or r[m] != r[m] and expected != expected


def test_whole_reports_are_shuffled_once_for_repairs(spark, monkeypatch):
    plans, sink = [], repairs.parquet_sink
    monkeypatch.setattr(repairs, "parquet_sink", lambda df, target: plans.append(df._jdf.queryExecution().executedPlan().toString()) or sink(df, target))
    repairs.station_weather_fill(spark, sf_dir("0.001"))
    # The reports by ID, their readings by station and time, and what was found by ID.
    assert plans[0].count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("spilled", [False, True])
def test_nearest_readings_are_those_of_all_pairs(spark, spilled):
    start, draw, far = datetime(2020, 1, 1), np.random.default_rng(5), 600
    rows = [(f"k{i}", None if i % 50 == 0 else "often" if i % 4 else "rare", start + timedelta(seconds=int(draw.integers(0, 30_000)) // 20 * 20),
             *(None if lost else float(v) for lost, v in zip(draw.random(2) < (0.3, 0.95), draw.integers(0, 99, 2)))) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, g string, t timestamp_ntz, a double, b double").repartition(5)
    buffers = {"spark.sql.windowExec.buffer.in.memory.threshold": "2", "spark.sql.windowExec.buffer.spill.threshold": "60"} if spilled else {}
    try:
        for name, value in buffers.items():
            spark.conf.set(name, value)
        got = {r.k: r for r in nearest_readings(df, "g", "t", "k", ["a", "b"], far).collect()}
    finally:
        for name in buffers:
            spark.conf.unset(name)
    assert set(got) == {k for k, g, _, *values in rows if g and None in values}
    for k, g, t, *values in rows:
        for n, m in enumerate("ab"):
            if k in got:
                near = [(abs((r[2] - t).total_seconds()), r[2], r[0], r[3 + n]) for r in rows if r[1] == g and r[3 + n] is not None]
                gap, _, donor, value = min(near)
                expected = (value, donor, gap) if values[n] is None and gap <= far else None
                assert (got[k][m] and (got[k][m].value, got[k][m].donor, float(got[k][m].gap))) == expected


def maximum_likelihood(x, y):
    """Coefficients and standard errors by Newton's method."""
    x, beta = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    return beta[1:], np.sqrt(np.diag(np.linalg.inv(information)))[1:]


def test_odds_are_those_of_maximum_likelihood(spark):
    tables = sf_dir("0.01")
    rows = spark.read.parquet(os.path.join(tables, "accident_records.parquet")).select("ID", "Severity", *WEATHER_MEASURES).toPandas()
    rows = rows.drop_duplicates("ID").dropna()
    coefficients, errors = maximum_likelihood(rows[WEATHER_MEASURES].to_numpy(), (rows.Severity >= 3).to_numpy(float))
    got = risk.weather_severity_odds(spark, tables).collect()
    assert [r.measure for r in got] == WEATHER_MEASURES and {r.n for r in got} == {len(rows)}
    assert np.allclose([r.coefficient for r in got], coefficients, rtol=1e-5, atol=1e-8)
    assert np.allclose([r.std_error for r in got], errors, rtol=1e-5)
    assert np.allclose([r.ci_low for r in got], np.exp(coefficients - 1.96 * errors), rtol=1e-5)


@pytest.mark.parametrize("kind", ["separable", "collinear", "constant", "one class", "empty"])
def test_no_odds_without_a_unique_maximum(spark, kind):
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=200), draw.normal(size=200)
    severity = np.where(a + draw.normal(size=200) > 0, 4, 2)
    if kind == "separable":
        severity = np.where(a > 0, 4, 2)
    elif kind == "collinear":
        b = 3 * a + 1
    elif kind == "constant":
        b = np.ones(200)
    elif kind == "one class":
        severity[:] = 2
    rows = [(int(s), float(x), float(y)) for s, x, y in zip(severity, a, b)]
    df = spark.createDataFrame(rows, "Severity int, a double, b double").limit(0 if kind == "empty" else 200)
    assert [tuple(r[2:]) for r in risk.odds_of_severe(df, ["a", "b"]).collect()] == [(None,) * 5] * 2


def test_deliveries_are_scored_with_the_saved_model(spark, tmp_path):
    tables, model = sf_dir("0.01"), str(tmp_path / "model")
    got = scoring.score_delivered_reports(spark, tables, str(tmp_path / "a"), model, max_iter=3)
    good = parse_report_lines(spark.read.parquet(os.path.join(tables, "report_lines.parquet"))).good
    expected = models.score_records(models.fit_gbt(spark, tables, max_iter=3)[0], time_features(clean_rows(good)))
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, expected.collect())) and len(rows) > 100
    again = scoring.score_delivered_reports(spark, tables, str(tmp_path / "b"), model, max_iter=1)  # no new fit
    assert sorted(map(tuple, again.collect())) == rows
    assert spark.read.parquet(str(tmp_path / "a" / "quarantine")).count() > 0


def test_overview_gives_the_figures_of_each_table(spark, tmp_path):
    tables, root = sf_dir("0.001"), str(tmp_path)
    for _ in range(2):  # a rerun replaces the tables
        report = overview.exploration_report(spark, tables, root)
    got = {tuple(r[:4]): r.value for r in report.collect()}
    assert set(os.listdir(root)) == set(overview.CHARTS) == {k[0] for k in got}
    n = spark.read.parquet(f"{root}/all_state_accident_points").count()
    assert got["all_state_accident_points", None, None, "rows"] == n > 0
    for name, keys in (("month_day_matrix", ["Month"]), ("weekend_accidents_top_states", ["State", "IsWeekend"]), ("weather_box_stats", ["Severity", "measure"])):
        text = lambda v: str(v).lower() if isinstance(v, bool) else str(v)
        expected = {(name, text(r[keys[0]]), text(r[keys[1]]) if len(keys) > 1 else None, c): float(v)
                    for r in spark.read.parquet(f"{root}/{name}").collect() for c, v in r.asDict().items() if c not in keys and v is not None}
        assert {k: v for k, v in got.items() if k[0] == name} == expected
