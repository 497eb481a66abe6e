import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.operators.geo import grid_density
from crashlens.plans import approximate as ap
from crashlens.plans import exploration as ex
from crashlens.plans import maps as mp
from tests.conftest import sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (mp.top_state_accident_points, mp.TOP_STATE_ACCIDENT_POINTS_SQL),
    (mp.other_state_accident_points, mp.OTHER_STATE_ACCIDENT_POINTS_SQL),
    (mp.all_state_accident_points, mp.ALL_STATE_ACCIDENT_POINTS_SQL),
    (mp.accident_grid_density, mp.ACCIDENT_GRID_DENSITY_SQL),
    (mp.grid_density_top_states, mp.GRID_DENSITY_TOP_STATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), duck(d), sql)


def test_grid_cell_example(spark):
    df = spark.createDataFrame([(-0.5, 0.5)], "Start_Lng double, Start_Lat double")
    r = grid_density(df, 1.0).first()
    assert (r.cell_x, r.cell_y, r.n) == (-1, 0, 1)


def test_kde_integrates_to_one_and_peaks_at_dense_cells(spark):
    d = sf_dir("0.01")
    kde = mp.accident_density_kde(spark, d, cell_deg=0.5, bandwidth_cells=1.0, radius_cells=4).toPandas()
    assert (kde.density >= 0).all()
    assert kde.density.sum() * 0.25 == pytest.approx(1.0, rel=0.02)
    grid = mp.accident_grid_density(spark, d, cell_deg=0.5).toPandas()
    top = grid.sort_values("n", ascending=False).iloc[0]
    dens = kde.set_index(["cell_x", "cell_y"]).density
    assert dens.loc[(top.cell_x, top.cell_y)] > dens.median()


def _exact_ranks(values):
    return np.sort(np.asarray(values, dtype=float))


def test_approx_box_stats_within_rank_bound(spark):
    d = sf_dir("0.01")
    approx = ap.approx_weather_box_stats(spark, d).toPandas().set_index(["Severity", "measure"])
    exact = ex.weather_box_stats(spark, d).toPandas().set_index(["Severity", "measure"])
    rec = spark.read.parquet(os.path.join(d, "accident_records.parquet")).toPandas()
    assert set(approx.index) == set(exact.index)
    for (sev, m), row in approx.iterrows():
        vals = _exact_ranks(rec.loc[rec.Severity == sev, m].dropna())
        n = len(vals)
        assert row.n == exact.loc[(sev, m)].n == n
        assert row["q1"] <= row["median"] <= row["q3"]
        for p, v in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = p * (n - 1)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_approx_distinct_and_deciles(spark):
    d = sf_dir("0.01")
    rec = spark.read.parquet(os.path.join(d, "accident_records.parquet"))
    exact = {r.State: r.c for r in rec.where(F.col("State").isNotNull() & F.col("Zipcode").isNotNull())
             .groupBy("State").agg(F.countDistinct("Zipcode").alias("c")).collect()}
    got = {r.State: r.zipcodes for r in ap.approx_distinct_zipcodes_by_state(spark, d).collect()}
    assert set(got) == set(exact)
    for s, c in exact.items():
        assert abs(got[s] - c) <= 0.1 * c
    dec = ap.approx_visibility_deciles(spark, d).toPandas()
    pdf = rec.select("State", "Visibility_mi").toPandas().dropna()
    for state, g in dec.groupby("State"):
        vals = np.sort(pdf.loc[pdf.State == state, "Visibility_mi"].values)
        n = len(vals)
        assert (g.n == n).all()
        assert list(g.sort_values("decile").value) == sorted(g.value)
        for r in g.itertuples():
            lo, hi = np.searchsorted(vals, r.value, "left"), np.searchsorted(vals, r.value, "right") - 1
            t = r.decile * (n - 1) / 10
            assert lo <= t + 0.01 * n + 1 and hi >= t - 0.01 * n - 1


def test_approx_top_conditions_agree_with_exact(spark):
    d = sf_dir("0.01")
    a = ap.approx_top_weather_conditions(spark, d).collect()
    e = ex.top_weather_conditions(spark, d).collect()
    assert [(r.condition, r.n_est) for r in a] == [(r.condition, r.n) for r in e]


def test_rank_and_frequency_quantiles_agree(spark):
    from crashlens.operators.distribution import exact_quantiles, exact_quantiles_by_rank
    # a dominant group, repeated values, a single-value group and a two-value group
    rows = ([("a", float(v % 37)) for v in range(2000)] + [("b", 5.0)] + [("c", 1.0), ("c", 4.0)]
            + [(None, 2.0), (None, 3.0)])
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    a = {r["g"]: tuple(r) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    b = {r["g"]: tuple(r) for r in exact_quantiles_by_rank(df, ["g"], "v", probs).collect()}
    assert a == b
    assert b["c"][2:] == (1.75, 2.5, 3.25)
