import os

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crashlens.operators.features import one_hot_table, stored_slots, string_index_table, typed_feature_stages
from crashlens.plans import models as md
from crashlens.schema import REGRESSION_FEATURES
from tests.conftest import sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (md.regression_feature_vectors, md.REGRESSION_FEATURE_VECTORS_SQL),
    (md.string_index_map, md.STRING_INDEX_MAP_SQL),
    (md.one_hot_codes, md.ONE_HOT_CODES_SQL),
    (md.fit_linear_one_feature, md.FIT_LINEAR_ONE_FEATURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), duck(d), sql)


def test_index_and_one_hot_example(spark):
    df = spark.createDataFrame([(v,) for v in "bbaac"], "k string")
    idx = string_index_table(df, ["k"])
    got = {r["value"]: r["index"] for r in idx.collect()}
    assert got == {"a": 0, "b": 1, "c": 2}
    oh = {r["value"]: (r["width"], r["position"]) for r in one_hot_table(idx).collect()}
    assert oh == {"a": (2, 0), "b": (2, 1), "c": (2, None)}


def test_indexes_are_numbered_over_many_tasks(spark):
    df = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, "often").otherwise(F.col("id").cast("string")).alias("k"), F.lit("x").alias("one"), F.lit(None).cast("string").alias("none"))
    table = string_index_table(df, ["k", "one", "none"])
    assert "SinglePartition" not in table._jdf.queryExecution().toString()
    got = {(r["column_name"], r["value"]): (r["index"], r["n"]) for r in table.collect()}
    others = sorted(str(k) for k in range(60_000) if k % 3)
    assert got == {("k", "often"): (0, 20_000), ("one", "x"): (0, 60_000)} | {("k", v): (i + 1, 1) for i, v in enumerate(others)}


def test_pca_components_orthonormal_and_match_numpy(spark):
    d = sf_dir("0.01")
    comp = md.pca_components(spark, d).toPandas()
    k = len(REGRESSION_FEATURES)
    m = np.zeros((k, k))
    for r in comp.itertuples():
        m[r.position, r.component - 1] = r.loading
    assert np.allclose(m.T @ m, np.eye(k), atol=1e-8)
    ex = comp.groupby("component").explained.first()
    assert ex.sum() == pytest.approx(1.0)
    t = md.transformed_records(spark, d).select(*REGRESSION_FEATURES).dropna().toPandas().astype(float)
    t = t[~np.isnan(t.values).any(axis=1)]
    vals, vecs = np.linalg.eigh(np.cov(t.values, rowvar=False))
    order = np.argsort(vals)[::-1]
    for j in range(k):
        ref = vecs[:, order[j]]
        assert min(np.abs(m[:, j] - ref).max(), np.abs(m[:, j] + ref).max()) < 1e-6
    assert np.allclose(ex.values, vals[order] / vals.sum(), atol=1e-9)


def test_pca_linear_equals_least_squares(spark):
    d = sf_dir("0.01")
    got = md.pca_linear_severity_model(spark, d).first()
    rows = md.regression_rows(spark, d)
    tr = rows.train.select("Severity", *REGRESSION_FEATURES).toPandas().astype(float)
    te = rows.test.select("Severity", *REGRESSION_FEATURES).toPandas().astype(float)
    x = np.column_stack([np.ones(len(tr)), tr[REGRESSION_FEATURES].values])
    beta, *_ = np.linalg.lstsq(x, tr["Severity"].values, rcond=None)
    pred = np.column_stack([np.ones(len(te)), te[REGRESSION_FEATURES].values]) @ beta
    err = te["Severity"].values - pred
    assert got.test_rows == len(te)
    assert got.rmse == pytest.approx(np.sqrt(np.mean(err ** 2)), rel=1e-6)
    assert got.mae == pytest.approx(np.mean(np.abs(err)), rel=1e-6)
    assert got.mae <= got.rmse


def test_forest_metrics_are_valid(spark):
    out = md.forest_severity_model(spark, sf_dir("0.01"), fraction=0.3).first()
    for v in out:
        assert 0.0 <= v <= 1.0
    assert out.weighted_recall == pytest.approx(out.accuracy)


def test_forest_features_exclude_label_and_key(spark):
    vecs = md.typed_feature_vectors(spark, sf_dir("0.001"), fraction=0.5)
    names = {r.feature for r in vecs.select("feature").distinct().collect()}
    assert "Severity" not in names and "ID" not in names and not any(n.startswith("ID_") for n in names)


def test_stored_slots_of_sparse_and_dense_vectors(spark):
    vectors = [(1, Vectors.sparse(9, [2, 7], [1.0, 5.0])), (2, Vectors.dense([3.0, 0.0])), (3, Vectors.sparse(9, [], []))]
    rows = spark.createDataFrame(vectors, ["k", "v"])
    got = rows.select("k", F.inline(stored_slots("v"))).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1.0), (1, 7, 5.0), (2, 0, 3.0), (2, 1, 0.0)]


def test_gbt_errors_and_repeatable_scoring(spark):
    d = sf_dir("0.01")
    got = md.gbt_severity_model(spark, d, max_iter=10).first()
    rows = md.regression_rows(spark, d)
    assert got.test_rows == rows.test.count()
    assert 0.0 < got.mae <= got.rmse < 4.0
    scored = md.severity_scoring(spark, d, max_iter=10)
    again = md.severity_scoring(spark, d, max_iter=10)
    a = sorted((r.ID, r.prediction) for r in scored.collect())
    assert a == sorted((r.ID, r.prediction) for r in again.collect())
    eligible = md.transformed_records(spark, d).dropna(subset=REGRESSION_FEATURES)
    assert len(a) == eligible.where(~F.isnan("Temperature_F") & ~F.isnan("Visibility_mi")
                                    & ~F.isnan("Pressure_in")).count()


def _made_up_records(spark, shuffled=False):
    """Records made up for the test: severity follows visibility, or nothing if shuffled."""
    draw = lambda name: F.pmod(F.xxhash64("ID", F.lit(name)), F.lit(1000)) / 1000.0
    df = spark.range(3000).select(F.concat(F.lit("A-"), F.col("id").cast("string")).alias("ID"))
    df = df.withColumns({c: draw(c) for c in REGRESSION_FEATURES})
    cause = draw("other") if shuffled else F.col("Visibility_mi")
    severity = F.when(cause < 0.3, 4).when(cause < 0.6, 3).otherwise(2)
    return df.withColumns({"Severity": severity, "Side": F.when(draw("side") < 0.5, "L").otherwise("R")})


@pytest.mark.parametrize("shuffled", [False, True])
def test_forest_beats_majority_only_if_there_is_something_to_learn(spark, shuffled):
    rows = md.prepare_model_rows(_made_up_records(spark, shuffled), 1.0)
    scored = md.forest_pipeline(rows.train.schema).fit(rows.train).transform(rows.test)
    right, majority = scored.agg(F.avg((F.col("prediction") == F.col("Severity")).cast("int")),
                                 F.avg((F.col("Severity") == 2).cast("int"))).first()
    assert (right > majority + 0.3) is not shuffled


def test_wide_vectors_are_dealt_to_more_tasks(spark, monkeypatch):
    assert md.tree_parts(240_000, 20_000) * md.TREE_PART_BYTES >= 240_000 * 20_000 * 4
    parts, fit = [], md.RandomForestClassifier.fit
    monkeypatch.setattr(md.RandomForestClassifier, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    monkeypatch.setattr(md, "TREE_PART_BYTES", 4000)
    rows = md.prepare_model_rows(_made_up_records(spark), 1.0)
    scored = md.fit_forest(rows.train).transform(rows.test)
    right = scored.agg(F.avg((F.col("prediction") == F.col("Severity")).cast("int"))).first()[0]
    assert parts[0] >= rows.train.count() * len(REGRESSION_FEATURES) * 4 / 4000 and right > 0.8


def test_boosting_has_no_task_per_file(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "files", "accident_records.parquet")
    spark.read.parquet(os.path.join(sf_dir("0.01"), "accident_records.parquet")).repartition(40).write.parquet(path)
    parts, pipeline = [], md.gbt_pipeline

    class Recorded:
        def __init__(self, *args):
            self.args = args

        def fit(self, df):
            parts.append(df.rdd.glom().map(len).collect())
            return pipeline(*self.args).fit(df)

    monkeypatch.setattr(md, "gbt_pipeline", Recorded)
    md.fit_gbt(spark, os.path.dirname(path), max_iter=1)
    monkeypatch.setattr(md, "BOOSTING_PART_ROWS", sum(parts[0]) // 2 + 1)
    md.fit_gbt(spark, os.path.dirname(path), max_iter=2)
    by_file, dealt = parts
    assert sum(dealt) == sum(by_file) and len(dealt) == min(2, spark.sparkContext.defaultParallelism)
    assert max(dealt) - min(dealt) <= len(by_file)


@pytest.mark.parametrize("shuffled", [False, True])
def test_boosted_trees_beat_mean_only_if_there_is_something_to_learn(spark, shuffled):
    rows = md.prepare_model_rows(_made_up_records(spark, shuffled), 1.0, label_double=True)
    scored = md.gbt_pipeline(max_iter=5).fit(rows.train).transform(rows.test)
    squared, variance = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("Severity"), 2)), F.var_pop("Severity")).first()
    assert (squared < 0.5 * variance) is not shuffled


def test_category_unseen_in_training_encodes_as_zeros(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("c", 1.0)], "k string, x double")
    fitted = Pipeline(stages=typed_feature_stages(train.schema, exclude=set())).fit(train)
    new = fitted.transform(spark.createDataFrame([("new", 7.0)], "k string, x double")).first()
    assert list(new.features.toArray()) == [0.0, 0.0, 0.0, 7.0]


def test_changed_table_gives_new_model(spark, scratch_dir):
    path = os.path.join(scratch_dir, "changing", "accident_records.parquet")
    table = spark.read.parquet(os.path.join(sf_dir("0.001"), "accident_records.parquet"))
    table.write.parquet(path)
    fit = lambda: md.fit_gbt(spark, os.path.dirname(path), max_iter=1)[0]
    first = fit()
    assert fit() is first
    table.write.mode("append").parquet(path)
    assert fit() is not first


def test_outliers_join_small_fences_without_shuffling_readings(spark):
    from crashlens.plans.exploration import weather_box_outliers
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = weather_box_outliers(spark, sf_dir("0.001"))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(limit, before)
    top = [line for line in plan.splitlines() if "Join" in line][0]
    assert "BroadcastHashJoin" in top
