"""The learning curve and the model comparison against predictions made one model at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.plans import comparison, models
from crashlens.schema import LABEL, REGRESSION_FEATURES
from tests.conftest import sf_dir


def test_learning_curve_equals_truncated_models(spark):
    tables, trees = sf_dir("0.001"), 6
    curve = models.gbt_learning_curve(spark, tables, max_iter=trees).collect()
    model, rows = models.fit_gbt(spark, tables, max_iter=trees)
    assembler, gbt = model.stages
    mean = rows.train.agg(F.avg(LABEL)).first()[0]
    for column, part in (("train_rmse", rows.train), ("test_rmse", rows.test)):
        vectors = assembler.transform(part).select(LABEL, "features").collect()
        labels, total = np.array([r[LABEL] for r in vectors]), np.zeros(len(vectors))
        expected = [np.sqrt(np.mean((labels - mean) ** 2))]
        for tree, weight in zip(gbt.trees, gbt.treeWeights):
            total += weight * np.array([tree.predict(r["features"]) for r in vectors])
            expected.append(np.sqrt(np.mean((labels - total) ** 2)))
        assert np.allclose([r[column] for r in curve], expected)
    assert [r["trees"] for r in curve] == list(range(trees + 1))
    assert curve[-1]["test_rmse"] == pytest.approx(models.gbt_severity_model(spark, tables, max_iter=trees).first()["rmse"])


def test_models_are_compared_on_the_same_rows(spark):
    got = {r["model"]: r for r in comparison.compare_models_on_same_rows(spark, sf_dir("0.01"), max_iter=3).collect()}
    assert set(got) == {"random_forest", "gbt", "pca_linear", "mean"}
    assert len({(r["train_rows"], r["test_rows"]) for r in got.values()}) == 1
    assert all(0 < r["mae"] <= r["rmse"] for r in got.values())
    assert all((r["accuracy"] is None) == (r["weighted_f1"] is None) == (name != "random_forest") for name, r in got.items())


def test_linear_errors_are_those_of_least_squares(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(400, len(REGRESSION_FEATURES))) * np.arange(1, 10)
    y = np.clip(np.round(2 + x[:, 0] + 0.1 * x[:, 3] + draw.normal(size=400) / 2), 1, 4)
    rows = [("train" if k % 3 else "test", float(y[k]), *map(float, x[k])) for k in range(400)]
    df = spark.createDataFrame(rows, ["split_set", LABEL, *REGRESSION_FEATURES])
    got = {r["model"]: r for r in comparison.compare_on(df, max_iter=5).collect()}
    train = np.arange(400) % 3 > 0
    wide = np.c_[np.ones(400), x]
    error = y[~train] - wide[~train] @ np.linalg.lstsq(wide[train], y[train], rcond=None)[0]
    assert got["pca_linear"]["rmse"] == pytest.approx(np.sqrt(np.mean(error**2))) and got["pca_linear"]["mae"] == pytest.approx(np.mean(abs(error)))
    assert got["mean"]["mae"] == pytest.approx(np.mean(abs(y[~train] - y[train].mean())))
    assert got["random_forest"]["accuracy"] > 0.5 and got["random_forest"]["test_rows"] == (~train).sum()
