import os

import pytest

from crashlens.operators.metrics import classification_metrics, per_class_metrics, regression_metrics
from crashlens.plans import evaluation as ev
from tests.oracle import assert_matches, duck

CASES = [
    (ev.classification_metrics_job, ev.CLASSIFICATION_METRICS_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL),
    (ev.severity_residuals, ev.SEVERITY_RESIDUALS_SQL),
    (ev.per_class_metrics, ev.PER_CLASS_METRICS_SQL),
    (ev.majority_class_baseline, ev.MAJORITY_CLASS_BASELINE_SQL),
    (ev.model_scorecard, ev.MODEL_SCORECARD_SQL),
    (ev.error_by_state, ev.ERROR_BY_STATE_SQL),
    (ev.error_by_visibility_band, ev.ERROR_BY_VISIBILITY_BAND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), duck(d), sql)


PAIRS = [(1.0, 2.0), (2.0, 2.0), (2.0, 2.0), (2.0, 3.0), (3.0, 3.0), (4.0, 2.0)]


def test_metrics_on_worked_example(spark):
    df = spark.createDataFrame(PAIRS, "Severity double, prediction double")
    m = classification_metrics(df).first()
    assert m.accuracy == pytest.approx(1 / 2)
    assert m.weighted_precision == pytest.approx(1 / 3)
    assert m.weighted_recall == pytest.approx(1 / 2)
    assert m.weighted_f1 == pytest.approx(25 / 63)
    r = regression_metrics(df).first()
    assert (r.rmse, r.mae) == (pytest.approx(1.0), pytest.approx(2 / 3))
    per = {row["class"]: row for row in per_class_metrics(df).collect()}
    assert per[2.0].precision == pytest.approx(1 / 2) and per[2.0].recall == pytest.approx(2 / 3)
    assert per[2.0].f1 == pytest.approx(4 / 7)
    assert (per[1.0].precision, per[1.0].recall, per[1.0].f1) == (0.0, 0.0, 0.0)


def test_metrics_agree_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    df = spark.createDataFrame(PAIRS, "Severity double, prediction double")
    m = classification_metrics(df).first()
    ev_ = MulticlassClassificationEvaluator(labelCol="Severity", predictionCol="prediction")
    for name, metric in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")]:
        assert m[name] == pytest.approx(ev_.setMetricName(metric).evaluate(df))
