"""Evaluation jobs over scored held-out rows (``severity_scores``): one row per (ID, model)
with the true ``Severity`` and the model's ``prediction``.

All classification metrics derive from one confusion table per model, whose size is bounded by
the number of classes squared; regression metrics are one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.metrics import (
    classification_metrics,
    confusion_table,
    per_class_metrics as per_class_metric_rows,
    regression_metrics as regression_metric_rows,
    residuals,
)
from crashlens.plans.common import records, scores
from crashlens.schema import CLASSIFIER_MODELS

CLASSIFIER = "random_forest"


def _one_model(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    return scores(spark, tables_dir).where(F.col("model") == F.lit(model))


def classification_metrics_job(spark: SparkSession, tables_dir: str, model: str = CLASSIFIER) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of one classifier."""
    return classification_metrics(_one_model(spark, tables_dir, model))


def _class_counts_sql(model_filter: str) -> str:
    return f"""
WITH s AS (SELECT * FROM severity_scores WHERE {model_filter}),
classes AS (SELECT Severity AS c FROM s UNION SELECT prediction FROM s),
k AS (
  SELECT c, (SELECT count(*) FROM s WHERE Severity = c) AS sup, (SELECT count(*) FROM s WHERE prediction = c) AS pred,
    (SELECT count(*) FROM s WHERE Severity = c AND prediction = c) AS tp FROM classes
)
"""


def _safe(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


CLASSIFICATION_METRICS_SQL = _class_counts_sql("model = 'random_forest'") + f"""
SELECT {_safe('sum(tp)', 'sum(sup)')} AS accuracy,
  {_safe(f"sum(sup * {_safe('tp', 'pred')})", 'sum(sup)')} AS weighted_precision,
  {_safe(f"sum(sup * {_safe('tp', 'sup')})", 'sum(sup)')} AS weighted_recall,
  {_safe(f"sum(sup * {_safe('2 * tp', 'sup + pred')})", 'sum(sup)')} AS weighted_f1
FROM k
"""


def confusion_matrix(spark: SparkSession, tables_dir: str, model: str = CLASSIFIER) -> DataFrame:
    """True versus predicted severity counts of one classifier."""
    return confusion_table(_one_model(spark, tables_dir, model))


CONFUSION_MATRIX_SQL = """
SELECT Severity AS label, prediction, count(*) AS n FROM severity_scores WHERE model = 'random_forest' GROUP BY 1, 2
"""


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, RMSE and MAE of every model."""
    return regression_metric_rows(scores(spark, tables_dir), by=("model",))


REGRESSION_METRICS_SQL = """
SELECT model, count(*) AS n, sqrt(avg((Severity - prediction) * (Severity - prediction))) AS rmse,
  avg(abs(Severity - prediction)) AS mae
FROM severity_scores GROUP BY model
"""


def severity_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute and squared error of every scored row."""
    return residuals(scores(spark, tables_dir)).select(
        "ID", "model", "Severity", "prediction", "abs_error", "sq_error")


SEVERITY_RESIDUALS_SQL = """
SELECT ID, model, Severity, prediction, abs(Severity - prediction) AS abs_error,
  (Severity - prediction) * (Severity - prediction) AS sq_error FROM severity_scores
"""


def per_class_metrics(spark: SparkSession, tables_dir: str, model: str = CLASSIFIER) -> DataFrame:
    """Support, predictions, true positives, precision, recall and F1 of each class."""
    return per_class_metric_rows(_one_model(spark, tables_dir, model))


PER_CLASS_METRICS_SQL = _class_counts_sql("model = 'random_forest'") + f"""
SELECT c AS class, sup AS support, pred AS predicted, tp,
  {_safe('tp', 'pred')} AS precision, {_safe('tp', 'sup')} AS recall, {_safe('2 * tp', 'sup + pred')} AS f1
FROM k
"""


def majority_class_baseline(spark: SparkSession, tables_dir: str, model: str = CLASSIFIER) -> DataFrame:
    """Scores of always predicting the most frequent label (ties to the smaller label).

    With a the majority share, a constant prediction scores accuracy a, weighted precision a^2,
    weighted recall a and weighted F1 2a^2 / (1 + a).  Only the label counts (one row per class)
    reach the ranking window.
    """
    labels = _one_model(spark, tables_dir, model).select(F.col("Severity").alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select(
        "label", "n",
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label"))).alias("_r"),
        F.sum("n").over(Window.partitionBy()).alias("_total"),
    )
    a = F.col("n") / F.col("_total")
    return ranked.where(F.col("_r") == 1).select(
        F.col("label").alias("majority_label"), a.alias("accuracy"), (a * a).alias("weighted_precision"),
        a.alias("weighted_recall"), (F.lit(2.0) * a * a / (F.lit(1.0) + a)).alias("weighted_f1"))


MAJORITY_CLASS_BASELINE_SQL = """
WITH c AS (SELECT Severity AS label, count(*) AS n FROM severity_scores WHERE model = 'random_forest' GROUP BY 1),
m AS (SELECT label, n FROM c ORDER BY n DESC, label ASC LIMIT 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT m.label AS majority_label, m.n / t.total AS accuracy, (m.n / t.total) * (m.n / t.total) AS weighted_precision,
  m.n / t.total AS weighted_recall, 2 * (m.n / t.total) * (m.n / t.total) / (1 + m.n / t.total) AS weighted_f1
FROM m, t
"""


def scorecard(scored: DataFrame, classifiers: list[str] = CLASSIFIER_MODELS) -> DataFrame:
    """One row per model: class metrics for classifiers, RMSE and MAE for the others."""
    is_clf = F.col("model").isin(*classifiers)
    clf = classification_metrics(scored.where(is_clf), by=("model",))
    reg = regression_metric_rows(scored.where(~is_clf), by=("model",)).drop("n")
    return clf.unionByName(reg, allowMissingColumns=True).select(
        "model", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "rmse", "mae")


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three severity models compared on six metrics, null where one does not apply."""
    return scorecard(scores(spark, tables_dir))


MODEL_SCORECARD_SQL = _class_counts_sql("model = 'random_forest'") + f"""
SELECT 'random_forest' AS model, {_safe('sum(tp)', 'sum(sup)')} AS accuracy,
  {_safe(f"sum(sup * {_safe('tp', 'pred')})", 'sum(sup)')} AS weighted_precision,
  {_safe(f"sum(sup * {_safe('tp', 'sup')})", 'sum(sup)')} AS weighted_recall,
  {_safe(f"sum(sup * {_safe('2 * tp', 'sup + pred')})", 'sum(sup)')} AS weighted_f1,
  CAST(NULL AS DOUBLE) AS rmse, CAST(NULL AS DOUBLE) AS mae
FROM k
UNION ALL
SELECT model, NULL, NULL, NULL, NULL, sqrt(avg((Severity - prediction) * (Severity - prediction))),
  avg(abs(Severity - prediction))
FROM severity_scores WHERE model <> 'random_forest' GROUP BY model
"""


def _with_record_attributes(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    """Scored rows left-joined to one copy per ID of the records' attributes.

    The record side is deduplicated on ID (map-side first), so copies never multiply a scored
    row; both sides are keyed on ID and the join shuffles once on it.
    """
    attrs = records(spark, tables_dir).select("ID", *cols).dropDuplicates(["ID"])
    return scores(spark, tables_dir).join(attrs, "ID", "left")


def error_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE of each model in each state."""
    joined = _with_record_attributes(spark, tables_dir, ["State"]).where(F.col("State").isNotNull())
    return regression_metric_rows(joined, by=("model", "State")).select("model", "State", "n", "rmse", "mae")


ERROR_BY_STATE_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, State FROM accident_records)
SELECT s.model, r.State, count(*) AS n, sqrt(avg((s.Severity - s.prediction) * (s.Severity - s.prediction))) AS rmse,
  avg(abs(s.Severity - s.prediction)) AS mae
FROM severity_scores s JOIN r USING (ID) WHERE r.State IS NOT NULL GROUP BY 1, 2
"""


def error_by_visibility_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE of each model per visibility band (under 2, 2 to under 5, 5 and up, unknown)."""
    v = F.col("Visibility_mi")
    band = (F.when(v.isNull() | F.isnan(v), "unknown").when(v < 2, "under_2")
            .when(v < 5, "from_2_to_under_5").otherwise("from_5"))
    joined = _with_record_attributes(spark, tables_dir, ["Visibility_mi"]).withColumn("band", band)
    return regression_metric_rows(joined, by=("model", "band")).select("model", "band", "n", "rmse", "mae")


ERROR_BY_VISIBILITY_BAND_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, Visibility_mi AS v FROM accident_records),
j AS (
  SELECT s.*, CASE WHEN r.v IS NULL OR isnan(r.v) THEN 'unknown' WHEN r.v < 2 THEN 'under_2'
    WHEN r.v < 5 THEN 'from_2_to_under_5' ELSE 'from_5' END AS band
  FROM severity_scores s LEFT JOIN r USING (ID)
)
SELECT model, band, count(*) AS n, sqrt(avg((Severity - prediction) * (Severity - prediction))) AS rmse,
  avg(abs(Severity - prediction)) AS mae FROM j GROUP BY 1, 2
"""

