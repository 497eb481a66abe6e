"""Model evaluation: classification metrics from a confusion table and regression errors.

Every classification metric comes from one ``groupBy(label, prediction).count()``, whose size is
bounded by the number of classes squared; the regression metrics are one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def residuals(df: DataFrame, label: str = "Severity", prediction: str = "prediction") -> DataFrame:
    """Append abs_error = |y - p| and sq_error = (y - p)^2."""
    d = F.col(label) - F.col(prediction)
    return df.withColumn("abs_error", F.abs(d)).withColumn("sq_error", d * d)


def confusion_table(df: DataFrame, label: str = "Severity", prediction: str = "prediction",
                    by: tuple[str, ...] = ()) -> DataFrame:
    return df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class_counts(confusion: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """From a confusion table: one row per class with support s, predicted p and tp."""
    as_label = confusion.select(*by, F.col("label").alias("class"), F.col("n").alias("s"),
                                F.lit(0).cast("bigint").alias("p"),
                                F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"))
    as_pred = confusion.select(*by, F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("s"),
                               F.col("n").alias("p"), F.lit(0).cast("bigint").alias("tp"))
    return as_label.unionByName(as_pred).groupBy(*by, "class").agg(
        F.sum("s").cast("bigint").alias("support"),
        F.sum("p").cast("bigint").alias("predicted"),
        F.sum("tp").cast("bigint").alias("tp"),
    )


def per_class_metrics(df: DataFrame, label: str = "Severity", prediction: str = "prediction",
                      by: tuple[str, ...] = ()) -> DataFrame:
    counts = per_class_counts(confusion_table(df, label, prediction, by), by)
    return counts.select(
        *by, "class", "support", "predicted", "tp",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def classification_metrics_from_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from per-class counts."""
    s, p, tp = F.col("support"), F.col("predicted"), F.col("tp")
    total = F.sum(s)
    return counts.groupBy(*by).agg(
        _ratio(F.sum(tp), total).alias("accuracy"),
        _ratio(F.sum(s * _ratio(tp, p)), total).alias("weighted_precision"),
        _ratio(F.sum(s * _ratio(tp, s)), total).alias("weighted_recall"),
        _ratio(F.sum(s * _ratio(2 * tp, s + p)), total).alias("weighted_f1"),
    )


def classification_metrics(df: DataFrame, label: str = "Severity", prediction: str = "prediction",
                           by: tuple[str, ...] = ()) -> DataFrame:
    return classification_metrics_from_counts(
        per_class_counts(confusion_table(df, label, prediction, by), by), by
    )


def regression_metrics(df: DataFrame, label: str = "Severity", prediction: str = "prediction",
                       by: tuple[str, ...] = ()) -> DataFrame:
    """n, root mean squared error and mean absolute error, in one aggregate."""
    d = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"),
    )
