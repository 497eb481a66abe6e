"""A fair comparison of the severity models: raw reports to scores on one training and one test set."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.features import vector_assembler
from crashlens.operators.filters import cast_label, complete_cases
from crashlens.operators.metrics import classification_metrics, regression_metrics
from crashlens.operators.sampling import train_test_split
from crashlens.plans.cleaning import run_cleaning, time_features
from crashlens.plans.common import reports
from crashlens.plans.models import SEED, dealt_for_boosting, forest_classifier, gbt_pipeline, pca_linear_pipeline
from crashlens.schema import KEY, LABEL, REGRESSION_FEATURES
from crashlens.session import releasing_scratch, scratch_folder
from crashlens.sources.sinks import parquet_sink

CLASSIFIER = "random_forest"


def compare_on(rows: DataFrame, max_iter: int = 100, seed: int = SEED) -> DataFrame:
    """Fit all models on the rows whose ``split_set`` is train and judge them on the others.

    ``rows`` has the label as a double and the nine regression features. Returns one row per model: the
    numbers of training and test rows, rmse and mae, and for the classifier accuracy and weighted F1.
    """
    train, test = (rows.where(F.col("split_set") == name).drop("split_set") for name in ("train", "test"))
    train.persist()
    try:
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
        pipelines = {
            CLASSIFIER: Pipeline(stages=[vector_assembler(REGRESSION_FEATURES), forest_classifier(seed)]),
            "gbt": gbt_pipeline(max_iter, seed),
            "pca_linear": pca_linear_pipeline(),
        }
        dealt = dealt_for_boosting(train, len(REGRESSION_FEATURES))
        models = {name: pipeline.fit(dealt if name == "gbt" else train) for name, pipeline in pipelines.items()}
    finally:
        train.unpersist()
    scored = [model.transform(test).select(F.lit(name).alias("model"), LABEL, "prediction") for name, model in models.items()]
    scored.append(test.select(F.lit("mean").alias("model"), LABEL, F.lit(mean).alias("prediction")))
    errors = regression_metrics(reduce(DataFrame.unionByName, scored), by=("model",))
    classes = classification_metrics(scored[0], by=("model",)).select("model", "accuracy", "weighted_f1")
    return errors.join(classes, "model", "left").select(
        "model", F.lit(n_train).cast("bigint").alias("train_rows"), F.col("n").alias("test_rows"), "rmse", "mae", "accuracy", "weighted_f1")


def compare_models_on_same_rows(spark: SparkSession, tables_dir: str, max_iter: int = 100, seed: int = SEED) -> DataFrame:
    """Clean the raw reports, derive time features, and compare the three models and the mean.

    The reports are cleaned once and the model rows written once, so all models see the same rows.
    """
    with releasing_scratch(spark):
        root = scratch_folder(spark, "comparison")
        cleaned = run_cleaning(spark, reports(spark, tables_dir), f"{root}/cleaned").cleaned
        complete = complete_cases(cast_label(time_features(cleaned), LABEL, "double"))
        rows = train_test_split(complete, KEY, (0.7, 0.3), seed).select("split_set", LABEL, *REGRESSION_FEATURES)
        parquet_sink(rows, f"{root}/rows")
        result = compare_on(spark.read.parquet(f"{root}/rows"), max_iter, seed)
        return spark.createDataFrame(result.collect(), result.schema)  # one row per model
