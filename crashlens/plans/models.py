"""Severity models: a random forest on type-selected features, boosted regression trees on nine
features, and PCA followed by least squares; plus the feature tables behind them.

Every workflow samples and splits by ID draws (so the rows do not depend on partitioning),
drops rows with any missing value, fits every stage on the training rows only and scores the
held-out rows.  Model fitting uses MLlib; estimator seeds are always passed explicitly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.missing import all_present
from crashlens.operators.features import (
    feature_names,
    one_hot_table,
    stored_slots,
    string_index_table,
    typed_feature_stages,
    vector_assembler,
)
from crashlens.operators.filters import cast_label, complete_cases
from crashlens.operators.metrics import classification_metrics, regression_metrics
from crashlens.operators.sampling import bernoulli_sample, train_test_split
from crashlens.plans.cleaning import time_features
from crashlens.plans.common import RECORDS, records
from crashlens.schema import INDEXED_STRING_COLUMNS, KEY, LABEL, REGRESSION_FEATURES
from crashlens.session import path_version, scratch_folder
from crashlens.sources.sinks import parquet_sink
from crashlens.sources.tables import table_path

SEED = 42
# MLlib's trees hold each row as one 4-byte bin per feature, however sparse it is; a task gets about this much of it.
TREE_PART_BYTES = 64 << 20
# Boosting passes over its rows hundreds of times; fewer rows than this don't repay a task in every pass.
BOOSTING_PART_ROWS = 50_000


def transformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records in the 43-column time-feature layout (lazy; nothing is written)."""
    return time_features(records(spark, tables_dir))


@dataclass
class Prepared:
    train: DataFrame
    test: DataFrame


def prepare_model_rows(df: DataFrame, fraction: float, seed: int = SEED, label_double: bool = False) -> Prepared:
    """Keyed Bernoulli sample, complete cases only, then the keyed 70/30 split."""
    if label_double:
        df = cast_label(df, LABEL, "double")
    rows = complete_cases(bernoulli_sample(df, KEY, fraction, seed))
    split = train_test_split(rows, KEY, (0.7, 0.3), seed)
    return Prepared(split.where(F.col("split_set") == "train").drop("split_set"),
                    split.where(F.col("split_set") == "test").drop("split_set"))


# ----------------------------------------------------------------------------- random forest


def forest_classifier(seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=20, maxDepth=5,
                                  maxBins=32, impurity="gini", seed=seed)


def forest_pipeline(schema, seed: int = SEED) -> Pipeline:
    return Pipeline(stages=typed_feature_stages(schema, exclude={KEY, LABEL}) + [forest_classifier(seed)])


def tree_parts(rows: int, width: int) -> int:
    """How many tasks should share ``rows`` feature vectors of ``width`` slots when trees are fitted."""
    return max(1, math.ceil(rows * width * 4 / TREE_PART_BYTES))


def fit_forest(train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit ``forest_pipeline``, with the rows dealt to more tasks where their vectors are wide."""
    *encoders, forest = forest_pipeline(train.schema, seed).getStages()
    features = Pipeline(stages=encoders).fit(train)
    vectors = features.transform(train).select(LABEL, "features")
    parts = tree_parts(train.count(), vectors.schema["features"].metadata["ml_attr"]["num_attrs"])
    if parts > vectors.rdd.getNumPartitions():
        vectors = vectors.repartition(parts)
    return PipelineModel(stages=[*features.stages, forest.fit(vectors)])


def forest_severity_model(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """Random-forest severity classifier on a 1% sample; metrics on the held-out rows."""
    rows = prepare_model_rows(transformed_records(spark, tables_dir), fraction, seed)
    train = rows.train.persist()
    model = fit_forest(train, seed)
    train.unpersist()
    scored = model.transform(rows.test).select(F.col(LABEL).cast("double").alias(LABEL), "prediction")
    return classification_metrics(scored)


def typed_feature_vectors(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """The forest's feature vectors for its sampled rows, in long form: one row per non-zero
    slot, with the slot's name (one-hot strings, then flags, then numerics)."""
    rows = prepare_model_rows(transformed_records(spark, tables_dir), fraction, seed)
    train = rows.train
    features = Pipeline(stages=typed_feature_stages(train.schema, exclude={KEY, LABEL})).fit(train)
    both = features.transform(train.withColumn("split_set", F.lit("train"))).unionByName(
        features.transform(rows.test.withColumn("split_set", F.lit("test"))))
    # Each street and zip code is a feature, so the names are a table of their own, not a part of the plan.
    folder = scratch_folder(spark, "feature-names")
    parquet_sink(spark.createDataFrame(list(enumerate(feature_names(both))), "position int, feature string"), folder)
    slots = both.select(KEY, "split_set", F.inline(stored_slots("features"))).where(F.col("value") != 0)
    return slots.join(spark.read.parquet(folder), "position").select(KEY, "split_set", "position", "feature", "value")


# ----------------------------------------------------------------------------- regressors


def regression_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = SEED) -> Prepared:
    return prepare_model_rows(transformed_records(spark, tables_dir), fraction, seed, label_double=True)


def gbt_pipeline(max_iter: int = 100, seed: int = SEED) -> Pipeline:
    gbt = GBTRegressor(labelCol=LABEL, featuresCol="features", maxIter=max_iter, maxDepth=5, stepSize=0.1,
                       lossType="squared", seed=seed)
    return Pipeline(stages=[vector_assembler(REGRESSION_FEATURES), gbt])


def dealt_for_boosting(train: DataFrame, width: int) -> DataFrame:
    """``train`` (persisted) in equal parts: one per core, unless its rows are too few or, with ``width`` features, too large.

    Its own parts follow the files it was read from; each would cost two tasks per level of each tree. A small table stays as it is.
    """
    rows, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    if rows <= BOOSTING_PART_ROWS:
        return train
    return train.repartition(max(tree_parts(rows, width), min(cores, math.ceil(rows / BOOSTING_PART_ROWS))))


_FITTED: dict[tuple, PipelineModel] = {}


def fit_gbt(spark: SparkSession, tables_dir: str, max_iter: int = 100, fraction: float = 0.5,
            seed: int = SEED) -> tuple[PipelineModel, Prepared]:
    """Fit the boosted-tree severity model on the training rows, once per application and state
    of the table, so the evaluation, batch scoring and streaming scoring jobs share one model.
    After the table has changed, the next call fits a new one."""
    rows = regression_rows(spark, tables_dir, fraction, seed)
    version = path_version(spark, table_path(tables_dir, RECORDS))
    key = (spark.sparkContext.applicationId, tables_dir, version, max_iter, fraction, seed)
    if key not in _FITTED:
        train = rows.train.select(LABEL, *REGRESSION_FEATURES).persist()
        _FITTED[key] = gbt_pipeline(max_iter, seed).fit(dealt_for_boosting(train, len(REGRESSION_FEATURES)))
        train.unpersist()
    return _FITTED[key], rows


def _test_errors(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = model.transform(test)
    return regression_metrics(scored).select("rmse", "mae", F.col("n").alias("test_rows"))


def gbt_severity_model(spark: SparkSession, tables_dir: str, max_iter: int = 100, fraction: float = 0.5,
                       seed: int = SEED) -> DataFrame:
    """Boosted regression trees on nine features of a 50% sample; RMSE and MAE on held-out rows."""
    model, rows = fit_gbt(spark, tables_dir, max_iter, fraction, seed)
    return _test_errors(model, rows.test)


def _prefix_errors(gbt: GBTRegressionModel, rows: DataFrame, start: float) -> list[float | None]:
    """The root mean squared error of predicting ``start``, then that of the first 1, 2, ... trees.

    The model adds each row's trees up one by one, so all prefixes are measured in one pass.
    """
    first = rows.agg(F.sqrt(F.avg((F.col(LABEL) - start) ** 2))).first()[0]
    if first is None:
        return [None] * (gbt.getNumTrees + 1)
    return [first, *map(math.sqrt, gbt.evaluateEachIteration(rows, "squared"))]


def gbt_learning_curve(spark: SparkSession, tables_dir: str, max_iter: int = 100, fraction: float = 0.5,
                       seed: int = SEED) -> DataFrame:
    """The boosted-tree model's training and test error after each tree; 0 trees predict the mean."""
    model, rows = fit_gbt(spark, tables_dir, max_iter, fraction, seed)
    assembler, gbt = model.stages
    train, test = (assembler.transform(part).select(LABEL, "features") for part in (rows.train, rows.test))
    mean = train.agg(F.avg(LABEL)).first()[0]
    curve = zip(_prefix_errors(gbt, train, mean), _prefix_errors(gbt, test, mean), strict=True)
    return spark.createDataFrame([(trees, *errors) for trees, errors in enumerate(curve)],
                                 "trees int, train_rmse double, test_rmse double")


def severity_scoring(spark: SparkSession, tables_dir: str, max_iter: int = 100, fraction: float = 0.5,
                     seed: int = SEED) -> DataFrame:
    """Score every record whose nine features are present with the fitted boosted-tree model."""
    model, _ = fit_gbt(spark, tables_dir, max_iter, fraction, seed)
    return score_records(model, transformed_records(spark, tables_dir))


def score_records(model: PipelineModel, transformed: DataFrame) -> DataFrame:
    """ID, Severity as a double and the model's unrounded prediction for eligible rows."""
    eligible = transformed.where(all_present(transformed, REGRESSION_FEATURES))
    return model.transform(cast_label(eligible, LABEL, "double")).select(KEY, LABEL, "prediction")


def pca_linear_pipeline(k: int = 9) -> Pipeline:
    return Pipeline(stages=[
        vector_assembler(REGRESSION_FEATURES),
        PCA(k=k, inputCol="features", outputCol="pca_features"),
        LinearRegression(featuresCol="pca_features", labelCol=LABEL, regParam=0.0, elasticNetParam=0.0,
                         fitIntercept=True, standardization=True),
    ])


def pca_linear_severity_model(spark: SparkSession, tables_dir: str, k: int = 9, fraction: float = 0.5,
                              seed: int = SEED) -> DataFrame:
    """PCA (k axes, unscaled, from training rows) then least squares; RMSE and MAE on held-out rows."""
    rows = regression_rows(spark, tables_dir, fraction, seed)
    train = rows.train.select(LABEL, *REGRESSION_FEATURES).persist()
    model = pca_linear_pipeline(k).fit(train)
    train.unpersist()
    return _test_errors(model, rows.test)


# ----------------------------------------------------------------------------- feature tables


def regression_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-feature vectors in long form: one row per distinct ID and position."""
    t = transformed_records(spark, tables_dir).select(KEY, *REGRESSION_FEATURES)
    eligible = t.where(all_present(t, REGRESSION_FEATURES)).dropDuplicates([KEY])
    vec = F.array(*[F.col(c).cast("double") for c in REGRESSION_FEATURES])
    names = F.array(*[F.lit(c) for c in REGRESSION_FEATURES])
    return eligible.select(KEY, F.posexplode(vec).alias("position", "value")).select(
        KEY, F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("feature"), "value")


REGRESSION_FEATURE_VECTORS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (ID) ID, Start_Lat, Start_Lng, Temperature_F, Wind_Chill_F, Visibility_mi, Humidity_pct,
    Pressure_in, CAST(hour(Start_Time) AS DOUBLE) AS Start_Hour, CAST(hour(Weather_Timestamp) AS DOUBLE) AS Weather_Hour
  FROM accident_records
  WHERE Start_Lat IS NOT NULL AND NOT isnan(Start_Lat) AND Start_Lng IS NOT NULL AND NOT isnan(Start_Lng)
    AND Temperature_F IS NOT NULL AND NOT isnan(Temperature_F) AND Wind_Chill_F IS NOT NULL AND NOT isnan(Wind_Chill_F)
    AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi) AND Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct)
    AND Pressure_in IS NOT NULL AND NOT isnan(Pressure_in) AND Start_Time IS NOT NULL AND Weather_Timestamp IS NOT NULL
)
SELECT ID, CAST(CASE feature """ + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(REGRESSION_FEATURES)) + """ END AS INTEGER) AS position, feature, value
FROM (UNPIVOT t ON """ + ", ".join(REGRESSION_FEATURES) + """ INTO NAME feature VALUE value)
"""


def string_index_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index each string value receives in the model features (most frequent first)."""
    return string_index_table(records(spark, tables_dir), INDEXED_STRING_COLUMNS)


_STRING_LONG_CTE = """
WITH l AS (
  SELECT column_name, value FROM (UNPIVOT (SELECT """ + ", ".join(INDEXED_STRING_COLUMNS) + """ FROM accident_records)
    ON """ + ", ".join(INDEXED_STRING_COLUMNS) + """ INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL
), c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2),
ix AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS index,
    n, count(*) OVER (PARTITION BY column_name) AS k
  FROM c
)
"""

STRING_INDEX_MAP_SQL = _STRING_LONG_CTE + "SELECT column_name, value, index, n FROM ix"


def one_hot_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-hot position each string value sets; the last index is the all-zero vector."""
    return one_hot_table(string_index_map(spark, tables_dir))


ONE_HOT_CODES_SQL = _STRING_LONG_CTE + """
SELECT column_name, value, index, CAST(k - 1 AS INTEGER) AS width,
  CAST(CASE WHEN index < k - 1 THEN index END AS INTEGER) AS position FROM ix
"""


def pca_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal axes of the nine unscaled features and each axis's share of variance.

    The covariance is aggregated across the cluster by MLlib; only the 9 x 9 result is
    decomposed on the driver.
    """
    t = transformed_records(spark, tables_dir).select(*REGRESSION_FEATURES)
    eligible = t.where(all_present(t, REGRESSION_FEATURES))
    assembled = vector_assembler(REGRESSION_FEATURES).transform(eligible)
    k = len(REGRESSION_FEATURES)
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(assembled)
    pc = model.pc.toArray()
    explained = model.explainedVariance.toArray()
    rows = [(j + 1, i, REGRESSION_FEATURES[i], float(pc[i, j]), float(explained[j]))
            for j in range(k) for i in range(k)]
    return spark.createDataFrame(rows, "component int, position int, feature string, loading double, explained double")


def fit_linear_one_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of Severity on visibility, as one distributed aggregate."""
    df = records(spark, tables_dir)
    v, y = F.col("Visibility_mi"), F.col("Severity").cast("double")
    kept = df.where(y.isNotNull() & v.isNotNull() & ~F.isnan(v))
    return kept.agg(
        F.regr_slope(y, v).alias("slope"),
        F.regr_intercept(y, v).alias("intercept"),
        F.count(F.lit(1)).alias("n"),
    )


FIT_LINEAR_ONE_FEATURE_SQL = """
SELECT regr_slope(Severity, Visibility_mi) AS slope, regr_intercept(Severity, Visibility_mi) AS intercept,
  count(*) AS n
FROM accident_records WHERE Severity IS NOT NULL AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi)
"""
