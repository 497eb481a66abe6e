"""What makes an accident severe: odds by weather reading, and a model that ranks accidents by risk."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.missing import all_present, is_missing
from crashlens.functions.text import category_key
from crashlens.operators.ordering import POSITION, with_global_position
from crashlens.operators.sampling import train_test_split
from crashlens.plans.common import records
from crashlens.plans.exploration import street_type
from crashlens.plans.models import SEED
from crashlens.schema import KEY, LABEL, ROAD_FLAGS, WEATHER_MEASURES

# A coefficient per standard deviation with a larger error than this has no maximum: severe and other
# accidents can be told apart without error, or a reading follows from the others.
_NO_MAXIMUM = 1e3
_MAX_STEPS = 50
ODDS_FIELDS = "measure string, n bigint, coefficient double, std_error double, odds_ratio double, ci_low double, ci_high double"


def is_severe() -> Column:
    return F.col(LABEL) >= 3


def _fit_odds(df: DataFrame, measures: list[str]) -> list[tuple[float, float]] | None:
    """Coefficient and standard error of each measure at the maximum likelihood; None without a unique one.

    Measures are fitted in standard deviations from their mean, so their units don't affect the search.
    """
    stats = df.agg(*[f(m) for m in measures for f in (F.avg, F.stddev_pop)], F.avg("severe")).first()
    centres, spreads, severe = stats[:-1:2], stats[1:-1:2], stats[-1]
    if severe is None or severe in (0.0, 1.0) or not all(s > 0 for s in spreads):
        return None
    scaled = df.select("severe", *[((F.col(m) - c) / s).alias(m) for m, c, s in zip(measures, centres, spreads)])
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="severe", maxIter=_MAX_STEPS, tol=1e-10)
    try:
        fitted = model.fit(VectorAssembler(inputCols=measures, outputCol="features").transform(scaled))
        errors = fitted.summary.coefficientStandardErrors
    except Exception as problem:  # the solver has no errors to give for readings that follow from others
        if "singular" in str(problem).lower() or "No Std. Error" in str(problem):
            return None
        raise
    if fitted.summary.numIterations >= _MAX_STEPS or not all(e < _NO_MAXIMUM for e in errors):
        return None
    return [(float(c) / s, e / s) for c, e, s in zip(fitted.coefficients, errors, spreads)]


def odds_of_severe(df: DataFrame, measures: list[str]) -> DataFrame:
    """One row per measure: how a unit more of it changes the odds of a severe accident, all others equal.

    ``df`` has one row per accident and complete measures. If there is no unique maximum, all figures
    but ``n`` are null.
    """
    rows = df.select(is_severe().cast("double").alias("severe"), *measures).persist()
    try:
        n = rows.count()
        found = _fit_odds(rows, measures)
    finally:
        rows.unpersist()
    table = []
    for k, measure in enumerate(measures):
        if found is None:
            table.append((measure, n, None, None, None, None, None))
        else:
            c, e = found[k]
            table.append((measure, n, c, e, math.exp(c), math.exp(c - 1.96 * e), math.exp(c + 1.96 * e)))
    return df.sparkSession.createDataFrame(table, ODDS_FIELDS)


def weather_severity_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each weather reading changes the odds of severity 3 or 4 while the others stay equal."""
    one_each = records(spark, tables_dir).select(KEY, LABEL, *WEATHER_MEASURES).dropDuplicates([KEY])
    return odds_of_severe(one_each.where(all_present(one_each, WEATHER_MEASURES)), WEATHER_MEASURES)


# A number that no reading has stands for a missing one, so trees can set such records apart.
_MISSING_READING = -999.0
_HASHED = 64


def risk_features(df: DataFrame) -> DataFrame:
    """Key, label and inputs of the risk model: place, time, readings, road flags and street type as numbers,
    state, street type and weather condition as text."""
    types = {f.name: f.dataType for f in df.schema}
    number = lambda c: F.when(is_missing(c, types[c]), _MISSING_READING).otherwise(F.col(c).cast("double")).alias(c)
    part = lambda name, of: F.coalesce(of("Start_Time").cast("double"), F.lit(_MISSING_READING)).alias(name)
    text = {"street": street_type("Street"), "condition": category_key("Weather_Condition"), "state": F.col("State")}
    return df.select(
        KEY, is_severe().cast("double").alias("severe"), *[number(c) for c in ("Start_Lat", "Start_Lng", *WEATHER_MEASURES, *ROAD_FLAGS)],
        part("hour", F.hour), part("weekday", F.weekday), part("month", F.month),
        *[F.coalesce(c, F.lit("")).alias(name) for name, c in text.items()])


def risk_pipeline(columns: list[str], max_iter: int = 20, seed: int = SEED) -> Pipeline:
    """Boosted trees on the numbers as they are and on texts hashed to a fixed width."""
    texts = ["street", "condition", "state"]
    numbers = [c for c in columns if c not in (KEY, "severe", *texts)]
    return Pipeline(stages=[
        FeatureHasher(inputCols=texts, outputCol="hashed", numFeatures=_HASHED),
        VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        GBTClassifier(labelCol="severe", featuresCol="features", maxIter=max_iter, maxDepth=4, stepSize=0.2, seed=seed),
    ])


def severe_accident_risk(spark: SparkSession, tables_dir: str, max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """Rank held-out accidents by their risk of being severe; what each tenth of the ranking holds."""
    one_each = records(spark, tables_dir).dropDuplicates([KEY])
    split = train_test_split(risk_features(one_each), KEY, (0.7, 0.3), seed)
    train, test = (split.where(F.col("split_set") == name).drop("split_set") for name in ("train", "test"))
    train.persist()
    model = risk_pipeline(train.columns, max_iter, seed).fit(train)
    train.unpersist()
    scored = model.transform(test).select(KEY, "severe", vector_to_array("probability")[1].alias("risk"))
    ranked = with_global_position(scored, [F.desc("risk"), KEY])
    n = ranked.count()
    decile = (1 + F.floor(10 * (F.col(POSITION) - 1) / n)).cast("int").alias("decile")
    severe = F.sum("severe").cast("bigint")
    return ranked.groupBy(decile).agg(F.count(F.lit(1)).alias("records"), severe.alias("severe"),
                                      (100.0 * severe / F.count(F.lit(1))).alias("severe_pct"), F.avg("risk").alias("mean_risk"))
