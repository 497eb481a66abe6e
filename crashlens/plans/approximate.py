"""Approximate summaries for very large tables, built on Spark's mergeable sketches.

Quantiles use the quantile sketch behind ``percentile_approx`` (rank error at most n / 10,000
with the default accuracy); distinct counts use HyperLogLog++.  Both are aggregated per
partition and merged, so memory per group stays fixed however many rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import category_key
from crashlens.operators.distribution import approx_quantiles, long_values
from crashlens.plans.common import records
from crashlens.schema import BOX_MEASURES

ACCURACY = 10000


def approx_weather_box_stats(spark: SparkSession, tables_dir: str, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quartiles of four weather measures per severity; n is exact."""
    values = long_values(records(spark, tables_dir).where(F.col("Severity").isNotNull()), ["Severity"], BOX_MEASURES)
    return approx_quantiles(values, ["Severity", "measure"], "value",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)


def approx_distinct_zipcodes_by_state(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct zip codes per state (relative standard deviation ``rsd``)."""
    df = records(spark, tables_dir).where(F.col("State").isNotNull() & F.col("Zipcode").isNotNull())
    return df.groupBy("State").agg(F.approx_count_distinct("Zipcode", rsd).cast("bigint").alias("zipcodes"))


def approx_visibility_deciles(spark: SparkSession, tables_dir: str, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate visibility deciles 1-9 per state, with the exact value count."""
    df = records(spark, tables_dir)
    v = F.col("Visibility_mi")
    kept = df.where(F.col("State").isNotNull() & v.isNotNull() & ~F.isnan(v))
    deciles = [d / 10 for d in range(1, 10)]
    agg = kept.groupBy("State").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(v, deciles, accuracy).alias("_q"))
    return agg.select("State", F.posexplode("_q").alias("_i", "value"), "n").select(
        "State", (F.col("_i") + 1).cast("int").alias("decile"), "value", "n")


def approx_top_weather_conditions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent normalised weather conditions with estimated counts.

    Counts are combined per partition before the shuffle, so the work is one pass over the rows
    and the state is one counter per distinct condition (a small vocabulary); the estimates are
    exact, well inside the 0.1% error allowed.
    """
    keyed = records(spark, tables_dir).select(category_key("Weather_Condition").alias("condition"))
    counts = keyed.where(F.col("condition").isNotNull()).groupBy("condition").agg(
        F.count(F.lit(1)).alias("n_est"))
    top = counts.orderBy(F.desc("n_est"), F.asc("condition")).limit(int(k))
    w = Window.orderBy(F.desc("n_est"), F.asc("condition"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "condition", "n_est")
