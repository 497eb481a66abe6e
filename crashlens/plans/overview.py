"""All exploration charts in one job: every table behind them written, and their figures in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans import evaluation, exploration, maps
from crashlens.session import fresh_folder
from crashlens.sources.sinks import parquet_sink

# Each chart's job with the columns that tell its rows apart; point and outlier lists have none.
CHARTS = {
    "state_shares": (exploration.state_shares, ("State",)),
    "state_counts_sample": (exploration.state_counts_sample, ("State",)),
    "hourly_accidents_top_states": (exploration.hourly_accidents_top_states, ("State", "Hour")),
    "weekend_accidents_top_states": (exploration.weekend_accidents_top_states, ("State", "IsWeekend")),
    "top_zipcodes_top_states": (exploration.top_zipcodes_top_states, ("State", "Zipcode")),
    "weather_box_stats": (exploration.weather_box_stats, ("Severity", "measure")),
    "weather_box_outliers": (exploration.weather_box_outliers, ()),
    "severity_share_by_year": (exploration.severity_share_by_year, ("Year",)),
    "month_severity_matrix": (exploration.month_severity_matrix, ("Month",)),
    "month_day_matrix": (exploration.month_day_matrix, ("Month",)),
    "day_hour_matrix": (exploration.day_hour_matrix, ("Day",)),
    "top_state_accident_points": (maps.top_state_accident_points, ()),
    "other_state_accident_points": (maps.other_state_accident_points, ()),
    "all_state_accident_points": (maps.all_state_accident_points, ()),
    "model_scorecard": (evaluation.model_scorecard, ("model",)),
}


def long_figures(table: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row per non-null number outside the keys; for a table without keys, its number of rows."""
    nothing = F.lit(None).cast("string")
    one = lambda column, value: F.struct(F.lit(column).alias("column_name"), value.cast("double").alias("value"))
    if not keys:
        return table.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), nothing.alias("key_1"), nothing.alias("key_2"), F.inline(F.array(one("rows", F.col("n")))))
    text: list[Column] = [F.col(k).cast("string") for k in keys] + [nothing]
    numbers = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    return table.select(F.lit(name).alias("table_name"), text[0].alias("key_1"), text[1].alias("key_2"),
                        F.inline(F.array(*[one(c, F.col(c)) for c in numbers]))).where(F.col("value").isNotNull())


def exploration_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the table behind each chart as ``<output>/<name>`` (replaced) and return all figures."""
    root = (output or fresh_folder(spark, "exploration")).rstrip("/")
    figures = []
    for name, (job, keys) in CHARTS.items():
        parquet_sink(job(spark, tables_dir), f"{root}/{name}")
        figures.append(long_figures(spark.read.parquet(f"{root}/{name}"), name, keys))
    return reduce(DataFrame.unionByName, figures)
