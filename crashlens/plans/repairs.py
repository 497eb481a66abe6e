"""Repair of missing weather readings from the same weather station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.missing import is_missing
from crashlens.operators.nearest_time import nearest_readings
from crashlens.plans.common import reports
from crashlens.schema import KEY, WEATHER_MEASURES
from crashlens.session import fresh_folder
from crashlens.sources.sinks import parquet_sink

STATION = "Airport_Code"


def station_weather_fill(spark: SparkSession, tables_dir: str, max_hours: float = 24.0, output: str | None = None) -> DataFrame:
    """Fill each missing weather reading with the one nearest in time from the same station.

    Writes the reports, one per ID, with repaired readings and a column ``weather_fills`` that says where
    each came from. Returns those: one row per report and missing reading, with nulls where no report of
    the station within ``max_hours`` has the reading.
    """
    target = output or fresh_folder(spark, "repaired-reports")
    # Numbering the copies keeps one of them without carrying 46 columns through an aggregate.
    copy = F.row_number().over(Window.partitionBy(KEY).orderBy(KEY))
    raw = reports(spark, tables_dir).withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    types = {f.name: f.dataType for f in raw.schema}
    near = nearest_readings(reports(spark, tables_dir), STATION, "Start_Time", KEY, WEATHER_MEASURES, max_hours * 3600)
    # Copies of a report get the same readings. Whole reports are shuffled once, by ID, and only the readings found are sent to them.
    near = near.select(KEY, F.struct(*WEATHER_MEASURES).alias("_near")).dropDuplicates([KEY])
    found = raw.join(near, KEY, "left")

    def fill(measure: str):
        donor = F.col("_near")[measure]
        return F.when(is_missing(measure, types[measure]), F.struct(
            F.lit(measure).alias("measure"), donor["value"].alias("value"), donor["donor"].alias("donor_ID"), (donor["gap"].cast("double") / 60).alias("gap_minutes")))

    repaired = {m: F.when(is_missing(m, types[m]), F.coalesce(F.col("_near")[m]["value"], F.col(m))).otherwise(F.col(m)) for m in WEATHER_MEASURES}
    fills = F.filter(F.array(*[fill(m) for m in WEATHER_MEASURES]), lambda x: x.isNotNull()).alias("weather_fills")
    parquet_sink(found.select(*[repaired.get(c, F.col(c)).alias(c) for c in raw.columns], fills), target)
    return spark.read.parquet(target).select(KEY, F.inline("weather_fills"))


_MISSING = "\nUNION ALL\n".join(
    f"SELECT ID, '{m}' AS measure, Airport_Code AS station, Start_Time AS t FROM r WHERE {m} IS NULL OR isnan({m})" for m in WEATHER_MEASURES)
_PRESENT = "\nUNION ALL\n".join(
    f"SELECT ID, '{m}' AS measure, Airport_Code AS station, Start_Time AS t, {m} AS value FROM r WHERE NOT isnan({m})" for m in WEATHER_MEASURES)
STATION_WEATHER_FILL_SQL = f"""
WITH r AS (SELECT DISTINCT ON (ID) * FROM accident_reports), gap AS ({_MISSING}), donor AS ({_PRESENT}),
near AS (
  SELECT gap.ID, gap.measure, donor.value, donor.ID AS donor_ID, abs(date_diff('microsecond', donor.t, gap.t)) AS apart,
    row_number() OVER (PARTITION BY gap.ID, gap.measure ORDER BY abs(date_diff('microsecond', donor.t, gap.t)), donor.t, donor.ID) AS k
  FROM gap JOIN donor USING (station, measure) WHERE abs(date_diff('microsecond', donor.t, gap.t)) <= 24 * 3600000000
)
SELECT gap.ID, gap.measure, value, donor_ID, CAST(apart AS DOUBLE) / 60000000 AS gap_minutes
FROM gap LEFT JOIN (SELECT * FROM near WHERE k = 1) AS near ON near.ID = gap.ID AND near.measure = gap.measure
"""
