"""Jobs on accidents as incidents in place and time: follow-up crashes, how many are in progress at once, and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.timeparts import month_start, seconds_between
from crashlens.operators.hotspots import density_clusters
from crashlens.operators.nearby import started_near_ongoing
from crashlens.plans.common import records, reports
from crashlens.schema import KEY


def secondary_accidents(spark: SparkSession, tables_dir: str, radius_mi: float = 2.0) -> DataFrame:
    """Accidents that began within ``radius_mi`` of another one still in progress, one row per pair."""
    one_each = reports(spark, tables_dir).select(KEY, "Start_Time", "End_Time", "Start_Lat", "Start_Lng").dropDuplicates([KEY])
    pairs = started_near_ongoing(one_each, radius_mi)
    return pairs.select(F.col("later").alias(KEY), F.col("earlier").alias("earlier_ID"), "distance_mi",
                        (F.col("seconds_after").cast("double") / 60).alias("minutes_after"))


SECONDARY_ACCIDENTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (ID) ID, Start_Time, End_Time, Start_Lat AS lat, Start_Lng AS lng FROM accident_reports
  WHERE NOT isnan(Start_Lat) AND NOT isnan(Start_Lng)
), pairs AS (
  SELECT b.ID, a.ID AS earlier_ID, 2 * 3958.8 * asin(sqrt(
      pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS distance_mi,
    CAST(date_diff('microsecond', a.Start_Time, b.Start_Time) AS DOUBLE) / 60000000 AS minutes_after
  FROM r a JOIN r b ON a.Start_Time < b.Start_Time AND b.Start_Time < a.End_Time
)
SELECT * FROM pairs WHERE distance_mi <= 2
"""


def concurrent_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month: the most accidents in progress at one moment, when that was first so, and the
    hours that accidents were in progress.

    Starts and ends are changes of a running number. It is carried from day to day by one small sum per
    state and day, so a state's changes are only ever ordered within a day.
    """
    one_each = reports(spark, tables_dir).select(KEY, "State", "Start_Time", "End_Time").dropDuplicates([KEY])
    events = one_each.where(F.col("State").isNotNull() & (F.col("End_Time") > F.col("Start_Time")))
    last_moment = F.col("End_Time") - F.expr("INTERVAL '0.000001' SECOND")
    month = F.explode(F.sequence(month_start("Start_Time"), month_start(last_moment), F.expr("INTERVAL 1 MONTH")))
    touched = events.select("State", "Start_Time", "End_Time", month.alias("month_start"))
    begin, end = (F.add_months("month_start", k).cast("timestamp_ntz") for k in (0, 1))
    seconds = seconds_between(F.greatest("Start_Time", begin), F.least("End_Time", end))
    hours = touched.groupBy("State", "month_start").agg((F.sum(seconds).cast("double") / 3600).alias("accident_hours"))

    change = lambda time, n: F.struct(time.alias("time"), F.lit(n).cast("bigint").alias("change"))
    changes = events.select("State", F.inline(F.array(change(F.col("Start_Time"), 1), change(F.col("End_Time"), -1))))
    # A month's first instant counts as a moment of its own, as accidents may run on from the month before.
    changes = changes.unionByName(hours.select("State", F.col("month_start").cast("timestamp_ntz").alias("time"), F.lit(0).cast("bigint").alias("change")))
    moments = changes.groupBy("State", "time").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("time"))
    days = moments.groupBy("State", "day").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy("State").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("State", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("State", "day").orderBy("time"))
    running = moments.withColumn("so_far", so_far).join(carried, ["State", "day"]).select(
        "State", F.trunc("day", "month").alias("month_start"), "time", (F.col("so_far") + F.col("carried")).alias("n"))
    first_peak = F.min(F.struct((-F.col("n")).alias("n"), "time"))
    peaks = running.groupBy("State", "month_start").agg(first_peak.alias("p"))
    return peaks.join(hours, ["State", "month_start"]).select(
        "State", "month_start", (-F.col("p.n")).alias("peak"), F.col("p.time").alias("peak_time"), "accident_hours")


CONCURRENT_ACCIDENTS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT DISTINCT ON (ID) ID, State, Start_Time, End_Time FROM accident_reports)
  WHERE State IS NOT NULL AND End_Time > Start_Time
), m AS (
  SELECT State, Start_Time, End_Time, unnest(generate_series(date_trunc('month', Start_Time),
    date_trunc('month', End_Time - INTERVAL 1 MICROSECOND), INTERVAL 1 MONTH)) AS month FROM r
), hours AS (
  SELECT State, month, CAST(sum(date_diff('microsecond', greatest(Start_Time, month), least(End_Time, month + INTERVAL 1 MONTH)))
    AS DOUBLE) / 3600000000 AS accident_hours FROM m GROUP BY ALL
), moments AS (SELECT State, Start_Time AS t FROM r UNION SELECT State, month FROM hours),
running AS (
  SELECT a.State, a.t, count(*) AS n FROM moments a JOIN r ON r.State = a.State AND r.Start_Time <= a.t AND a.t < r.End_Time GROUP BY ALL
), peaks AS (
  SELECT State, date_trunc('month', t) AS month, n, t,
    row_number() OVER (PARTITION BY State, date_trunc('month', t) ORDER BY n DESC, t) AS k FROM running
)
SELECT State, CAST(month AS DATE) AS month_start, n AS peak, CAST(t AS TIMESTAMP) AS peak_time, accident_hours
FROM peaks JOIN hours USING (State, month) WHERE k = 1
"""


def accident_hotspots(spark: SparkSession, tables_dir: str, radius_mi: float = 2.0, min_records: int = 10) -> DataFrame:
    """Accidents in hotspots, groups of any shape in which accidents lie densely together, one row each.

    A hotspot is named by the least ID of its core accidents, which have ``min_records`` within ``radius_mi``.
    """
    one_each = records(spark, tables_dir).select(KEY, "Start_Lat", "Start_Lng").dropDuplicates([KEY])
    return density_clusters(one_each, radius_mi, min_records).withColumnRenamed("cluster", "hotspot_ID")


ACCIDENT_HOTSPOTS_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (ID) ID, Start_Lat AS lat, Start_Lng AS lng FROM accident_records WHERE NOT isnan(Start_Lat) AND NOT isnan(Start_Lng)
), near AS MATERIALIZED (
  SELECT a.ID AS a, b.ID AS b FROM r a JOIN r b ON abs(a.lat - b.lat) < 2 / 69.0 AND 2 * 3958.8 * asin(least(1, sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= 2
), core AS MATERIALIZED (SELECT a AS ID FROM near GROUP BY a HAVING count(*) >= 10),
reached AS (
  SELECT ID, ID AS start FROM core
  UNION
  SELECT b, start FROM reached JOIN near ON a = reached.ID WHERE b IN (SELECT ID FROM core)
), spots AS (SELECT ID, min(start) AS hotspot_ID FROM reached GROUP BY ID)
SELECT ID, hotspot_ID, true AS is_core FROM spots
UNION ALL
SELECT b, min(hotspot_ID), false FROM near JOIN spots ON a = spots.ID WHERE b NOT IN (SELECT ID FROM core) GROUP BY b
"""
