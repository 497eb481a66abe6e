"""Audits of the raw delivered reports: repeats, missing values, durations and daylight."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.missing import is_floating, is_present, present_count
from crashlens.functions.text import category_key
from crashlens.operators.distribution import exact_quantiles_by_rank
from crashlens.operators.filters import drop_sparse_rows
from crashlens.operators.summaries import duplicate_report, repeated_rows
from crashlens.plans.cleaning import PRESENT_COUNT_SQL
from crashlens.plans.common import reports
from crashlens.schema import KEY, MIN_PRESENT_VALUES, RAW_FIELDS


def report_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and repeated whole-row counts of the raw reports.

    Reports that share an ID are copies of one another, so distinct whole rows are counted by
    ID and only the ID column is shuffled.
    """
    return duplicate_report(reports(spark, tables_dir), key=KEY)


REPORT_DUPLICATE_SUMMARY_SQL = """
SELECT t.total, d.distinct, t.total - d.distinct AS duplicates
FROM (SELECT count(*) AS total FROM accident_reports) t,
     (SELECT count(*) AS distinct FROM (SELECT DISTINCT * FROM accident_reports)) d
"""


def repeated_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw report delivered more than once, with its number of copies (copies share an ID,
    so only IDs are grouped)."""
    return repeated_rows(reports(spark, tables_dir), KEY, key_identifies_row=True)


REPEATED_REPORT_ROWS_SQL = (
    "SELECT ID, count(*) AS copies FROM accident_reports GROUP BY "
    + ", ".join(n for n, _ in RAW_FIELDS) + " HAVING count(*) > 1"
)


def present_value_histogram(spark: SparkSession, tables_dir: str, threshold: int = MIN_PRESENT_VALUES) -> DataFrame:
    """Raw reports by number of present values, with whether cleaning keeps them."""
    raw = reports(spark, tables_dir)
    return raw.groupBy(present_count(raw).alias("present")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "kept", F.col("present") >= F.lit(int(threshold)))


PRESENT_VALUE_HISTOGRAM_SQL = f"""
SELECT CAST({PRESENT_COUNT_SQL} AS INTEGER) AS present, count(*) AS rows,
  CAST({PRESENT_COUNT_SQL} AS INTEGER) >= 40 AS kept
FROM accident_reports GROUP BY 1
"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: nulls, NaNs (doubles only) and the table's row count, in one pass."""
    raw = reports(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(raw.schema.fields):
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_n{i}"))
        nan = F.count(F.when(F.isnan(f.name), 1)) if is_floating(f.dataType) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"_x{i}"))
    wide = raw.agg(*aggs)
    items = ", ".join(f"'{f.name}', {i + 1}, `_n{i}`, `_x{i}`" for i, f in enumerate(raw.schema.fields))
    return wide.selectExpr(
        f"stack({len(raw.schema.fields)}, {items}) as (column_name, position, nulls, nans)", "_rows"
    ).select("column_name", F.col("position").cast("int"), "nulls", "nans", F.col("_rows").alias("rows"))


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST({i + 1} AS INTEGER) AS position, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({n}))" if t.typeName() == "double" else "CAST(0 AS BIGINT)")
    + " AS nans, count(*) AS rows FROM accident_reports"
    for i, (n, t) in enumerate(RAW_FIELDS))


def _one_per_id(df: DataFrame, cols: list[str]) -> DataFrame:
    """Copies of a report are identical, so keep one row per ID (deduplicated map-side first)."""
    return df.select(KEY, *cols).dropDuplicates([KEY])


def accident_duration_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of end-minus-start minutes per severity, with invalid time pairs counted."""
    df = _one_per_id(reports(spark, tables_dir), ["Severity", "Start_Time", "End_Time"])
    valid = F.col("End_Time").isNotNull() & (F.col("End_Time") >= F.col("Start_Time"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("Start_Time"), F.col("End_Time")) / F.lit(60000000.0)
    flagged = df.select("Severity", F.when(valid, minutes).alias("duration_min"), valid.alias("_ok"))
    counts = flagged.groupBy("Severity").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("n"),
        F.count(F.when(~F.coalesce(F.col("_ok"), F.lit(False)), 1)).alias("bad"),
    )
    # Durations are near-continuous, so quantiles come from positions in sorted order.
    q = exact_quantiles_by_rank(flagged.where(F.col("_ok")), ["Severity"], "duration_min",
                                {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return counts.join(q, ["Severity"], "left").select("Severity", "n", "bad", "q1", "median", "q3")


ACCIDENT_DURATION_BY_SEVERITY_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, Severity, Start_Time, End_Time FROM accident_reports),
d AS (
  SELECT Severity, End_Time IS NOT NULL AND End_Time >= Start_Time AS ok,
    CAST(date_diff('microsecond', Start_Time, End_Time) AS DOUBLE) / 60000000.0 AS duration_min FROM r
)
SELECT Severity, count(*) FILTER (WHERE ok) AS n, count(*) FILTER (WHERE ok IS NOT TRUE) AS bad,
  quantile_cont(duration_min, 0.25) FILTER (WHERE ok) AS q1,
  quantile_cont(duration_min, 0.5) FILTER (WHERE ok) AS median,
  quantile_cont(duration_min, 0.75) FILTER (WHERE ok) AS q3
FROM d GROUP BY Severity
"""


def day_night_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports by daylight period and severity, with each severity's share of the period."""
    df = _one_per_id(reports(spark, tables_dir), ["Sunrise_Sunset", "Severity"]).where(
        F.col("Sunrise_Sunset").isNotNull())
    counts = df.groupBy("Sunrise_Sunset", "Severity").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn(
        "pct_of_period", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("Sunrise_Sunset")))


DAY_NIGHT_SEVERITY_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, Sunrise_Sunset, Severity FROM accident_reports),
c AS (SELECT Sunrise_Sunset, Severity, count(*) AS n FROM r WHERE Sunrise_Sunset IS NOT NULL GROUP BY 1, 2)
SELECT Sunrise_Sunset, Severity, n, 100.0 * n / sum(n) OVER (PARTITION BY Sunrise_Sunset) AS pct_of_period FROM c
"""


def drop_sparse_reports(spark: SparkSession, tables_dir: str, min_present: int = MIN_PRESENT_VALUES) -> DataFrame:
    """Raw reports with at least ``min_present`` present values, all 46 columns kept."""
    return drop_sparse_rows(reports(spark, tables_dir), min_present)


DROP_SPARSE_REPORTS_SQL = f"SELECT * FROM accident_reports WHERE ({PRESENT_COUNT_SQL}) >= 40"


# Upper bounds (miles) of the affected-length bands, in order; longer lengths fall in the last.
DISTANCE_BANDS = [(0.0, "0"), (0.5, "up_to_0.5"), (1.0, "0.5_to_1"), (5.0, "1_to_5")]
LONGEST_BAND = "over_5"


def severity_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity mix of raw reports by the length of road affected (one row per report ID).

    Bands: exactly 0, up to 0.5, 0.5 to 1, 1 to 5 and over 5 miles; 'unknown' when the length
    is missing or negative.  Gives n and the percentage at each severity 1-4.
    """
    df = _one_per_id(reports(spark, tables_dir), ["Severity", "Distance_mi"])
    d = F.col("Distance_mi")
    band = F.when(d.isNull() | F.isnan(d) | (d < 0), "unknown")
    for upper, name in DISTANCE_BANDS:
        band = band.when(d <= upper, name)
    band = band.otherwise(LONGEST_BAND)
    sev = F.col("Severity")
    agg = df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(sev == s, 1)).alias(f"_c{s}") for s in (1, 2, 3, 4)])
    return agg.select("band", "n", *[(F.lit(100.0) * F.col(f"_c{s}") / F.col("n")).alias(f"sev_{s}")
                                     for s in (1, 2, 3, 4)])


SEVERITY_BY_DISTANCE_BAND_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, Severity, Distance_mi AS d FROM accident_reports),
b AS (
  SELECT Severity, CASE WHEN d IS NULL OR isnan(d) OR d < 0 THEN 'unknown' WHEN d <= 0 THEN '0'
    WHEN d <= 0.5 THEN 'up_to_0.5' WHEN d <= 1 THEN '0.5_to_1' WHEN d <= 5 THEN '1_to_5' ELSE 'over_5' END AS band
  FROM r
)
SELECT band, count(*) AS n, """ + ", ".join(
    f"100.0 * count(*) FILTER (WHERE Severity = {s}) / count(*) AS sev_{s}" for s in (1, 2, 3, 4)) + """
FROM b GROUP BY band
"""

DAYLIGHT_COLUMNS = ["Sunrise_Sunset", "Civil_Twilight", "Nautical_Twilight", "Astronomical_Twilight"]


def twilight_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the four daylight definitions and its value (Day/Night): report count and
    the percentage at severity 3 or 4, one row per report ID; shows which definition separates
    severe accidents best."""
    df = _one_per_id(reports(spark, tables_dir), ["Severity", *DAYLIGHT_COLUMNS])
    longer = df.unpivot(["Severity"], DAYLIGHT_COLUMNS, "definition", "period").where(
        F.col("period").isNotNull())
    sev = F.col("Severity")
    return longer.groupBy("definition", "period").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.count(F.when(sev.isin(3, 4), 1)) / F.count(F.lit(1))).alias("pct_3_or_4"),
    )


TWILIGHT_SEVERITY_MATRIX_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, Severity, """ + ", ".join(DAYLIGHT_COLUMNS) + """ FROM accident_reports),
l AS (SELECT Severity, definition, period FROM (UNPIVOT r ON """ + ", ".join(DAYLIGHT_COLUMNS) + """
      INTO NAME definition VALUE period) WHERE period IS NOT NULL)
SELECT definition, period, count(*) AS n, 100.0 * count(*) FILTER (WHERE Severity IN (3, 4)) / count(*) AS pct_3_or_4
FROM l GROUP BY 1, 2
"""


def severity_by_weather_and_daylight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report count and percentage at severity 3 or 4 per normalised weather condition and
    day/night period (one row per report ID), to see which conditions are worst after dark."""
    df = _one_per_id(reports(spark, tables_dir), ["Severity", "Weather_Condition", "Sunrise_Sunset"])
    keyed = df.select("Severity", "Sunrise_Sunset", category_key("Weather_Condition").alias("condition")).where(
        F.col("condition").isNotNull() & F.col("Sunrise_Sunset").isNotNull())
    sev = F.col("Severity")
    return keyed.groupBy("condition", "Sunrise_Sunset").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.count(F.when(sev.isin(3, 4), 1)) / F.count(F.lit(1))).alias("pct_3_or_4"),
    )


SEVERITY_BY_WEATHER_AND_DAYLIGHT_SQL = """
WITH r AS (SELECT DISTINCT ON (ID) ID, Severity, Weather_Condition, Sunrise_Sunset FROM accident_reports),
k AS (
  SELECT Severity, Sunrise_Sunset,
    nullif(lower(trim(regexp_replace(Weather_Condition, '[ \\t\\r\\n]+', ' ', 'g'))), '') AS condition FROM r
)
SELECT condition, Sunrise_Sunset, count(*) AS n,
  100.0 * count(*) FILTER (WHERE Severity IN (3, 4)) / count(*) AS pct_3_or_4
FROM k WHERE condition IS NOT NULL AND Sunrise_Sunset IS NOT NULL GROUP BY 1, 2
"""


_WEATHER_COLUMNS = ["Weather_Timestamp", "Temperature_F", "Wind_Chill_F", "Humidity_pct", "Pressure_in",
                    "Visibility_mi", "Wind_Direction", "Wind_Speed_mph", "Precipitation_in", "Weather_Condition"]


def weather_station_outage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and start month: reports (one per ID), how many lack all ten weather values, and
    their percentage, to locate station outages before cleaning.  Reports without a state are left out."""
    df = reports(spark, tables_dir)
    blank = ~reduce(or_, [is_present(f.name, f.dataType) for f in df.schema if f.name in _WEATHER_COLUMNS])
    month = F.trunc(F.col("Start_Time").cast("date"), "month")
    rows = df.where(F.col("State").isNotNull()).select(KEY, "State", month.alias("month_start"), blank.alias("blank"))
    return rows.distinct().groupBy("State", "month_start").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("blank").alias("outages"),
    ).withColumn("outage_pct", 100.0 * F.col("outages") / F.col("reports"))


WEATHER_STATION_OUTAGE_REPORT_SQL = """
WITH one AS (
  SELECT DISTINCT ID, State, CAST(date_trunc('month', Start_Time) AS DATE) AS month_start,
    Weather_Timestamp IS NULL AND Wind_Direction IS NULL AND Weather_Condition IS NULL
    AND coalesce(isnan(Temperature_F), true) AND coalesce(isnan(Wind_Chill_F), true)
    AND coalesce(isnan(Humidity_pct), true) AND coalesce(isnan(Pressure_in), true)
    AND coalesce(isnan(Visibility_mi), true) AND coalesce(isnan(Wind_Speed_mph), true)
    AND coalesce(isnan(Precipitation_in), true) AS blank
  FROM accident_reports WHERE State IS NOT NULL)
SELECT State, month_start, count(*) AS reports, count(*) FILTER (blank) AS outages,
  100.0 * count(*) FILTER (blank) / count(*) AS outage_pct
FROM one GROUP BY State, month_start
"""
