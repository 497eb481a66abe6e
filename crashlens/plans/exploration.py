"""Exploration jobs over the cleaned accident records: where, when and how severe.

Each job reads ``accident_records`` from a folder of Parquet tables and returns the table behind
one chart of the exploratory analysis (or a related view).  Rankings break ties by value in
binary text order; "top states" are always ranked over the whole table before any other filter.
The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import category_key
from crashlens.functions.timeparts import month_start, weekday, weekend_flag
from crashlens.operators.distribution import box_outliers, box_stats, long_values
from crashlens.operators.sampling import exact_sample
from crashlens.operators.summaries import pivot_counts, value_shares
from crashlens.operators.topk import (
    exclude_top_groups,
    keep_top_groups,
    top_values,
    top_values_per_group,
    value_counts,
)
from crashlens.plans.common import records
from crashlens.schema import BOX_MEASURES, KEY, ROAD_FLAGS

WT = "Weather_Timestamp"

# --------------------------------------------------------------------------- states


def state_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's share of the records that have a state, in percent (the pie chart)."""
    return value_shares(records(spark, tables_dir), "State").select("State", "n", "share_pct")


STATE_SHARES_SQL = """
SELECT State, count(*) AS n,
       100.0 * count(*) / (SELECT count(*) FROM accident_records WHERE State IS NOT NULL) AS share_pct
FROM accident_records WHERE State IS NOT NULL GROUP BY State
"""


def exploration_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The repeatable exact 20% sample the state and map charts are drawn from."""
    return exact_sample(records(spark, tables_dir), KEY, fraction, seed)


def state_counts_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows per state in the 20% sample (the state bar chart)."""
    return value_counts(exploration_sample(spark, tables_dir, fraction, seed), "State")


EXACT_SAMPLE_CTE = """
WITH drawn AS (
  SELECT *, CAST('0x' || substr(md5('sample:42:' || ID), 1, 8) AS BIGINT) AS _u
  FROM accident_records
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY _u, ID) AS _rn FROM drawn
), sample AS (
  SELECT * EXCLUDE (_u, _rn) FROM numbered
  WHERE _rn <= (SELECT round_even(0.2 * count(*), 0) FROM accident_records)
)
"""

STATE_COUNTS_SAMPLE_SQL = EXACT_SAMPLE_CTE + """
SELECT State, count(*) AS n FROM sample WHERE State IS NOT NULL GROUP BY State
"""


def top_states(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k states with the most records, most frequent first."""
    return top_values(records(spark, tables_dir), "State", k).select("rank", "State", "n")


TOP_STATES_CTE = """
WITH top AS (
  SELECT State, count(*) AS n FROM accident_records WHERE State IS NOT NULL
  GROUP BY State ORDER BY n DESC, State ASC LIMIT 3
)
"""

TOP_STATES_SQL = TOP_STATES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, State ASC) AS INTEGER) AS rank, State, n FROM top
"""


def hourly_accidents_top_states(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Accidents per weather-time hour in each of the k most frequent states."""
    top = keep_top_groups(records(spark, tables_dir), "State", k)
    return (
        top.where(F.col(WT).isNotNull())
        .groupBy("State", F.hour(WT).alias("Hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


HOURLY_ACCIDENTS_TOP_STATES_SQL = TOP_STATES_CTE + """
SELECT State, CAST(hour(Weather_Timestamp) AS INTEGER) AS Hour, count(*) AS n
FROM accident_records WHERE State IN (SELECT State FROM top) AND Weather_Timestamp IS NOT NULL
GROUP BY 1, 2
"""


def weekend_accidents_top_states(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Weekday and weekend record counts in each of the k most frequent states."""
    top = keep_top_groups(records(spark, tables_dir), "State", k)
    return top.groupBy("State", weekend_flag(WT).alias("IsWeekend")).agg(F.count(F.lit(1)).alias("n"))


WEEKEND_ACCIDENTS_TOP_STATES_SQL = TOP_STATES_CTE + """
SELECT State, coalesce(isodow(Weather_Timestamp) IN (6, 7), false) AS IsWeekend, count(*) AS n
FROM accident_records WHERE State IN (SELECT State FROM top)
GROUP BY 1, 2
"""


def top_zipcodes_top_states(spark: SparkSession, tables_dir: str, k: int = 3, n: int = 10,
                            fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The n most frequent zip codes in each of the k top states, both ranked on the sample."""
    sample = exploration_sample(spark, tables_dir, fraction, seed).select("State", "Zipcode")
    states = top_values(sample, "State", k).select("State", F.col("rank").alias("state_rank"))
    zips = top_values_per_group(sample.join(F.broadcast(states.select("State")), "State", "left_semi"),
                                "State", "Zipcode", n, "zip_rank")
    return zips.join(F.broadcast(states), "State").select("State", "state_rank", "zip_rank", "Zipcode", "n")


TOP_ZIPCODES_TOP_STATES_SQL = EXACT_SAMPLE_CTE + """
, st AS (
  SELECT State, count(*) AS n FROM sample WHERE State IS NOT NULL
  GROUP BY State ORDER BY n DESC, State ASC LIMIT 3
), st_ranked AS (
  SELECT State, CAST(row_number() OVER (ORDER BY n DESC, State ASC) AS INTEGER) AS state_rank FROM st
), z AS (
  SELECT State, Zipcode, count(*) AS n FROM sample
  WHERE State IN (SELECT State FROM st) AND Zipcode IS NOT NULL GROUP BY 1, 2
), zr AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY State ORDER BY n DESC, Zipcode ASC) AS INTEGER) AS zip_rank FROM z
)
SELECT zr.State, st_ranked.state_rank, zr.zip_rank, zr.Zipcode, zr.n
FROM zr JOIN st_ranked USING (State) WHERE zip_rank <= 10
"""


def keep_top_states(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Records whose state is among the k most frequent."""
    return keep_top_groups(records(spark, tables_dir), "State", k)


KEEP_TOP_STATES_SQL = TOP_STATES_CTE + """
SELECT * FROM accident_records WHERE State IN (SELECT State FROM top)
"""


def exclude_top_states(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """All other records, including those with no state."""
    return exclude_top_groups(records(spark, tables_dir), "State", k)


EXCLUDE_TOP_STATES_SQL = TOP_STATES_CTE + """
SELECT * FROM accident_records r
WHERE NOT EXISTS (SELECT 1 FROM top WHERE top.State = r.State)
"""


def state_rows(spark: SparkSession, tables_dir: str, state: str = "CA") -> DataFrame:
    """The records of one state, compared exactly as stored."""
    return records(spark, tables_dir).where(F.col("State") == F.lit(state))


STATE_ROWS_SQL = "SELECT * FROM accident_records WHERE State = 'CA'"


def accident_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n records in ID order; a bounded take-ordered plan, not a global sort."""
    return records(spark, tables_dir).orderBy(F.asc("ID")).limit(int(n))


ACCIDENT_PREVIEW_SQL = "SELECT * FROM accident_records ORDER BY ID LIMIT 20"


def state_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: record count, counts per severity and the percentage at severity 3 or 4."""
    df = records(spark, tables_dir).where(F.col("State").isNotNull() & F.col("Severity").isNotNull())
    sev = F.col("Severity")
    out = df.groupBy("State").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(sev == s, 1)).alias(f"sev_{s}") for s in (1, 2, 3, 4)],
    )
    return out.withColumn("pct_3_or_4", F.lit(100.0) * (F.col("sev_3") + F.col("sev_4")) / F.col("n"))


STATE_SEVERITY_MATRIX_SQL = """
SELECT State, count(*) AS n,
  count(*) FILTER (WHERE Severity = 1) AS sev_1, count(*) FILTER (WHERE Severity = 2) AS sev_2,
  count(*) FILTER (WHERE Severity = 3) AS sev_3, count(*) FILTER (WHERE Severity = 4) AS sev_4,
  100.0 * (count(*) FILTER (WHERE Severity = 3) + count(*) FILTER (WHERE Severity = 4)) / count(*) AS pct_3_or_4
FROM accident_records WHERE State IS NOT NULL AND Severity IS NOT NULL GROUP BY State
"""


def monthly_trend_top_states(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Records per calendar month of start time in each of the k top states."""
    top = keep_top_groups(records(spark, tables_dir), "State", k)
    return top.where(F.col("Start_Time").isNotNull()).groupBy(
        "State", month_start("Start_Time").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("n"))


MONTHLY_TREND_TOP_STATES_SQL = TOP_STATES_CTE + """
SELECT State, CAST(date_trunc('month', Start_Time) AS DATE) AS month_start, count(*) AS n
FROM accident_records WHERE State IN (SELECT State FROM top) AND Start_Time IS NOT NULL GROUP BY 1, 2
"""


def hourly_accidents_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per weather-time hour for every state."""
    df = records(spark, tables_dir).where(F.col("State").isNotNull() & F.col(WT).isNotNull())
    return df.groupBy("State", F.hour(WT).alias("Hour")).agg(F.count(F.lit(1)).alias("n"))


HOURLY_ACCIDENTS_BY_STATE_SQL = """
SELECT State, CAST(hour(Weather_Timestamp) AS INTEGER) AS Hour, count(*) AS n
FROM accident_records WHERE State IS NOT NULL AND Weather_Timestamp IS NOT NULL GROUP BY 1, 2
"""


def top_cities_per_state(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n cities with the most records in each state."""
    ranked = top_values_per_group(records(spark, tables_dir), "State", "City", n, "city_rank")
    return ranked.select("State", "city_rank", "City", "n")


TOP_CITIES_PER_STATE_SQL = """
WITH c AS (
  SELECT State, City, count(*) AS n FROM accident_records
  WHERE State IS NOT NULL AND City IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY State ORDER BY n DESC, City ASC) AS INTEGER) AS city_rank FROM c
)
SELECT State, city_rank, City, n FROM r WHERE city_rank <= 10
"""


def daily_counts_rolling_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily records per state over every day of the state's span, with a trailing 7-day total.

    Days are generated from each state's first and last day (one small row per state), so the
    per-state window runs over days, never over records.
    """
    df = records(spark, tables_dir).where(F.col("State").isNotNull() & F.col("Start_Time").isNotNull())
    daily = df.groupBy("State", F.to_date("Start_Time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    spans = daily.groupBy("State").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = spans.select("State", F.explode(F.sequence("_first", "_last")).alias("day"))
    full = days.join(daily, ["State", "day"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("State").orderBy("day").rowsBetween(-6, 0)
    return full.withColumn("week_n", F.sum("n").over(w).cast("bigint"))


DAILY_COUNTS_ROLLING_WEEK_SQL = """
WITH daily AS (
  SELECT State, CAST(Start_Time AS DATE) AS day, count(*) AS n FROM accident_records
  WHERE State IS NOT NULL AND Start_Time IS NOT NULL GROUP BY 1, 2
), spans AS (
  SELECT State, min(day) AS f, max(day) AS l FROM daily GROUP BY State
), days AS (
  SELECT State, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), full_days AS (
  SELECT d.State, d.day, coalesce(daily.n, 0) AS n FROM days d LEFT JOIN daily USING (State, day)
)
SELECT State, day, CAST(n AS BIGINT) AS n,
  CAST(sum(n) OVER (PARTITION BY State ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS week_n
FROM full_days
"""

# --------------------------------------------------------------------------- time


def weather_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records plus year, month, day, hour, minute, weekday and weekend flag of weather time."""
    t = F.col(WT)
    return records(spark, tables_dir).withColumns({
        "Year": F.year(t), "Month": F.month(t), "Day": F.dayofmonth(t), "Hour": F.hour(t),
        "Minute": F.minute(t), "DayOfWeek": weekday(t), "IsWeekend": weekend_flag(t),
    })


WEATHER_TIME_PARTS_SQL = """
SELECT *, CAST(year(Weather_Timestamp) AS INTEGER) AS Year, CAST(month(Weather_Timestamp) AS INTEGER) AS Month,
  CAST(day(Weather_Timestamp) AS INTEGER) AS Day, CAST(hour(Weather_Timestamp) AS INTEGER) AS Hour,
  CAST(minute(Weather_Timestamp) AS INTEGER) AS Minute, CAST(isodow(Weather_Timestamp) - 1 AS INTEGER) AS DayOfWeek,
  coalesce(isodow(Weather_Timestamp) IN (6, 7), false) AS IsWeekend
FROM accident_records
"""


def severity_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each severity within each weather-time year; an absent severity is null."""
    df = records(spark, tables_dir).where(F.col(WT).isNotNull() & F.col("Severity").isNotNull())
    sev = F.col("Severity")
    agg = df.groupBy(F.year(WT).alias("Year")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.when(sev == s, 1)).alias(f"_c{s}") for s in (1, 2, 3, 4)],
    )
    return agg.select("Year", *[
        F.when(F.col(f"_c{s}") > 0, F.lit(100.0) * F.col(f"_c{s}") / F.col("_n")).alias(f"sev_{s}")
        for s in (1, 2, 3, 4)
    ])


SEVERITY_SHARE_BY_YEAR_SQL = """
SELECT CAST(year(Weather_Timestamp) AS INTEGER) AS Year,
  """ + ",\n  ".join(
    f"CASE WHEN count(*) FILTER (WHERE Severity = {s}) > 0 THEN 100.0 * count(*) FILTER (WHERE Severity = {s}) / count(*) END AS sev_{s}"
    for s in (1, 2, 3, 4)) + """
FROM accident_records WHERE Weather_Timestamp IS NOT NULL AND Severity IS NOT NULL GROUP BY 1
"""


def month_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by weather-time month and severity 1-4, all years pooled; empty cells are null."""
    df = records(spark, tables_dir).where(F.col(WT).isNotNull() & F.col("Severity").isin(1, 2, 3, 4))
    return pivot_counts(df, F.month(WT), "Month", "Severity", [1, 2, 3, 4], "sev_")


def _pivot_sql(row_expr: str, row_name: str, col_expr: str, values, prefix: str, where: str) -> str:
    cells = ",\n  ".join(
        f"CAST(CASE WHEN count(*) FILTER (WHERE {col_expr} = {v}) > 0 THEN count(*) FILTER (WHERE {col_expr} = {v}) END AS BIGINT) AS {prefix}{v}"
        for v in values)
    return f"SELECT CAST({row_expr} AS INTEGER) AS {row_name},\n  {cells}\nFROM accident_records WHERE {where} GROUP BY 1"


MONTH_SEVERITY_MATRIX_SQL = _pivot_sql(
    "month(Weather_Timestamp)", "Month", "Severity", [1, 2, 3, 4], "sev_",
    "Weather_Timestamp IS NOT NULL AND Severity IN (1, 2, 3, 4)")


def month_day_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by weather-time month and day of month (the calendar heat map)."""
    df = records(spark, tables_dir).where(F.col(WT).isNotNull())
    return pivot_counts(df, F.month(WT), "Month", F.dayofmonth(WT), list(range(1, 32)), "d_")


MONTH_DAY_MATRIX_SQL = _pivot_sql(
    "month(Weather_Timestamp)", "Month", "day(Weather_Timestamp)", range(1, 32), "d_",
    "Weather_Timestamp IS NOT NULL")


def day_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by weather-time day of month and hour."""
    df = records(spark, tables_dir).where(F.col(WT).isNotNull())
    return pivot_counts(df, F.dayofmonth(WT), "Day", F.hour(WT), list(range(24)), "h_")


DAY_HOUR_MATRIX_SQL = _pivot_sql(
    "day(Weather_Timestamp)", "Day", "hour(Weather_Timestamp)", range(24), "h_",
    "Weather_Timestamp IS NOT NULL")


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by weather-time weekday (Monday 0) and hour, in long form."""
    df = records(spark, tables_dir).where(F.col(WT).isNotNull())
    return df.groupBy(weekday(WT).alias("DayOfWeek"), F.hour(WT).alias("Hour")).agg(
        F.count(F.lit(1)).alias("n"))


WEEKDAY_HOUR_MATRIX_SQL = """
SELECT CAST(isodow(Weather_Timestamp) - 1 AS INTEGER) AS DayOfWeek, CAST(hour(Weather_Timestamp) AS INTEGER) AS Hour,
  count(*) AS n FROM accident_records WHERE Weather_Timestamp IS NOT NULL GROUP BY 1, 2
"""

# --------------------------------------------------------------------------- severity


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of records at each severity level."""
    return value_shares(records(spark, tables_dir), "Severity").select("Severity", "n", "share_pct")


SEVERITY_DISTRIBUTION_SQL = """
SELECT Severity, count(*) AS n,
  100.0 * count(*) / (SELECT count(*) FROM accident_records WHERE Severity IS NOT NULL) AS share_pct
FROM accident_records WHERE Severity IS NOT NULL GROUP BY Severity
"""


def weather_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of four weather measures per severity level."""
    values = long_values(records(spark, tables_dir).where(F.col("Severity").isNotNull()),
                         ["Severity"], BOX_MEASURES)
    return box_stats(values, ["Severity", "measure"])


_BOX_VALUES_CTE = """
WITH v AS (
  SELECT Severity, measure, value FROM (
    UNPIVOT (SELECT Severity, Temperature_F, Humidity_pct, Wind_Chill_F, Visibility_mi FROM accident_records)
    ON Temperature_F, Humidity_pct, Wind_Chill_F, Visibility_mi INTO NAME measure VALUE value)
  WHERE Severity IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), q AS (
  SELECT Severity, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1, 2
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
"""

WEATHER_BOX_STATS_SQL = _BOX_VALUES_CTE + """
SELECT f.Severity, f.measure, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
  least(min(v.value) FILTER (WHERE v.value >= f.lower_fence), f.q1) AS whisker_low,
  greatest(max(v.value) FILTER (WHERE v.value <= f.upper_fence), f.q3) AS whisker_high
FROM f JOIN v USING (Severity, measure)
GROUP BY f.Severity, f.measure, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
"""


def weather_box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The individual readings beyond the box-plot fences, one row per (record, measure)."""
    values = long_values(records(spark, tables_dir).where(F.col("Severity").isNotNull()),
                         ["ID", "Severity"], BOX_MEASURES)
    # One row per severity and measure, so the readings themselves need no shuffle.
    stats = F.broadcast(box_stats(values.drop("ID"), ["Severity", "measure"]))
    return box_outliers(values, ["Severity", "measure"], stats=stats).select("ID", "Severity", "measure", "value")


WEATHER_BOX_OUTLIERS_SQL = """
WITH rv AS (
  SELECT ID, Severity, measure, value FROM (
    UNPIVOT (SELECT ID, Severity, Temperature_F, Humidity_pct, Wind_Chill_F, Visibility_mi FROM accident_records)
    ON Temperature_F, Humidity_pct, Wind_Chill_F, Visibility_mi INTO NAME measure VALUE value)
  WHERE Severity IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), q AS (
  SELECT Severity, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM rv GROUP BY 1, 2
)
SELECT rv.ID, rv.Severity, rv.measure, rv.value FROM rv JOIN q USING (Severity, measure)
WHERE rv.value < q.q1 - 1.5 * (q.q3 - q.q1) OR rv.value > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def top_weather_conditions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent weather conditions (case and spacing variants merged) with their
    mean severity and percentage of severity 3 or 4."""
    df = records(spark, tables_dir).withColumn("condition", category_key("Weather_Condition"))
    sev = F.col("Severity")
    counts = df.where(F.col("condition").isNotNull()).groupBy("condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(sev.cast("double")).alias("mean_severity"),
        F.count(F.when(sev.isin(3, 4), 1)).alias("_severe"),
    )
    top = counts.orderBy(F.desc("n"), F.asc("condition")).limit(int(k))
    w = Window.orderBy(F.desc("n"), F.asc("condition"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "condition", "n", "mean_severity",
        (F.lit(100.0) * F.col("_severe") / F.col("n")).alias("pct_severe"),
    )


CONDITION_KEY_SQL = "nullif(lower(trim(regexp_replace(Weather_Condition, '[ \\t\\r\\n]+', ' ', 'g'))), '')"

TOP_WEATHER_CONDITIONS_SQL = f"""
WITH c AS (
  SELECT {CONDITION_KEY_SQL} AS condition, count(*) AS n, avg(Severity) AS mean_severity,
    100.0 * count(*) FILTER (WHERE Severity IN (3, 4)) / count(*) AS pct_severe
  FROM accident_records WHERE {CONDITION_KEY_SQL} IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, condition ASC) AS INTEGER) AS rank, condition, n,
  mean_severity, pct_severe
FROM c ORDER BY n DESC, condition ASC LIMIT 10
"""


def severity_by_road_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each road-feature flag and value: record count and severity mix in percent."""
    df = records(spark, tables_dir).where(F.col("Severity").isNotNull()).select(
        "Severity", *[F.col(f).cast("string").alias(f) for f in ROAD_FLAGS])
    longer = df.unpivot(["Severity"], ROAD_FLAGS, "feature", "_flag").where(F.col("_flag").isNotNull())
    sev = F.col("Severity")
    agg = longer.groupBy("feature", F.col("_flag").cast("boolean").alias("present")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(sev == s, 1)).alias(f"_c{s}") for s in (1, 2, 3, 4)],
    )
    return agg.select("feature", "present", "n", *[
        (F.lit(100.0) * F.col(f"_c{s}") / F.col("n")).alias(f"sev_{s}") for s in (1, 2, 3, 4)])


SEVERITY_BY_ROAD_FEATURE_SQL = """
WITH l AS (
  SELECT Severity, feature, present FROM (
    UNPIVOT (SELECT Severity, """ + ", ".join(ROAD_FLAGS) + """ FROM accident_records)
    ON """ + ", ".join(ROAD_FLAGS) + """ INTO NAME feature VALUE present)
  WHERE Severity IS NOT NULL AND present IS NOT NULL
)
SELECT feature, present, count(*) AS n,
  """ + ",\n  ".join(f"100.0 * count(*) FILTER (WHERE Severity = {s}) / count(*) AS sev_{s}" for s in (1, 2, 3, 4)) + """
FROM l GROUP BY 1, 2
"""



def state_year_severity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and start year: record count and percentage at severity 3 or 4, to follow each
    state's severity over time."""
    df = records(spark, tables_dir).where(F.col("State").isNotNull() & F.col("Severity").isNotNull())
    sev = F.col("Severity")
    return df.groupBy("State", F.year("Start_Time").alias("Year")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.count(F.when(sev.isin(3, 4), 1)) / F.count(F.lit(1))).alias("pct_3_or_4"),
    )


STATE_YEAR_SEVERITY_TREND_SQL = """
SELECT State, CAST(year(Start_Time) AS INTEGER) AS Year, count(*) AS n,
  100.0 * count(*) FILTER (WHERE Severity IN (3, 4)) / count(*) AS pct_3_or_4
FROM accident_records WHERE State IS NOT NULL AND Severity IS NOT NULL GROUP BY 1, 2
"""


# Street-type rules, tried in order on the trimmed, lower-cased street name (first match wins).
STREET_TYPE_RULES = [
    ("interstate", r"(^| )(i-? ?[0-9]+|interstate)( |$)"),
    ("us_highway", r"(^| )(us-? ?[0-9]+|us highway|us route)( |$)"),
    ("state_route", r"(^| )(state route|state highway|sr-? ?[0-9]+)( |$)"),
    ("highway", r"(^| )(hwy|highway|fwy|freeway|expy|expressway|pkwy|parkway|tpke|turnpike)( |$)"),
    ("local", r"(^| )(st|street|ave|avenue|blvd|boulevard|rd|road|dr|drive|ln|lane|ct|court|way|pl|place|cir|circle|ter|terrace|trl|trail)( |$)"),
]


def street_type(street: str | Column) -> Column:
    """Street type from the street name: interstate, us_highway, state_route, highway, local,
    other, or unknown when the name is missing."""
    name = F.lower(F.trim(F.col(street) if isinstance(street, str) else street))
    out = F.when(name.isNull() | (name == ""), F.lit("unknown"))
    for label, pattern in STREET_TYPE_RULES:
        out = out.when(name.rlike(pattern), F.lit(label))
    return out.otherwise(F.lit("other"))


def street_type_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity mix by street type read from the street name (interstates, US highways, state
    routes, other highways, local streets), since road class goes with accident severity."""
    df = records(spark, tables_dir).where(F.col("Severity").isNotNull())
    sev = F.col("Severity")
    agg = df.groupBy(street_type("Street").alias("street_type")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(sev == s, 1)).alias(f"_c{s}") for s in (1, 2, 3, 4)])
    return agg.select("street_type", "n", *[(F.lit(100.0) * F.col(f"_c{s}") / F.col("n")).alias(f"sev_{s}")
                                            for s in (1, 2, 3, 4)])


STREET_TYPE_SEVERITY_SQL = """
WITH s AS (
  SELECT Severity, lower(trim(Street)) AS name FROM accident_records WHERE Severity IS NOT NULL
), t AS (
  SELECT Severity, CASE WHEN name IS NULL OR name = '' THEN 'unknown' """ + " ".join(
    f"WHEN regexp_matches(name, '{p}') THEN '{label}'" for label, p in STREET_TYPE_RULES) + """ ELSE 'other' END AS street_type
  FROM s
)
SELECT street_type, count(*) AS n, """ + ", ".join(
    f"100.0 * count(*) FILTER (WHERE Severity = {s}) / count(*) AS sev_{s}" for s in (1, 2, 3, 4)) + """
FROM t GROUP BY street_type
"""
