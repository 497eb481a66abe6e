"""The preparation jobs: clean the raw reports, derive time features, write both stages.

Cleaning keeps reports with at least 40 of their 46 values present, keeps the 31 analysis
columns, fills each gap from the row five positions earlier (else later) in ID order, and drops
rows still lacking wind chill, wind speed or precipitation.  The gap fill runs on the
distributed global numbering of ``operators.ordering``, so no step sorts all rows in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.missing import present_count
from crashlens.functions.timeparts import calendar_parts, clock_parts, extract_date
from crashlens.operators.filters import drop_sparse_rows, require_columns, select_columns
from crashlens.operators.ordering import fill_outcomes, offset_fill
from crashlens.operators.summaries import duplicate_report
from crashlens.plans.common import records, reports
from crashlens.schema import (
    CLEANED_COLUMNS,
    FILL_OFFSET,
    KEY,
    MIN_PRESENT_VALUES,
    RAW_COLUMNS,
    RAW_FIELDS,
    REQUIRED_READINGS,
    ROWS_PER_FILE,
    TIMESTAMP_COLUMNS,
)
from crashlens.session import fresh_folder, releasing_scratch
from crashlens.sources.sinks import parquet_sink, sized_write

log = logging.getLogger(__name__)


def clean_rows(raw: DataFrame, min_present: int = MIN_PRESENT_VALUES, offset: int = FILL_OFFSET) -> DataFrame:
    """Threshold, projection, gap fill and the final drop, as one lazy plan (after the fill's
    checkpoint of the numbered rows)."""
    kept = select_columns(drop_sparse_rows(raw, min_present), CLEANED_COLUMNS)
    filled = offset_fill(kept, [KEY], offset)
    return require_columns(filled, REQUIRED_READINGS)


def time_features(cleaned: DataFrame) -> DataFrame:
    """Append date, clock and calendar parts of both timestamps, then drop the timestamps."""
    start, weather = TIMESTAMP_COLUMNS
    parts = {
        "Start_Date": extract_date(start),
        **clock_parts(start, "Start"),
        "Weather_Date": extract_date(weather),
        **clock_parts(weather, "Weather"),
        **calendar_parts(start, "Start"),
        **calendar_parts(weather, "Weather"),
    }
    return cleaned.withColumns(parts).drop(start, weather)


@dataclass
class CleanResult:
    cleaned: DataFrame
    report: DataFrame
    output: str
    report_output: str


def run_cleaning(spark: SparkSession, raw: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE,
                 min_present: int = MIN_PRESENT_VALUES, offset: int = FILL_OFFSET) -> CleanResult:
    """Clean ``raw`` into ``output`` (replaced), with the duplicate report in ``output``_report.

    Reports that share an ID are copies of one another, so the duplicate report groups by ID.
    """
    report_output = output.rstrip("/") + "_report"
    parquet_sink(duplicate_report(raw, key=KEY), report_output)
    report = spark.read.parquet(report_output)
    r = report.first()
    log.info("raw reports: total=%s distinct=%s duplicates=%s", r["total"], r["distinct"], r["duplicates"])
    with releasing_scratch(spark):
        sized_write(clean_rows(raw, min_present, offset), output, rows_per_file)
    return CleanResult(spark.read.parquet(output), report, output, report_output)


def clean_accidents(spark: SparkSession, tables_dir: str, output: str | None = None,
                    rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The cleaning job over ``accident_reports``; returns the cleaned rows as written."""
    target = output or fresh_folder(spark, "cleaned")
    return run_cleaning(spark, reports(spark, tables_dir), target, rows_per_file).cleaned


def derive_time_features(spark: SparkSession, tables_dir: str, output: str | None = None,
                         rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The 43-column transformed table from ``accident_records``, written and read back."""
    target = output or fresh_folder(spark, "transformed")
    sized_write(time_features(records(spark, tables_dir)), target, rows_per_file)
    return spark.read.parquet(target)


def prepare_accident_stages(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                            rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Clean the raw reports into ``<root>/cleaned``, then derive time features from the cleaned
    stage as written into ``<root>/transformed``; returns the transformed rows."""
    root = (output_root or fresh_folder(spark, "stages")).rstrip("/")
    cleaned = run_cleaning(spark, reports(spark, tables_dir), f"{root}/cleaned", rows_per_file).cleaned
    sized_write(time_features(cleaned), f"{root}/transformed", rows_per_file)
    return spark.read.parquet(f"{root}/transformed")


def clean_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each step of cleaning: raw, distinct, present_40 and cleaned."""
    raw = reports(spark, tables_dir)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(present_count(raw) >= MIN_PRESENT_VALUES, 1)).alias("present_40"),
    )
    # Reports that share an ID are copies, so distinct whole rows are distinct IDs.
    distinct = raw.select(KEY).distinct().agg(F.count(F.lit(1)).alias("rows"))
    cleaned = clean_rows(raw).agg(F.count(F.lit(1)).alias("rows"))
    return (
        counts.selectExpr("stack(2, 'raw', raw, 'present_40', present_40) as (stage, rows)")
        .unionByName(distinct.select(F.lit("distinct").alias("stage"), "rows"))
        .unionByName(cleaned.select(F.lit("cleaned").alias("stage"), "rows"))
    )


def fill_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the offset fill resolves each cleaned column's nulls after the 40-value threshold."""
    kept = select_columns(drop_sparse_rows(reports(spark, tables_dir), MIN_PRESENT_VALUES), CLEANED_COLUMNS)
    return fill_outcomes(kept, [KEY], FILL_OFFSET)


# ----------------------------------------------------------------------------- the same results in DuckDB SQL

_RAW_TYPES = dict(RAW_FIELDS)


def _present_sql(cols) -> str:
    terms = []
    for c in cols:
        cond = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if _RAW_TYPES[c].typeName() == "double" else "")
        terms.append(f"CASE WHEN {cond} THEN 1 ELSE 0 END")
    return " + ".join(terms)


PRESENT_COUNT_SQL = _present_sql(RAW_COLUMNS)

_FILLED_COLS = ",\n  ".join(
    c if c == KEY else f"coalesce({c}, lag({c}, 5) OVER w, lead({c}, 5) OVER w) AS {c}" for c in CLEANED_COLUMNS)

_REQUIRED = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in REQUIRED_READINGS)

CLEANED_CTE = f"""
WITH kept AS (
  SELECT {', '.join(CLEANED_COLUMNS)} FROM accident_reports WHERE ({PRESENT_COUNT_SQL}) >= 40
), filled AS (
  SELECT {_FILLED_COLS} FROM kept WINDOW w AS (ORDER BY ID)
), cleaned AS (
  SELECT * FROM filled WHERE {_REQUIRED}
)
"""

CLEAN_ACCIDENTS_SQL = CLEANED_CTE + "SELECT * FROM cleaned"

CLEAN_STAGE_COUNTS_SQL = CLEANED_CTE + f"""
SELECT 'raw' AS stage, count(*) AS rows FROM accident_reports
UNION ALL SELECT 'present_40', count(*) FROM accident_reports WHERE ({PRESENT_COUNT_SQL}) >= 40
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT * FROM accident_reports)
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
"""


def _time_feature_sql(source: str) -> str:
    keep = [c for c in CLEANED_COLUMNS if c not in TIMESTAMP_COLUMNS]
    parts = []
    for prefix, ts in (("Start", "Start_Time"), ("Weather", "Weather_Timestamp")):
        parts += [f"CAST({ts} AS DATE) AS {prefix}_Date", f"CAST(hour({ts}) AS INTEGER) AS {prefix}_Hour",
                  f"CAST(minute({ts}) AS INTEGER) AS {prefix}_Mins", f"CAST(second({ts}) AS INTEGER) AS {prefix}_seconds"]
    for prefix, ts in (("Start", "Start_Time"), ("Weather", "Weather_Timestamp")):
        parts += [f"CAST(month({ts}) AS INTEGER) AS {prefix}_month", f"CAST(day({ts}) AS INTEGER) AS {prefix}_day",
                  f"CAST(year({ts}) AS INTEGER) AS {prefix}_year"]
    return "SELECT " + ", ".join(keep) + ",\n  " + ",\n  ".join(parts) + f"\nFROM {source}"


DERIVE_TIME_FEATURES_SQL = _time_feature_sql("accident_records")

PREPARE_ACCIDENT_STAGES_SQL = CLEANED_CTE + _time_feature_sql("cleaned")

FILL_EFFECT_REPORT_SQL = f"""
WITH kept AS (
  SELECT {', '.join(CLEANED_COLUMNS)} FROM accident_reports WHERE ({PRESENT_COUNT_SQL}) >= 40
), near AS (
  SELECT {', '.join(f'{c}, lag({c}, 5) OVER w AS {c}__e, lead({c}, 5) OVER w AS {c}__l' for c in CLEANED_COLUMNS if c != KEY)}
  FROM kept WINDOW w AS (ORDER BY ID)
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls_before, "
    f"count(*) FILTER (WHERE {c} IS NULL AND {c}__e IS NOT NULL) AS from_earlier, "
    f"count(*) FILTER (WHERE {c} IS NULL AND {c}__e IS NULL AND {c}__l IS NOT NULL) AS from_later, "
    f"count(*) FILTER (WHERE {c} IS NULL AND {c}__e IS NULL AND {c}__l IS NULL) AS still_null FROM near"
    for c in CLEANED_COLUMNS if c != KEY)
