"""Record-level jobs: gap fills in ID order, filters, repeatable samples, splits and writes.

Each job reads ``accident_records`` and returns rows in the 31-column cleaned layout (the split
adds ``split_set``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.filters import complete_cases, require_columns
from crashlens.operators.ordering import lag_fill, lead_fill, offset_fill
from crashlens.operators.sampling import bernoulli_sample, exact_sample, train_test_split
from crashlens.plans.common import records
from crashlens.schema import CLEANED_COLUMNS, FILL_OFFSET, KEY, REQUIRED_READINGS, ROWS_PER_FILE
from crashlens.session import fresh_folder
from crashlens.sources.sinks import sized_write


def lag_fill_by_id(spark: SparkSession, tables_dir: str, offset: int = FILL_OFFSET) -> DataFrame:
    """Fill each null with the original value exactly ``offset`` rows earlier in ID order."""
    return lag_fill(records(spark, tables_dir), [KEY], offset)


def lead_fill_by_id(spark: SparkSession, tables_dir: str, offset: int = FILL_OFFSET) -> DataFrame:
    """Fill each null with the original value exactly ``offset`` rows later in ID order."""
    return lead_fill(records(spark, tables_dir), [KEY], offset)


def offset_fill_by_id(spark: SparkSession, tables_dir: str, offset: int = FILL_OFFSET) -> DataFrame:
    """Fill each null from ``offset`` rows earlier, else ``offset`` rows later, in ID order."""
    return offset_fill(records(spark, tables_dir), [KEY], offset)


def _fill_sql(kind: str) -> str:
    cols = []
    for c in CLEANED_COLUMNS:
        if c == KEY:
            cols.append(c)
            continue
        donors = [c]
        if kind in ("lag", "both"):
            donors.append(f"lag({c}, 5) OVER w")
        if kind in ("lead", "both"):
            donors.append(f"lead({c}, 5) OVER w")
        cols.append(f"coalesce({', '.join(donors)}) AS {c}")
    return "SELECT " + ",\n  ".join(cols) + "\nFROM accident_records WINDOW w AS (ORDER BY ID)"


LAG_FILL_BY_ID_SQL = _fill_sql("lag")
LEAD_FILL_BY_ID_SQL = _fill_sql("lead")
OFFSET_FILL_BY_ID_SQL = _fill_sql("both")


def require_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop records lacking wind chill, wind speed or precipitation (null or NaN)."""
    return require_columns(records(spark, tables_dir), REQUIRED_READINGS)


REQUIRE_WEATHER_READINGS_SQL = "SELECT * FROM accident_records WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in REQUIRED_READINGS)


def complete_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no missing value in any of the 31 columns."""
    return complete_cases(records(spark, tables_dir))


_DOUBLES = ["Start_Lat", "Start_Lng", "Temperature_F", "Wind_Chill_F", "Humidity_pct", "Pressure_in",
            "Visibility_mi", "Wind_Speed_mph", "Precipitation_in"]

COMPLETE_CASE_RECORDS_SQL = "SELECT * FROM accident_records WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in CLEANED_COLUMNS] + [f"NOT isnan({c})" for c in _DOUBLES])


def keyed_bernoulli_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Keep each record whose ID draw is below ``fraction``."""
    return bernoulli_sample(records(spark, tables_dir), KEY, fraction, seed)


KEYED_BERNOULLI_SAMPLE_SQL = """
SELECT * FROM accident_records
WHERE CAST(CAST('0x' || substr(md5('sample:42:' || ID), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.5
"""


def exact_fraction_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round(fraction x rows) records, the first in (ID draw, ID) order."""
    return exact_sample(records(spark, tables_dir), KEY, fraction, seed)


EXACT_FRACTION_SAMPLE_SQL = """
WITH drawn AS (
  SELECT *, CAST('0x' || substr(md5('sample:42:' || ID), 1, 8) AS BIGINT) AS _u FROM accident_records
), numbered AS (SELECT *, row_number() OVER (ORDER BY _u, ID) AS _rn FROM drawn)
SELECT * EXCLUDE (_u, _rn) FROM numbered
WHERE _rn <= (SELECT round_even(0.2 * count(*), 0) FROM accident_records)
"""


def train_test_assignment(spark: SparkSession, tables_dir: str, train: float = 0.7, test: float = 0.3,
                          seed: int = 42) -> DataFrame:
    """Every record once, labelled 'train' or 'test' by its ID draw."""
    return train_test_split(records(spark, tables_dir), KEY, (train, test), seed)


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT *, CASE WHEN CAST(CAST('0x' || substr(md5('split:42:' || ID), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.7
  THEN 'train' ELSE 'test' END AS split_set
FROM accident_records
"""


def capped_parquet_write(spark: SparkSession, tables_dir: str, rows_per_file: int = ROWS_PER_FILE,
                         path: str | None = None) -> DataFrame:
    """Write the records as Parquet with at most ``rows_per_file`` rows per file, replacing the
    target folder, and return the rows read back from it."""
    target = path or fresh_folder(spark, "records")
    sized_write(records(spark, tables_dir), target, rows_per_file)
    return spark.read.parquet(target)


CAPPED_PARQUET_WRITE_SQL = "SELECT * FROM accident_records"

