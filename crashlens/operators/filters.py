"""Row filters and column projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.missing import all_present, present_count


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep ``cols`` in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*cols)


def cast_label(df: DataFrame, col: str, to: str = "double") -> DataFrame:
    """Cast a column in place, keeping its position."""
    return df.withColumn(col, F.col(col).cast(to))


def drop_sparse_rows(df: DataFrame, min_present: int, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with at least ``min_present`` values that are neither null nor NaN.

    Same rule as ``DataFrame.na.drop(thresh=...)``; written as an expression so the count can
    also be reported by other jobs.
    """
    return df.where(present_count(df, cols) >= F.lit(int(min_present)))


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows missing (null or NaN) any of ``cols``; all columns stay."""
    return df.where(all_present(df, cols))


def complete_cases(df: DataFrame) -> DataFrame:
    """Keep rows with no missing value in any column."""
    return df.where(all_present(df))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(col) == F.lit(value))
