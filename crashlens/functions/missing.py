"""Missing-value tests.  A value is missing when it is null or, for floating columns, NaN."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def is_present(name: str, dtype: T.DataType) -> Column:
    return ~is_missing(name, dtype)


def present_count(df: DataFrame, cols: list[str] | None = None) -> Column:
    """Number of present values among ``cols`` (all columns by default), as an int column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = cols if cols is not None else df.columns
    terms = [F.when(is_present(c, types[c]), 1).otherwise(0) for c in names]
    return reduce(lambda a, b: a + b, terms, F.lit(0)).cast("int")


def all_present(df: DataFrame, cols: list[str] | None = None) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    names = cols if cols is not None else df.columns
    return reduce(lambda a, b: a & b, [is_present(c, types[c]) for c in names], F.lit(True))
