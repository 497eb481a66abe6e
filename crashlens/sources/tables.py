"""Readers for the accident tables and for delivered CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.schema import RAW_SCHEMA
from crashlens.sources.sinks import CSV_FORMAT


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or stage folder; column pruning and filters reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a folder of Parquet tables."""
    return parquet_scan(spark, table_path(tables_dir, name))


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = RAW_SCHEMA
) -> DataFrame:
    """Read CSV files that start with a header.

    With a schema (the default is the 46-column raw report layout) nothing is inferred, which
    avoids a full extra pass over the files; ``schema=None`` infers types like the original job.
    Timestamps are read as wall-clock values without a zone.
    """
    reader = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("nanValue", "NaN")
        .option("escape", '"')
    )
    if schema is None:
        found = reader.option("inferSchema", "true").option(
            "preferDate", "false").option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path)
        zoned = [f.name for f in found.schema if isinstance(f.dataType, T.TimestampType)]
        return found.withColumns({name: found[name].cast("timestamp_ntz") for name in zoned})
    return reader.schema(schema).csv(path)


def exported_csv_scan(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read the files that ``sinks.csv_sink`` wrote, with every value as it was.

    The reader takes any text equal to its null mark for null. An empty field gives that mark, and as it
    is drawn anew for each call, no stored text equals it; a pair of quotes stays an empty text. Headers
    that don't name the schema's columns in order raise an error.
    """
    return (
        spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", "true").option("enforceSchema", "false")
        .option("mode", "FAILFAST").option("nullValue", uuid.uuid4().hex).option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity").csv(path)
    )
