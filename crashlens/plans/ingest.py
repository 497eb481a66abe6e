"""Batch ingest of delivered CSV report lines into the raw report table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.common import report_lines
from crashlens.session import fresh_folder
from crashlens.sources.report_csv import parse_report_lines
from crashlens.sources.sinks import parquet_sink


def ingest_lines(lines: DataFrame, output: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines``; write parsed reports to ``output`` and bad lines to ``quarantine``."""
    spark = lines.sparkSession
    parsed = parse_report_lines(lines)
    parquet_sink(parsed.good, output)
    parquet_sink(parsed.bad, quarantine)
    return spark.read.parquet(output), spark.read.parquet(quarantine)


def ingest_report_csv(spark: SparkSession, tables_dir: str, output: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Parse ``report_lines`` into the typed 46-column table; returns the parsed reports as
    written (bad lines are in the quarantine folder next to it)."""
    target = output or fresh_folder(spark, "reports")
    q = quarantine or target.rstrip("/") + "_quarantine"
    good, _ = ingest_lines(report_lines(spark, tables_dir), target, q)
    return good
