"""Shared pieces of the jobs: table loading and the top-state ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.tables import read_table

RECORDS = "accident_records"
REPORTS = "accident_reports"
SCORES = "severity_scores"
LINES = "report_lines"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS)


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORTS)


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORES)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)
