"""Jobs on delivered CSV files: what is wrong with them, which period they cover, and writing such files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.timeparts import parse_timestamp
from crashlens.plans.common import report_lines, reports
from crashlens.schema import RAW_COLUMNS, RAW_FIELDS
from crashlens.session import fresh_folder
from crashlens.sources.report_csv import TYPE_NAMES, explain_bad_lines, reads_as, split_report_lines
from crashlens.sources.sinks import csv_sink
from crashlens.sources.tables import exported_csv_scan


def report_csv_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export the raw reports as CSV files with a header and load them again, unchanged."""
    target = output or fresh_folder(spark, "report-csv")
    raw = reports(spark, tables_dir)
    csv_sink(raw, target)
    return exported_csv_scan(spark, target, raw.schema)


REPORT_CSV_ROUNDTRIP_SQL = "SELECT * FROM accident_reports"


def explain_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields at fault in each delivered line that the ingest job quarantines."""
    return explain_bad_lines(report_lines(spark, tables_dir))


def delivery_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and time column: how many times are readable, empty and unreadable, and the
    earliest and latest readable one. Lines with another number of fields than columns are left out."""
    used = split_report_lines(report_lines(spark, tables_dir)).where("_whole")
    fields = [F.struct(F.lit(name).alias("column_name"), F.get("_f", F.lit(i)).alias("text"))
              for i, (name, dtype) in enumerate(RAW_FIELDS) if isinstance(dtype, T.TimestampNTZType)]
    times = used.select("file_name", F.inline(F.array(*fields))).withColumn("time", parse_timestamp("text"))
    return times.groupBy("file_name", "column_name").agg(
        F.count("time").alias("readable"),
        F.count_if(F.col("text").isNull()).alias("empty"),
        F.count_if(F.col("text").isNotNull() & F.col("time").isNull()).alias("unreadable"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def delivery_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and column: the narrowest type that fits all of its non-empty fields, beside
    the type that the report table gives the column."""
    used = split_report_lines(report_lines(spark, tables_dir)).where("_whole")

    def narrowest(text):
        kind = F.when(text.isNull(), F.lit(None).cast("string"))
        for name in ("int", "double", "boolean", "timestamp"):
            kind = kind.when(reads_as(text, name), F.lit(name))
        return kind.otherwise("string")

    fields = used.select("file_name", F.posexplode(F.transform("_f", narrowest)).alias("i", "kind"))
    found = fields.groupBy("file_name", "i").agg(F.count("kind").alias("non_empty"), F.sort_array(F.collect_set("kind")).alias("kinds"))
    # Whole numbers are decimal numbers, too; any other mixture is text.
    kinds = F.col("kinds")
    inferred = F.when(F.size(kinds) == 1, F.get(kinds, F.lit(0))).when(kinds == F.array(F.lit("double"), F.lit("int")), "double").otherwise("string")
    names = F.array(*[F.lit(n) for n in RAW_COLUMNS])
    expected = F.array(*[F.lit(TYPE_NAMES[t]) for _, t in RAW_FIELDS])
    return found.select("file_name", (F.col("i") + 1).cast("int").alias("position"), F.get(names, "i").alias("column_name"),
                        "non_empty", inferred.alias("inferred_type"), F.get(expected, "i").alias("expected_type"))
