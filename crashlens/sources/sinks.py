"""Writers for stage outputs: Parquet, and CSV files that lose nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing whatever the target folder held."""
    df.write.mode("overwrite").parquet(path)


def sized_write(df: DataFrame, path: str, rows_per_file: int) -> None:
    """Write ``df`` as Parquet with at most ``rows_per_file`` rows in any file.

    The cap is enforced by the writer (``maxRecordsPerFile``), so no row count is needed up
    front and no extra pass over the data is made.  Rows are written where they are, without
    a shuffle. An empty input still writes a readable, empty table.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", int(rows_per_file))
        .parquet(path)
    )


# Text forms that a reader needs to get the same values back: no trimming, doubled quotes, times to the microsecond.
CSV_FORMAT = {
    "header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def csv_sink(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as CSV files with a header, replacing whatever the target folder held.

    Nulls are empty fields and empty texts a pair of quotes, so both come back as they were with
    ``tables.exported_csv_scan``. Quoted fields may hold line breaks, which keeps a file from being split
    among tasks; ``rows_per_file`` bounds what one task has to read.
    """
    df.write.mode("overwrite").options(**CSV_FORMAT).option("nullValue", "").option("emptyValue", '""').option(
        "maxRecordsPerFile", int(rows_per_file)).csv(path)
