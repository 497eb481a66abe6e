"""crashlens: Spark-native preparation, exploration and severity modelling of accident records.

The library is a set of composable ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), table readers and writers (``sources``), whole jobs that read a folder of
Parquet tables (``plans``) and Structured Streaming versions of the ingest and summary jobs
(``streaming``).  Everything runs on the caller's ``SparkSession``.
"""

__version__ = "0.1.0"
