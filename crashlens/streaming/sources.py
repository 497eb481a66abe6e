"""Streaming reads of the accident tables and the shared run loop of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from crashlens.session import is_folder

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (one entry per report ID) in RocksDB instead of the JVM heap,
    unless the session already chose a provider."""
    current = spark.conf.get(_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, one file or a folder of files, read as a stream."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_parquet(spark, path, schema, None, max_files_per_trigger)
    return stream_parquet(spark, tables_dir, schema, f"{name}.parquet", max_files_per_trigger)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
