"""Structured Streaming versions of the ingest, deduplication, cleaning, scoring and summary jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left off:
file sources remember which files were processed, file sinks commit each micro-batch exactly
once, and ``foreachBatch`` sinks write each batch to a folder named by its batch id (a replayed
batch overwrites its own folder) or overwrite a snapshot that a replay restores in full.

Each ``run_*`` function takes the stream, a sink folder and a checkpoint folder and processes
whatever input is available (``availableNow``); the ``stream_*`` functions of (spark,
tables_dir) run one over a table's files in a fresh folder and return the final result.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.timeparts import hour_start
from crashlens.operators.metrics import classification_metrics_from_counts, per_class_counts
from crashlens.plans.cleaning import time_features
from crashlens.plans.models import fit_gbt, score_records
from crashlens.schema import CLASSIFIER_MODELS, KEY
from crashlens.session import fresh_folder
from crashlens.sources.report_csv import parse_report_lines
from crashlens.streaming.cleaning import cleaned_view, update_cleaned
from crashlens.streaming.sources import prefer_rocksdb_state, run_until_caught_up, stream_table

BATCH_DIR = "batch_id"


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = fresh_folder(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written batch by batch into ``<folder>/batch_id=<n>``, without the batch column."""
    return spark.read.parquet(folder).drop(BATCH_DIR)


# ----------------------------------------------------------------------------- ingest


def run_report_ingest(lines: DataFrame, sink: str, checkpoint: str) -> None:
    """Parse arriving report lines; good rows to ``sink/good``, bad ones to ``sink/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_report_lines(batch.persist())
        parsed.good.write.mode("overwrite").parquet(f"{sink}/good/{BATCH_DIR}={batch_id}")
        parsed.bad.write.mode("overwrite").parquet(f"{sink}/quarantine/{BATCH_DIR}={batch_id}")
        batch.unpersist()

    q = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    run_until_caught_up(q)


def stream_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``report_lines`` as a stream; returns the parsed reports."""
    sink, ckpt = _folders(spark, "stream-ingest")
    run_report_ingest(stream_table(spark, tables_dir, "report_lines"), sink, ckpt)
    return _read_batches(spark, f"{sink}/good")


# ----------------------------------------------------------------------------- dedup


def run_report_dedup(reports: DataFrame, sink: str, checkpoint: str) -> None:
    """Write each report ID once, however late it arrives (no watermark: IDs are kept in state)."""
    prefer_rocksdb_state(reports.sparkSession)
    q = (reports.dropDuplicates([KEY]).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    run_until_caught_up(q)


def stream_report_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct report ID from ``accident_reports`` read as a stream."""
    sink, ckpt = _folders(spark, "stream-dedup")
    run_report_dedup(stream_table(spark, tables_dir, "accident_reports"), sink, ckpt)
    return spark.read.parquet(sink)


# ----------------------------------------------------------------------------- hourly counts


def run_hourly_state_counts(reports: DataFrame, sink: str, checkpoint: str) -> None:
    """Distinct report IDs per (State, start hour), kept current as reports arrive.

    The full result is re-emitted each batch (complete mode) and overwrites the snapshot, so a
    replayed batch restores it exactly.
    """
    prefer_rocksdb_state(reports.sparkSession)
    counts = (
        reports.select(KEY, "State", "Start_Time").dropDuplicates([KEY])
        .where(F.col("State").isNotNull())
        .groupBy("State", hour_start("Start_Time").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = counts.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up(q)


def stream_hourly_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _folders(spark, "stream-hourly")
    run_hourly_state_counts(stream_table(spark, tables_dir, "accident_reports"), sink, ckpt)
    return spark.read.parquet(sink)


# ----------------------------------------------------------------------------- cleaning


def run_clean_accidents(reports: DataFrame, sink: str, checkpoint: str,
                        prefix_len: int | None = None) -> None:
    """Keep the cleaned state under ``sink`` equal to the batch cleaning job over all reports
    received; each micro-batch rebuilds only the ID buckets its reports can affect (see
    ``crashlens.streaming.cleaning``).  Read the result with ``cleaned_view``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        update_cleaned(batch, batch_id, sink, prefix_len)

    q = reports.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    run_until_caught_up(q)


def stream_clean_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _folders(spark, "stream-clean")
    run_clean_accidents(stream_table(spark, tables_dir, "accident_reports"), sink, ckpt)
    return cleaned_view(spark, sink)


# ----------------------------------------------------------------------------- scoring


def run_severity_scoring(records: DataFrame, model: PipelineModel, sink: str, checkpoint: str) -> None:
    """Score arriving records with a fixed fitted model; each row is written once."""
    scored = score_records(model, time_features(records))
    q = (scored.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    run_until_caught_up(q)


def stream_severity_scoring(spark: SparkSession, tables_dir: str, max_iter: int = 100) -> DataFrame:
    """Fit the boosted-tree model once, save it, load it once, and score records as a stream."""
    sink, ckpt = _folders(spark, "stream-scoring")
    model, _ = fit_gbt(spark, tables_dir, max_iter)
    model_dir = sink.rsplit("/", 1)[0] + "/model"
    model.write().overwrite().save(model_dir)
    fixed = PipelineModel.load(model_dir)
    run_severity_scoring(stream_table(spark, tables_dir, "accident_records"), fixed, sink, ckpt)
    return spark.read.parquet(sink)


# ----------------------------------------------------------------------------- scorecard


def score_sums(scored: DataFrame, classifiers: list[str] = CLASSIFIER_MODELS) -> DataFrame:
    """Mergeable per-model sums: a confusion count per (label, prediction) for classifiers, and
    row count, squared and absolute error sums for regressors."""
    is_clf = F.col("model").isin(*classifiers)
    d = F.col("Severity") - F.col("prediction")
    return scored.groupBy(
        "model",
        F.when(is_clf, F.col("Severity")).alias("label"),
        F.when(is_clf, F.col("prediction")).alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(d * d).alias("sq"), F.sum(F.abs(d)).alias("ab"))


def scorecard_from_sums(sums: DataFrame, classifiers: list[str] = CLASSIFIER_MODELS) -> DataFrame:
    is_clf = F.col("model").isin(*classifiers)
    confusion = sums.where(is_clf).select("model", "label", F.col("predicted").alias("prediction"), "n")
    clf = classification_metrics_from_counts(per_class_counts(confusion, ("model",)), ("model",))
    reg = sums.where(~is_clf).groupBy("model").agg(
        F.sqrt(F.sum("sq") / F.sum("n")).alias("rmse"), (F.sum("ab") / F.sum("n")).alias("mae"))
    return clf.unionByName(reg, allowMissingColumns=True).select(
        "model", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "rmse", "mae")


def run_model_scorecard(scored: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the model comparison table current as scored rows arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        scorecard_from_sums(batch).write.mode("overwrite").parquet(sink)

    q = score_sums(scored).writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up(q)


def stream_model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _folders(spark, "stream-scorecard")
    run_model_scorecard(stream_table(spark, tables_dir, "severity_scores"), sink, ckpt)
    return spark.read.parquet(sink)
