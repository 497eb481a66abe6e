"""Severity predictions for newly delivered reports, from CSV lines to a table of scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.cleaning import run_cleaning, time_features
from crashlens.plans.common import report_lines
from crashlens.plans.ingest import ingest_lines
from crashlens.plans.models import fit_gbt, score_records
from crashlens.session import fresh_folder, path_exists
from crashlens.sources.sinks import parquet_sink


def score_delivered_reports(spark: SparkSession, tables_dir: str, output: str | None = None, model_path: str | None = None,
                            max_iter: int = 100) -> DataFrame:
    """Parse, clean and score the delivered lines with the boosted-tree severity model.

    Under ``output`` lie the parsed ``reports``, their ``quarantine``, the ``cleaned`` rows and the
    ``scores``, which are returned. The model is fitted on past records and saved at ``model_path``; a
    model that is already there is used as it is, so later deliveries need no new fit.
    """
    root = (output or fresh_folder(spark, "delivery")).rstrip("/")
    saved = model_path or f"{root}/model"
    if not path_exists(spark, saved):
        fit_gbt(spark, tables_dir, max_iter)[0].save(saved)
    good, _ = ingest_lines(report_lines(spark, tables_dir), f"{root}/reports", f"{root}/quarantine")
    cleaned = run_cleaning(spark, good, f"{root}/cleaned").cleaned
    parquet_sink(score_records(PipelineModel.load(saved), time_features(cleaned)), f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
