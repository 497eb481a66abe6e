"""Streaming jobs: arrive in two waves with a restart in between and compare with batch."""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crashlens.plans.cleaning import clean_rows
from crashlens.plans.evaluation import scorecard
from crashlens.plans.models import fit_gbt, score_records
from crashlens.plans.cleaning import time_features
from crashlens.sources.report_csv import parse_report_lines
from crashlens.streaming import jobs
from crashlens.streaming.sources import stream_parquet
from tests.oracle import rows_of_spark


def _bag(df):
    from collections import Counter
    return Counter(rows_of_spark(df))


def _two_waves(spark, table_path, run, wave_key):
    """Write the table in two waves into a source folder and run the stream after each."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    df = spark.read.parquet(table_path)
    first = F.abs(F.hash(wave_key)) % 3 == 0
    df.where(first).repartition(2).write.parquet(src)
    run(stream_parquet(spark, src, df.schema, max_files_per_trigger=1), sink, ckpt)
    df.where(~first).repartition(3).write.mode("append").parquet(src)
    run(stream_parquet(spark, src, df.schema, max_files_per_trigger=1), sink, ckpt)
    return df, sink


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_stream_ingest_equals_batch(spark):
    path = os.path.join(_dir("odd"), "report_lines.parquet")
    lines, sink = _two_waves(spark, path, jobs.run_report_ingest, F.col("line_no"))
    batch = parse_report_lines(lines)
    assert _bag(jobs._read_batches(spark, f"{sink}/good")) == _bag(batch.good)
    assert _bag(jobs._read_batches(spark, f"{sink}/quarantine")) == _bag(batch.bad)


def test_stream_dedup_writes_each_id_once(spark):
    path = os.path.join(_dir("odd"), "accident_reports.parquet")
    # copies of one ID land in different waves when the wave depends on the row, not the ID
    reports, sink = _two_waves(spark, path, jobs.run_report_dedup, F.col("Description"))
    out = spark.read.parquet(sink)
    assert out.count() == reports.select("ID").distinct().count()
    assert out.select("ID").distinct().count() == out.count()
    assert _bag(out) == _bag(reports.dropDuplicates(["ID"]))


def test_stream_hourly_counts_equal_batch(spark):
    path = os.path.join(_dir("odd"), "accident_reports.parquet")
    reports, sink = _two_waves(spark, path, jobs.run_hourly_state_counts, F.col("Description"))
    from crashlens.functions.timeparts import hour_start
    expected = (reports.dropDuplicates(["ID"]).where(F.col("State").isNotNull())
                .groupBy("State", hour_start("Start_Time").alias("window_start")).agg(F.count(F.lit(1)).alias("n")))
    assert _bag(spark.read.parquet(sink)) == _bag(expected)


@pytest.mark.parametrize("prefix_len", [None, 3])
def test_stream_clean_equals_batch(spark, prefix_len):
    from crashlens.streaming.cleaning import cleaned_view
    path = os.path.join(_dir("odd"), "accident_reports.parquet")

    def run(stream, sink, ckpt):
        jobs.run_clean_accidents(stream, sink, ckpt, prefix_len=prefix_len)

    reports, sink = _two_waves(spark, path, run, F.col("ID"))
    assert _bag(cleaned_view(spark, sink)) == _bag(clean_rows(reports))


def test_rebuild_spans_cover_five_rows_each_side():
    from crashlens.streaming.cleaning import _spans
    buckets = [("a", 2), ("b", 2), ("c", 3), ("d", 1), ("e", 10), ("f", 1), ("g", 6)]
    # new rows in "d": five rows before d span b..c, five after fall inside e
    assert _spans(buckets, {"d"}, 5) == [(1, 4, 0, 6)]
    # five rows before "e" reach back through d and c into b
    assert _spans(buckets, {"a", "g"}, 5) == [(0, 2, 0, 4), (4, 6, 1, 6)]


def test_stream_scorecard_equals_batch(spark):
    path = os.path.join(_dir("sf0.01"), "severity_scores.parquet")
    scores, sink = _two_waves(spark, path, jobs.run_model_scorecard, F.col("ID"))
    assert _bag(spark.read.parquet(sink)) == _bag(scorecard(scores))


def test_stream_scoring_equals_batch(spark):
    d = _dir("sf0.001")
    model, _ = fit_gbt(spark, d, max_iter=5)
    base = tempfile.mkdtemp(prefix="model-")
    model.write().overwrite().save(base)
    fixed = PipelineModel.load(base)
    path = os.path.join(d, "accident_records.parquet")

    def run(stream, sink, ckpt):
        jobs.run_severity_scoring(stream, fixed, sink, ckpt)

    records, sink = _two_waves(spark, path, run, F.col("ID"))
    assert _bag(spark.read.parquet(sink)) == _bag(score_records(fixed, time_features(records)))


def test_streams_read_a_file_and_a_folder_of_files(spark, scratch_dir):
    from crashlens.streaming.sources import stream_table
    tables = os.path.join(scratch_dir, "folder-tables")
    scores = spark.read.parquet(os.path.join(_dir("sf0.001"), "severity_scores.parquet"))
    scores.repartition(3).write.parquet(os.path.join(tables, "severity_scores.parquet"))
    for source in (tables, _dir("sf0.001")):
        assert _bag(jobs.stream_model_scorecard(spark, source)) == _bag(scorecard(scores))
        stream = stream_table(spark, source, "severity_scores")
        assert stream.isStreaming and stream.schema == scores.schema


def test_stream_clean_starts_with_no_or_one_kept_report(spark):
    from crashlens.streaming.cleaning import choose_prefix_len, cleaned_view, update_cleaned
    reports = spark.read.parquet(os.path.join(_dir("odd"), "accident_reports.parquet"))
    state = tempfile.mkdtemp(prefix="clean-") + "/state"
    update_cleaned(reports.limit(0), 0, state)
    assert cleaned_view(spark, state).count() == 0
    update_cleaned(reports, 1, state)
    assert _bag(cleaned_view(spark, state)) == _bag(clean_rows(reports))
    assert choose_prefix_len(reports.limit(1)) == 1


def test_buckets_split_as_rows_multiply(spark):
    from crashlens.streaming.cleaning import cleaned_view, current_layout, update_cleaned
    reports = spark.read.parquet(os.path.join(_dir("sf0.001"), "accident_reports.parquet"))
    state, order = tempfile.mkdtemp(prefix="clean-") + "/state", F.pmod(F.xxhash64("ID"), F.lit(1000))
    first = reports.limit(1).persist()
    others = reports.join(first.select("ID"), "ID", "left_anti").select(*reports.columns)
    last = others.where(order >= 990).orderBy("ID").limit(1).persist()
    batches = [first, others.where(order < 30), others.where((order >= 30) & (order < 990)), last]
    layouts = []
    for k, batch in enumerate(batches):
        if k == 3:
            files = {f: os.stat(f).st_mtime_ns for f in _data_files(f"{layouts[-1].root}/filled")}
        for _ in range(2 if k == 2 else 1):  # a replayed batch replaces itself
            update_cleaned(batch, k, state, bucket_rows=40)
        layouts.append(current_layout(spark, state))
    assert layouts[0] == layouts[1] != layouts[2] and layouts[0].prefix_len < layouts[2].prefix_len and layouts[3] == layouts[2]
    after = {f: os.stat(f).st_mtime_ns for f in _data_files(f"{layouts[-1].root}/filled")}
    buckets = lambda found: {os.path.dirname(f) for f in found}
    touched = buckets(f for f in files if after.get(f) != files[f])
    assert 0 < len(touched) <= 3 < len(buckets(files)) // 2
    seen = first.unionByName(others.where(order < 990)).unionByName(last)
    assert _bag(cleaned_view(spark, state)) == _bag(clean_rows(seen))


def _data_files(folder):
    return [os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_numbering_ranges_follow_rows_not_partitions(spark):
    from crashlens.operators.ordering import _range_count
    assert _range_count(spark.range(50_000, numPartitions=1), None) == _range_count(spark.range(50_000, numPartitions=90), None) == 5
