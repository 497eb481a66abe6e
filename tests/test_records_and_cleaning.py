import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.ordering import lag_fill, lead_fill, offset_fill, with_global_position
from crashlens.operators.sampling import exact_sample, sample_size
from crashlens.operators.filters import drop_sparse_rows
from crashlens.operators.summaries import duplicate_report
from crashlens.plans import cleaning as cl
from crashlens.plans import records as rc
from crashlens.plans import reports as rp
from tests.conftest import sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (rc.lag_fill_by_id, rc.LAG_FILL_BY_ID_SQL),
    (rc.lead_fill_by_id, rc.LEAD_FILL_BY_ID_SQL),
    (rc.offset_fill_by_id, rc.OFFSET_FILL_BY_ID_SQL),
    (rc.require_weather_readings, rc.REQUIRE_WEATHER_READINGS_SQL),
    (rc.complete_case_records, rc.COMPLETE_CASE_RECORDS_SQL),
    (rc.keyed_bernoulli_sample, rc.KEYED_BERNOULLI_SAMPLE_SQL),
    (rc.exact_fraction_sample, rc.EXACT_FRACTION_SAMPLE_SQL),
    (rc.train_test_assignment, rc.TRAIN_TEST_ASSIGNMENT_SQL),
    (rc.capped_parquet_write, rc.CAPPED_PARQUET_WRITE_SQL),
    (cl.clean_accidents, cl.CLEAN_ACCIDENTS_SQL),
    (cl.clean_stage_counts, cl.CLEAN_STAGE_COUNTS_SQL),
    (cl.fill_effect_report, cl.FILL_EFFECT_REPORT_SQL),
    (cl.derive_time_features, cl.DERIVE_TIME_FEATURES_SQL),
    (cl.prepare_accident_stages, cl.PREPARE_ACCIDENT_STAGES_SQL),
    (rp.report_duplicate_summary, rp.REPORT_DUPLICATE_SUMMARY_SQL),
    (rp.repeated_report_rows, rp.REPEATED_REPORT_ROWS_SQL),
    (rp.weather_station_outage_report, rp.WEATHER_STATION_OUTAGE_REPORT_SQL),
    (rp.present_value_histogram, rp.PRESENT_VALUE_HISTOGRAM_SQL),
    (rp.column_null_profile, rp.COLUMN_NULL_PROFILE_SQL),
    (rp.accident_duration_by_severity, rp.ACCIDENT_DURATION_BY_SEVERITY_SQL),
    (rp.day_night_severity, rp.DAY_NIGHT_SEVERITY_SQL),
    (rp.drop_sparse_reports, rp.DROP_SPARSE_REPORTS_SQL),
    (rp.severity_by_distance_band, rp.SEVERITY_BY_DISTANCE_BAND_SQL),
    (rp.twilight_severity_matrix, rp.TWILIGHT_SEVERITY_MATRIX_SQL),
    (rp.severity_by_weather_and_daylight, rp.SEVERITY_BY_WEATHER_AND_DAYLIGHT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), duck(d), sql)


SEQ = [10, None, 30, None, None, None, 70, None, None, None, 110, None, None]


def _seq_df(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.IntegerType())])
    # ids sort as text in the same order as the list
    return spark.createDataFrame([(f"k{i:02d}", v) for i, v in enumerate(SEQ)], schema)


@pytest.mark.parametrize("fill,expected", [
    (lag_fill, [10, None, 30, None, None, 10, 70, 30, None, None, 110, 70, None]),
    (lead_fill, [10, 70, 30, None, None, 110, 70, None, None, None, 110, None, None]),
    (offset_fill, [10, 70, 30, None, None, 10, 70, 30, None, None, 110, 70, None]),
])
@pytest.mark.parametrize("ranges", [1, 3, 13])
def test_offset_fills_on_known_sequence(spark, fill, expected, ranges):
    out = fill(_seq_df(spark), ["id"], 5, num_ranges=ranges).orderBy("id").collect()
    assert [r["v"] for r in out] == expected


def test_fill_across_tiny_buckets_matches_plain_window(spark):
    from crashlens.operators import ordering
    df = spark.range(0, 500).select(F.format_string("r%05d", "id").alias("id"),
                                    F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("v"))
    positioned = with_global_position(df, ["id"], num_ranges=7)
    near = ordering.with_offset_neighbours(positioned, ["v"], 5, bucket_rows=7)
    got = {r["id"]: (r["v__earlier"], r["v__later"]) for r in near.collect()}
    from pyspark.sql import Window
    w = Window.orderBy("id")
    ref = df.select("id", F.lag("v", 5).over(w).alias("e"), F.lead("v", 5).over(w).alias("l")).collect()
    assert got == {r["id"]: (r["e"], r["l"]) for r in ref}


def test_global_position_splits_a_hot_key(spark):
    # one key holds most rows; numbering must still be dense and use several ranges
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise(F.format_string("k%05d", "id")).alias("k"))
    pos = with_global_position(df, ["k"], num_ranges=6)
    got = sorted(r["_pos"] for r in pos.collect())
    assert got == list(range(1, 3001))


@pytest.mark.parametrize("rows,fraction,expected", [(12, 0.2, 2), (13, 0.2, 3), (5, 0.5, 2), (7, 0.5, 4)])
def test_exact_sample_sizes(spark, rows, fraction, expected):
    assert sample_size(fraction, rows) == expected
    df = spark.range(rows).select(F.col("id").cast("string").alias("ID"))
    assert exact_sample(df, "ID", fraction).count() == expected


def test_exact_sample_with_many_copies(spark):
    df = spark.range(0, 1000).select(
        F.when(F.col("id") < 400, F.lit("same")).otherwise(F.col("id").cast("string")).alias("ID"))
    for frac in (0.1, 0.37, 0.8):
        assert exact_sample(df, "ID", frac).count() == sample_size(frac, 1000)


def test_drop_sparse_rows_example(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, float("nan"), 1.0), (3.0, None, None)], "i double, a double, b double")
    assert [r.i for r in drop_sparse_rows(df, 3).collect()] == [1.0]
    assert sorted(r.i for r in drop_sparse_rows(df, 2).collect()) == [1.0, 2.0]
    assert drop_sparse_rows(df, 40).count() == 0


def test_duplicate_report_example(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), ("c", 2)], "k string, v int")
    r = duplicate_report(df).first()
    assert (r.total, r.distinct, r.duplicates) == (5, 3, 2)


def test_capped_write_limits_rows_per_file(spark, scratch_dir):
    import pyarrow.parquet as pq
    out = os.path.join(scratch_dir, "capped")
    back = rc.capped_parquet_write(spark, sf_dir("0.001"), rows_per_file=100, path=out)
    n = back.count()
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert sum(pq.ParquetFile(os.path.join(out, f)).metadata.num_rows for f in files) == n
    assert max(pq.ParquetFile(os.path.join(out, f)).metadata.num_rows for f in files) <= 100
    # rerun replaces the folder's content
    again = rc.capped_parquet_write(spark, sf_dir("0.001"), rows_per_file=100, path=out)
    assert again.count() == n


def test_empty_input_writes_readable_table(spark, scratch_dir):
    from crashlens.sources.sinks import sized_write
    out = os.path.join(scratch_dir, "empty")
    df = spark.read.parquet(os.path.join(sf_dir("0.001"), "accident_records.parquet")).limit(0)
    sized_write(df, out, 10)
    back = spark.read.parquet(out)
    assert back.count() == 0 and back.columns == df.columns


def test_samples_do_not_depend_on_partitioning(spark):
    from collections import Counter
    from crashlens.operators.sampling import bernoulli_sample, train_test_split
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "accident_records.parquet"))
    one, many = df.coalesce(1), df.repartition(7)
    for fn in (lambda d: exact_sample(d, "ID", 0.2), lambda d: bernoulli_sample(d, "ID", 0.5)):
        assert Counter(r.ID for r in fn(one).collect()) == Counter(r.ID for r in fn(many).collect())
    a = {(r.ID, r.split_set) for r in train_test_split(one, "ID").collect()}
    assert a == {(r.ID, r.split_set) for r in train_test_split(many, "ID").collect()}


def test_cleaning_leaves_no_intermediate_copies(spark):
    from crashlens.plans.cleaning import clean_accidents
    from crashlens.session import _file_status, checkpoint_root
    target, system = _file_status(spark, checkpoint_root(spark).rstrip("/") + "/crashlens/positions-*")
    copies = lambda: {s.getPath().toString() for s in system.globStatus(target) or []}
    before = copies()
    assert clean_accidents(spark, sf_dir("0.001")).count() > 0
    assert copies() == before


LAZY_FILL = """
import sys
from pyspark.sql import SparkSession
from crashlens.plans.records import lag_fill_by_id
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
rows = lag_fill_by_id(spark, sys.argv[1])
assert rows.count() == rows.count() > 0
"""


def test_copies_behind_lazy_results_go_when_the_application_ends(tmp_path):
    # The JVM ends after Python; it holds the pipe, so reading that to its end waits for both.
    subprocess.run([sys.executable, "-c", LAZY_FILL, sf_dir("0.001"), str(tmp_path)], check=True, timeout=300, stdout=subprocess.PIPE,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert [folder for folder, _, files in os.walk(tmp_path) if any(f.endswith(".parquet") for f in files)] == []
