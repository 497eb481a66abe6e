import pytest

from crashlens.plans import exploration as ex
from tests.conftest import sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (ex.state_shares, ex.STATE_SHARES_SQL),
    (ex.state_counts_sample, ex.STATE_COUNTS_SAMPLE_SQL),
    (ex.top_states, ex.TOP_STATES_SQL),
    (ex.hourly_accidents_top_states, ex.HOURLY_ACCIDENTS_TOP_STATES_SQL),
    (ex.weekend_accidents_top_states, ex.WEEKEND_ACCIDENTS_TOP_STATES_SQL),
    (ex.top_zipcodes_top_states, ex.TOP_ZIPCODES_TOP_STATES_SQL),
    (ex.keep_top_states, ex.KEEP_TOP_STATES_SQL),
    (ex.exclude_top_states, ex.EXCLUDE_TOP_STATES_SQL),
    (ex.state_rows, ex.STATE_ROWS_SQL),
    (ex.accident_preview, ex.ACCIDENT_PREVIEW_SQL),
    (ex.state_severity_matrix, ex.STATE_SEVERITY_MATRIX_SQL),
    (ex.monthly_trend_top_states, ex.MONTHLY_TREND_TOP_STATES_SQL),
    (ex.hourly_accidents_by_state, ex.HOURLY_ACCIDENTS_BY_STATE_SQL),
    (ex.top_cities_per_state, ex.TOP_CITIES_PER_STATE_SQL),
    (ex.daily_counts_rolling_week, ex.DAILY_COUNTS_ROLLING_WEEK_SQL),
    (ex.weather_time_parts, ex.WEATHER_TIME_PARTS_SQL),
    (ex.severity_share_by_year, ex.SEVERITY_SHARE_BY_YEAR_SQL),
    (ex.month_severity_matrix, ex.MONTH_SEVERITY_MATRIX_SQL),
    (ex.month_day_matrix, ex.MONTH_DAY_MATRIX_SQL),
    (ex.day_hour_matrix, ex.DAY_HOUR_MATRIX_SQL),
    (ex.weekday_hour_matrix, ex.WEEKDAY_HOUR_MATRIX_SQL),
    (ex.severity_distribution, ex.SEVERITY_DISTRIBUTION_SQL),
    (ex.weather_box_stats, ex.WEATHER_BOX_STATS_SQL),
    (ex.weather_box_outliers, ex.WEATHER_BOX_OUTLIERS_SQL),
    (ex.top_weather_conditions, ex.TOP_WEATHER_CONDITIONS_SQL),
    (ex.severity_by_road_feature, ex.SEVERITY_BY_ROAD_FEATURE_SQL),
    (ex.state_year_severity_trend, ex.STATE_YEAR_SEVERITY_TREND_SQL),
    (ex.street_type_severity, ex.STREET_TYPE_SEVERITY_SQL),
]


@pytest.mark.parametrize("sf", ["0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_matches(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, d), duck(d), sql)


def test_street_types_of_made_up_names(spark):
    # made-up street names for the test
    names = ["I-610 E", "Interstate 5", "US-14", "us 101", "State Route 93", "SR-12", "Old Mill Hwy",
             "Rivercrest Pkwy", "Main St", " Oak Ave ", "Belle–Rivière", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "Street string")
    got = [r[0] for r in df.select(ex.street_type("Street")).collect()]
    assert got == ["interstate", "interstate", "us_highway", "us_highway", "state_route", "state_route",
                   "highway", "highway", "local", "local", "other", "unknown", "unknown"]
