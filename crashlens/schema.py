"""Column layouts of the accident tables and the named column groups the jobs use.

The raw report table has 46 columns; the cleaning job keeps 31 of them; the time-feature job
drops the two timestamps and appends 14 derived columns (43 in all).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw delivered reports: name and type of each of the 46 columns, in file order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("ID", T.StringType()),
    ("Source", T.StringType()),
    ("Severity", T.IntegerType()),
    ("Start_Time", T.TimestampNTZType()),
    ("End_Time", T.TimestampNTZType()),
    ("Start_Lat", T.DoubleType()),
    ("Start_Lng", T.DoubleType()),
    ("End_Lat", T.DoubleType()),
    ("End_Lng", T.DoubleType()),
    ("Distance_mi", T.DoubleType()),
    ("Description", T.StringType()),
    ("Street", T.StringType()),
    ("City", T.StringType()),
    ("County", T.StringType()),
    ("State", T.StringType()),
    ("Zipcode", T.StringType()),
    ("Country", T.StringType()),
    ("Timezone", T.StringType()),
    ("Airport_Code", T.StringType()),
    ("Weather_Timestamp", T.TimestampNTZType()),
    ("Temperature_F", T.DoubleType()),
    ("Wind_Chill_F", T.DoubleType()),
    ("Humidity_pct", T.DoubleType()),
    ("Pressure_in", T.DoubleType()),
    ("Visibility_mi", T.DoubleType()),
    ("Wind_Direction", T.StringType()),
    ("Wind_Speed_mph", T.DoubleType()),
    ("Precipitation_in", T.DoubleType()),
    ("Weather_Condition", T.StringType()),
    ("Amenity", T.BooleanType()),
    ("Bump", T.BooleanType()),
    ("Crossing", T.BooleanType()),
    ("Give_Way", T.BooleanType()),
    ("Junction", T.BooleanType()),
    ("No_Exit", T.BooleanType()),
    ("Railway", T.BooleanType()),
    ("Roundabout", T.BooleanType()),
    ("Station", T.BooleanType()),
    ("Stop", T.BooleanType()),
    ("Traffic_Calming", T.BooleanType()),
    ("Traffic_Signal", T.BooleanType()),
    ("Turning_Loop", T.BooleanType()),
    ("Sunrise_Sunset", T.StringType()),
    ("Civil_Twilight", T.StringType()),
    ("Nautical_Twilight", T.StringType()),
    ("Astronomical_Twilight", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS: list[str] = [n for n, _ in RAW_FIELDS]

# The twelve road-feature flags kept by the cleaning job (Amenity is not kept).
ROAD_FLAGS: list[str] = [
    "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
]

# The 31 columns of the cleaned stage, in order.
CLEANED_COLUMNS: list[str] = [
    "ID", "Severity", "Start_Time", "Start_Lat", "Start_Lng", "Street", "City", "State",
    "Zipcode", "Timezone", "Weather_Timestamp", "Temperature_F", "Wind_Chill_F",
    "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
    "Weather_Condition", *ROAD_FLAGS,
]

_RAW_TYPES = dict(RAW_FIELDS)
CLEANED_SCHEMA = T.StructType([T.StructField(c, _RAW_TYPES[c], True) for c in CLEANED_COLUMNS])

# Readings a cleaned row must have after the gap fill.
REQUIRED_READINGS: list[str] = ["Wind_Chill_F", "Wind_Speed_mph", "Precipitation_in"]

# Minimum number of present (non-null, non-NaN) raw values a report needs to be kept.
MIN_PRESENT_VALUES = 40

# Distance, in rows of ID order, between a gap and the row that fills it.
FILL_OFFSET = 5

# Rows per output Parquet file of the stage writers.
ROWS_PER_FILE = 3145728

# The two timestamps that the time-feature job expands and then drops.
TIMESTAMP_COLUMNS: list[str] = ["Start_Time", "Weather_Timestamp"]

# Columns the time-feature job appends, in order, with their types.
TIME_FEATURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("Start_Date", T.DateType()),
    ("Start_Hour", T.IntegerType()),
    ("Start_Mins", T.IntegerType()),
    ("Start_seconds", T.IntegerType()),
    ("Weather_Date", T.DateType()),
    ("Weather_Hour", T.IntegerType()),
    ("Weather_Mins", T.IntegerType()),
    ("Weather_seconds", T.IntegerType()),
    ("Start_month", T.IntegerType()),
    ("Start_day", T.IntegerType()),
    ("Start_year", T.IntegerType()),
    ("Weather_month", T.IntegerType()),
    ("Weather_day", T.IntegerType()),
    ("Weather_year", T.IntegerType()),
]

TRANSFORMED_COLUMNS: list[str] = (
    [c for c in CLEANED_COLUMNS if c not in TIMESTAMP_COLUMNS] + [n for n, _ in TIME_FEATURE_FIELDS]
)

# Weather measures summarised in the severity box plots.
BOX_MEASURES: list[str] = ["Temperature_F", "Humidity_pct", "Wind_Chill_F", "Visibility_mi"]

# Numeric weather readings of a report.
WEATHER_MEASURES: list[str] = [
    "Temperature_F", "Wind_Chill_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
]

# The nine regression features, in vector order.
REGRESSION_FEATURES: list[str] = [
    "Start_Lat", "Start_Lng", "Temperature_F", "Wind_Chill_F", "Visibility_mi",
    "Humidity_pct", "Pressure_in", "Start_Hour", "Weather_Hour",
]

# String columns that are indexed and one-hot encoded for the forest (never the ID key).
INDEXED_STRING_COLUMNS: list[str] = [
    "Street", "City", "State", "Zipcode", "Timezone", "Weather_Condition",
]

LABEL = "Severity"
KEY = "ID"
SEVERITY_LEVELS: list[int] = [1, 2, 3, 4]

# Model names used in scored tables.
CLASSIFIER_MODELS: list[str] = ["random_forest"]
