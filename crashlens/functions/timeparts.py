"""Calendar and clock parts of wall-clock timestamps (``timestamp_ntz``; no zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


# The text form of delivered times: date and clock time with up to six digits of a second.
TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Text of the form YYYY-MM-DD HH:MM:SS[.ffffff] to a wall-clock timestamp; null for text that
    has another form or names an impossible date or time."""
    return F.when(F.rlike(_c(text), F.lit(TIME_FORM)), _c(text)).try_cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one wall-clock time to another, exact to the microsecond, in any session zone."""
    return (_c(end) - _c(start)).cast("interval second").cast("decimal(20,6)")


def extract_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def clock_parts(ts: Column | str, prefix: str, names=("Hour", "Mins", "seconds")) -> dict[str, Column]:
    """Hour 0-23, minute and whole second (any fraction dropped)."""
    t = _c(ts)
    return {
        f"{prefix}_{names[0]}": F.hour(t),
        f"{prefix}_{names[1]}": F.minute(t),
        f"{prefix}_{names[2]}": F.second(t),
    }


def calendar_parts(ts: Column | str, prefix: str) -> dict[str, Column]:
    """Month 1-12, day of month and year."""
    t = _c(ts)
    return {
        f"{prefix}_month": F.month(t),
        f"{prefix}_day": F.dayofmonth(t),
        f"{prefix}_year": F.year(t),
    }


def weekday(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(ts))


def weekend_flag(ts: Column | str) -> Column:
    """True on Saturday and Sunday; a null timestamp gives false."""
    return F.coalesce(weekday(ts).isin(5, 6), F.lit(False))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the hour, still wall-clock."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")
