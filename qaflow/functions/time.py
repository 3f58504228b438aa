"""Time values: epoch-second creation dates and the capture minute in snapshot names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot names carry the writer's local minute: qa_raw_<rows>_<YYYYmmdd_HHMM>.csv.
CAPTURE_MINUTE = r"qa_raw_[0-9]+_([0-9]{8}_[0-9]{4})\.csv$"
# The collection machine's clock ran at UTC+3.
WRITER_OFFSET = "+0300"


def creation_time(epoch_seconds: Column) -> Column:
    """Integer epoch seconds as a timestamp."""
    return F.timestamp_seconds(epoch_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch-second value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86_400).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """The UTC hour of the day (0 to 23), whatever the session time zone."""
    return F.pmod(F.floor(epoch_seconds / 3_600), F.lit(24)).cast("int")


def hour_start(epoch_seconds: Column) -> Column:
    """The instant at which the value's UTC hour began."""
    return F.timestamp_seconds(F.floor(epoch_seconds / 3_600) * 3_600)


def _utc(ts: Column, day_format: str, time_format: str, *units: int) -> Column:
    """Day and time of day in UTC, from epoch seconds: local clocks skip and repeat hours."""
    seconds = F.unix_seconds(ts)
    rest = F.pmod(seconds, F.lit(86_400))
    parts = [F.pmod(F.floor(rest / unit), F.lit(24 if unit == 3_600 else 60)) for unit in units]
    return F.concat(F.date_format(utc_date(seconds), day_format), F.format_string(time_format, *parts))


def utc_text(ts: Column) -> Column:
    """YYYY-MM-DD HH:MM:SS in UTC, independent of the session time zone."""
    return _utc(ts, "yyyy-MM-dd", " %02d:%02d:%02d", 3_600, 60, 1)


def capture_time(base_name: Column) -> Column:
    """The UTC instant of the minute in a snapshot's base name; null without one."""
    minute = F.regexp_extract(base_name, CAPTURE_MINUTE, 1)
    return F.when(minute != "", F.try_to_timestamp(F.concat(minute, F.lit(WRITER_OFFSET)),
                                                    F.lit("yyyyMMdd_HHmmZ")))


def name_minute(ts: Column) -> Column:
    """A timestamp formatted as YYYYmmdd_HHMM in UTC, for snapshot names."""
    return _utc(ts, "yyyyMMdd", "_%02d%02d", 3_600, 60)
