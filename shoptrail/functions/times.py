"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_valid_date(text: ColumnOrName) -> Column:
    """Return whether the string is a valid date in strict ``yyyy-MM-dd`` format. Never returns null."""
    text = as_column(text)
    return text.rlike(rf"\A{_DATE_PATTERN}\z") & text.try_cast("date").isNotNull()


def is_valid_timestamp(text: ColumnOrName) -> Column:
    """Return whether the string is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Never returns null."""
    text = as_column(text)
    return (
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_OF_DAY_PATTERN}\z")
        & text.try_cast("date").isNotNull()
    )


def to_epoch_seconds(text: ColumnOrName) -> Column:
    """Convert a UTC timestamp string, already validated by :func:`is_valid_timestamp`, to epoch seconds."""
    since_epoch = as_column(text).try_cast("timestamp_ntz") - F.expr(
        "timestamp_ntz '1970-01-01'"
    )
    return since_epoch.cast("interval second").cast("bigint")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def format_utc_day(timestamp: ColumnOrName) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return to_utc_date(timestamp).cast("string")


def floor_time(timestamp: ColumnOrName, seconds: int = 10) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def format_epoch_millis(
    millis: ColumnOrName, pattern: str = TIME_FORMAT, zone: str = "UTC"
) -> Column:
    """Format epoch milliseconds as a string in the given time zone."""
    if zone == "UTC" and pattern == DAY_FORMAT:
        return format_utc_day(F.timestamp_millis(millis))
    if zone == "UTC" and pattern == TIME_FORMAT:
        since_epoch = F.unix_seconds(F.timestamp_millis(millis)).cast("interval second")
        return (F.expr("timestamp_ntz '1970-01-01'") + since_epoch).cast("string")
    # date_format always uses the session time zone, whereas to_json accepts a timeZone option.
    time_struct = F.struct(F.timestamp_millis(millis).alias("time"))
    return F.get_json_object(
        F.to_json(time_struct, {"timestampFormat": pattern, "timeZone": zone}), "$.time"
    )


def parse_epoch_millis(
    text: ColumnOrName, pattern: str = TIME_FORMAT, zone: str = "UTC"
) -> Column:
    """Parse a string in the given time zone to epoch milliseconds, or null if it does not match the pattern."""
    return F.unix_millis(
        F.try_to_timestamp(F.concat(text, F.lit(f" {zone}")), F.lit(f"{pattern} VV"))
    )


def day_to_epoch_seconds(day: str) -> int:
    """Convert a ``yyyy-MM-dd`` date to epoch seconds at midnight UTC."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY
