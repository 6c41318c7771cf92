"""Column expressions for service-day times, which can exceed 24:00:00, and for UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIME_FIELD_PATTERN = r"\s*[+-]?[0-9]{1,9}\s*"
_VALID_TIME_PATTERN = (
    rf"\A{_TIME_FIELD_PATTERN}:{_TIME_FIELD_PATTERN}:{_TIME_FIELD_PATTERN}(?::|\z)"
)


def parse_service_seconds(text: Column | str) -> Column:
    """Parse an ``hours:minutes:seconds`` string into seconds since the start of the service day.

    Each field is up to nine digits, with an optional sign and surrounding whitespace. Fields
    after the third are ignored and none is range-checked, so ``25:30:00`` is 91800.
    """
    # Fast path: nearly all times are plain HH:MM:SS, which parses twice as fast without the regex.
    is_hhmmss = F.mask(text, digitChar=F.lit("0")) == "00:00:00"
    fixed_fields = [F.substring(text, start, 2) for start in (1, 4, 7)]
    split_fields = [
        F.substring_index(F.substring_index(text, ":", field_num), ":", -1)
        for field_num in (1, 2, 3)
    ]
    return F.when(is_hhmmss, _total_seconds(*fixed_fields)).when(
        F.rlike(text, F.lit(_VALID_TIME_PATTERN)), _total_seconds(*split_fields)
    )


def _total_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
    return (
        hours.try_cast("long") * SECONDS_PER_HOUR
        + minutes.try_cast("long") * 60
        + seconds.try_cast("long")
    )


def hour_of_day(seconds: Column) -> Column:
    """Return the wall-clock hour (0 to 23) of a service-day time."""
    return F.pmod(F.floor(seconds / SECONDS_PER_HOUR), 24).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))
