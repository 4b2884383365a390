"""Date, season and timestamp helpers. Results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.columns import ColumnOrName, as_column, label_ranges

# Inclusive month range for each season except winter.
SEASONS = {"Spring": (3, 5), "Summer": (6, 8), "Fall": (9, 11)}

# Regex fragments for ISO-8601 timestamps.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_DATE_HOUR_PATTERN = r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d)"

# Normalize the basic, reduced-precision and decimal-comma formats to the one Spark can parse.
_TIMESTAMP_REWRITES = {
    rf"{_DATE_HOUR_PATTERN}:?(\d\d):?(\d\d)[.,](\d+)({_ZONE_PATTERN})\z": "$1-$2-$3T$4:$5:$6.$7$8",
    rf"{_DATE_HOUR_PATTERN}:?(\d\d):?(\d\d)({_ZONE_PATTERN})\z": "$1-$2-$3T$4:$5:$6$7",
    rf"{_DATE_HOUR_PATTERN}:?(\d\d)({_ZONE_PATTERN})\z": "$1-$2-$3T$4:$5:00$6",
    rf"{_DATE_HOUR_PATTERN}({_ZONE_PATTERN})\z": "$1-$2-$3T$4:00:00$5",
}


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string strictly as a `yyyy-MM-dd` date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName, default_zone: str | None = None) -> Column:
    """Parse an ISO-8601 calendar date and time with `Z` or an offset, returning null if invalid.

    If `default_zone` is set (e.g. `America/Chicago`), values with neither are parsed in that zone.
    """
    text = as_column(text)
    normalized = F.when(
        text.rlike(rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE_PATTERN}\z"), text
    )
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        normalized = normalized.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
        )
    timestamp = normalized.try_cast("timestamp")
    if not default_zone:
        return timestamp
    parsed_as_utc = parse_timestamp(F.concat(text, F.lit("Z")))
    return F.coalesce(timestamp, F.to_utc_timestamp(parsed_as_utc, default_zone))


def season_of(date: ColumnOrName) -> Column:
    """Return the meteorological season of a date. Null dates default to `Winter`."""
    return label_ranges(F.month(date), SEASONS, default="Winter")


def in_annual_range(
    date: ColumnOrName, start: tuple[int, int], end: tuple[int, int]
) -> Column:
    """Check whether a date is in an inclusive (month, day) range, which may wrap around year end."""
    month_day = F.month(date) * 100 + F.dayofmonth(date)
    first, last = (month * 100 + day_of_month for month, day_of_month in (start, end))
    return (
        month_day.between(first, last)
        if first <= last
        else (month_day >= first) | (month_day <= last)
    )


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a `month_index` value."""
    index = as_column(index)
    return F.make_date(
        _floor_divide(index, 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1)
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    return _floor_divide(micros_between(start, end), 1_000_000)


def time_bucket(
    timestamp: ColumnOrName, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the index of the epoch-aligned `duration` bucket containing `timestamp + offset`."""
    return _floor_divide(
        F.unix_micros(timestamp) + to_micros(offset), to_micros(duration)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, timedelta(hours=1)) * 3600)


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
