"""Date and local timestamp helpers. Timestamps are `timestamp_ntz`; no result depends on the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    convert_timezone,
    date_add,
    datediff,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    months_between,
    regexp_replace,
    second,
    sequence,
    substring,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from tablewright.functions.logic import ColumnLike, as_column

ISO_DATE_PATTERN = r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
ISO_DATE_PREFIX_PATTERN = r"(?s)\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2}).*"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}


def parse_dates(
    col: ColumnLike, patterns: Sequence[str] = (ISO_DATE_PATTERN, COMPACT_DATE_PATTERN)
) -> Column:
    """Parse a string or integer as a date. Return null if no pattern matches or the date is invalid.

    Each pattern is a regex with three capture groups: year, month and day.
    """
    text = as_column(col).cast("string")
    iso_dates = [
        when(text.rlike(pattern), regexp_replace(text, pattern, "$1-$2-$3"))
        for pattern in patterns
    ]
    return coalesce(*iso_dates).try_cast("date")


def parse_timestamp(col: ColumnLike) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd HH:mm:ss`, returning null if it is invalid."""
    return when(
        as_column(col).rlike(_TIMESTAMP_PATTERN),
        as_column(col).try_cast("timestamp_ntz"),
    )


def parse_timestamp_to_minute(col: ColumnLike) -> Column:
    """Parse a `yyyy-MM-dd HH:mm` prefix as a timestamp, ignoring the rest of the string."""
    return parse_timestamp(concat(substring(col, 1, 16), lit(":00")))


def period_start(ts: ColumnLike, freq: str) -> Column:
    """Truncate a timestamp to its date (`D`) or the first day of its month (`M`)."""
    if freq not in ("D", "M"):
        raise ValueError(f"Unknown frequency {freq!r}; use 'D' or 'M'.")
    day = as_column(ts).cast("date")
    return day if freq == "D" else trunc(day, "month")


def add_periods(date: ColumnLike, periods: Column | int, freq: str) -> Column:
    """Add `periods` days (`D`) or months (`M`) to a date."""
    return date_add(date, periods) if freq == "D" else add_months(date, periods)


def period_index(start: ColumnLike, origin: Column, freq: str) -> Column:
    """Return the number of days (`D`) or months (`M`) from `origin` to `start`, both period start dates."""
    return (datediff if freq == "D" else months_between)(start, origin).cast("int")


def period_range(start: Column, end: Column, freq: str = "D") -> Column:
    """Return the start date of each period from `start` to `end` inclusive; null if `end` is in an earlier period."""
    start, end = period_start(start, freq), period_start(end, freq)
    months = (year(end) - year(start)) * 12 + month(end) - month(start)
    steps = datediff(end, start) if freq == "D" else months
    return when(
        start <= end,
        transform(sequence(lit(0), steps), lambda n: add_periods(start, n, freq)),
    )


def minute_of_day(ts: ColumnLike) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + minute(ts)


def season(ts: ColumnLike) -> Column:
    """Return the season number, from 1 (December to February) to 4 (September to November)."""
    return (month(ts) % 12 / 3).cast("int") + 1


_CALENDAR_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
    "minute_of_day": minute_of_day,
    "weekday": weekday,
    "season": season,
}


def calendar_features(
    ts: ColumnLike, parts: Sequence[str] = tuple(_CALENDAR_PARTS)
) -> dict[str, Column]:
    """Return calendar feature columns keyed by name, for use with `withColumns`. Monday is weekday 0."""
    return {part: _CALENDAR_PARTS[part](ts) for part in parts}


def add_minutes(ts: ColumnLike, minutes: Column | int) -> Column:
    """Add minutes to a local timestamp. Dates are treated as midnight."""
    return as_column(ts).cast("timestamp_ntz") + make_dt_interval(mins=lit(minutes))


def elapsed_time(start: ColumnLike, end: ColumnLike, unit: str) -> Column:
    """Return the wall-clock time from `start` to `end` in fractional seconds, minutes, hours or days."""
    interval = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return interval.cast("decimal(18, 6)").cast("double") / _SECONDS_PER_UNIT[unit]


def epoch_seconds(ts: ColumnLike, time_zone: str) -> Column:
    """Convert a local timestamp in `time_zone`, such as `+09:00`, to Unix seconds, rounding down."""
    utc = convert_timezone(lit(time_zone), lit("UTC"), ts)
    return (
        unix_date(utc.cast("date")).cast("bigint") * 86_400
        + minute_of_day(utc) * 60
        + second(utc)
    )
