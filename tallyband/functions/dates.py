"""Date and time helpers for the feed formats. Column parsers return null for invalid dates instead of raising."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_sub,
    expr,
    lit,
    timestamp_seconds,
    weekday,
    when,
)

# Inclusive hour range of each daytime band; all other hours are night.
DAYTIME_BANDS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 23)}
NIGHT = "Night"
TIMEBANDS = (*DAYTIME_BANDS, NIGHT)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_day(day: str | dt.date) -> dt.date:
    """Parse a ``yyyy-MM-dd`` or ``yyyyMMdd`` run date, raising ``ValueError`` for anything else."""
    text = str(day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}", text):
        raise ValueError(f"a run day is written yyyy-MM-dd or yyyyMMdd, not {day!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"run day {day!r} is not in the calendar") from error


def compact_to_iso_date(text: Column) -> Column:
    """Reformat the leading ``yyyyMMdd`` of ``text`` as ``yyyy-MM-dd`` without validating the date."""
    dash = lit("-")
    return concat(text.substr(1, 4), dash, text.substr(5, 2), dash, text.substr(7, 2))


def iso_date(text: Column) -> Column:
    """Parse ``text`` as a date in strict ``yyyy-MM-dd`` format."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def compact_date(text: Column) -> Column:
    """Parse the first eight characters of ``text`` as a ``yyyyMMdd`` date, ignoring the rest."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{8}"), compact_to_iso_date(text).try_cast("date")
    )


def compact_timestamp(text: Column) -> Column:
    """Parse ``text`` as a ``timestamp_ntz`` in strict ``yyyyMMddHHmmss`` format."""
    time_str = concat_ws(":", text.substr(9, 2), text.substr(11, 2), text.substr(13, 2))
    timestamp_str = concat(compact_to_iso_date(text), lit(" "), time_str)
    return when(
        text.rlike(r"^(?!0000)[0-9]{14}\z"), timestamp_str.try_cast("timestamp_ntz")
    )


def epoch_seconds(wall_clock: Column) -> Column:
    """Convert a wall-clock timestamp to whole seconds since the Unix epoch."""
    return (wall_clock - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of :func:`epoch_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def to_utc_timestamp(wall_clock: Column) -> Column:
    """Interpret a wall-clock time as UTC. Watermarks need ``timestamp``, and a plain cast would apply DST."""
    return timestamp_seconds((wall_clock - expr(_EPOCH)).cast("decimal(18,6)"))


def year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date.cast("string").substr(1, 7)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def timeband(hour: Column) -> Column:
    """Map an hour to its time band. Null and out-of-range hours map to night."""
    band_exprs = [
        when(hour.between(start, end), name)
        for name, (start, end) in DAYTIME_BANDS.items()
    ]
    return coalesce(*band_exprs, lit(NIGHT))
