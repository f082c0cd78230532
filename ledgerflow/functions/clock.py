"""Column expressions for timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName, as_column

# Year, month and day, either delimited or as yyyyMMdd, followed by an optional time.
_DATE_PATTERN = re.compile(
    r"(\d{4})(?:[-/.年](\d{1,2})[-/.月](\d{1,2})日?|(\d{2})(\d{2}))(?:[T\s]+\d{1,2}:\d{2}.*)?"
)
_MAX_INTERVAL = timedelta(microseconds=2**63 - 1)


def parse_date(text: str | None) -> date | None:
    """Parse the date from a scheduler parameter such as 2026-04-01 or 2026/4/1 08:00; None if missing or invalid."""
    match = _DATE_PATTERN.fullmatch((text or "").strip())
    if not match:
        return None
    try:
        return date(*(int(part) for part in match.groups() if part))
    except ValueError:
        return None


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a `timestamp_ntz`."""
    return F.lit(day).cast("timestamp_ntz")


def since(timestamp: ColumnOrName, start: str | None) -> Column:
    """Check whether the timestamp is on or after the date in `start`; always true if `start` has no valid date."""
    start_date = parse_date(start)
    return (
        F.lit(True) if start_date is None else as_column(timestamp) >= F.lit(start_date)
    )


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast the timestamp to a date."""
    return as_column(timestamp).cast("date")


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), to_calendar_date(timestamp).cast("timestamp_ntz")
    )


def days_until(timestamp: ColumnOrName, end_date: date) -> Column:
    """Return the number of calendar days from the timestamp's date to `end_date`."""
    return F.datediff(F.lit(end_date), to_calendar_date(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a latest-first, nulls-last sort key for steps such as windows that only sort ascending."""
    return F.coalesce(
        start_of_day(date(1970, 1, 1)) - as_column(timestamp), F.lit(_MAX_INTERVAL)
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
