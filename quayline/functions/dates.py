"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    expr,
    lit,
    month,
    to_date,
    trunc,
    year,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal. ``F.lit`` would apply the system time zone."""
    return expr(timestamp_sql(timestamp))


def timestamp_sql(timestamp: datetime) -> str:
    if timestamp.tzinfo is not None:
        raise ValueError(f"{timestamp} has a zone; pass UTC as a naive datetime")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def on_days(column: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on a timestamp column that supports predicate pushdown."""
    return expr(_day_range_sql(column, start_date, end_date))


def is_on_any_day(column: str, days: Collection[date | None]) -> Column:
    """Check whether a timestamp falls on one of ``days``, where None matches a null timestamp.

    Consecutive days are merged into one range predicate that can be pushed down to scans and databases.
    """
    days_by_ordinal = {day.toordinal(): day for day in days if day is not None}
    start_dates = sorted(
        day
        for ordinal, day in days_by_ordinal.items()
        if ordinal - 1 not in days_by_ordinal
    )
    end_dates = sorted(
        day
        for ordinal, day in days_by_ordinal.items()
        if ordinal + 1 not in days_by_ordinal
    )
    predicates = [
        _day_range_sql(column, start, end) for start, end in zip(start_dates, end_dates)
    ]
    return expr(
        " OR ".join([*predicates, f"{column} IS NULL" if None in days else "false"])
    )


def _day_range_sql(column: str, start_date: date, end_date: date) -> str:
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date, time.max)
    return f"({column} >= {timestamp_sql(start)} AND {column} <= {timestamp_sql(end)})"


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a formatted string."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    return date_format(to_date(timestamp), "yyyy-MM")


def day_label(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("string")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(end: str, start: str) -> Column:
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def hour_bucket(column: str) -> Column:
    """Return a sequential hourly bucket index, used to partition hot keys by time."""
    return expr(f"({column} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL 1 HOUR")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    return expr(
        f"to_timestamp_ntz(to_date({column})) + make_dt_interval(0, hour({column}))"
    )


def epoch_to_utc_date(epoch_seconds: str) -> Column:
    return expr(f"date_from_unix_date(CAST(floor({epoch_seconds} / 86400) AS INT))")


def epoch_to_local_date(epoch_seconds: str, time_zone: Column) -> Column:
    """Convert epoch seconds to a date in ``time_zone``, accounting for daylight saving time."""
    utc_timestamp = expr(
        f"TIMESTAMP_NTZ '1970-01-01' + {epoch_seconds} * INTERVAL 1 SECOND"
    )
    return to_date(convert_timezone(lit("UTC"), time_zone, utc_timestamp))
