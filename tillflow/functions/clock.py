"""Date, hour and age expressions, all independent of the session time zone and the system clock."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

HOURS_OF_DAY = [f"{hour:02d}" for hour in range(24)]

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def period_index(epoch_time: Column, window_size: int) -> Column:
    """Return the index of the tumbling window containing ``epoch_time``. Both arguments must use the same unit."""
    return floor(epoch_time / window_size)


def _to_local_epoch_ms(epoch_ms: Column, zone: str | Column | None) -> Column:
    if zone is None:
        return epoch_ms
    return unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), zone))


def epoch_ms_to_date(epoch_ms: Column, zone: str | Column | None = None) -> Column:
    """Convert epoch milliseconds to a date in ``zone`` (UTC by default)."""
    return date_from_unix_date(
        period_index(_to_local_epoch_ms(epoch_ms, zone), DAY_MS).cast("int")
    )


def epoch_ms_to_hour(epoch_ms: Column, zone: str | Column | None = None) -> Column:
    """Convert epoch milliseconds to a two-digit hour in ``zone`` (UTC by default)."""
    hour = pmod(period_index(_to_local_epoch_ms(epoch_ms, zone), HOUR_MS), lit(24))
    return lpad(hour.cast("string"), 2, "0")


def with_date_hour(logs: DataFrame, zone: str | Column | None = None) -> DataFrame:
    """Add ``log_date`` and ``log_hour`` to rows whose ``ts`` is in epoch milliseconds."""
    return logs.withColumns(
        {
            "log_date": epoch_ms_to_date(col("ts"), zone),
            "log_hour": epoch_ms_to_hour(col("ts"), zone),
        }
    )


def arrival_ms() -> Column:
    """Return a message's arrival time in whole epoch milliseconds."""
    return unix_millis("arrival_ts")


def arrival_date() -> Column:
    """Return a message's arrival date in UTC."""
    return epoch_ms_to_date(arrival_ms())


def arrived_outside(days: Collection[date]) -> Column:
    """Build a predicate excluding the given UTC arrival dates, using timestamp ranges to allow Parquet pushdown."""
    starts = {datetime.combine(day, time(), UTC) for day in days}
    ends = {start + timedelta(days=1) for start in starts}
    predicate = lit(True)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        predicate &= (col("arrival_ts") < start) | (col("arrival_ts") >= end)
    return predicate


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check that a timestamp is non-null and falls within years 1 to 9999 in every time zone."""
    return epoch_ms.isNotNull() & epoch_ms.between(
        -719_160 * DAY_MS, 2_932_894 * DAY_MS
    )


def real_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp as UTC, returning null for other formats and invalid values."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), timestamp)


def age_years(birthday: Column, as_of: Column) -> Column:
    """Calculate age by the shop's business rule: elapsed days divided by 365, truncated toward zero."""
    return (datediff(as_of, birthday) / 365).cast("int")
