"""Date and time arithmetic on timestamps without a time zone (`TIMESTAMP_NTZ`).

`date_format`, `date_trunc` and `unix_timestamp` convert through the session time zone and shift timestamps that fall in
a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    elt,
    expr,
    floor,
    inline,
    lit,
    struct,
    substring,
    trunc,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Ordered to match `dayofweek`, where Sunday = 1.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def weekday_name(weekday_number: Column) -> Column:
    """Return the full English weekday name for a `dayofweek` value."""
    return elt(weekday_number, *map(lit, WEEKDAYS))


def calendar_date(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time).cast("date")


def month_start(time: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(calendar_date(time), "month")


def month_label(date: str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(col(date).cast("string"), 1, 7)


def to_epoch_seconds(time: str) -> Column:
    """Convert a timestamp to seconds since 1970-01-01, without time zone conversion."""
    return (col(time) - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a `TIMESTAMP_NTZ`. Inverse of `to_epoch_seconds`."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def hour_start(time: str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_seconds(
        floor(to_epoch_seconds(time) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def explode_rollup_periods(date: str) -> Column:
    """Explode a date into four `(level, period)` rows, one per rollup level: `date`, `month`, `year` and `all`."""
    date_str = col(date).cast("string")
    periods = {
        "date": date_str,
        "month": month_label(date),
        "year": substring(date_str, 1, 4),
        "all": lit("all"),
    }
    rows = [
        struct(lit(level).alias("level"), period.alias("period"))
        for level, period in periods.items()
    ]
    return inline(array(*rows))
