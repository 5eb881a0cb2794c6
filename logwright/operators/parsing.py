"""Parse raw log lines into typed requests. These operators support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    dayofweek,
    get,
    hour,
    lit,
    year,
)

from logwright.functions.calendar import weekday_name
from logwright.functions.log_fields import (
    COMMON_LOG,
    NOT_FOUND,
    REQUEST_GROUPS,
    LogFormat,
    is_not_ok,
    log_field,
    request_parts,
    parse_timestamp_ntz,
)
from logwright.functions.rows import pushdown_barrier

# LINE_FIELDS mirrors the log line. Reports use REQUEST_FIELDS, where the parsed `time` replaces the raw `timestamp`.
LINE_FIELDS = (
    "host",
    "timestamp",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
)
REQUEST_FIELDS = (
    "host",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
    "time",
)


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str] = REQUEST_FIELDS,
    keep: Sequence[str] = (),
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Parse `fields` from `value` and pass through the `keep` columns.

    Unparseable fields are null and no rows are dropped. Regex matching dominates the cost of a report, so request
    only the fields you need.
    """
    source_fields = ["timestamp" if name == "time" else name for name in fields]
    columns = {name: log_field(name, "value", log_format) for name in source_fields}
    if REQUEST_GROUPS.keys() <= columns.keys():
        lines = lines.withColumn("request_parts", request_parts("value", log_format))
        columns |= {
            name: get("request_parts", index)
            for index, name in enumerate(REQUEST_GROUPS)
        }
    parsed = lines.select(
        *keep, *(column.alias(name) for name, column in columns.items())
    )
    if "time" in fields:
        parsed = parsed.withColumn("time", parse_timestamp_ntz("timestamp"))
    return parsed.select(*keep, pushdown_barrier(*fields))


def parse_not_ok(
    lines: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return `fields` and `status` for non-200 responses. Filters on status before parsing the other fields."""
    not_ok = filter_not_ok(parse_lines(lines, ["status"], keep=lines.columns))
    return parse_lines(not_ok, fields, keep=[*keep, "status"]).select(
        *keep, *fields, "status"
    )


def parse_not_found(
    lines: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Return `fields` and `status` for 404s. A substring prefilter avoids regex matching on most other lines."""
    candidates = lines.where(col("value").contains(str(NOT_FOUND)))
    return filter_status(
        parse_lines(candidates, [*fields, "status"], keep, log_format), NOT_FOUND
    )


def first_lines(lines: DataFrame, n: int = 15) -> DataFrame:
    """Return the first `n` lines by `line_id` with their parsed fields."""
    head = (
        lines.orderBy("line_id").limit(n).select(pushdown_barrier("line_id", "value"))
    )
    return parse_lines(head, keep=head.columns)


def with_calendar(requests: DataFrame) -> DataFrame:
    """Add `year`, `day` of the month, `hour`, `weekday_number` (Sunday is 1) and `weekday`."""
    return requests.withColumns(
        {
            "year": year("time"),
            "day": dayofmonth("time"),
            "hour": hour("time"),
            "weekday_number": dayofweek("time"),
            "weekday": weekday_name(dayofweek("time")),
        }
    )


def fill_content_size(requests: DataFrame, fill_value: int = 0) -> DataFrame:
    """Fill null `content_size` values. Servers log `-` for a response without a body."""
    return requests.withColumn(
        "content_size", coalesce("content_size", lit(fill_value))
    )


def drop_missing_fields(requests: DataFrame, *fields: str) -> DataFrame:
    """Drop rows with a null in any of the given fields."""
    return requests.where(" AND ".join(f"`{name}` IS NOT NULL" for name in fields))


def filter_status(requests: DataFrame, status: int = NOT_FOUND) -> DataFrame:
    """Return requests with the given status code."""
    return requests.where(col("status") == status)


def filter_not_ok(requests: DataFrame) -> DataFrame:
    """Return requests with a non-null status other than 200."""
    return requests.where(is_not_ok())
