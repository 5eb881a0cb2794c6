"""Full access log analysis: data quality checks and all size, status, host, endpoint and 404 reports."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    explode,
    grouping,
    hour,
    inline,
    isnull,
    lit,
    map_from_arrays,
    shiftleft,
    struct,
    try_divide,
    var_pop,
    when,
)

from logwright.functions.log_fields import (
    COMMON_LOG,
    NOT_FOUND,
    LogFormat,
    is_not_found,
    is_not_ok,
)
from logwright.operators import quality
from logwright.operators.parsing import (
    LINE_FIELDS,
    fill_content_size,
    parse_lines,
    drop_missing_fields,
)
from logwright.operators.ranking import top_rows_per_group
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import save_table
from logwright.sources.scratch import materialize
from logwright.sources.text_files import read_lines

log = logging.getLogger(__name__)

# Report name -> (field to rank, count column to sort by, row limit).
_RANKINGS = {
    "top_hosts": ("host", "requests", 10),
    "not_found_hosts": ("host", "not_found", 20),
    "top_endpoints": ("endpoint", "requests", 20),
    "error_endpoints": ("endpoint", "not_ok", 10),
    "not_found_endpoints": ("endpoint", "not_found", 20),
}
_COUNTS = ("requests", "not_ok", "not_found")
_NULL_LINE_BIT = len(LINE_FIELDS)


class LogAnalysis(NamedTuple):
    """All `reports` as `report, label, value` rows, plus data quality metrics."""

    reports: DataFrame
    null_profile: DataFrame
    null_lines: int
    malformed_lines: int


class MalformedLines(NamedTuple):
    """Lines with at least one missing field, and their count."""

    lines: DataFrame
    total: int


def analyse_log(
    spark: SparkSession, paths: str | Sequence[str], log_format: LogFormat = COMMON_LOG
) -> LogAnalysis:
    """Aggregate plain or gzip log files over three grouping sets in one pass and derive every report from the result.

    Text files store null lines as empty lines, so `null_lines` counts empty lines.
    """
    aggregates = materialize(
        aggregate_log_lines(read_lines(spark, paths), log_format), "tallies"
    )
    status_rows, hour_rows, null_mask_rows = _collect_small_aggregates(aggregates)

    def count_matching_lines(mask: int) -> int:
        return sum(row.requests for row in null_mask_rows if row.gaps & mask)

    n_lines = sum(row.requests for row in null_mask_rows)
    null_lines = count_matching_lines(1 << _NULL_LINE_BIT)
    malformed_lines = count_matching_lines(~0)
    log.info(
        "Read %d lines, of which %d are null and %d lack a field",
        n_lines,
        null_lines,
        malformed_lines,
    )
    null_counts = {
        name: count_matching_lines(1 << bit) for bit, name in enumerate(LINE_FIELDS)
    }
    null_profile = [
        (name, count, 0 if name == "content_size" else count)
        for name, count in null_counts.items()
    ]
    for row in null_profile:
        log.info("%s is missing in %d lines, and in %d once sizes are filled", *row)

    not_found = sum(row.requests for row in status_rows if row.status == NOT_FOUND)
    small_reports = {
        "nulls": null_counts,
        "size": _size_statistics(status_rows),
        "totals": {
            "lines": n_lines,
            "statuses": len(status_rows),
            "not_found": not_found,
        },
        "status": {
            "null" if row.status is None else row.status: row.requests
            for row in status_rows
        },
        "not_found_hours": {
            row.hour: row.not_found
            for row in hour_rows
            if row.hour is not None and row.not_found
        },
    }
    rows = [
        (report, str(label), None if value is None else float(value))
        for report, values in small_reports.items()
        for label, value in values.items()
    ]
    reports = create_literal_df(
        spark, rows, "report string, label string, value double"
    ).coalesce(1)
    return LogAnalysis(
        reports.union(_build_rankings(aggregates)).union(_host_counts(aggregates)),
        create_literal_df(
            spark, null_profile, "field string, nulls_before bigint, nulls_after bigint"
        ),
        null_lines,
        malformed_lines,
    )


def aggregate_log_lines(
    lines: DataFrame, log_format: LogFormat = COMMON_LOG
) -> DataFrame:
    """Compute counts and size statistics by host and day, by endpoint, and by status, hour and `gaps`, in one table.

    `gaps` is a bitmask with a bit per missing field and one for an empty line. It is null in the first two groupings.
    """
    flagged = lines.withColumn("is_null_line", col("value") == "")
    parsed = parse_lines(
        flagged, [*LINE_FIELDS, "time"], keep=["is_null_line"], log_format=log_format
    )
    null_flags = [*map(isnull, LINE_FIELDS), col("is_null_line")]
    mask = sum(shiftleft(flag.cast("int"), bit) for bit, flag in enumerate(null_flags))
    keyed = fill_content_size(
        parsed.withColumns(
            {"day": dayofmonth("time"), "hour": hour("time"), "gaps": mask}
        )
    )
    grouping_sets = [("host", "day"), ("endpoint",), ("status", "hour", "gaps")]
    return keyed.groupingSets(
        grouping_sets, *(name for keys in grouping_sets for name in keys)
    ).agg(
        F.count("*").alias("requests"),
        count_if(is_not_ok()).alias("not_ok"),
        count_if(is_not_found()).alias("not_found"),
        F.min("content_size").alias("least"),
        F.max("content_size").alias("greatest"),
        avg("content_size").alias("mean"),
        var_pop("content_size").alias("variance"),
    )


def _count_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]


def _collect_small_aggregates(aggregates: DataFrame) -> list[list[Row]]:
    """Collect the totals by status, by hour and by `gaps` to the driver (at most 1001, 25 and 256 rows).

    Sizes are summed as deviations from one group's mean to avoid catastrophic cancellation on large, similar values.
    """
    groups = drop_missing_fields(aggregates, "gaps")
    keys = ("status", "hour", "gaps")
    reference_mean = next(
        (row.mean for row in groups.orderBy(desc("requests")).select("mean").take(1)),
        0.0,
    )
    deviation = col("mean") - reference_mean
    totals = groups.groupingSets([[key] for key in keys], *keys).agg(
        *_count_sum_exprs(),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.sum(col("requests") * col("mean")).alias("bytes"),
        F.sum(col("requests") * deviation).alias("deviations"),
        F.sum(col("requests") * (col("variance") + deviation**2)).alias("squares"),
        array(*map(grouping, keys)).alias("summed_over"),
    )
    rows = totals.collect()
    return [
        [row for row in rows if not row.summed_over[index]]
        for index in range(len(keys))
    ]


def _size_statistics(status_rows: Sequence[Row]) -> dict[str, float | None]:
    count, total, sum_deviations, sum_squares = (
        sum(row[name] for row in status_rows)
        for name in ("requests", "bytes", "deviations", "squares")
    )
    return {
        "count": count,
        "mean": total / count if count else None,
        "stddev": (
            math.sqrt(max(sum_squares - sum_deviations**2 / count, 0) / (count - 1))
            if count > 1
            else None
        ),
        "min": min((row.least for row in status_rows), default=None),
        "max": max((row.greatest for row in status_rows), default=None),
    }


def _report_struct(report: str, label: Column, value: Column) -> Column:
    return struct(
        lit(report).alias("report"),
        label.cast("string").alias("label"),
        value.alias("value"),
    )


def _build_rankings(aggregates: DataFrame) -> DataFrame:
    totals = aggregates.groupBy("host", "endpoint").agg(*_count_sum_exprs())
    entries = [
        _report_struct(report, col(field), col(metric))
        for report, (field, metric, _) in _RANKINGS.items()
    ]
    candidates = drop_missing_fields(
        totals.select(inline(array(*entries))), "label"
    ).where(col("value") > 0)
    limits = {report: limit for report, (_, _, limit) in _RANKINGS.items()}
    ranked = top_rows_per_group(
        candidates, ["report"], [desc("value"), "label"], max(limits.values())
    )
    limit = map_from_arrays(lit(list(limits)), lit(list(limits.values())))[
        col("report")
    ]
    return ranked.where(col("rank") <= limit).drop("rank")


def _host_counts(aggregates: DataFrame) -> DataFrame:
    """Compute overall and daily distinct hosts, and daily requests per host. Day 0 is a sentinel for the whole log."""
    host_days = aggregates.select(
        "host", "requests", explode(array("day", lit(0))).alias("day")
    )
    sentinel_row = create_literal_df(
        aggregates.sparkSession, [(None, 0, 0)], host_days.schema.simpleString()
    )
    totals = drop_missing_fields(host_days, "day").union(sentinel_row).groupBy("day")
    totals = totals.agg(
        count_distinct("host").alias("hosts"), F.sum("requests").alias("requests")
    )
    day = col("day")
    hosts = col("hosts").cast("double")
    daily = array(
        _report_struct("daily_hosts", day, hosts),
        _report_struct("daily_average", day, try_divide("requests", hosts)),
    )
    overall = array(_report_struct("totals", lit("hosts"), hosts))
    return totals.select(inline(when(day == 0, overall).when(hosts > 0, daily)))


def save_malformed_lines(lines: DataFrame, output_path: str) -> MalformedLines:
    """Save lines with missing fields as `line_id, value` for inspection and return them with their count."""
    saved = save_table(quality.malformed_lines(lines), output_path)
    total = saved.count()
    log.info("%d lines lack at least one field", total)
    return MalformedLines(saved, total)
