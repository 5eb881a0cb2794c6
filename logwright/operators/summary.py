"""Summary reports: the most requested (endpoint, weekday) pairs and the years with the fewest 404 responses.

Counting and ranking are separate steps because counts can be merged across batches and rankings cannot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, dayofweek, explode, when, year

from logwright.functions.calendar import weekday_name
from logwright.functions.log_fields import is_not_found
from logwright.operators.parsing import filter_status, drop_missing_fields
from logwright.operators.ranking import (
    Order,
    count_desc_order,
    top_rows,
    top_rows_per_group,
)

ENDPOINT_WEEKDAY = "endpoint_weekday"
NOT_FOUND_YEARS = "not_found_years"

SUMMARY_FIELDS = ("time", "endpoint", "status")
PAIR_SCHEMA = "weekday string, endpoint string, count bigint"
YEAR_SCHEMA = "year int, count bigint, rank int"
COUNTS_SCHEMA = "report string, weekday string, endpoint string, year int, count bigint"
SUMMARY_SCHEMA = (
    "report string, rank int, weekday string, endpoint string, year int, count bigint"
)

REPORT_ROWS = 10
YEAR_COUNT_ORDER = ("count", "year")


def pair_count_order() -> Order:
    """Return the sort order for pair counts: `count` descending, then `endpoint` and `weekday`."""
    return count_desc_order("endpoint", "weekday")


def endpoint_weekday_counts(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count requests per `weekday` and `endpoint`, also grouping by the `by` columns."""
    pairs = drop_missing_fields(requests, "endpoint", "time").groupBy(
        *by, dayofweek("time").alias("weekday"), "endpoint"
    )
    return pairs.count().withColumn("weekday", weekday_name(col("weekday")))


def not_found_year_counts(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count 404 responses per `year`, also grouping by the `by` columns. Years without a 404 are omitted."""
    return (
        drop_missing_fields(filter_status(requests), "time")
        .groupBy(*by, year("time").alias("year"))
        .count()
    )


def sort_pair_counts(pair_counts: DataFrame) -> DataFrame:
    """Sort pairs by descending count. The tie-breakers also prevent partition skew when many counts are equal."""
    return pair_counts.orderBy(*pair_count_order())


def busiest_pairs(pair_counts: DataFrame, n: int = 1) -> DataFrame:
    """Return the `n` (endpoint, weekday) pairs with the most requests."""
    return sort_pair_counts(pair_counts).limit(n)


def top_pair_per_group(pair_counts: DataFrame, group_col: str) -> DataFrame:
    """Return the top pair for each value of `group_col`, e.g. the most requested endpoint per `weekday`."""
    return top_rows_per_group(pair_counts, [group_col], pair_count_order(), 1).drop(
        "rank"
    )


def fewest_not_found_years(year_counts: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """Return `year, count, rank` for the `n` years with the fewest 404 responses, excluding years with none."""
    return top_rows(year_counts, YEAR_COUNT_ORDER, n)


def summary_counts(requests: DataFrame, *extra_reports: Column) -> DataFrame:
    """Compute `report, weekday, endpoint, year, count` for both reports in a single aggregation.

    This scans batch input only once and respects the streaming limit of one aggregation. Keys that a report does not
    use are null. Each `extra_reports` expression names an additional report, without grouping keys, that a request
    counts towards.
    """
    has_time = col("time").isNotNull()
    reports = array(
        when(has_time & col("endpoint").isNotNull(), ENDPOINT_WEEKDAY),
        when(has_time & is_not_found(), NOT_FOUND_YEARS),
        *extra_reports,
    )
    exploded = drop_missing_fields(
        requests.withColumn("report", explode(reports)), "report"
    )
    is_pair = col("report") == ENDPOINT_WEEKDAY
    return exploded.groupBy(
        "report",
        when(is_pair, weekday_name(dayofweek("time"))).alias("weekday"),
        when(is_pair, col("endpoint")).alias("endpoint"),
        when(col("report") == NOT_FOUND_YEARS, year("time")).alias("year"),
    ).count()


def extract_pair_counts(counts: DataFrame) -> DataFrame:
    """Extract the `endpoint_weekday_counts` rows from the output of `summary_counts`."""
    return counts.where(col("report") == ENDPOINT_WEEKDAY).select(
        "weekday", "endpoint", "count"
    )


def extract_year_counts(counts: DataFrame) -> DataFrame:
    """Extract the `not_found_year_counts` rows from the output of `summary_counts`."""
    return counts.where(col("report") == NOT_FOUND_YEARS).select("year", "count")


def rank_summary(
    counts: DataFrame, pairs: int = REPORT_ROWS, years: int = REPORT_ROWS
) -> DataFrame:
    """Rank the output of `summary_counts` and return both reports as one DataFrame with `SUMMARY_SCHEMA`."""
    is_pair = col("report") == ENDPOINT_WEEKDAY
    order = [
        when(is_pair, -col("count")).otherwise(col("count")),
        "endpoint",
        "weekday",
        "year",
    ]
    ranked = top_rows_per_group(counts, ["report"], order, max(pairs, years))
    report_rows = ranked.where(col("rank") <= when(is_pair, pairs).otherwise(years))
    return report_rows.select("report", "rank", "weekday", "endpoint", "year", "count")
