"""Queries for the endpoint/weekday report and the yearly 404 report."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import summary
from logwright.plans.endpoint_report import EndpointReport
from logwright.plans.log_summary import save_endpoint_weekday_report
from logwright.queries import sql
from logwright.queries.inputs import read_access_not_found, read_access_requests
from logwright.sources.scratch import new_scratch_path
from logwright.sources.tables import read_table


def _pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.endpoint_weekday_counts(
        read_access_requests(spark, data_dir, "time", "endpoint")
    )


def endpoint_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request counts per endpoint and weekday in descending order and read them back."""
    lines = read_table(spark, data_dir, "access_log")
    return save_endpoint_weekday_report(
        lines, new_scratch_path(spark, "endpoint-weekday")
    )


ENDPOINT_WEEKDAY_COUNTS_SQL = sql.pair_counts(sql.ACCESS_REQUESTS)


def busiest_endpoint_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint/weekday pair with the most requests overall."""
    return summary.busiest_pairs(_pair_counts(spark, data_dir))


BUSIEST_ENDPOINT_WEEKDAY_SQL = (
    f"{ENDPOINT_WEEKDAY_COUNTS_SQL} ORDER BY count DESC, endpoint, weekday LIMIT 1"
)


def busiest_endpoint_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested endpoint for each day of the week."""
    return summary.top_pair_per_group(_pair_counts(spark, data_dir), "weekday")


BUSIEST_ENDPOINT_PER_WEEKDAY_SQL = f"""
    SELECT * FROM ({ENDPOINT_WEEKDAY_COUNTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY weekday ORDER BY count DESC, endpoint) = 1"""


def fewest_not_found_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 years with the fewest 404 responses."""
    return summary.fewest_not_found_years(
        summary.not_found_year_counts(read_access_not_found(spark, data_dir, "time"))
    )


FEWEST_NOT_FOUND_YEARS_SQL = sql.fewest_not_found_years(sql.ACCESS_REQUESTS)


def merge_endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the endpoint report for the archived log, merge in the shipped log files and return the result."""
    report = EndpointReport(spark, new_scratch_path(spark, "endpoint-report"))
    report.store_archive(read_table(spark, data_dir, "access_log"))
    report.merge_files(read_table(spark, data_dir, "log_files"))
    return report.read()
