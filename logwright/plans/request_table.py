"""Load an archive into a Parquet request table so downstream reports do not need to reparse it."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when, year

from logwright.functions.log_fields import COMMON_LOG, LogFormat, is_valid_request
from logwright.operators.parsing import REQUEST_FIELDS, fill_content_size, parse_lines
from logwright.sources.parquet import overwrite_table

log = logging.getLogger(__name__)


class LoadedLog(NamedTuple):
    """The stored `requests` with their `year`, and the `quarantine` of invalid lines as `line_id, value`."""

    requests: DataFrame
    quarantine: DataFrame


def load_request_table(
    lines: DataFrame, output_path: str, log_format: LogFormat = COMMON_LOG
) -> LoadedLog:
    """Store the usable lines in `<output>/log/part=requests/year=N` and all others in `<output>/log/part=quarantine`.

    One write fills both, so the lines are parsed once, and a second run replaces the two parts together.
    """
    parsed = fill_content_size(
        parse_lines(lines, keep=["line_id", "value"], log_format=log_format)
    )
    routed = parsed.withColumns(
        {
            "value": when(~is_valid_request(), col("value")),
            "part": when(is_valid_request(), "requests").otherwise("quarantine"),
            "year": when(is_valid_request(), year("time")),
        }
    )
    # Rebalance so late-arriving lines do not create a small file per input split in every year. Large years are split.
    stored = overwrite_table(
        routed.hint("rebalance", "part", "year"), output_path, "log", "part", "year"
    )

    is_request = col("part") == "requests"
    n_requests, n_quarantined = stored.agg(
        count_if(is_request), count_if(~is_request)
    ).first()
    n_lines = lines.count()
    if n_requests + n_quarantined != n_lines:
        raise RuntimeError(
            f"Stored {n_requests} and set aside {n_quarantined} lines, but the input has {n_lines}"
        )
    log.info("Stored %d requests and set aside %d lines", n_requests, n_quarantined)
    return LoadedLog(
        stored.where(is_request).select("line_id", *REQUEST_FIELDS, "year"),
        stored.where(~is_request).select("line_id", "value"),
    )
