"""Data quality checks for logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from logwright.functions.log_fields import (
    COMMON_LOG,
    PATTERN_NAMES,
    LogFormat,
    has_match,
    is_valid_request,
    log_field,
)
from logwright.operators.lookup import Lookup
from logwright.operators.parsing import LINE_FIELDS, fill_content_size, parse_lines
from logwright.sources.scratch import materialize


def table_shapes(df: DataFrame, stages: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Compute `stage, n_rows, n_columns, null_rows` for several projections of a DataFrame in a single pass.

    `null_rows` counts the rows in which all of the stage's columns are null.
    """
    shapes = [
        struct(
            lit(stage).alias("stage"),
            count("*").alias("n_rows"),
            lit(len(columns)).alias("n_columns"),
            count_if(
                coalesce(*(column.cast("string") for column in columns)).isNull()
            ).alias("null_rows"),
        )
        for stage, columns in stages.items()
    ]
    return df.agg(array(*shapes).alias("shapes")).select(inline("shapes"))


def log_table_shape(lines: DataFrame) -> DataFrame:
    """Compute `table_shapes` for a log before (`raw`) and after (`parsed`) parsing."""
    return table_shapes(
        lines,
        {"raw": [col("value")], "parsed": [log_field(name) for name in LINE_FIELDS]},
    )


def missing_fields() -> Column:
    """Return the comma-separated names of a parsed line's null fields, or an empty string if there are none."""
    return concat_ws(",", *(when(isnull(name), name) for name in LINE_FIELDS))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return `line_id, value, missing` for lines with at least one missing field."""
    parsed = parse_lines(lines, LINE_FIELDS, keep=["line_id", "value"])
    return parsed.select("line_id", "value", missing_fields().alias("missing")).where(
        col("missing") != ""
    )


def null_profile(parsed: DataFrame) -> DataFrame:
    """Return `field, nulls_before, nulls_after`: null counts per field before and after filling `content_size`."""
    filled = fill_content_size(parsed.withColumn("unfilled", struct(*LINE_FIELDS)))
    null_counts = [
        struct(
            lit(name).alias("field"),
            count_if(isnull(f"unfilled.{name}")).alias("nulls_before"),
            count_if(isnull(name)).alias("nulls_after"),
        )
        for name in LINE_FIELDS
    ]
    return filled.agg(array(*null_counts).alias("profile")).select(inline("profile"))


def parse_coverage(lines: DataFrame, log_format: LogFormat = COMMON_LOG) -> DataFrame:
    """Count the `matched` and `unmatched` lines for each field `pattern`."""
    matches = [
        count_if(has_match(name, "value", log_format)).alias(name)
        for name in PATTERN_NAMES
    ]
    counts = lines.agg(count("*").alias("lines"), *matches).unpivot(
        "lines", PATTERN_NAMES, "pattern", "matched"
    )
    return counts.select(
        "pattern", "matched", (col("lines") - col("matched")).alias("unmatched")
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Return total and invalid line counts and the time range per `file_name`. A null line represents an empty file."""
    parsed = parse_lines(
        lines, ["time", "endpoint", "status"], keep=["file_name", "value"]
    )
    return parsed.groupBy("file_name").agg(
        count("value").alias("n_lines"),
        count_if(col("value").isNotNull() & ~is_valid_request()).alias("unusable"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return `first_line_id, value, copies, n_files` for each duplicated non-empty line.

    Hashes are counted first, so only lines with a duplicate hash are grouped by their full text.
    """
    hashed = lines.where(col("value") != "").withColumn("hash", xxhash64("value"))
    lookup = Lookup(
        materialize(
            hashed.groupBy("hash").count().where(col("count") > 1), "repeated-hashes"
        ),
        "hash",
    )
    per_file = (
        lookup.attach(hashed)
        .where(col("count").isNotNull())
        .groupBy("value", "file_name")
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("copies"))
    )
    per_line = per_file.groupBy("value").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.sum("copies").alias("copies"),
        count("*").alias("n_files"),
    )
    return per_line.where(col("copies") > 1).select(
        "first_line_id", "value", "copies", "n_files"
    )
