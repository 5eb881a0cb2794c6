"""Roll up traffic over a site's directory hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    substring_index,
    when,
)

from logwright.functions.log_fields import is_not_found
from logwright.operators.sizes import total_bytes


def _count_slashes(column: str) -> Column:
    return length(column) - length(replace(column, lit("/")))


def directory_traffic(requests: DataFrame) -> DataFrame:
    """Return `depth`, total and direct requests, distinct paths and hosts, 404s and bytes for each `directory`.

    A request counts towards every prefix of its path that ends in a slash. The path is the endpoint without its query
    string and must start with a slash. Requests are pre-aggregated by path and by (host, deepest directory) before
    being exploded to the ancestor directories.
    """
    path = substring_index("endpoint", "?", 1)
    with_path = requests.withColumn("path", path).where(col("path").startswith("/"))
    with_path = with_path.withColumn("deepest", regexp_extract("path", r"(?s)\A.*/", 0))
    counts = with_path.groupingSets(
        [["deepest", "path"], ["deepest", "host"]], "deepest", "path", "host"
    ).agg(
        count("*").alias("requests"),
        count_if(is_not_found()).alias("not_found"),
        total_bytes().alias("total_bytes"),
    )

    is_path = col("path").isNotNull()
    levels = _count_slashes("deepest")
    exploded = (
        counts.where(is_path | col("host").isNotNull())
        .withColumn("level", explode(sequence(lit(1), levels)))
        .select(
            expr("substring_index(deepest, '/', level) || '/'").alias("directory"),
            "host",
            when(is_path, col("requests")).alias("requests"),
            when(is_path & (col("level") == levels), col("requests"))
            .otherwise(0)
            .alias("direct_requests"),
            is_path.cast("int").alias("paths"),
            *(
                when(is_path, col(name)).alias(name)
                for name in ("not_found", "total_bytes")
            ),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in exploded.columns[2:]]
    by_directory = (
        exploded.groupBy("directory", "host").agg(*sum_exprs).groupBy("directory")
    )
    depth = (_count_slashes("directory") - 1).alias("depth")
    return by_directory.agg(
        depth, *sum_exprs[:3], count("host").alias("hosts"), *sum_exprs[3:]
    )
