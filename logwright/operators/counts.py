"""Operators for DataFrames with key columns and a `count` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(counts: DataFrame) -> DataFrame:
    """Sum `count`, grouping by all other columns."""
    return counts.groupBy(*counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )
