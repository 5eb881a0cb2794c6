"""Assertion helpers that compare results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from logwright.sources.tables import SCHEMAS, table_path
from tests.support import plain

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples via Arrow, which, unlike `collect`, supports timestamps in any year."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: Sequence) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [repr(value) for value in floats_last]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_rows(df, result.fetchall())


def assert_converged(points: np.ndarray, centroids) -> float:
    """Assert that one more k-means update would reduce the cost by at most 1%, and return the current cost."""
    distances = plain.squared_distances(points, centroids)
    cost = distances.min(axis=1).sum()
    updated_cost = plain.within_cluster_sum_of_squares(points, distances.argmin(axis=1))
    assert (
        updated_cost >= 0.99 * cost - 1e-9
    ), f"cost {cost} could fall to {updated_cost}"
    return cost
