"""Check each query that has reference SQL against that SQL, on sample, edge-case and empty tables."""

import inspect

import pytest

from logwright.queries.catalog import discover_all_queries
from tests.support.compare import assert_matches_sql

QUERY_NAME_BY_SQL_CONSTANT = {"STREAMED_PAIR_COUNTS_SQL": "consume_reports_job"}


def queries_with_sql():
    for module in dict.fromkeys(
        map(inspect.getmodule, discover_all_queries().values())
    ):
        for constant, sql in vars(module).items():
            if constant.endswith("_SQL"):
                query_name = QUERY_NAME_BY_SQL_CONSTANT.get(
                    constant, constant.removesuffix("_SQL").lower()
                )
                yield pytest.param(getattr(module, query_name), sql, id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
