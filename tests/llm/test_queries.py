import math

import duckdb
import pytest

from logwright.llm import queries
from logwright.llm.__main__ import main
from logwright.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    vectors = [(n * 25, [n % 3 - 1.0, n % 5 / 7]) for n in range(-8, 30)]
    vectors += [(1000, None), (1, [None, 1]), (2, [math.inf, 0])]
    pages = [
        (n, text and text[:20], text) for n, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), embeddings=vectors, pages=pages)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["archived_pages", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, request, corpus, query, sql):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result_df = query(spark, data_dir)
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_resharding_empty_table_returns_no_rows(spark, empty_corpus):
    assert queries.resharded_documents(spark, empty_corpus).isEmpty()


def test_cli_saves_query_result(spark, odd_corpus, output):
    main(["page_texts", odd_corpus, "--save", output])
    assert spark.read.parquet(output).count() == 3 * len(EDGE_CASE_TEXTS)
