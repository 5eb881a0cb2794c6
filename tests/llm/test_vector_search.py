import math

import numpy as np
import pytest

from logwright.llm.bit_slices import BitSlicedBlock
from logwright.llm.vector_search import BitSlicedIndex, quantise
from logwright.sources.literals import create_literal_df
from tests.llm.support import with_placeholder_columns
from tests.support.compare import assert_rows


def brute_force_top_k(vectors, query_id, query, k):
    scores = [
        (sum(a * b for a, b in zip(query, vec, strict=False)), n)
        for n, vec in vectors.items()
        if n != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]


@pytest.mark.parametrize("rows", [1, 5, 64, 65, 700])
@pytest.mark.parametrize("largest", [0, 1, 600, 10**9])
def test_block_top_k_matches_brute_force(rows, largest):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows) - 3
    values = rng.integers(-largest, largest + 1, (rows, 7))
    queries = rng.integers(-largest, largest + 1, (100, 7))
    query_ids = np.arange(100) - 5
    query_indices, result_ids, scores = BitSlicedBlock.of(ids, values).top_rows(
        queries, query_ids, 10
    )
    vectors = dict(zip(ids.tolist(), values.tolist(), strict=True))
    expected = [
        (n, *pair)
        for n in range(100)
        for pair in brute_force_top_k(vectors, query_ids[n], queries[n].tolist(), 10)
    ]
    assert sorted(zip(query_indices, scores, result_ids, strict=True)) == sorted(
        expected
    )


def test_search_handles_edge_case_vectors_across_blocks(spark):
    valid = dict(enumerate(np.random.default_rng(1).normal(size=(90, 5)).tolist()))
    valid |= {n: valid[0] for n in range(100, 140)} | {
        -1: [],
        -2: [0.5],
        -3: [-1e-9] * 8,
        -4: [2e6, 2e6],
    }
    invalid = [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (204, [1e300]),
        (None, [1.0]),
    ]
    df = create_literal_df(
        spark,
        [*valid.items(), (3, valid[3]), *invalid],
        "vec_id long, embedding array<double>",
    )
    vectors_df = quantise(with_placeholder_columns(df, "block", "components", "score"))
    quantised = {n: [math.floor(1024 * x) for x in vec] for n, vec in valid.items()}
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in quantised.items()
        for rank, (score, vec_id) in enumerate(
            brute_force_top_k(quantised, query_id, query, 10), start=1
        )
    ]
    index = BitSlicedIndex.build(vectors_df, block_rows=30)
    assert_rows(index.search(vectors_df, block_rows=50), expected)
    assert index.search(vectors_df.limit(0)).isEmpty()
    assert BitSlicedIndex.build(vectors_df.limit(0)).search(vectors_df).isEmpty()
