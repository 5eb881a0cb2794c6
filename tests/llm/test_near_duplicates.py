import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logwright.llm import bagminhash, near_duplicates, queries
from logwright.llm.components import compose_label_mappings, connected_components
from logwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from logwright.llm.shingles import Bags
from logwright.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_relabelled_rows,
    documents,
    mutate_text,
    make_near_duplicates,
    prose,
    read_stored_rows,
    with_placeholder_columns,
)
from tests.support.compare import assert_rows


def reference_shingle_counts(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [(node, min(component)) for node, component in components.items()]


def reference_duplicate_clusters(texts):
    bags = {doc_id: reference_shingle_counts(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * (bags[a] & bags[b]).total() >= 4 * (bags[a].total() + bags[b].total())
    ]
    return reference_connected_components(texts, edges)


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (30, 3), (30, 1000), (5, 10**9), (3000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    rng = np.random.default_rng(heaviest)
    weights = rng.integers(elements == 1, heaviest + 1, (2, elements))
    bag_ids, item_ids = np.nonzero(weights)
    signatures = bagminhash.compute_signatures(
        bag_ids, item_ids.astype(np.uint64), weights[bag_ids, item_ids], 2, 20_000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signatures_are_independent_of_batching_and_horizon_margin(monkeypatch):
    texts = [*EDGE_CASE_TEXTS, prose(1, 300), "again and " * 500]
    batched = bagminhash.compute_signatures(
        *Bags.of(pa.array(texts), 5).weighted(), len(texts), 64
    )
    monkeypatch.setattr(bagminhash, "_HORIZON_MARGIN", -3.5)
    unbatched = [
        bagminhash.compute_signatures(
            *Bags.of(pa.array([text], pa.string()), 5).weighted(), 1, 64
        )
        for text in texts
    ]
    assert np.isfinite(batched).all() and np.array_equal(batched, np.vstack(unbatched))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(300)),
        *((2000, leaf) for leaf in range(1000, 1500)),
    ]
    edges += [(-rng.randrange(1, 200), -rng.randrange(1, 200)) for _ in range(150)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize("partner_growth", [2, 16])
def test_duplicate_clusters_match_all_pairs_reference(
    spark, monkeypatch, partner_growth
):
    monkeypatch.setattr(near_duplicates, "_PARTNER_GROWTH", partner_growth)
    rng = random.Random(2)
    words = prose(3, 700).split()
    passages = [prose(50 + n, 15) for n in range(24)]
    texts = [mutate_text(prose(1, 200), seed % 8, seed) for seed in range(60)]
    texts += [mutate_text(prose(2, 200), 2 + seed % 3, seed) for seed in range(60)]
    texts += [
        " ".join(words[start : start + 200]) for start in rng.sample(range(500), 45)
    ]
    texts += [
        f"{prose(4, 150)} {prose(100 + seed, rng.randrange(10, 60))}"
        for seed in range(60)
    ]
    texts += [
        " ".join(rng.choice(passages[n : n + 2]) for n in range(0, 24, 2))
        for _ in range(150)
    ]
    texts += [f"{prose(5, 10)} " * repeats for repeats in (1, 2, 10, 12, 30)]
    texts += [prose(6, 44), prose(6, 54), prose(7, 43), prose(7, 54)]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    assert_rows(
        duplicate_classes(documents(spark, texts_by_id.items())),
        reference_duplicate_clusters(texts_by_id),
    )


def test_relabelling_is_bounded_for_large_cluster(spark, monkeypatch):
    texts = make_near_duplicates(80)
    relabel_count = count_relabelled_rows(spark, monkeypatch)
    assert_rows(
        duplicate_classes(documents(spark, texts.items())),
        reference_duplicate_clusters(texts),
    )
    assert (
        len(texts) <= relabel_count.value <= 3 * SimilarityConfig().bands * len(texts)
    )


def test_composed_label_mappings_match_sequential_application(spark):
    mappings = [
        [(9, 7), (8, 2)],
        [(7, 5), (5, 5), (6, 5), (8, 1)],
        [],
        [(5, 3), (4, 3)],
    ]
    labels_df = compose_label_mappings(
        [create_literal_df(spark, rows, "node long, label long") for rows in mappings]
    )
    assert_rows(labels_df, [(9, 3), (8, 2), (7, 3), (6, 3), (5, 3), (4, 3)])


def test_prefix_filter_keeps_only_entries_with_cross_class_candidates(spark):
    cluster = [
        (shingle, doc_id, 0, 90, 85) for shingle in (1, 2, 3) for doc_id in range(20)
    ]
    below_threshold = [
        (shingle, doc_id, doc_id, 90, 79)
        for shingle in (2, 3)
        for doc_id in range(20, 40)
    ]
    at_threshold = (3, 40, 40, 90, 80)
    schema = "shingle long, doc_id long, class_id long, size int, rest int"
    prefixes_df = create_literal_df(
        spark, [*cluster, *below_threshold, at_threshold], schema
    )
    expected = [
        *((*entry, True) for entry in cluster if entry[0] == 3),
        (*at_threshold, False),
    ]
    assert_rows(
        near_duplicates._filter_cross_class_prefixes(prefixes_df, SimilarityConfig()),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = prose(1, 150_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (10, " X\n"), (11, "x y")]
    rows += [(12, long_text), (13, mutate_text(long_text, 900, 1))]
    extra_columns = ["class_id", "size", "bucket", "count", "possible"]
    docs_df = with_placeholder_columns(
        documents(spark, [*rows, (None, "x"), (None, "x")]), *extra_columns
    )
    expected = [(doc_id, dict(rows)[doc_id]) for doc_id in (0, 3, 4, 5, 6, 11, 12)] + [
        (None, "x")
    ] * 2
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, *["own"] * len(extra_columns)) for row in expected],
    )


def test_empty_input_returns_no_clusters(spark):
    assert duplicate_classes(documents(spark, [])).isEmpty()


def test_sample_document_clusters_match_reference(spark, sample_data):
    expected = reference_duplicate_clusters(
        dict(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    )
    assert_rows(
        queries.near_duplicate_classes(spark, sample_data),
        [(*row, row[0] == row[1]) for row in expected],
    )
