import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from logwright.llm import queries
from logwright.llm.arrays import lengths_to_offsets
from logwright.llm.hmm import HiddenMarkovModel
from logwright.llm.language_model import expected_counts, train_language_model
from logwright.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_placeholder_columns,
)

RANDOM = np.random.default_rng(5)
HMM = HiddenMarkovModel(
    RANDOM.dirichlet([1] * 3),
    RANDOM.dirichlet([1] * 3, 3),
    RANDOM.dirichlet([1] * 4, 3).T,
)
SEQUENCES = [[0], [3, 1, 1, 2, 0], [2, 2], [1, 0, 3, 3, 3], [2, 1, 0]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)


def reference_tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def path_probabilities(sequence):
    return {
        path: np.prod(
            [
                HMM.start[path[0]],
                *HMM.transitions[path[:-1], path[1:]],
                *HMM.emissions[sequence, path],
            ]
        )
        for path in itertools.product(range(3), repeat=len(sequence))
    }


def assert_unigram_columns(row, text, counts):
    tokens = reference_tokens(text)
    total = counts.total()
    assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
    assert row.n_known == sum(token in counts for token in tokens)
    assert row.base_score == pytest.approx(
        sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
    )


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(path_probabilities(sequence).values())) for sequence in SEQUENCES
    ]
    assert HMM.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("segment", [1, 2, 3, 4])
def test_segmentation_preserves_likelihoods_and_expected_counts(segment):
    assert HMM.log10_likelihoods(*FLAT_SEQUENCES, segment) == pytest.approx(
        HMM.log10_likelihoods(*FLAT_SEQUENCES), rel=1e-12
    )
    assert HMM.expected_counts(*FLAT_SEQUENCES, segment) == pytest.approx(
        HMM.expected_counts(*FLAT_SEQUENCES), rel=1e-12
    )


@pytest.mark.parametrize("change", [0.2, 1e-3, 1e-12])
def test_sticky_hmm_counts_one_start_and_all_transitions_in_long_sequences(change):
    sticky_hmm = HiddenMarkovModel(
        HMM.start, (1 - 3 * change) * np.eye(3) + change, HMM.emissions
    )
    lengths = [20_000, 0, 1024, 1025, 7]
    sequences = np.repeat(np.random.default_rng(1).integers(0, 4, 80), 300)[
        : sum(lengths)
    ], lengths_to_offsets(lengths)
    counts = sticky_hmm.in_single_precision().expected_counts(*sequences)
    assert (counts[0].sum(), counts[1:4].sum()) == pytest.approx(
        (4, sum(lengths) - 4), rel=1e-4
    )
    assert counts == pytest.approx(
        sticky_hmm.expected_counts(*sequences, max(lengths)), rel=1e-3, abs=1e-4
    )
    assert sticky_hmm.log10_likelihoods(*sequences) == pytest.approx(
        sticky_hmm.log10_likelihoods(*sequences, max(lengths))
    )


def test_expected_counts_across_partitions_match_brute_force(spark):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        path_probs = path_probabilities(sequence)
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                (row_indices, [*path, *path]),
                probability / sum(path_probs.values()),
            )
    df = create_literal_df(
        spark,
        [(np.array(sequence, "<u2").tobytes(),) for sequence in SEQUENCES],
        "symbols binary",
    )
    assert expected_counts(df.repartition(3), HMM) == pytest.approx(expected, rel=1e-5)


def test_edge_case_scores_match_python_reference(spark):
    train_texts = [*EDGE_CASE_TEXTS, *(prose(seed, 50, 60) for seed in range(10))]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), 3, 2, symbols=8, common_tokens=20
    )
    rows = [
        *enumerate([*train_texts, prose(99, 30_000, 90)]),
        (3, "x"),
        (None, "W1 unseen"),
    ]
    scored_rows = model.score(
        with_placeholder_columns(documents(spark, rows), "score", "row", "token")
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )

    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:7]
    shared_mass = (
        sum(count + 1 for token, count in counts.items() if token not in top_tokens) + 1
    )
    emissions = dict(zip(top_tokens, model.chain.emissions, strict=False))
    for row in scored_rows:
        text, forward, log_prob = dict(rows)[row.doc_id], model.chain.start, 0.0
        for token in reference_tokens(text):
            forward = forward * emissions.get(
                token, model.chain.emissions[7] * (counts[token] + 1) / shared_mass
            )
            log_prob = log_prob + math.log10(forward.sum())
            forward = forward / forward.sum() @ model.chain.transitions
        assert row.score == pytest.approx(log_prob)
        assert_unigram_columns(row, text, counts)


def test_model_learns_that_adjacent_tokens_share_a_language(spark):
    texts = [prose(seed, 80, 20).replace("w", "abc"[seed % 3]) for seed in range(93)]
    model = train_language_model(documents(spark, enumerate(texts[3:])), states=6)
    tokens = " ".join(texts[:3]).split()
    rows = [
        (0, " ".join(tokens)),
        (1, " ".join(random.Random(1).sample(tokens, len(tokens)))),
    ]
    ordered, shuffled = sorted(model.score(documents(spark, rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score - 80 > ordered.base_score > shuffled.score


def test_trains_and_scores_on_empty_input(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "a b")])).first() == pytest.approx(
        (1, 3, 0, 0, 0, 0), abs=1e-9
    )


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark, sample_data):
    texts = dict(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokens(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, sample_data).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == sorted(
        (n, n in held_out_ids) for n in texts
    )
    for row in rows:
        assert_unigram_columns(row, texts[row.doc_id], counts)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )
