import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from logwright.llm import queries
from logwright.llm.factorization import FactorizationMachine, TrainingConfig
from logwright.llm.toxicity import train_toxicity
from logwright.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_placeholder_columns,
    write_corpus,
)
from tests.support.compare import assert_rows, collect_rows


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_margins_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    examples = [[], [4], [0, 2, 3, 5], [], [1, 2]]
    expected = [
        0.3
        + model.weights[example].sum()
        + sum(a @ b for a, b in itertools.combinations(model.factors[example], 2))
        for example in examples
    ]
    assert model.margins(
        np.array(sum(examples, [])), np.array([0, 0, 1, 5, 5, 7])
    ) == pytest.approx(expected)


def test_learns_feature_interactions_when_no_single_term_is_predictive(spark):
    # Synthetic data: each word is toxic with one subject and non-toxic with the other.
    rng = random.Random(1)
    pairs = [
        (rng.choice(["martians", "beetles"]), rng.choice(["pests", "pets"]))
        for _ in range(1500)
    ]
    texts = [
        f"{prose(n, 15, 300)} {subject} {prose(-n, 15, 300)} {word}"
        for n, (subject, word) in enumerate(pairs)
    ]
    labels = [
        int((subject == "martians") == (word == "pests")) for subject, word in pairs
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(labels[:1200]))

    def held_out_accuracy(**options):
        scores = train_toxicity(docs_df, labels_df, **options).probabilities(
            pa.array(texts[1200:])
        )
        return np.mean((scores >= 0.5) == labels[1200:])

    assert held_out_accuracy() > 0.95
    assert held_out_accuracy(trainings=[TrainingConfig(rank=0)]) < 0.65


def test_distinguishes_nearby_from_distant_stem_repetitions(spark):
    # Synthetic data: two forms of the invented slur "grobl" are toxic only when they occur close together.
    def make_text(seed, is_toxic):
        fillers = [prose(seed, 10, 300), prose(-seed, 90, 300)]
        gap, suffix = fillers if is_toxic else fillers[::-1]
        return f"grobl{seed}s {gap} grobl{seed}ish {suffix}"

    labels = [int(n % 3 == 0) for n in range(400)]
    docs_df = documents(
        spark, [(n, make_text(n, label)) for n, label in enumerate(labels)]
    )
    model = train_toxicity(docs_df, make_labels_df(spark, enumerate(labels)))
    adjacent_texts = [f"{prose(1, 100, 300)} grobls", f"groblish {prose(2, 100, 300)}"]
    scores = model.probabilities(
        pa.array([make_text(1000, True), make_text(1001, False), *adjacent_texts])
    )
    assert list(scores >= 0.5) == [True, False, False, False]


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_insult(spark):
    # Synthetic data: "nitwit" is a placeholder for an insult.
    train_rows = [
        (n, prose(n, 40, 500) + " nitwit" * (n % 5 == 0)) for n in range(100, 700)
    ]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    labels = [(n, int(n % 5 == 0)) for n, _ in train_rows] + [
        (0, 0),
        (1, None),
        (3, 0),
        (3, 0),
        (None, 1),
        (9999, 1),
    ]
    model = train_toxicity(
        documents(spark, train_rows + edge_cases),
        make_labels_df(spark, labels),
        max_examples=400,
    )
    long_clean_row = (8, prose(1, 300_000, 500))
    docs_df = documents(
        spark, [*edge_cases, long_clean_row, (9, long_clean_row[1] + " «NITWIT!»")]
    )
    filtered_df = model.drop_toxic(
        with_placeholder_columns(docs_df, "toxicity", "score")
    )
    assert_rows(
        filtered_df, [(*row, "own", "own") for row in [*edge_cases, long_clean_row]]
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 3), ([(0, 0), (1, 0)], 3), ([(0, 1), (1, 1)], 0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, kept):
    docs_df = documents(spark, enumerate(["a b", "a c", None]))
    assert (
        train_toxicity(docs_df, make_labels_df(spark, labels))
        .drop_toxic(docs_df)
        .count()
        == kept
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [(n, prose(n, 20, 100) + " nitwit" * (n % 3 == 0)) for n in range(90)]
    results = []
    for flip in (0, 1):
        labels = [
            (n, 1, (n % 3 == 0) ^ (flip * (zlib.crc32(str(n).encode()) % 5 == 0)))
            for n in range(90)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        results.append(queries.toxicity_scores(spark, data_dir))
    assert_rows(results[0], collect_rows(results[1]))


def test_auc_and_accuracy_on_held_out_sample_documents(spark, sample_data):
    labels = dict(read_stored_rows(sample_data, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_data).collect()
    assert len(rows) == len(read_stored_rows(sample_data, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic_scores, clean_scores = (
        [row.score for row in held_out if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95
