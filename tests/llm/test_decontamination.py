import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from logwright.llm import bm25, queries
from logwright.llm.arrays import lengths_to_offsets
from logwright.llm.decontamination import (
    build_completion_items,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from logwright.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    read_stored_rows,
    with_placeholder_columns,
)
from tests.support.compare import assert_rows

# Synthetic benchmark items.
ITEMS = [
    (1, prose(1, 24), prose(2, 12)),
    (2, "Which river flows through the old town of Exampleton?", "The Foo"),
    (3, prose(3, 400), prose(4, 100)),
    (4, "What now?", "Yes"),
    (5, None, None),
    *((item_id, prose(item_id, 20), prose(-item_id, 6)) for item_id in range(10, 60)),
]


def make_items_df(spark, rows):
    return create_literal_df(
        spark, rows, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.41, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(
    monkeypatch, block_entries, threshold
):
    monkeypatch.setattr(bm25, "_BLOCKS_PER_PASS", 3000)
    rng = np.random.default_rng(block_entries)
    entries = [rng.zipf(1.4, rng.integers(1, 25)) % 120 for _ in range(90)]
    passages = [np.unique(rng.zipf(1.3, size) % 120) for size in range(60)] + [
        np.unique(entries[7])
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        saturation = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            term: math.log(1 + (90 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            for term in entry
        }
        weights = {
            term: idf[term] * tf * 2.2 / (tf + saturation)
            for term, tf in Counter(entry).items()
        }
        for query_id, passage in enumerate(passages):
            if (
                score := sum(weights.get(term, 0) for term in passage)
                / sum(weights.values())
            ) >= threshold - 1e-12:
                expected[query_id, entry_id] = score

    lengths = np.array(list(map(len, entries)))
    index = bm25.Bm25Index.of(
        np.concatenate(entries), lengths, 120, threshold, block_entries
    )
    hits = index.search(
        np.concatenate(passages), lengths_to_offsets(list(map(len, passages)))
    )
    assert len(hits[0]) == len(expected) > 0
    scores = {
        (query_id, entry_id): score
        for query_id, entry_id, score in zip(*hits, strict=True)
    }
    assert scores == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 5000])
def test_finds_leaks_at_any_position_without_false_positives(spark, max_index_bytes):
    item_text = f"{ITEMS[0][1]} {ITEMS[0][2]}"
    contaminated = [
        (f"{prose(100 + offset, offset)} {item_text} {prose(99, 70)}", 1)
        for offset in range(140)
    ]
    contaminated += [
        (item_text.upper().replace(" ", ",\n“ ”"), 1),
        (mutate_text(item_text, 2, 1), 1),
        (f"{prose(7, 400_000)} {item_text}", 1),
        (
            "Q: which river flows through the old town of Exampleton\nAnswer: the Foo.",
            2,
        ),
        (" ".join(ITEMS[2][1].split()[90:170]), 3),
        *(
            (" ".join(ITEMS[2][1].split()[start : start + 13]), 3)
            for start in range(30)
        ),
    ]
    shuffled = " ".join(random.Random(1).sample(item_text.split(), 36))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        shuffled,
        ITEMS[1][1],
        "What now? Yes",
        prose(8, 5000),
    ]
    docs = documents(spark, enumerate([text for text, _ in contaminated] + clean_texts))
    leaks = find_leaks(
        docs, make_items_df(spark, ITEMS + ITEMS[:1]), max_index_bytes=max_index_bytes
    )
    assert_rows(
        leaks.select("doc_id", "item_id"),
        [(doc_id, item_id) for doc_id, (_, item_id) in enumerate(contaminated)],
    )
    assert_rows(
        leaks.where("doc_id <= 140").drop("doc_id").distinct(), [(1, 1.0, 1.0, 1.0, 36)]
    )


def test_flag_and_drop_handle_nulls_duplicates_and_column_collisions(spark):
    text = prose(1, 30)
    benchmark = create_literal_df(
        spark,
        [(8, text), (7, text), (9, None), (None, "one")],
        "item_id long, text string",
    )
    items = build_completion_items(with_placeholder_columns(benchmark, "question"))
    rows = [(1, text), (1, text), (2, None), (2, None), (None, "no id")]
    docs = with_placeholder_columns(
        documents(spark, rows), "item_id", "contaminated", "possible", "leak"
    )
    expected_flags = [(1, True, 7)] * 2 + [(2, False, None)] * 2 + [(None, False, None)]
    assert_rows(
        flag_contaminated(docs, items).select("doc_id", "contaminated", "item_id"),
        expected_flags,
    )
    assert_rows(
        drop_contaminated(docs, items), [(*row, *["own"] * 4) for row in rows[2:]]
    )


def test_empty_tables(spark):
    assert find_leaks(
        documents(spark, [(1, "some text")]), make_items_df(spark, [])
    ).isEmpty()
    assert flag_contaminated(
        documents(spark, []), make_items_df(spark, ITEMS)
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for (text,) in read_stored_rows(sample_data, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_stored_rows(sample_data, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.benchmark_leaks(spark, sample_data).select("doc_id", "contaminated"),
        expected,
    )
