import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logwright.llm.arrays import slice_by_budget
from logwright.llm.batches import map_chunks
from logwright.llm.words import Words, split_terms, split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c\xa0aB7É漢_,“🙂", max_size=12), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def decode_words(words: Words) -> list[list[str]]:
    return [
        words.spellings.take(words.codes[start:stop]).to_pylist()
        for start, stop in pairwise(words.offsets)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_tokenizing_sliced_array_matches_regex_reference(texts):
    column = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    assert decode_words(split_words(column)) == [
        re.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    assert decode_words(split_terms(column)) == [
        re.findall(r"[^\W_]+", (text or "").lower()) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 20)))
def test_slices_cover_all_items_within_budget(costs):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in slice_by_budget(np.array(costs, np.int64), 10)
    ]
    assert sum(chunks, []) == costs
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


def test_invalid_utf8_bytes_separate_terms(spark):
    # The text intentionally contains invalid UTF-8.
    texts_df = spark.sql("SELECT string(x'41FF42') AS text")
    terms_df = map_chunks(
        texts_df, lambda chunk: [split_terms(chunk["text"]).spellings], "term string"
    )
    assert terms_df.collect() == [("a",), ("b",)]
