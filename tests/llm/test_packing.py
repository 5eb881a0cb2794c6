import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logwright.llm import packing, queries, tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_placeholder_columns,
)
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokens.tokenizer_path(queries.TOKENIZER_FILE)


def reference_token_ids(vocab_path, texts):
    encodings = Tokenizer.from_file(vocab_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sequence_lengths(pieces, max_length):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


@pytest.mark.parametrize("window", [1, 2, 7, 64, 100])
def test_best_fit_tree_search_matches_linear_scan(window):
    rng, windows, free_space = random.Random(window), packing.OpenWindows(window), []
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit = min(
            (space for space in free_space if space >= length), default=window
        )
        window_id, offset = windows.place(length)
        free_space += [window] * (window_id + 1 - len(free_space))
        assert free_space[window_id] == best_fit == window - offset
        free_space[window_id] -= length
    with pytest.raises(ValueError, match="does not fit"):
        windows.place(window + 1)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(file_name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 700)
    path = tokens.tokenizer_path(file_name)
    encoder = tokens.TextEncoder(Tokenizer.from_file(path).to_str())
    for texts in (
        [*EDGE_CASE_TEXTS, prose(1, 600)],
        [None],
        [prose(1, 300), prose(2, 900), *EDGE_CASE_TEXTS],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, texts)


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "tie", "tie"]),
        (3, "x"),
        (None, "no id"),
    ]
    docs_df = with_placeholder_columns(
        documents(spark, rows), "pool", "length", "offset", "ids"
    )
    packed_df = packing.pack_documents(
        docs_df, vocabulary, 2, window=64, pool_documents=5
    )
    expected = [
        (doc_id, [*ids, 2][start : start + 64])
        for (doc_id, _), ids in zip(
            rows,
            reference_token_ids(vocabulary, [text for _, text in rows]),
            strict=True,
        )
        for start in range(0, len(ids) + 1, 64)
    ]
    actual = [
        (doc_id, ids.tolist())
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sequence_lengths(packed_df.collect(), 64)


def test_bin_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = spark.range(400).selectExpr(
        "id AS doc_id", "0L AS start", "id % 37 + 1 AS length"
    )
    packed_df = packing.bin_pack_pieces(
        with_placeholder_columns(pieces_df, "pool", "offset"), pools=3, window=50
    )
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "pool",
        "sequence_id",
        "offset",
    ]
    assert_rows(
        packing.bin_pack_pieces(pieces_df.repartition(5), pools=3, window=50),
        collect_rows(packed_df.drop("pool")),
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary, 2).isEmpty()


def test_sample_documents_are_packed_with_little_padding(
    spark, sample_data, vocabulary
):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    doc_ids, texts = zip(
        *read_stored_rows(sample_data, "documents", "doc_id", "text"), strict=True
    )
    expected = [
        (doc_id, start, len(piece_tokens), zlib.crc32(piece_tokens), len(ids) + 1)
        for doc_id, ids in zip(
            doc_ids, reference_token_ids(vocabulary, texts), strict=True
        )
        for start in range(0, len(ids) + 1, 4096)
        for piece_tokens in [np.array([*ids, 2][start : start + 4096], "<u4")]
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert np.mean(sequence_lengths(pieces, 4096)) > 0.99 * 4096
