import gzip
from collections import Counter

import pytest

from logwright.functions.text import ENGLISH_STOP_WORDS
from logwright.operators import words
from logwright.plans import corpus
from logwright.queries.words import spread_corpus_lines
from logwright.sources import tables
from tests.support import made_up, plain
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import make_lines_df


@pytest.mark.parametrize(
    ("text", "expected", "long_words"),
    [
        ("The cat, THE cat.", ["cat", "cat"], 0),
        ("Because, -- x", ["x"], 0),
        ("don't well-known café", ["dont", "wellknown", "caf"], 1),
        ("red\tfox\nden\rend", ["redfox", "den", "end"], 0),
        ("planet, planets", ["planet", "planets"], 1),
        ("İz Kelvin", ["iz", "kelvin"], 0),
        (None, [], 0),
    ],
)
def test_line_words(spark, text, expected, long_words):
    assert collect_rows(words.line_words(make_lines_df(spark, [text]))) == [
        (0, expected, long_words)
    ]


def test_word_counts_match_whether_normalized_before_or_after_aggregation(spark):
    texts = made_up.make_edge_case_texts(0, [" ", "\n", "\t", "\r\n"])
    expected = Counter(
        word for text in texts for word in plain.words(text, ENGLISH_STOP_WORDS)
    ).items()
    assert_rows(words.word_counts(make_lines_df(spark, texts)), expected)
    assert_rows(
        words.word_occurrences(make_lines_df(spark, texts)).groupBy("word").count(),
        expected,
    )


def test_stop_words_can_be_overridden_or_disabled(spark):
    lines = make_lines_df(spark, ["the cat"])
    assert_rows(words.word_counts(lines, stop_words=["cat"]), [("the", 1)])
    assert_rows(words.word_counts(lines, stop_words=[]), [("the", 1), ("cat", 1)])


def test_built_in_stop_words_match_stop_words_table(spark, sample_data):
    assert sorted(ENGLISH_STOP_WORDS) == sorted(
        tables.read_stop_words(spark, sample_data)
    )


def test_oversized_stop_word_list_is_rejected(spark, sample_data, monkeypatch):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 100)
    with pytest.raises(ValueError, match="at most 100"):
        tables.read_stop_words(spark, sample_data)


def test_most_frequent_words_across_multiple_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Zebra zebra apple planets\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"the APPLE! planet,"))
    assert collect_rows(corpus.most_frequent_words(spark, str(tmp_path), n=2)) == [
        ("apple", 2, 1),
        ("zebra", 2, 2),
    ]
    assert collect_rows(
        corpus.most_frequent_words(spark, str(tmp_path), min_length=7)
    ) == [("planets", 1, 1)]


def test_duplicate_lines_in_single_file_are_sharded_evenly(spark, tmp_path, output):
    source = tmp_path / "same.txt.gz"
    source.write_bytes(gzip.compress(b"same\n" * 500))
    shards = corpus.shard_lines(spark, source.as_uri(), output, shards=5)
    assert_rows(shards.groupBy("shard").count(), [(shard, 100) for shard in range(5)])


def test_many_small_files_are_sharded_evenly(spark, tmp_path, output, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1k")
    for file_index in range(32):
        (tmp_path / f"{file_index}.txt").write_text("line")
    shards = corpus.shard_lines(spark, f"{tmp_path}/*.txt", output)
    assert_rows(shards.groupBy("shard").count(), [(shard, 4) for shard in range(8)])


def test_sharding_preserves_all_lines(spark, data_dir):
    sharded_lines = spread_corpus_lines(spark, data_dir)
    assert_rows(
        sharded_lines.drop("shard"),
        [tuple(row.values()) for row in plain.table(data_dir, "corpus_lines")],
    )
    shard_sizes = Counter(row.shard for row in sharded_lines.collect())
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= 1 for shard in range(8)
    )
