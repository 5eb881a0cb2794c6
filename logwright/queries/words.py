"""Text analysis queries over the corpus and documents tables."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import words
from logwright.plans import corpus
from logwright.queries import sql
from logwright.sources.scratch import new_scratch_path
from logwright.sources.tables import (
    repartition_if_single_file,
    read_stop_words,
    read_table,
    table_path,
)


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each corpus line into normalized words, dropping stop words."""
    return words.line_words(
        read_table(spark, data_dir, "corpus_lines"), read_stop_words(spark, data_dir)
    )


LINE_WORDS_SQL = r"""
    SELECT line_id, words, len([word FOR word IN words IF length(word) >= 7])::INT AS long_words
    FROM (
        SELECT line_id, [word FOR word IN tokens IF NOT list_contains(dropped, word)] AS words
        FROM (SELECT line_id, (SELECT coalesce(list(word), []) || [''] FROM stop_words) AS dropped,
                  [regexp_replace(token, '[^a-z0-9]', '', 'g')
                   FOR token IN regexp_split_to_array(lower(coalesce(value, '')), '[ \r\n]')] AS tokens
              FROM corpus_lines))"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts for the full vocabulary and read them back."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return corpus.save_vocabulary(
        lines, new_scratch_path(spark, "vocabulary"), read_stop_words(spark, data_dir)
    )


WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS count FROM {sql.CORPUS_WORDS} GROUP BY word"
)


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative share of occurrences at each rank."""
    counts = words.word_counts(
        read_table(spark, data_dir, "corpus_lines"), read_stop_words(spark, data_dir)
    )
    return words.word_rank_coverage(counts)


WORD_RANK_COVERAGE_SQL = f"""
    SELECT *, row_number() OVER w AS rank, sum(count) OVER w / sum(count) OVER () AS coverage
    FROM ({WORD_COUNTS_SQL}) WINDOW w AS (ORDER BY count DESC, word)"""


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words and top 100 long words by frequency for each document language."""
    documents = repartition_if_single_file(read_table(spark, data_dir, "documents"))
    counts = words.word_counts(
        documents, read_stop_words(spark, data_dir), column="text", by=["lang"]
    )
    return words.top_word_lists(counts, by=["lang"])


TOP_WORDS_PER_LANGUAGE_SQL = f"""
    SELECT lang, word_list, word, count(*) AS count,
        row_number() OVER (PARTITION BY lang, word_list ORDER BY count(*) DESC, word)::INT AS rank
    FROM (SELECT lang, word, unnest(['all', 'long']) AS word_list FROM {sql.words("documents", "text")})
    WHERE word_list = 'all' OR length(word) >= 7 GROUP BY lang, word_list, word QUALIFY rank <= 100"""


def spread_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus lines to eight evenly sized shards and return them."""
    source_path = table_path(data_dir, "corpus_lines")
    return corpus.shard_lines(
        spark, source_path, new_scratch_path(spark, "shards"), file_format="parquet"
    )
