"""Word frequencies of a text corpus. See `logwright.functions.text` for the tokenization rules."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, size, split, when

from logwright.functions.rows import pushdown_barrier
from logwright.functions.text import (
    ENGLISH_STOP_WORDS,
    LONG_WORD_LENGTH,
    tokenize_text,
    is_long_word,
    normalize_text,
    strip_symbols,
    extract_words,
)
from logwright.operators.counts import add_up
from logwright.operators.ranking import (
    count_desc_order,
    rank_all,
    top_rows,
    top_rows_per_group,
)


def tokenize(
    texts: DataFrame, column: str = "value", keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split text into one lowercase `word` per row, preserving punctuation and passing through `keep_cols`."""
    return texts.select(
        *keep_cols, explode(split(normalize_text(column), " ")).alias("word")
    )


def clean_tokens(tokens: DataFrame) -> DataFrame:
    """Strip non-alphanumeric characters from each `word` and drop empty tokens."""
    return tokens.withColumn("word", pushdown_barrier(strip_symbols("word"))).where(
        col("word") != ""
    )


def remove_stop_words(
    words: DataFrame, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Drop rows whose cleaned `word` is a stop word."""
    return words.where(~col("word").isin(list(stop_words)))


def long_words(words: DataFrame, min_length: int = LONG_WORD_LENGTH) -> DataFrame:
    """Return rows whose cleaned `word` has at least `min_length` characters."""
    return words.where(length("word") >= min_length)


def word_occurrences(
    lines: DataFrame, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Return one row per cleaned `word` occurrence without a shuffle. Used as input for streams and sketches."""
    return remove_stop_words(
        lines.select(explode(tokenize_text("value")).alias("word")), ["", *stop_words]
    )


def line_words(
    lines: DataFrame, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Replace each line's `value` with a `words` array and a `long_words` count."""
    tokenized = lines.withColumn("words", extract_words("value", stop_words)).drop(
        "value"
    )
    return tokenized.withColumn("long_words", size(F.filter("words", is_long_word)))


def word_counts(
    texts: DataFrame,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
    column: str = "value",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `word, count` for the full vocabulary, grouped by the `by` columns.

    Raw tokens are aggregated before cleaning, so the cleaning runs once per distinct token.
    """
    raw_token_counts = tokenize(texts, column, by).groupBy(*by, "word").count()
    return add_up(remove_stop_words(clean_tokens(raw_token_counts), stop_words))


def top_words(counts: DataFrame, n: int = 100, min_length: int = 1) -> DataFrame:
    """Return the `n` most frequent words of at least `min_length` characters as `word, count, rank`."""
    return top_rows(long_words(counts, min_length), count_desc_order("word"), n)


def top_word_lists(
    counts: DataFrame, n: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top `n` words in the `all` and `long` lists as `word_list, word, count, rank`."""
    list_names = when(is_long_word("word"), lit(["all", "long"])).otherwise(
        lit(["all"])
    )
    exploded = counts.select(
        *by, explode(list_names).alias("word_list"), "word", "count"
    )
    return top_rows_per_group(exploded, [*by, "word_list"], count_desc_order("word"), n)


def word_rank_coverage(counts: DataFrame) -> DataFrame:
    """Return the full vocabulary with `rank` and `coverage`, the cumulative share of occurrences up to that rank."""
    return rank_all(counts, count_desc_order("word"))
