"""Batch jobs for a text corpus."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, spark_partition_id

from logwright.functions.rows import row_index_in_partition
from logwright.functions.text import ENGLISH_STOP_WORDS
from logwright.operators.words import top_words, word_counts
from logwright.sources.parquet import save_table
from logwright.sources.text_files import read_lines


def most_frequent_words(
    spark: SparkSession,
    paths: str | Sequence[str],
    n: int = 100,
    min_length: int = 1,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Read text files and return the top `n` words of at least `min_length` characters as `word, count, rank`."""
    return top_words(word_counts(read_lines(spark, paths), stop_words), n, min_length)


def save_vocabulary(
    lines: DataFrame, output_path: str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Save `word, count` for every word in `lines` and return the saved table."""
    return save_table(word_counts(lines, stop_words), output_path)


def shard_lines(
    spark: SparkSession,
    uri: str,
    output_path: str,
    shards: int = 8,
    file_format: str = "text",
) -> DataFrame:
    """Distribute the rows at `uri` evenly across `<output_path>/shard=N` and return them with their `shard`.

    Each input split assigns its rows round-robin, starting at a different shard. This avoids a shuffle, is independent
    of row content, and uses all executors even when there are few shards.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    shard = pmod(row_index_in_partition() + spark_partition_id(), shards).cast("int")
    return save_table(
        spark.read.load(uri, file_format).withColumn("shard", shard),
        output_path,
        "shard",
    )
