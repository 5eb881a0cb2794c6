"""Readers for the tables in a data folder. Each is `<name>.parquet`, either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from logwright.sources.file_streams import read_parquet_stream
from logwright.sources.topics import MESSAGE_SCHEMA, FolderTopic

SCHEMAS = {
    "access_log": "line_id bigint, file_name string, value string",
    "server_log": "line_id bigint, value string",
    "log_messages": MESSAGE_SCHEMA,
    "drifting_messages": MESSAGE_SCHEMA,
    "log_files": "file_name string, modified_at timestamp, content binary",
    "corpus_lines": "line_id bigint, value string",
    "documents": "doc_id bigint, text string, lang string",
    "stop_words": "word string",
}

FILES_PER_BATCH = 1000
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_single_file(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input is a single file, which may be one unsplittable row group."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) == 1 else df


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder as a stream."""
    return read_parquet_stream(
        spark, table_path(data_dir, name), SCHEMAS[name], FILES_PER_BATCH
    )


def open_stored_topic(data_dir: str) -> FolderTopic:
    """Open the `log_messages` table as a topic to consume."""
    return FolderTopic(table_path(data_dir, "log_messages"), FILES_PER_BATCH)


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the stop words, enforcing `MAX_STOP_WORDS` because they become a literal in the query plan."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop word list may hold at most {MAX_STOP_WORDS} words")
    return [row.word for row in rows]
