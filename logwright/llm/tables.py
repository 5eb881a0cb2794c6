"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from logwright.sources.tables import repartition_if_single_file, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its predefined schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning single-file input for parallelism."""
    return repartition_if_single_file(read_corpus_table(spark, data_dir, "documents"))


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Return a row's zero-based fold index: the CRC-32 of its ID as a string, modulo `num_folds`."""
    return crc32(col(id_column).cast("string")) % num_folds
