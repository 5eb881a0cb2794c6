"""Parquet sinks.

No sink overwrites a caller-supplied folder. Output that must be overwritten when a job or batch is rerun goes in a
subfolder named by the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df


def save_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a table to a folder that does not exist yet, and read it back."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def overwrite_table(
    df: DataFrame, output: str, name: str, *partition_by: str
) -> DataFrame:
    """Write or overwrite the table `<output>/<name>`, and read it back."""
    df.write.parquet(
        f"{output}/{name}", mode="overwrite", partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")


def overwrite_batch(df: DataFrame, output: str, name: str, batch_id: int) -> None:
    """Write or overwrite `<output>/<name>/batch_id=N`, leaving other batches unchanged."""
    df.write.parquet(f"{output}/{name}/batch_id={batch_id}", mode="overwrite")


def overwrite_partitions(
    df: DataFrame, output: str, name: str, *partition_by: str
) -> None:
    """Write or overwrite only the partitions of `<output>/<name>` that are present in `df`."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(f"{output}/{name}", mode="overwrite", partitionBy=list(partition_by))


def read_table_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read only the schema's columns from a folder, or return an empty DataFrame if nothing has been saved there."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not filesystem.exists(spark, folder):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names)
