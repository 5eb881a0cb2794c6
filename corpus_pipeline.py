"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage is materialized in the shared scratch directory and read back by the next, so losing an executor only reruns
tasks of the current stage. The first three stages filter rows and preserve all columns. Null text is treated as an
empty string throughout, and every stage returns an empty table for empty input.

All stages send full texts through the same Python workers, so memory retained by one stage affects the next. Each stage
therefore configures the session for small batches, even when called on its own. `run` restores the previous settings.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from logwright.llm import decontamination, near_duplicates, packing, queries
from logwright.llm.batches import small_batches, use_small_batches
from logwright.llm.tables import read_documents
from logwright.llm.tokens import tokenizer_path
from logwright.session import build_session
from logwright.sources.scratch import materialize, temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in `sf_dir`. Keep all if there are no labels."""
    use_small_batches(spark)
    return queries.toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate group and one copy of identical rows."""
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Keep all if there are no benchmark items."""
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, queries.benchmark_items(spark, sf_dir)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Each row is a segment with its position, token ids and checksum."""
    use_small_batches(spark)
    segments = packing.pack_documents(
        docs, tokenizer_path(queries.TOKENIZER_FILE), queries.END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    with small_batches(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the packed sequences to Parquet."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
