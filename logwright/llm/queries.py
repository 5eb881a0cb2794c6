"""Predefined `(spark, data_dir)` queries that apply each operator to a full corpus table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2

from logwright.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    resharding,
    toxicity,
    vector_search,
    web_archives,
    wrappers,
)
from logwright.llm.batches import null_to_empty
from logwright.llm.tables import assign_fold, read_corpus_table, read_documents
from logwright.llm.tokens import tokenizer_path
from logwright.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 16


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and token ID checksum."""
    docs = read_documents(spark, data_dir)
    chunks = packing.chunk_documents(
        docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.bin_pack_pieces(digests, packing.pool_count(docs))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP-packaged web archives (WACZ), read them back and return each record's metadata."""
    archives = web_archives.write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_scratch_path(spark, "wacz")
    )
    records = web_archives.read_records(web_archives.read_index(archives))
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    digests = materialize(
        records.withColumns(payload_cols).drop("payload", "url", "date"), "records"
    )
    return web_archives.resolve_revisits(digests, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by comparing it with other pages from the same host."""
    texts = wrappers.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the document files into 16 shards of roughly equal byte size and return each document's location."""
    row_size = octet_length(null_to_empty("text")).cast("long") + 1
    docs = read_corpus_table(spark, data_dir, "documents")
    return resharding.reshard(
        docs, row_size, [1] * SHARDS, new_scratch_path(spark, "shards")
    ).rows.select(
        "doc_id",
        row_size.alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out fold 0 of five."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.where(assign_fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    model = toxicity_model(read_corpus_table(spark, data_dir, "documents"), data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    predicted = (col("score") >= 0.5).cast("int")
    scored = model.score(read_documents(spark, data_dir))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark in `data_dir` as question-answer pairs."""
    return decontamination.build_completion_items(
        read_corpus_table(spark, data_dir, "benchmark")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a benchmark contamination flag and supporting evidence for each document."""
    return decontamination.flag_contaminated(
        read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.components, v.components)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each embedding whose ID is divisible by 100."""
    vectors = vector_search.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return vector_search.BitSlicedIndex.build(vectors).search(
        vectors.where(col("vec_id") % 100 == 0)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the representative to keep."""
    classes = near_duplicates.duplicate_classes(read_documents(spark, data_dir))
    return classes.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained with one of seven folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    scores = language_model.train_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
