import pytest

import corpus_pipeline
from logwright.llm import batches, toxicity
from logwright.llm.near_duplicates import SimilarityConfig
from logwright.llm.tables import read_corpus_table
from logwright.sources.scratch import materialize
from tests.llm.support import (
    count_relabelled_rows,
    mutate_text,
    make_near_duplicates,
    prose,
    with_placeholder_columns,
    write_corpus,
)
from tests.llm.test_near_duplicates import reference_duplicate_clusters
from tests.support.compare import assert_rows

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batch_size_afterwards(spark):
    yield
    spark.conf.unset(BATCH_BYTES)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # Synthetic corpus; "nitwit" is a placeholder for an insult.
    benchmark_text = prose(-1, 40)
    texts = {n: prose(n + 10, 120, 900) + " nitwit" * (n % 4 == 0) for n in range(200)}
    texts |= {
        200: texts[1],
        201: mutate_text(texts[2], 1, 1),
        202: f"{prose(500, 90)} {benchmark_text}",
        203: None,
        204: "",
    }
    texts |= {
        205: prose(600, 20_000, 900),
        206: texts[4].removesuffix(" nitwit"),
        None: "no id",
    }
    labels = [(n, 1, int(n % 4 == 0)) for n in range(150)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), (3, texts[3])],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df = with_placeholder_columns(
        read_corpus_table(spark, data_dir, "documents"),
        "score",
        "toxic",
        "class_id",
        "offset",
    )
    expected_ids = [*texts, 3]
    expected_columns = docs_df.columns
    dropped_by_stage = [range(0, 200, 4), [3, 200, 201, 204], [202]]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.columns == expected_columns
        assert_rows(
            docs_df.select("doc_id", "text"),
            [(doc_id, texts[doc_id]) for doc_id in expected_ids],
        )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_rows(
        pieces_df.where("start + length = doc_tokens").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_deduplication_stage_bounds_relabelling_for_large_cluster(
    spark, tmp_path, monkeypatch
):
    texts = make_near_duplicates(50)
    relabel_count = count_relabelled_rows(spark, monkeypatch)
    data_dir = write_corpus(tmp_path, documents=texts.items())
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert_rows(
        deduped_df.select("doc_id"),
        {(class_id,) for _, class_id in reference_duplicate_clusters(texts)},
    )
    assert (
        len(texts) <= relabel_count.value <= 3 * SimilarityConfig().bands * len(texts)
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_processes_all_texts_in_small_arrow_batches(
    spark, tmp_path, monkeypatch, name
):
    texts = [prose(n, 40).replace("w", "w" * 1000) for n in range(80)]
    original_chunks_of = batches.chunks_of
    small_batch_rows = spark.sparkContext.accumulator(0)
    large_batch_rows = spark.sparkContext.accumulator(0)

    def counting_chunks_of(column, *args):
        (small_batch_rows if column.nbytes < 1_200_000 else large_batch_rows).add(
            len(column)
        )
        return original_chunks_of(column, *args)

    for module in (batches, toxicity):
        monkeypatch.setattr(module, "chunks_of", counting_chunks_of)
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == set(
        range(len(texts))
    )
    assert large_batch_rows.value == 0
    assert small_batch_rows.value >= len(texts)


@pytest.mark.parametrize(
    ("own_size", "size_in_run"), [(None, "1048576"), ("5000000", "5000000")]
)
def test_run_preserves_session_batch_size_config(
    spark, tmp_path, monkeypatch, own_size, size_in_run
):
    observed_sizes = []

    def record_batch_size(spark, docs_df, data_dir):
        observed_sizes.append(spark.conf.get(BATCH_BYTES))
        return docs_df

    if own_size:
        spark.conf.set(BATCH_BYTES, own_size)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("note", record_batch_size)])
    corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert observed_sizes == [size_in_run]
    assert spark.conf.get(BATCH_BYTES, None) == own_size
