"""Streaming request clustering: train once on the first requests, or retrain on every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logwright.clustering.request_model import (
    CLUSTER_SCHEMA,
    RequestModel,
    fit_model_from_counts,
    count_by_status_and_method,
)
from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.operators.counts import add_up
from logwright.operators.parsing import parse_lines, drop_missing_fields
from logwright.operators.summary import summary_counts
from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import read_table_or_empty, overwrite_batch
from logwright.sources.running_table import IncrementalTable
from logwright.sources.scratch import cached
from logwright.sources.topics import MESSAGE_KEY, Topic
from logwright.streaming.batch_reports import save_batch_reports
from logwright.streaming.runner import DEFAULT_INTERVAL, receive_lines, run_batches

LABEL_SCHEMA = (
    "partition_id bigint, msg_offset bigint, host string, status int, method string, in_training boolean, "
    "method_index int, prediction int, centre_status double, centre_method double"
)
DRIFT_SCHEMA = (
    "first_model_cost double, previous_model_cost double, refreshed_model_cost double"
)


def consume_clusters(
    spark: SparkSession,
    topic: Topic,
    model_folder: str,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    k: int = 4,
    seed: int = 1,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Write each request's cluster label to `<output>/labels` and return the labels for all batches.

    If `model_folder` has no saved model, one is trained on the first batch that contains requests and saved there. Each
    batch also writes its top (endpoint, weekday) pair and the ten years with the fewest 404s.
    """
    model = (
        RequestModel.load(spark, model_folder)
        if RequestModel.is_saved(spark, model_folder)
        else None
    )

    def label_and_report(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal model
        # The marker file identifies the training batch if it is replayed after the model was saved.
        training_marker_path = f"{output}/_TRAINED_ON_BATCH_{batch_id}"
        with cached(batch_df):
            requests = drop_missing_fields(batch_df, "status", "method").select(
                *MESSAGE_KEY, "host", "status", "method"
            )
            if model is None and not requests.isEmpty():
                filesystem.touch(spark, training_marker_path)
                with cached(count_by_status_and_method(requests)) as batch_counts:
                    model = fit_model_from_counts(batch_counts, k, seed)
                model.save(model_folder)
            if model is not None:
                flagged_requests = requests.withColumn(
                    "in_training", lit(filesystem.exists(spark, training_marker_path))
                )
                overwrite_batch(
                    model.label(flagged_requests), output, "labels", batch_id
                )
            save_batch_reports(summary_counts(batch_df), output, batch_id, top_pairs=1)

    fields = ["host", "time", "method", "endpoint", "status"]
    parsed = parse_lines(receive_lines(spark, topic), fields, MESSAGE_KEY, log_format)
    run_batches(parsed, label_and_report, output, interval, topic=topic)
    return read_table_or_empty(spark, f"{output}/labels", LABEL_SCHEMA)


def refresh_clusters(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    k: int = 4,
    seed: int = 1,
    decay: float = 0.8,
    faded_weight: float = 0.0,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Refit the model on every batch that contains requests and return the cluster history by `batch_id`.

    Each such batch multiplies the weight of earlier requests by `decay`: 1 retains the full history and 0 only the
    latest batch. `size` and `cost` use these weights. Method indices are stable, so centroids are comparable over time.
    Each model is saved to `<output>/models/batch_id=N` and can be read with `RequestModel.load`. A (status, method)
    pair is evicted once its weight decays to `faded_weight`; raise this threshold if invalid methods accumulate.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must lie between 0 and 1")
    traffic_table = IncrementalTable(
        spark, f"{output}/_traffic", "status int, method string, count double"
    )

    def refit_model(requests: DataFrame, batch_id: int) -> None:
        with cached(count_by_status_and_method(requests)) as batch_counts:
            if batch_counts.isEmpty():
                return
            decayed = traffic_table.read(before=batch_id).withColumn(
                "count", col("count") * decay
            )
            traffic_table.replace(
                batch_id,
                add_up(
                    batch_counts.unionByName(decayed.where(col("count") > faded_weight))
                ),
            )

            last_fit_id = traffic_table.last_update(before=batch_id)
            previous_model = (
                None
                if last_fit_id is None
                else RequestModel.load(spark, f"{output}/models/batch_id={last_fit_id}")
            )
            model = fit_model_from_counts(
                traffic_table.read(before=batch_id + 1), k, seed, previous_model
            )
            model.save(f"{output}/models/batch_id={batch_id}")
            overwrite_batch(model.describe(), output, "history", batch_id)
            if previous_model is None:
                model.save(f"{output}/first_model")
            else:
                model_versions = (
                    RequestModel.load(spark, f"{output}/first_model"),
                    previous_model,
                    model,
                )
                costs = [version.mean_cost(batch_counts) for version in model_versions]
                overwrite_batch(
                    create_literal_df(spark, [costs], DRIFT_SCHEMA),
                    output,
                    "drift",
                    batch_id,
                )

    parsed = parse_lines(
        receive_lines(spark, topic), ["status", "method"], log_format=log_format
    )
    run_batches(
        drop_missing_fields(parsed, "status", "method"),
        refit_model,
        output,
        interval,
        topic=topic,
    )
    return read_table_or_empty(
        spark, f"{output}/history", f"batch_id bigint, {CLUSTER_SCHEMA}"
    )


def cluster_drift(spark: SparkSession, output: str) -> DataFrame:
    """Return the drift metrics written by `refresh_clusters` for each batch after the initial fit.

    The costs are the mean squared distances of the batch's requests under the initial model, the previous model, and
    the model refitted with that batch.
    """
    return read_table_or_empty(
        spark, f"{output}/drift", f"batch_id bigint, {DRIFT_SCHEMA}"
    )
