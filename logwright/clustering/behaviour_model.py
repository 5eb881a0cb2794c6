"""A persistable model that clusters requests by host, time, status and size, and can be applied to unseen logs."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, sqrt

from logwright.clustering import kmeans
from logwright.clustering.behaviour import (
    FEATURES,
    FIELDS,
    Behaviour,
    Scaling,
    scaled,
    usable_requests,
    with_features,
)
from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.operators.lookup import Lookup
from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import overwrite_table
from logwright.sources.scratch import temporary_scratch
from logwright.sources.text_files import read_lines

_COMPLETE = "hosts/_COMPLETE"


@dataclass(frozen=True)
class BehaviourModel:
    """Per-host training request counts, feature scaling parameters and centroids in scaled feature space."""

    hosts: Lookup
    scaling: Scaling
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        lines: DataFrame,
        k: int = 4,
        seed: int = 1,
        log_format: LogFormat = COMMON_LOG,
    ) -> "BehaviourModel":
        """Fit a model with `k` clusters on log lines."""
        behaviour = Behaviour.of(lines, keep=(), log_format=log_format)
        return cls(
            behaviour.hosts,
            behaviour.scaling,
            kmeans.fit(behaviour.points, k, seed).centres,
        )

    def label(
        self,
        lines: DataFrame,
        keep_cols: Sequence[str] = (),
        log_format: LogFormat = COMMON_LOG,
    ) -> DataFrame:
        """Parse valid lines and add `features, prediction, distance, centres`. Unseen hosts get a count of 0."""
        requests = self.hosts.attach(
            usable_requests(lines, keep_cols, log_format)
        ).fillna({"host_requests": 0})
        assigned = kmeans.assign(
            scaled(with_features(requests), self.scaling), FEATURES, self.centres
        )
        return assigned.where(lit(len(self.centres) > 0)).select(
            *keep_cols,
            *FIELDS,
            array(*FEATURES).alias("features"),
            col("cluster").alias("prediction"),
            sqrt("squared_distance").alias("distance"),
            kmeans.matrix_literal(self.centres).alias("centres"),
        )

    def save(self, folder: str) -> None:
        """Save the model as two Parquet tables.

        The completion marker is removed when the first table is overwritten and is written last.
        """
        spark = self.hosts.table.sparkSession
        overwrite_table(self.hosts.table, folder, "hosts")
        parameters = json.dumps(
            {"scaling": self.scaling, "centres": self.centres.tolist()}
        )
        overwrite_table(
            create_literal_df(spark, [(parameters,)], "parameters string"),
            folder,
            "parameters",
        )
        filesystem.touch(spark, f"{folder}/{_COMPLETE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BehaviourModel":
        """Load a model written by `save`."""
        if not filesystem.exists(spark, f"{folder}/{_COMPLETE}"):
            raise FileNotFoundError(f"No complete behaviour model in {folder}")
        parameters = json.loads(
            spark.read.parquet(f"{folder}/parameters").first().parameters
        )
        hosts = Lookup(spark.read.parquet(f"{folder}/hosts"), "host")
        return cls(
            hosts,
            parameters["scaling"],
            np.reshape(parameters["centres"], (-1, len(FEATURES))),
        )


def cluster_log_files(
    spark: SparkSession,
    training_paths: str | Sequence[str] | None,
    paths: str | Sequence[str],
    model_folder: str,
    k: int = 4,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Fit and save a model if `training_paths` is given, then label the requests in `paths` with the saved model."""
    if training_paths:
        with temporary_scratch(spark):
            BehaviourModel.fit(
                read_lines(spark, training_paths), k, log_format=log_format
            ).save(model_folder)
    return BehaviourModel.load(spark, model_folder).label(
        read_lines(spark, paths), ["file_name"], log_format
    )
