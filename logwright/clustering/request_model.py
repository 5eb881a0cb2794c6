"""Cluster requests by HTTP status and method.

Each request is represented by the unscaled feature vector `(status, method_index)`. Logs contain few distinct vectors,
so the log is scanned once to count them and the model is fitted on the counts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from logwright.clustering import kmeans
from logwright.operators.counts import add_up
from logwright.operators.lookup import Lookup
from logwright.operators.parsing import drop_missing_fields
from logwright.operators.ranking import count_desc_order, rank_all, top_rows
from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df
from logwright.sources.scratch import materialize

FEATURES = ("status", "method_index")
METHOD_SCHEMA = "method string, method_index int"
CLUSTER_SCHEMA = (
    "cluster int, centre_status double, centre_method double, size bigint, cost double"
)

# Up to this many methods are indexed in one top-k pass. Only malformed lines produce more, which requires a full sort.
FEW_METHODS = 1000

_COMPLETE = "_COMPLETE"


class Cluster(NamedTuple):
    """A centroid, with the number of training requests assigned to it and their sum of squared distances."""

    cluster: int
    centre_status: float
    centre_method: float
    size: int
    cost: float


@dataclass(frozen=True)
class RequestModel:
    """Method indices and centroids. Any string can parse as a method, so the indices stay in a distributed table."""

    methods: Lookup
    clusters: list[Cluster]

    @property
    def centres(self) -> np.ndarray:
        """The `(status, method_index)` centroid of each cluster, in ascending order."""
        return np.array(
            [
                (cluster.centre_status, cluster.centre_method)
                for cluster in self.clusters
            ]
        ).reshape(-1, 2)

    def describe(self) -> DataFrame:
        """Return the clusters as a DataFrame with `CLUSTER_SCHEMA`."""
        return create_literal_df(
            self.methods.table.sparkSession, self.clusters, CLUSTER_SCHEMA
        ).coalesce(1)

    def label(self, requests: DataFrame) -> DataFrame:
        """Add `method_index`, `prediction` and the assigned centroid, dropping requests missing a status or method."""
        assigned = kmeans.assign(
            with_method_index(requests, self.methods), FEATURES, self.centres
        )
        centroid = kmeans.matrix_literal(self.centres)[col("cluster")]
        return assigned.select(
            *requests.columns,
            "method_index",
            col("cluster").alias("prediction"),
            centroid[0].alias("centre_status"),
            centroid[1].alias("centre_method"),
        )

    def members(self, requests: DataFrame, cluster_id: int = 0) -> DataFrame:
        """Return the requests assigned to a cluster, with all of the model's centroids in a `centres` column."""
        members = self.label(requests).where(col("prediction") == cluster_id)
        return members.select(
            *requests.columns, kmeans.matrix_literal(self.centres).alias("centres")
        )

    def mean_cost(self, request_counts: DataFrame) -> float | None:
        """Return the count-weighted mean squared distance to the nearest centroid, or None if there are no requests."""
        assigned = kmeans.assign(
            with_method_index(request_counts, self.methods), FEATURES, self.centres
        )
        return assigned.agg(
            F.sum(col("count") * col("squared_distance")) / F.sum("count")
        ).first()[0]

    def save(self, folder: str) -> None:
        """Save the model as two Parquet tables."""
        self.methods.table.write.parquet(f"{folder}/methods", mode="overwrite")
        self.describe().write.parquet(f"{folder}/clusters", mode="overwrite")
        filesystem.touch(
            self.methods.table.sparkSession, f"{folder}/methods/{_COMPLETE}"
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Check whether `folder` contains a complete model.

        The completion marker is removed when the first table is overwritten and is written last.
        """
        return filesystem.exists(spark, f"{folder}/methods/{_COMPLETE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RequestModel":
        """Load a model written by `save`."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"No complete request model in {folder}")
        methods = spark.read.schema(METHOD_SCHEMA).parquet(f"{folder}/methods")
        clusters = (
            spark.read.schema(CLUSTER_SCHEMA).parquet(f"{folder}/clusters").collect()
        )
        return cls(Lookup(methods, "method"), sorted(Cluster(*row) for row in clusters))


def count_by_status_and_method(requests: DataFrame) -> DataFrame:
    """Return `status, method, count`, excluding requests without a method."""
    return drop_missing_fields(requests, "method").groupBy("status", "method").count()


def index_methods(requests: DataFrame) -> DataFrame:
    """Return `method, count, method_index`, with methods indexed from 0 by descending frequency."""
    return _assign_method_indices(
        materialize(
            drop_missing_fields(requests, "method").groupBy("method").count(),
            "method-counts",
        )
    )


def _assign_method_indices(method_counts: DataFrame, first: int = 0) -> DataFrame:
    """Add `method_index`, starting at `first`. The result is computed eagerly so that it is cheap to reuse."""
    order = count_desc_order("method")
    columns = [
        "method",
        "count",
        (col("rank") + (first - 1)).cast("int").alias("method_index"),
    ]
    top_methods = top_rows(method_counts, order, FEW_METHODS + 1).select(columns)
    rows = top_methods.collect()
    if len(rows) <= FEW_METHODS:
        return create_literal_df(top_methods.sparkSession, rows, top_methods.schema)
    return materialize(rank_all(method_counts, order).select(columns), "methods")


def _build_method_lookup(indexed_methods: DataFrame) -> Lookup:
    return Lookup(indexed_methods.select("method", "method_index"), "method")


def with_method_index(requests: DataFrame, methods: Lookup) -> DataFrame:
    """Add `method_index`, dropping requests missing a status or method. Unseen methods share the next unused index."""
    return methods.attach(drop_missing_fields(requests, "status", "method")).fillna(
        {"method_index": methods.size}
    )


def request_features(requests: DataFrame) -> DataFrame:
    """Add the unscaled `features` vector `[status, method_index]`, dropping requests missing a status or method."""
    indexed = with_method_index(requests, _build_method_lookup(index_methods(requests)))
    return indexed.select(
        *requests.columns, array(*FEATURES).cast("array<double>").alias("features")
    )


def fit_request_model(requests: DataFrame, k: int = 4, seed: int = 1) -> RequestModel:
    """Index the request methods and fit a model with `k` clusters."""
    return fit_model_from_counts(
        materialize(count_by_status_and_method(requests), "request-tallies"), k, seed
    )


def fit_model_from_counts(
    request_counts: DataFrame,
    k: int = 4,
    seed: int = 1,
    previous_model: RequestModel | None = None,
) -> RequestModel:
    """Fit a model on materialized or cached output of `count_by_status_and_method`.

    If `previous_model` is given, reuse its method indices and warm-start from its centroids.
    """
    method_counts = add_up(request_counts.drop("status"))
    if previous_model is None:
        methods = _build_method_lookup(_assign_method_indices(method_counts))
    else:
        known_methods = previous_model.methods
        new_methods = _assign_method_indices(
            method_counts.join(known_methods.table, "method", "left_anti"),
            first=known_methods.size,
        )
        methods = _build_method_lookup(
            known_methods.table.unionByName(new_methods.drop("count"))
        )

    points = with_method_index(request_counts, methods).select(
        *FEATURES, col("count").alias("weight")
    )
    fitted = kmeans.fit(
        points, k, seed, None if previous_model is None else previous_model.centres
    )
    cluster_stats = zip(
        fitted.centres.tolist(),
        np.rint(fitted.sizes).astype(int).tolist(),
        fitted.costs.tolist(),
        strict=True,
    )
    return RequestModel(
        methods,
        [
            Cluster(i, *centroid, size, cost)
            for i, (centroid, size, cost) in enumerate(cluster_stats)
        ],
    )
