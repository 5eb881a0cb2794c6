"""A result table partitioned by calendar period, so that an update rewrites only the affected periods."""

import math
import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession

from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df
from logwright.sources.running_table import RETENTION_SECONDS, IncrementalTable
from logwright.sources.scratch import cached

_VERSIONS_SCHEMA = "period int, update bigint"
_PERIOD_FOLDER = re.compile(r"period=(-?\d+)")


class PeriodTable:
    """A partitioned Parquet table with atomic, idempotent updates, identified by increasing IDs.

    An update writes its partitions to `update=N/period=P`, then commits a manifest mapping each period to the update
    that holds its current rows. `period` numbers each row's date range, so the calendar bounds the manifest's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        period: Column,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._period = period.cast("int").alias("period")
        self._versions = IncrementalTable(
            spark,
            f"{folder}/_versions",
            _VERSIONS_SCHEMA,
            retention_seconds=retention_seconds,
        )
        self._own_folders = filesystem.CreatedFolderTracker(spark, retention_seconds)

    def read(self) -> DataFrame:
        """Read the table as of the last committed update."""
        return self._rows(self._current(math.inf).items())

    def upsert(
        self, update_id: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite each period present in `df`, merging its new and existing rows with `combine`."""
        previous_versions = self._current(update_id)
        folder = f"{self._folder}/update={update_id}"
        self._versions.refuse_if_past(update_id)
        with cached(df):
            affected_periods = (
                {row.period for row in df.select(self._period).distinct().collect()}
                if previous_versions
                else set()
            )
            existing_df = self._rows(
                [
                    (period, previous_versions[period])
                    for period in affected_periods & previous_versions.keys()
                ]
            )
            merged_df = combine(df.unionByName(existing_df))
            merged_df.select("*", self._period).hint(
                "rebalance", "period"
            ).write.parquet(folder, "overwrite", "period")
        matches = map(
            _PERIOD_FOLDER.fullmatch, filesystem.list_child_names(self._spark, folder)
        )
        new_versions = {int(match[1]): update_id for match in matches if match}
        current_versions = previous_versions | new_versions
        self._versions.replace(
            update_id,
            create_literal_df(
                self._spark, current_versions.items(), _VERSIONS_SCHEMA
            ).coalesce(1),
        )
        self._own_folders.adopt(map(self._path, new_versions.items()))
        self._own_folders.remove(
            keep=set(
                map(self._path, [*previous_versions.items(), *new_versions.items()])
            )
        )

    def _current(self, before: float) -> dict[int, int]:
        return dict(self._versions.read(before).collect())

    def _path(self, version: tuple[int, int]) -> str:
        period, update_id = version
        return f"{self._folder}/update={update_id}/period={period}"

    def _rows(self, versions: Collection[tuple[int, int]]) -> DataFrame:
        if not versions:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._path, versions), recursiveFileLookup=True
        )
