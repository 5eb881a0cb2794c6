"""A persisted endpoint and weekday report, updated incrementally as new log files arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logwright.operators.lookup import Lookup
from logwright.operators.parsing import parse_lines
from logwright.operators.summary import endpoint_weekday_counts
from logwright.sources.literals import create_literal_df
from logwright.sources.running_table import IncrementalTable
from logwright.sources.scratch import materialize, temporary_scratch
from logwright.sources.text_files import list_files, read_listed_files, unpack_lines

_COUNTS_SCHEMA = "weekday string, endpoint string, archived bigint, shipped bigint"
_MANIFEST_SCHEMA = "file_name string"


class EndpointReport:
    """Counts from an initial archive and all files merged since, with a manifest of the merged file names.

    A merge appends its counts and then commits by writing a manifest entry; readers see only committed counts.
    An interrupted merge therefore has no visible effect and is safe to retry. Do not run merges concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._counts = IncrementalTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, combine=_sum_counts
        )
        self._ledger = IncrementalTable(spark, f"{folder}/files", _MANIFEST_SCHEMA)

    def store_archive(self, lines: DataFrame) -> None:
        """Initialize the report from the archive's lines, which are never read again."""
        if self._next_update() > 0:
            raise FileExistsError("The report has been started already")
        self._counts.replace(0, _count_pairs(lines, "archived"))
        self._ledger.append(0, create_literal_df(self._spark, [], _MANIFEST_SCHEMA))

    def merge_paths(self, paths: str | Sequence[str]) -> None:
        """Merge counts from files not yet in the manifest, deduplicated by file name. No other files are opened."""

        def read_unique_files(files: DataFrame) -> DataFrame:
            unique_files = files.groupBy("file_name").agg(F.min("uri").alias("uri"))
            return read_listed_files(
                unique_files.repartition(self._spark.sparkContext.defaultParallelism)
            )

        self._merge(list_files(self._spark, paths), read_unique_files)

    def merge_files(self, files: DataFrame) -> None:
        """Like `merge_paths`, but for files supplied as `file_name, content` rows."""
        self._merge(
            files,
            lambda df: unpack_lines(
                df.groupBy("file_name").agg(F.max("content").alias("content"))
            ),
        )

    def superseded(self) -> list[str]:
        """Return obsolete directories from earlier merges that the report no longer needs."""
        return self._counts.superseded() + self._ledger.superseded()

    def _merge(
        self, files: DataFrame, reader: Callable[[DataFrame], DataFrame]
    ) -> None:
        update_id = self._next_update()
        with temporary_scratch(self._spark):
            new_names = (
                files.select("file_name")
                .distinct()
                .join(self._ledger.read(), "file_name", "left_anti")
            )
            new_files = Lookup(
                materialize(new_names.withColumn("is_new", lit(True)), "new-files"),
                "file_name",
            )
            if new_files.size:
                self._counts.append(
                    update_id,
                    _count_pairs(
                        reader(new_files.attach(files).where("is_new")), "shipped"
                    ),
                )
                self._ledger.append(update_id, new_files.table.select("file_name"))

    def read(self) -> DataFrame:
        """Return `weekday, endpoint, count, change`, where `change` is the change type relative to the archive."""
        change = (
            when(col("shipped") == 0, "kept")
            .when(col("archived") == 0, "inserted")
            .otherwise("updated")
        )
        return self._counts.read(before=self._next_update()).select(
            "weekday",
            "endpoint",
            (col("archived") + col("shipped")).alias("count"),
            change.alias("change"),
        )

    def _next_update(self) -> int:
        last_update_id = self._ledger.last_update()
        return 0 if last_update_id is None else last_update_id + 1


def _sum_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(count_col).alias(count_col) for count_col in ("archived", "shipped")
    ]
    return counts.groupBy("weekday", "endpoint").agg(*sum_exprs)


def _count_pairs(lines: DataFrame, count_col: str) -> DataFrame:
    counts = endpoint_weekday_counts(parse_lines(lines, ["time", "endpoint"]))
    zero = lit(0).cast("bigint")
    return counts.withColumns(
        {"archived": zero, "shipped": zero, count_col: col("count")}
    ).drop("count")
