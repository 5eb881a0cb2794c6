"""A result table maintained incrementally by numbered updates, such as streaming micro-batches."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df

RETENTION_SECONDS = 600

_SEGMENT_NAME_PATTERN = re.compile(r"updates-(\d+)-(\d+)")


class IncrementalTable:
    """A Parquet table with atomic, idempotent updates.

    Parquet files are immutable, so each update writes a new segment, `updates-<first>-<last>`, which covers that range
    of update IDs and is committed once Spark writes its `_SUCCESS` marker. An update sees only earlier segments.
    `combine` merges the rows of several segments into one table; it is only needed when using `append`.

    Superseded segments are retained for `retention_seconds`, so readers have that long to finish. A run deletes only
    segments that it wrote itself; `superseded` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._own_pieces = filesystem.CreatedFolderTracker(spark, retention_seconds)

    def last_update(self, before: float = math.inf) -> int | None:
        """Return the ID of the last committed update, if any."""
        segments = self._pieces(before)
        return segments[0][-1] if segments else None

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table as of the last committed update, optionally limited to IDs below `before`."""
        segments = self._pieces(before)
        if not segments:
            return create_literal_df(self._spark, [], self._schema)
        df = self._rows(segments)
        return self._combine(df) if len(segments) > 1 else df

    def replace(self, update_id: int, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from `read(before=update_id)`."""
        self._write(range(update_id + 1), df)

    def append(self, update_id: int, df: DataFrame) -> None:
        """Append rows to a table that is too large to rewrite on every update.

        Preceding segments are compacted into the new one while they span no more updates than it does. After n updates
        there are about log n segments, and each row has been rewritten at most that many times.
        """
        segment = range(update_id, update_id + 1)
        segments_to_compact = []
        for previous in self._pieces(before=update_id):
            if len(previous) > update_id + 1 - previous.stop:
                break
            segment = range(previous.start, update_id + 1)
            segments_to_compact.append(previous)
        self._write(
            segment,
            (
                self._combine(df.unionByName(self._rows(segments_to_compact)))
                if segments_to_compact
                else df
            ),
        )

    def superseded(self) -> list[str]:
        """List the segment folders that are no longer needed to read the table or retry its last update."""
        last_update_id = self.last_update() or 0
        required_segments = [
            *self._pieces(last_update_id + 1),
            *self._pieces(last_update_id),
        ]
        return sorted(
            self._path(segment)
            for segment in self._stored()
            if segment[-1] < last_update_id and segment not in required_segments
        )

    def refuse_if_past(self, update_id: int) -> None:
        """Raise `ValueError` if a later update has already been committed."""
        if (self.last_update() or 0) > update_id:
            raise ValueError(
                f"{self._folder} is already past update {update_id}. Was its checkpoint removed?"
            )

    def _stored(self) -> list[range]:
        matches = filter(
            None,
            map(
                _SEGMENT_NAME_PATTERN.fullmatch,
                filesystem.list_child_names(self._spark, self._folder),
            ),
        )
        return [range(int(match[1]), int(match[2]) + 1) for match in matches]

    def _path(self, segment: range) -> str:
        return f"{self._folder}/updates-{segment[0]}-{segment[-1]}"

    def _rows(self, segments: Sequence[range]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, segments))

    def _pieces(self, before: float) -> list[range]:
        """Return the committed segments that cover all update IDs below `before`, newest first."""
        segments = []
        for segment in sorted(self._stored(), key=lambda segment: -segment.stop):
            if segment.stop <= before and filesystem.exists(
                self._spark, f"{self._path(segment)}/_SUCCESS"
            ):
                segments.append(segment)
                before = segment.start
        return segments

    def _write(self, segment: range, df: DataFrame) -> None:
        self.refuse_if_past(segment[-1])
        self._own_pieces.claim(self._path(segment))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(segment), mode="overwrite")
        # Retain the preceding segments until the next update, in case this one is retried.
        self._own_pieces.remove(
            keep=[
                self._path(retained)
                for retained in (segment, *self._pieces(before=segment[-1]))
            ]
        )
