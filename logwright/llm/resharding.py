"""Change the number or capacities of a Parquet table's shards with minimal data movement.

Spark computes file sizes, and a minimum-cost flow determines how many bytes to move between shards. Spark then maps
those amounts to contiguous row blocks and rewrites the files that lose rows. The plan has a few entries per file and
shard, comparable to the table's file listing. Rows are shuffled only if the plan is too large to broadcast.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    regexp_extract,
    struct,
)

from logwright.llm.batches import unique_column_name
from logwright.llm.flow import FlowNetwork
from logwright.operators import lookup
from logwright.sources.literals import create_literal_df
from logwright.sources.scratch import materialize, temporary_scratch

_ROWS_PER_RUN = 4096
_PLAN_BYTES_PER_ENTRY = 100


class Move(NamedTuple):
    """A transfer of `size` bytes from a source shard to a target shard. No data moves if the shard IDs are equal."""

    source: int
    target: int
    size: int


class Block(NamedTuple):
    """A contiguous range of rows in a source file, assigned to one target shard."""

    path: str
    first_row: int
    rows: int
    size: int
    source: int
    target: int


class ShardFile(NamedTuple):
    """A file in the new layout. Row order within a shard follows the order of the file list."""

    shard: int
    path: str
    rows: int


@dataclass(frozen=True)
class Resharding:
    """Resharding result: the new layout's `files`, their `rows` with `shard` and `slot`, and the source `blocks`."""

    files: list[ShardFile]
    rows: DataFrame
    blocks: list[Block]

    @property
    def moved_bytes(self) -> int:
        """Total size of the rows moved to a different shard."""
        return sum(block.size for block in self.blocks if block.source != block.target)


def _take_from_queue(queue: deque, amount: int) -> Iterator[tuple[Hashable, int]]:
    """Consume `amount` from the front of a queue of `(key, size)` entries, splitting the last entry if needed."""
    while amount:
        key, size = queue.popleft()
        if size > amount:
            queue.appendleft((key, size - amount))
        if size:
            yield key, min(size, amount)
        amount -= min(size, amount)


def plan_min_cost_moves(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
    cross_zone_cost: int = 2,
) -> list[Move]:
    """Plan minimum-cost transfers from source to target shards without exceeding any target's capacity.

    The cost per byte is 0 within a shard, 1 within a zone and `cross_zone_cost` across zones. Flow is routed through
    one hub per zone and a backbone between the hubs, which avoids an arc for every pair of shards.
    """
    total = sum(sizes.values())
    network = FlowNetwork()
    zones = dict.fromkeys(map(zone_of, [*sizes, *range(len(capacities))]))
    for shard, size in sizes.items():
        network.add("supply", ("old", shard), size)
    for shard, capacity in enumerate(capacities):
        network.add(("new", shard), "demand", capacity)
    in_place_arcs = {
        s: network.add(("old", s), ("new", s), total)
        for s in sizes
        if 0 <= s < len(capacities)
    }
    outbound_arcs = {
        s: network.add(("old", s), ("hub", zone_of(s)), total, 1) for s in sizes
    }
    inbound_arcs = {
        s: network.add(("hub", zone_of(s)), ("new", s), total)
        for s in range(len(capacities))
    }
    egress_arcs = {
        zone: network.add(("hub", zone), "backbone", total, cross_zone_cost - 1)
        for zone in zones
    }
    ingress_arcs = {
        zone: network.add("backbone", ("hub", zone), total) for zone in zones
    }
    if network.solve("supply", "demand") < total:
        raise ValueError(f"Shards for {sum(capacities)} bytes cannot hold {total}")

    hub_queues = defaultdict(deque)
    backbone_queue = deque()
    for shard, arc in outbound_arcs.items():
        hub_queues[zone_of(shard)].append((shard, arc.flow))
    for zone in zones:
        backbone_queue.extend(
            _take_from_queue(
                hub_queues[zone],
                max(egress_arcs[zone].flow - ingress_arcs[zone].flow, 0),
            )
        )
    for zone in zones:
        hub_queues[zone].extend(
            _take_from_queue(
                backbone_queue, max(ingress_arcs[zone].flow - egress_arcs[zone].flow, 0)
            )
        )
    moves = [
        Move(shard, shard, arc.flow) for shard, arc in in_place_arcs.items() if arc.flow
    ]
    for target, arc in inbound_arcs.items():
        moves += [
            Move(source, target, size)
            for source, size in _take_from_queue(hub_queues[zone_of(target)], arc.flow)
        ]
    return moves


def reshard(
    df: DataFrame,
    row_size: Column,
    weights: Sequence[float],
    output_dir: str,
    shard_by_path: Mapping[str, int] | None = None,
    slack: float = 0.0,
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> Resharding:
    """Distribute rows across shards `0, 1, ...` in proportion to `weights`. `df` must be a plain Parquet scan.

    `shard_by_path` maps each file path, as reported by an earlier `Resharding`, to its current shard. By default each
    file is a shard, numbered in path order. A shard may exceed its target size by the fraction `slack`, which reduces
    data movement, plus half a row per block boundary. Files that remain entirely in their shard are left unchanged.
    The others are rewritten under the new directory `output_dir`, and nothing is deleted.

    A `row_size` that is null or below 1 counts as 1. All rows and columns are preserved, including nulls, duplicates
    and rows larger than a shard. Existing `shard` or `slot` columns are replaced only in `Resharding.rows`.
    """
    with temporary_scratch(df.sparkSession):
        sized_rows = df.select(
            _path(df).alias("path"),
            _file_row_index(df).alias("row"),
            greatest(row_size, lit(1)),
        )
        row_sizes = materialize(sized_rows.toDF("path", "row", "size"), "row-sizes")
        file_sizes = dict(sorted(row_sizes.groupBy("path").sum("size").collect()))
        files_by_shard = defaultdict(deque)
        for file_index, (path, file_size) in enumerate(file_sizes.items()):
            files_by_shard[
                file_index if shard_by_path is None else shard_by_path[path]
            ].append((path, file_size))

        bytes_per_weight = (
            sum(file_sizes.values())
            * (1 + Fraction(slack))
            / sum(map(Fraction, weights))
        )
        capacities = [
            math.ceil(Fraction(weight) * bytes_per_weight) for weight in weights
        ]
        shard_sizes = {
            shard: sum(size for _, size in files)
            for shard, files in files_by_shard.items()
        }
        blocks = _split_into_blocks(
            row_sizes,
            _assign_byte_ranges(
                files_by_shard, plan_min_cost_moves(shard_sizes, capacities, zone_of)
            ),
        )

    affected_paths = {block.path for block in blocks if block.source != block.target}
    unchanged_files = [
        ShardFile(block.target, block.path, block.rows)
        for block in blocks
        if block.path not in affected_paths
    ]
    rewritten_df, new_files = _rewrite_blocks(
        df, [block for block in blocks if block.path in affected_paths], output_dir
    )
    files = sorted(unchanged_files + new_files, key=lambda file: file.shard)
    unchanged_df = df.where(_path(df).isin([file.path for file in unchanged_files]))
    return Resharding(
        files,
        _with_slots(unchanged_df, files).union(_with_slots(rewritten_df, files)),
        blocks,
    )


def _path(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"]


def _file_row_index(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["row_index"]


def _create_plan_df(
    spark: SparkSession, entries: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of plan entries, with a broadcast hint if it is small enough."""
    entries = list(entries)
    paths = (value for entry in entries for value in entry if isinstance(value, str))
    estimated_bytes = sum(len(path) + _PLAN_BYTES_PER_ENTRY for path in paths)
    plan_df = create_literal_df(spark, entries, schema)
    return broadcast(plan_df) if estimated_bytes <= lookup.BROADCAST_BYTES else plan_df


def _assign_byte_ranges(
    files_by_shard: Mapping[int, deque], moves: Iterable[Move]
) -> Iterator[tuple]:
    """Map moves to byte ranges in each source shard's files in order, so the shard retains its leading bytes."""
    offsets = Counter()
    for move in moves:
        for path, size in _take_from_queue(files_by_shard[move.source], move.size):
            yield path, offsets[path], offsets[path] + size, move.source, move.target
            offsets[path] += size


def _split_into_blocks(
    row_sizes: DataFrame, byte_ranges: Iterable[tuple]
) -> list[Block]:
    """Assign each row to the byte range containing its midpoint.

    Cumulative offsets are computed in fixed-size runs of rows to avoid a window over every row in a file.
    """
    rows = row_sizes.withColumn("run", floor(col("row") / _ROWS_PER_RUN))
    run_sizes = rows.groupBy("path", "run").agg(F.sum("size").alias("size"))
    run_offset = F.sum("size").over(Window.partitionBy("path").orderBy("run")) - col(
        "size"
    )
    midpoint_in_run = (
        F.sum("size").over(Window.partitionBy("path", "run").orderBy("row"))
        - col("size") / 2
    )
    ranges_df = _create_plan_df(
        rows.sparkSession,
        byte_ranges,
        "path string, start long, stop long, source int, target int",
    )
    blocks = (
        rows.join(
            run_sizes.select("path", "run", run_offset.alias("before_run")),
            ["path", "run"],
        )
        .withColumn("middle", col("before_run") + midpoint_in_run)
        .join(ranges_df, "path")
        .where((col("start") <= col("middle")) & (col("middle") < col("stop")))
        .groupBy("path", "source", "target", "start")
        .agg(
            F.min("row").alias("first_row"),
            count("*").alias("rows"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(Block(*row) for row in blocks.select(*Block._fields).collect())


def _rewrite_blocks(
    df: DataFrame, blocks: Sequence[Block], output_dir: str
) -> tuple[DataFrame, list[ShardFile]]:
    """Write the blocks partitioned by shard, reading only their source files. Return the new table and its files."""
    spark = df.sparkSession
    block_col = unique_column_name(df, "block")
    shard_col = unique_column_name(df, "shard")
    blocks_df = _create_plan_df(
        spark,
        blocks,
        "path string, first_row long, rows long, size long, source int, target int",
    )
    block = col(block_col)
    row_offset = _file_row_index(df) - col(block_col)["first_row"]
    join_condition = (
        (_path(df) == block["path"]) & (row_offset >= 0) & (row_offset < block["rows"])
    )
    affected_df = df.where(_path(df).isin(list({block.path for block in blocks})))
    assigned_df = affected_df.join(
        blocks_df.select(struct("*").alias(block_col)), join_condition
    )
    assigned_df.withColumn(shard_col, block["target"]).drop(block_col).write.parquet(
        output_dir, partitionBy=shard_col
    )

    rewritten_df = spark.read.schema(df.schema).parquet(
        output_dir, recursiveFileLookup=True
    )
    shard_from_path = regexp_extract("path", r"=(\d+)/[^/]+$", 1).cast("int")
    files = (
        rewritten_df.groupBy(_path(rewritten_df).alias("path"))
        .count()
        .select(shard_from_path, "path", "count")
    )
    return rewritten_df, sorted(ShardFile(*row) for row in files.collect())


def _with_slots(df: DataFrame, files: Sequence[ShardFile]) -> DataFrame:
    shard_row_counts, file_offsets = Counter(), []
    for file in files:
        file_offsets.append((file.path, file.shard, shard_row_counts[file.shard]))
        shard_row_counts[file.shard] += file.rows
    position_col = unique_column_name(df, "file")
    offsets_df = _create_plan_df(
        df.sparkSession, file_offsets, "path string, shard int, first_slot long"
    )
    position = struct(_path(df).alias("path"), _file_row_index(df).alias("row"))
    indexed_df = df.withColumn(position_col, position).drop("shard", "slot")
    joined_df = indexed_df.join(
        offsets_df, indexed_df[position_col]["path"] == offsets_df["path"]
    )
    slot = offsets_df["first_slot"] + indexed_df[position_col]["row"]
    return joined_df.select(
        indexed_df["*"], offsets_df["shard"], slot.alias("slot")
    ).drop(position_col)
