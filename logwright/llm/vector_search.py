"""Exact top-k inner product search over quantised vectors, using a bit-sliced index."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from logwright.llm.arrays import lengths_to_parent_indices, ranges
from logwright.llm.bit_slices import BitSlicedBlock
from logwright.operators.ranking import top_rows_per_group
from logwright.sources.scratch import materialize, expose_library_to_workers

BLOCK_ROWS = 8192

# By Cauchy-Schwarz, the inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert `vec_id, embedding` to `vec_id, components`, quantising each component `x` to `floor(scale * x)`.

    A row is dropped if its id or vector is null, if any component is null or non-finite, or if the norm is so large
    that a score could overflow 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_vectors.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("components"),
    )


def _partition_into_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Hash-partition the distinct rows into blocks by id, so that identical vectors do not cause skew."""
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    with_block_ids = vectors.select(
        pmod(xxhash64("vec_id"), lit(num_blocks)).alias(block_col),
        "vec_id",
        "components",
    )
    return with_block_ids.repartition(block_col).distinct(), num_blocks


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[lengths_to_parent_indices(lengths), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _index_block(rows: pa.Table) -> pa.Table:
    block = BitSlicedBlock.of(rows["vec_id"].to_numpy(), _to_matrix(rows["components"]))
    return pa.table(
        {
            "block": rows["block"][:1],
            **{name: [array.tobytes()] for name, array in vars(block).items()},
        }
    )


def _deserialize_block(row: dict) -> BitSlicedBlock:
    ids = np.frombuffer(row["ids"], np.int64)
    minima = np.frombuffer(row["minima"], np.int64)
    return BitSlicedBlock(
        ids,
        minima,
        np.frombuffer(row["slices"], "<u8").reshape(
            len(minima), -1, -(-len(ids) // 64)
        ),
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialized table with one row of bitmaps per block of vectors. `blocks` is the number of blocks."""

    table: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, vectors: DataFrame, block_rows: int = BLOCK_ROWS
    ) -> "BitSlicedIndex":
        """Build an index from the output of `quantise`. Duplicate rows are indexed once."""
        expose_library_to_workers(vectors.sparkSession)
        partitioned, num_blocks = _partition_into_blocks(vectors, "block", block_rows)
        schema = "block long, ids binary, minima binary, slices binary"
        return cls(
            materialize(
                partitioned.groupBy("block").applyInArrow(_index_block, schema),
                "bit-slices",
            ),
            num_blocks,
        )

    def search(
        self, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return up to `k` matches per quantised query, by highest inner product, as `query_id, rank, vec_id, score`.

        The row with the query's own id is excluded, ties go to the smaller `vec_id`, and queries are deduplicated.
        Shorter vectors are zero-padded. The result is empty if there are no queries or the index is empty.

        Each pair of query block and index block is searched independently, so neither side is broadcast, and each
        pair emits at most `k` rows per query.
        """

        def search_block(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            result_columns = [np.empty(0, np.int64)] * 3
            if len(index_rows) and len(query_rows):
                block = _deserialize_block(index_rows.to_pylist()[0])
                query_ids = query_rows["vec_id"].to_numpy()
                weights = _to_matrix(query_rows["components"], len(block.minima))[
                    :, : len(block.minima)
                ]
                query_indices, vec_ids, scores = block.top_rows(weights, query_ids, k)
                result_columns = [query_ids[query_indices], vec_ids, scores]
            return pa.table(result_columns, names=["query_id", "vec_id", "score"])

        partitioned, num_query_blocks = _partition_into_blocks(
            queries, "query_block", block_rows
        )
        index_groups = self.table.withColumn(
            "query_block", _explode_block_ids(num_query_blocks)
        ).groupBy("block", "query_block")
        query_groups = partitioned.withColumn(
            "block", _explode_block_ids(self.blocks)
        ).groupBy("block", "query_block")
        candidates = index_groups.cogroup(query_groups).applyInArrow(
            search_block, "query_id long, vec_id long, score long"
        )
        ranked = top_rows_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")
