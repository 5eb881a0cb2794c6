"""Pack documents into fixed-length training windows using best-fit decreasing bin packing.

Only documents longer than a window are split, and very little padding is needed (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from logwright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_binary,
)
from logwright.llm.batches import (
    Columns,
    map_chunks,
    get_shuffle_partitions,
    unique_column_name,
)
from logwright.llm.tokens import encoder_for
from logwright.sources.scratch import expose_library_to_workers

WINDOW = 4096
POOL_DOCUMENTS = 4096


class OpenWindows:
    """The open windows of one packing pool, indexed by remaining capacity.

    Leaf `c` of the segment tree holds `c` if some window has exactly that capacity left, otherwise 0. Each internal
    node holds the maximum of its children. The best fit for a chunk is the leftmost leaf with a value of at least the
    chunk's length.
    """

    def __init__(self, window: int):
        self.window = window
        self.opened = 0
        self._leaves = 1 << (window - 1).bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, opening one if needed. Return the window index and chunk offset."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self.window}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            window_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_index = self.window, self.opened
            self.opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self.window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize `doc_id, text` rows and split each document into window-sized chunks plus a remainder.

    Returns `doc_id, start, length, ids, doc_tokens` per chunk, with `ids` as little-endian unsigned 32-bit integers.
    `eos_token_id` is appended to every document, so a null or empty text yields one chunk with only that token.
    Duplicate rows and rows with a null ID are processed normally, and other columns are ignored. The tokenizer file
    only needs to exist on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_token_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // window)
        doc_indices = lengths_to_parent_indices(chunk_counts)
        starts = ranges(0, chunk_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        return [
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            to_binary(ids, lengths_to_offsets(lengths)),
            doc_tokens[doc_indices],
        ]

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_chunks(docs.select("doc_id", "text"), tokenize_and_split, schema)


def pool_count(docs: DataFrame, pool_documents: int = POOL_DOCUMENTS) -> int:
    """Return the pool count for about `pool_documents` per pool. A pool's final chunks waste less than one window."""
    return max(1, math.ceil(docs.count() / pool_documents))


def bin_pack_pieces(chunks: DataFrame, pools: int, window: int = WINDOW) -> DataFrame:
    """Bin-pack `doc_id, start, length` rows, adding or replacing the `sequence_id` and `offset` columns.

    Chunks are hash-partitioned into `pools` by `doc_id` and `start` to avoid skew from any document or source. Spark
    sorts each pool by descending length, breaking ties by `doc_id` and `start`, and rows are assigned to windows in one
    streaming pass. The result is independent of the input partitioning.
    """
    expose_library_to_workers(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    pool_col = unique_column_name(chunks, "pool")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, windows = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (pool_id, length) in enumerate(
                zip(batch[pool_col].tolist(), batch["length"].tolist(), strict=True)
            ):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    windows = OpenWindows(window)
                window_index, offset = windows.place(length)
                assignments[:, row] = window_index * pools + pool_id, offset
            yield batch.drop_columns(pool_col).append_column(
                "sequence_id", assignments[0]
            ).append_column("offset", assignments[1])

    schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        chunks.withColumn(
            pool_col, pmod(xxhash64("doc_id", "start"), lit(pools)).cast("int")
        )
        .repartitionById(
            min(pools, get_shuffle_partitions(chunks.sparkSession)), pool_col
        )
        .sortWithinPartitions(pool_col, desc("length"), "doc_id", "start")
        .mapInArrow(pack_partition, schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    window: int = WINDOW,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a `sequence_id` and `offset`. Sequences fill contiguously from 0."""
    return bin_pack_pieces(
        chunk_documents(docs, tokenizer_file, eos_token_id, window),
        pool_count(docs, pool_documents),
        window,
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per packed sequence: `sequence_id, length, ids`, plus the `doc_ids` and `offsets` of its chunks.

    The offsets mark boundaries that attention must not cross. A sequence has at most one chunk per token.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
