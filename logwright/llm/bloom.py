"""Exact membership tests against a key list of any size, using a Bloom filter to shuffle only candidate rows."""

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from logwright.llm.batches import unique_column_name
from logwright.sources.scratch import materialize

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask for each word of a key's block, each derived from six bits of a second hash."""
    bit_hash = xxhash64(key_hash)
    positions = [
        shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]


class BlockedBloomFilter:
    """A Bloom filter in which all bits of a key lie in one 64-byte block (Putze, Sanders and Singler, 2007).

    Each block is a table row, built by one `bit_or` aggregation and probed by one broadcast join. The filter is capped
    at `max_bytes`: beyond that, additional keys increase the false positive rate rather than the size.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: float = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        (key_field,) = keys.schema
        self._key_type = key_field.dataType
        self.blocks = max(
            1, math.ceil(min(keys.count() * bits_per_key / 8, max_bytes) / _BLOCK_BYTES)
        )
        words = [
            bit_or(mask).alias(f"word{i}")
            for i, mask in enumerate(_bit_masks(col("hash")))
        ]
        hashes = keys.select(xxhash64(key_field.name).alias("hash"))
        blocks = hashes.groupBy(pmod("hash", lit(self.blocks)).alias("number"))
        self._table = materialize(blocks.agg(*words), "bloom")

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`: false if the key is definitely absent, true if it may be present."""
        block = unique_column_name(df, f"{flag_col}_block")
        key_hash = xxhash64(col(key).cast(self._key_type))
        blocks = broadcast(self._table.select(struct("*").alias(block)))
        probed = df.join(
            blocks, pmod(key_hash, lit(self.blocks)) == col(block)["number"], "left"
        )
        bits = [
            col(block)[f"word{word}"].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bit_masks(key_hash))
        ]
        return probed.withColumn(
            flag_col, functools.reduce(operator.and_, bits).eqNullSafe(True)
        ).drop(block)


class KeyList:
    """The distinct non-null values of a single-column DataFrame, materialized with their Bloom filter.

    Rows that pass the filter are hash-joined with the list to remove false positives. Null keys never match. All
    columns and duplicate rows are preserved; adaptive query execution splits the join if a key is skewed.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: float = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        self._keys = materialize(keys.dropna().distinct(), "key-list")
        self.filter = BlockedBloomFilter(self._keys, bits_per_key, max_bytes)

    def listed(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is in the list (semi join)."""
        candidates, _ = self._split(df, key)
        return self._join(
            candidates, key, unique_column_name(df, "listed_key"), "left_semi"
        )

    def unlisted(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not in the list (anti join)."""
        candidates, unmatched = self._split(df, key)
        return unmatched.union(
            self._join(
                candidates, key, unique_column_name(df, "listed_key"), "left_anti"
            )
        )

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`, indicating whether each row's key is in the list."""
        candidates, unmatched = self._split(df, key)
        alias = unique_column_name(df, f"{flag_col}_key")
        verified = (
            self._join(candidates, key, alias, "left")
            .withColumn(flag_col, col(alias).isNotNull())
            .drop(alias)
        )
        return unmatched.withColumn(flag_col, lit(False)).union(verified)

    def _split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        flag_col = unique_column_name(df, "possible")
        flagged = self.filter.mark(df, key, flag_col)
        return flagged.where(col(flag_col)).drop(flag_col), flagged.where(
            ~col(flag_col)
        ).drop(flag_col)

    def _join(self, df: DataFrame, key: str, alias: str, how: str) -> DataFrame:
        return df.join(
            self._keys.toDF(alias).hint("shuffle_hash"), col(key) == col(alias), how
        )
