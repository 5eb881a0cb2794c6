"""A lookup join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from logwright.operators.ranking import frequent_items

BROADCAST_BYTES = 64 << 20

# Number of hot keys to salt. Any other key accounts for at most about 0.1% of the rows.
HOT_KEYS = 1000

_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table with one row per key and fixed-width values.

    The table is scanned several times, so it should be materialized first.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        key_length = octet_length(col(key).cast("string"))
        self.size, key_bytes = table.agg(
            count("*"), zeroifnull(F.sum(key_length))
        ).first()
        self._bytes = key_bytes + self.size * len(table.columns) * _BYTES_PER_FIELD

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join `df` to the lookup table. Unmatched rows get null lookup values.

        Tables up to `BROADCAST_BYTES` are broadcast. Larger tables use a salted shuffle join that distributes hot
        keys across all partitions.
        """
        if self._bytes <= BROADCAST_BYTES:
            return df.join(broadcast(self.table), self.key, "left")
        return self._salted_join(df)

    def _salted_join(self, df: DataFrame) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = xxhash64(self.key)
        hashed_keys = df.select(lit(self.key).alias("kind"), key_hash.alias("item"))
        hot_keys = frequent_items(hashed_keys, HOT_KEYS, error=0.1 / HOT_KEYS).collect()
        num_salts = when(
            key_hash.isin([row.item for row in hot_keys]), num_partitions
        ).otherwise(1)
        # Derive the salt from the row's values so that partitioning is deterministic across task retries.
        salted = df.withColumn("salt", pmod(F.hash(*df.columns), num_salts))
        replicated_lookup = self.table.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [self.key, "salt"], "left").drop("salt")
