"""Encode and decode log messages: one trimmed UTF-8 line per message, with an end marker after the last."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from logwright.functions.text import trim_whitespace

END_MARKER = "end_of_file"


def encode_lines(lines: DataFrame) -> DataFrame:
    """Trim each line and encode it as a binary `value`. Null or blank lines become empty messages."""
    return lines.select(
        trim_whitespace(coalesce("value", lit(""))).cast("binary").alias("value")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Cast each message's `value` to a string."""
    return messages.withColumn("value", col("value").cast("string"))


def is_end_marker() -> Column:
    """Return a null-safe predicate that checks whether a decoded message equals the end marker."""
    return col("value").eqNullSafe(END_MARKER)


def list_payloads(messages: DataFrame) -> DataFrame:
    """Return each payload as text (`message`) with its original size in bytes (`n_bytes`)."""
    return decode_messages(messages).select(
        col("value").alias("message"), octet_length("value").alias("n_bytes")
    )
