"""Shared helpers for documents, which are rows with an integer ``doc_id`` and a ``text`` column.

Operators do not assume that ids are non-null or unique. Results are joined back to rows on both id
and text, and null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_LONG = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same id."""
    return xxhash64("text", col("text").isNull()).alias("text_hash")


def id_rank() -> Column:
    """Return the id as a non-null sort and join key; null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_LONG)).alias("id_rank")


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")
