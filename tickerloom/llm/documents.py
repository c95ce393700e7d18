"""Column expressions for identifying documents and texts, and for preserving document rows through joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return a 16-byte content hash of the text (truncated SHA-256)."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def document_key() -> Column:
    """Return a join key that identifies a document across scans, even if its id is null or shared with another text."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct(df["*"]).alias("row")
