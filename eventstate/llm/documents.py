"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a key that identifies and sorts documents even with duplicate or null ids.

    Null ids sort first.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def document_sample_key() -> Column:
    """Return a deterministic per-document value between 0 and 1 for sampling."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / 2.0**63


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens; null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\pL\pN\pM]+"), 0
    )
