"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.functions.columns import unique_column_name
from eventstate.llm.language import filter_by_language_score, train_language_model
from eventstate.llm.line_dedup import dedup_lines
from eventstate.llm.queries import pack_tokens, read
from eventstate.llm.simhash import drop_near_duplicates
from eventstate.sources.scratch import Staged


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no letters, or where no language covers at least half the words.

    The model is trained on documents with a ``lang`` label. If there are none, every document
    containing a letter is kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for documents that lose a line; all others pass through unchanged.
    """
    removed_col = unique_column_name("_removed", docs)
    is_modified = F.size(removed_col) > 0
    deduped_df = dedup_lines(docs, removed_column=removed_col).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_col)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, treating null text as empty.

    Chunks keep their token ``ids``, which :func:`eventstate.llm.packing.assemble_sequences`
    concatenates.
    """
    return pack_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each result to shared storage."""
    df = read(spark, data_dir, "documents")
    staged = None
    for _, stage in STAGES:
        previous = staged
        staged = Staged(stage(spark, df, data_dir))
        if previous:
            previous.discard()
        df = staged.rows
    return df
