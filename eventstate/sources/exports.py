"""Read export files as numbered lines for permissive loads, or as typed rows for strict loads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventstate.model import EVENT_KEY, LEDGER
from eventstate.operators.joins import lookup_join
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import file_stream

_SPLIT_KEY = ("file_name", "split_start")
_LINE_WITH_SPLIT_EXPRS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line_text",
)

# Formats that store column names and may therefore include a load timestamp.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "json")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read as parallel splits. The first pass counts the lines in each split to
    compute line number offsets, and the second applies them, so the text is never shuffled.
    """
    lines_df = spark.read.text(path).selectExpr(*_LINE_WITH_SPLIT_EXPRS)
    return _with_line_numbers(lines_df, _split_offsets(lines_df))


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from text files in a directory. Use :func:`numbered` to number each batch."""
    return file_stream(spark, **options).text(path).selectExpr(*_LINE_WITH_SPLIT_EXPRS)


@contextmanager
def numbered(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch, adding ``line_no`` if it is missing, as in :func:`stream_lines` output."""
    if "line_no" in batch_df.columns:
        yield batch_df
    else:
        with _split_offsets(batch_df) as offsets:
            yield _with_line_numbers(batch_df, offsets)


def _with_split_line_number(lines_df: DataFrame) -> DataFrame:
    """Add a row ID. Read order within a split is deterministic, so IDs match across both passes."""
    return lines_df.withColumn("serial", F.monotonically_increasing_id())


def _split_offsets(lines_df: DataFrame) -> Staged:
    by_split = _with_split_line_number(lines_df).groupBy(*_SPLIT_KEY)
    stats_df = by_split.agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    return Staged(
        stats_df.select(*_SPLIT_KEY, (last_line_no - F.col("last")).alias("offset"))
    )


def _with_line_numbers(lines_df: DataFrame, offsets: Staged) -> DataFrame:
    joined_df = lookup_join(
        _with_split_line_number(lines_df), offsets.rows, _SPLIT_KEY, size=offsets.size
    )
    return joined_df.selectExpr("file_name", "serial + offset AS line_no", "line_text")


def read_events(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read ``parquet``, ``orc``, ``json`` or ``csv`` event files with the ledger schema.

    Reading fails on the first record that does not match the schema. ``loaded_ts`` is null when
    the files do not include it. ``options`` are passed to the Spark reader.
    """
    columns = LEDGER.columns if file_format in _SELF_DESCRIBING_FORMATS else EVENT_KEY
    schema = StructType([LEDGER.schema[name] for name in columns])
    events_df = spark.read.load(path, file_format, schema, mode="FAILFAST", **options)
    return events_df.to(LEDGER.schema)
