"""Readers and writers that use explicit schemas instead of schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from eventstate.model import Table
from eventstate.sources.files import escape_glob

BATCH_BYTES = 1 << 40
# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "365000d"
# Low-end estimate of the Parquet size of a row of IDs and timestamps.
_STORED_ROW_BYTES = 10
# The size Spark reports for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table.schema, [table_path(data_dir, table)])


def file_stream(spark: SparkSession, **options: str) -> DataStreamReader:
    """Create a file stream reader, passing ``options`` to Spark's file source.

    Files are never skipped because of their age. Unless ``options`` set another rate limit,
    micro-batches are capped at ``BATCH_BYTES``, which bounds the work lost to a failure.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if "maxfilespertrigger" not in map(str.lower, options):
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.options(**options)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, **options: str
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    # The file source requires a directory or a glob. A glob also matches a single-file table.
    pattern = f"{escape_glob(data_dir.rstrip('/'))}/{{{table.name}.parquet}}"
    return file_stream(spark, **options).schema(table.schema).parquet(pattern)


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or directories. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def write_parquet(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> int:
    """Write a new Parquet directory and return the row count observed during the write."""
    observation = Observation()
    df = df.observe(observation, F.expr("count(*) AS row_count"))
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *map(F.expr, sort_by))
    # The caller's commit marks the directory as complete, so no _SUCCESS file is needed.
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get["row_count"]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select the table's columns, cast to their declared types, followed by ``extra_cols``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            name if actual_types.get(name) == dtype else F.col(name).cast(dtype)
            for name, dtype in table.types.items()
        ),
        *extra_cols,
    )


def file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_scan_partitions(df: DataFrame) -> int:
    """Estimate the number of full-sized input partitions in a plain table scan."""
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(size_bytes) // sql_conf.filesMaxPartitionBytes()


def estimated_rows(df: DataFrame) -> int:
    """Estimate the total row count of the sources of ``df``, for choosing a task count.

    Uses size statistics to avoid a scan. Falls back to ``df.count()`` if any size is unknown.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
    return (
        df.count() if max(sizes) >= _UNKNOWN_BYTES else sum(sizes) // _STORED_ROW_BYTES
    )


def repartition_by_sort_key(
    df: DataFrame, table: Table, num_files: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by the table's sort key so that output files cover disjoint ranges."""
    if not table.sort_by:
        return df
    if num_files == 1:
        return df.coalesce(1)
    return df.repartitionByRange(
        *([num_files] if num_files else []), *map(F.expr, table.sort_by)
    )
