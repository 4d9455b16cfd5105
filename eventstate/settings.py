"""SparkSession setup and library-specific Spark settings.

These settings only affect execution plans, never query results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the session configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum row count for broadcasting a key set or lookup table of known size.
BROADCAST_ROWS = Setting("spark.eventstate.broadcastRows", 1_000_000)

# Maximum number of keys to inline in a filter for pushdown against Parquet statistics.
PUSHDOWN_KEYS = Setting("spark.eventstate.pushdownKeys", 128)

# Minimum rows per slice when splitting a skewed group.
MIN_SLICE_ROWS = Setting("spark.eventstate.minSliceRows", 2_000)

# Approximate maximum rows joined and sorted per task when rewriting a table's files.
REWRITE_ROWS = Setting("spark.eventstate.rewriteRows", 500_000)

# Approximate maximum shuffle rows read per task when a step's input size is known.
TASK_ROWS = Setting("spark.eventstate.taskRows", 500_000)

# Number of micro-batches between small-file compactions of a stream's output tables.
MAINTENANCE_INTERVAL_BATCHES = Setting("spark.eventstate.tidyBatches", 16)

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Approximate minimum size of a row of IDs and timestamps in a compressed shuffle file.
_SHUFFLED_ROW_BYTES = 16

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A refresh has many small stages; the default cache would evict their compiled code between runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_shuffle_partitions(spark: SparkSession, num_rows: int = 0) -> int:
    """Return the initial shuffle partition count, increased if ``num_rows`` requires more."""
    aqe_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    configured_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(configured_partitions, ceil(num_rows / TASK_ROWS.get(spark)))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting in bytes, parsing any unit suffix."""
    return spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(spark.conf.get(key))


@contextmanager
def tuned(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting.

    The override is visible to other threads, so use it only for performance tuning.
    """
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def bounded_tasks(num_rows: int, *sessions: SparkSession) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to ``num_rows`` to limit rows per task.

    Adaptive query execution never adds partitions and coalesces them by compressed size. Narrow
    rows are many times larger when sorted or grouped, so task size would grow with the table.
    """
    with ExitStack() as stack:
        for spark in sessions:
            max_task_rows = TASK_ROWS.get(spark)
            if num_rows > max_task_rows:
                shuffle_partitions = get_shuffle_partitions(spark, num_rows)
                advisory_bytes = min(
                    get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY),
                    max_task_rows * _SHUFFLED_ROW_BYTES,
                )
                scan_partitions = (
                    spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
                    or spark.sparkContext.defaultParallelism
                )
                scan_partitions = max(
                    int(scan_partitions), ceil(num_rows / max_task_rows)
                )
                stack.enter_context(
                    tuned(spark, _MIN_SCAN_PARTITIONS_KEY, str(scan_partitions))
                )
                stack.enter_context(
                    tuned(spark, _INITIAL_PARTITIONS_KEY, str(shuffle_partitions))
                )
                stack.enter_context(
                    tuned(spark, _ADVISORY_PARTITION_SIZE_KEY, str(advisory_bytes))
                )
        yield


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    settings = {**_SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
