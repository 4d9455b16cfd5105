"""Staging tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike a cached plan, it also
gives downstream steps a known size, column pruning and predicate pushdown.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from eventstate.settings import tuned
from eventstate.sources.files import ManagedFolder
from eventstate.sources.tables import read_parquet, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# In a partitioned write, Spark falls back to sorting once a task has this many files open.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "3")


def scratch_root(spark: SparkSession) -> str:
    """Return the library's subdirectory under the session's ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        master = spark.conf.get("spark.master")
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_temp_dir().name
    return f"{root.rstrip('/')}/eventstate"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory, deleted when the application exits."""
    parent = ManagedFolder(spark, scratch_root(spark))
    parent.remove_at_exit()
    return f"{parent.path}/{label}"


class Staged:
    """A DataFrame materialized to Parquet; ``rows`` reads it back and ``size`` is its row count.

    When used as a context manager, it deletes its files on exit. Otherwise they are retained until
    the application ends, so that a returned DataFrame can still read them.

    ``split_by`` names a boolean column to partition by, so that a filter on it scans only one
    partition.
    """

    def __init__(self, df: DataFrame, split_by: str | None = None):
        spark = df.sparkSession
        self._folder = ManagedFolder(spark, f"{scratch_root(spark)}/staged")
        with tuned(spark, *_CONCURRENT_WRITERS_CONF) if split_by else nullcontext():
            self.size = write_parquet(
                df, self._folder.path, (), [split_by] if split_by else []
            )
        self._folder.remove_at_exit()
        has_files = self.size or not split_by
        self.rows = read_parquet(
            spark, df.schema, [self._folder.path] if has_files else []
        )

    def discard(self) -> None:
        self._folder.remove()

    def __enter__(self) -> Staged:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


@cache
def _local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="eventstate-", ignore_cleanup_errors=True)
