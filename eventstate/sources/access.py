"""Access paths that keep ledger reads efficient by entity and by time as the ledger grows.

The ledger's files are clustered by entity. A store can also maintain a time-sorted copy, which
every write in this module updates in the same run. A store property records which ledger state the
copy mirrors, so a stale copy is never read if the ledger was modified some other way.

Spark pushes date filters down to Parquet, but not TIMESTAMP_NTZ filters. The copy therefore also
stores ``event_day``, which lets scans skip the files and pages of earlier days.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import LEDGER, Table
from eventstate.sources.layout import BY_TIME
from eventstate.sources.store import Run, Store, Written
from eventstate.sources.tables import repartition_by_sort_key

_TIME_COPY_SOURCE_KEY = "time_copy_mirrors"


def keep_time_copy(store: Store) -> None:
    """Write the time-sorted copy and keep it in sync from now on. This doubles ledger storage."""
    with store.run("keep_time_copy") as run:
        run.rely_on(LEDGER)
        run.point(BY_TIME.table, [])
        _append_to_copy(run, BY_TIME.table, run.paths(LEDGER))
        run.set_property(_TIME_COPY_SOURCE_KEY, _ledger_and_copy_fingerprint(run))


def read_by_time(
    run: Run, table: Table, time_col: str | None = None, start: datetime | None = None
) -> DataFrame:
    """Read a table, using its time-sorted copy if an up-to-date one exists.

    Pass both ``time_col`` and ``start`` if rows with ``time_col`` before ``start`` are not needed.
    Earlier days may then be skipped, but the caller must still apply the exact filter.
    """
    if not _has_time_copy(run, table):
        return run.read(table)
    df = run.read(BY_TIME.table)
    if time_col == "event_ts":
        # Files written before this column was added are read in full.
        event_day = F.col("event_day")
        df = df.filter(
            event_day.isNull() | (event_day >= F.to_date(timestamp_lit(start)))
        )
    return df.drop("event_day")


@contextmanager
def with_copies(run: Run, table: Table) -> Iterator[list[Table]]:
    """Yield the table's up-to-date copies. The caller must apply its table changes to them too."""
    has_copy = _has_time_copy(run, table)
    yield [BY_TIME.table] if has_copy else []
    if has_copy and not _has_time_copy(run, table):
        run.set_property(_TIME_COPY_SOURCE_KEY, _ledger_and_copy_fingerprint(run))


def replace_rows(run: Run, table: Table, df: DataFrame) -> Written:
    """Overwrite a table and its copies with ``df``, range-partitioned by sort key."""
    with with_copies(run, table) as copies:
        write_result = run.replace(table, repartition_by_sort_key(df, table))
        for copy_table in copies:
            run.point(copy_table, [])
            _append_to_copy(run, copy_table, write_result.paths)
    return write_result


def append_rows(run: Run, table: Table, df: DataFrame) -> Written:
    """Append ``df`` to a table and its copies as sorted files, without rewriting existing ones."""
    with with_copies(run, table) as copies:
        write_result = run.append(
            table, repartition_by_sort_key(df, table) if copies else df
        )
        for copy_table in copies:
            _append_to_copy(run, copy_table, write_result.paths)
    return write_result


def _append_to_copy(run: Run, copy_table: Table, paths: Sequence[str]) -> None:
    if paths:
        df = repartition_by_sort_key(run.read(LEDGER, paths), copy_table)
        write_result = run.move(
            copy_table, df.withColumn("event_day", F.to_date("event_ts"))
        )
        run.point(copy_table, run.paths(copy_table) + write_result.paths)


def _has_time_copy(run: Run, table: Table) -> bool:
    return table == LEDGER and run.get_property(
        _TIME_COPY_SOURCE_KEY
    ) == _ledger_and_copy_fingerprint(run)


def _ledger_and_copy_fingerprint(run: Run) -> str:
    return sha256(
        repr([run.paths(LEDGER), run.paths(BY_TIME.table)]).encode()
    ).hexdigest()
