"""Refresh cursors, stored as strings in the job parameters table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import (
    parse_control_date,
    timestamp_lit,
    format_control_date,
)
from eventstate.model import INITIAL_CURSOR, PARAMETERS
from eventstate.sources.store import Run, Store


def read_cursor(parameters: DataFrame, name: str) -> datetime:
    """Return the named cursor, or ``INITIAL_CURSOR`` if it is missing, null or unparseable."""
    matching = parameters.filter(F.col("key_name") == name)
    row = matching.select(parse_control_date(F.col("key_value"))).first()
    return row[0] if row and row[0] else INITIAL_CURSOR


def write_cursor(run: Run, name: str, timestamp: datetime) -> None:
    """Upsert the named cursor as part of a run, leaving all other parameters unchanged."""
    cursor = run.spark.range(1, numPartitions=1).select(
        F.lit(name).alias("key_name"),
        format_control_date(timestamp_lit(timestamp)).alias("key_value"),
    )
    other_parameters = run.read(PARAMETERS).filter(F.col("key_name") != name)
    run.replace(PARAMETERS, other_parameters.unionByName(cursor))


def set_cursor(store: Store, name: str, timestamp: datetime) -> None:
    """Set the named cursor manually, e.g. to reprocess a time range."""
    with store.run("set_cursor") as run:
        write_cursor(run, name, timestamp)
