"""Basic activity queries: daily or per-trip summaries, entity histories, arrivals and departures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import in_time_range
from eventstate.model import EVENT_KEY
from eventstate.operators.joins import lookup_join
from eventstate.operators.ordered import SlicedWindow
from eventstate.sources.scratch import Staged


def summarize_activity_by(events: DataFrame, group_col: str) -> DataFrame:
    """Return the event count, distinct entity count and event time range per ``group_col``."""
    return events.groupBy(group_col).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def get_numbered_histories(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Return all events for ``entities``, numbered per entity by time, then type, then trip."""
    entity_events = Staged(
        lookup_join(events.select(*EVENT_KEY), entities, ["entity_id"], "left_semi")
    )
    order_cols = ["event_ts", "event_type_id", "trip_id"]
    window = SlicedWindow(
        entity_events.rows, ["entity_id"], order_cols, entity_events.size
    )
    return window.row_number(entity_events.rows, "event_no")


def filter_arrived_or_departed(
    states: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the states that ``arrived`` or ``departed`` in ``[start, end)``, with both flags."""
    arrived = in_time_range(F.col("arrival_ts"), start, end)
    departed = in_time_range(F.col("departure_ts"), start, end)
    flags = {"arrived": arrived.eqNullSafe(True), "departed": departed.eqNullSafe(True)}
    return states.filter(arrived | departed).withColumns(flags)
