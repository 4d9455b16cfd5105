"""Apply cancellations to individual arrivals and departures, and report their effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.model import (
    ARRIVE,
    CANCEL_ARRIVE,
    CANCEL_LEAVE,
    EVENT_KEY,
    LEAVE,
    VISIT_KEY,
)
from eventstate.operators.joins import lookup_join, salted_join
from eventstate.operators.ordered import SlicedWindow
from eventstate.operators.skew import SkewedGroups
from eventstate.operators.state import state_from_summaries, visit_summaries

CANCELLED_BY = {ARRIVE: CANCEL_ARRIVE, LEAVE: CANCEL_LEAVE}


def _cancel_type() -> Column:
    """Map each scan type to its cancellation type, leaving other types unchanged."""
    cases = " ".join(
        f"WHEN {scan} THEN {cancel}" for scan, cancel in CANCELLED_BY.items()
    )
    return F.expr(f"CASE event_type_id {cases} ELSE event_type_id END")


def mark_cancelled(
    events: DataFrame, scan_types: Sequence[int] = (ARRIVE, LEAVE)
) -> DataFrame:
    """Return the scans of the given types with a ``was_cancelled`` flag.

    Only a visit's latest cancellation of each type matters, so each scan joins to at most one row.
    """
    typed_events = events.select(*EVENT_KEY, _cancel_type().alias("cancel_type"))
    join_keys = [*VISIT_KEY, "cancel_type"]
    scans = typed_events.filter(F.col("event_type_id").isin(*scan_types))
    cancels = typed_events.filter(
        F.col("event_type_id").isin([CANCELLED_BY[scan] for scan in scan_types])
    )
    latest_cancels = cancels.groupBy(*join_keys).agg(
        F.max("event_ts").alias("cancel_ts")
    )
    joined = lookup_join(scans, latest_cancels, join_keys, "left", size=cancels.count())
    return joined.selectExpr(
        *EVENT_KEY, "(cancel_ts > event_ts) IS TRUE AS was_cancelled"
    )


def drop_cancelled(events: DataFrame) -> DataFrame:
    """Return the arrivals and departures that have not been cancelled."""
    return mark_cancelled(events).filter("NOT was_cancelled").select(*EVENT_KEY)


def compute_daily_cancellation_rates(events: DataFrame) -> DataFrame:
    """Count daily arrivals and departures, with the number and share cancelled at any later time."""
    scans = mark_cancelled(events)
    daily_counts = scans.groupBy(
        F.to_date("event_ts").alias("event_day"), "event_type_id"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if("was_cancelled").alias("cancelled_count"),
    )
    return daily_counts.withColumn(
        "cancelled_share", F.expr("cancelled_count / event_count")
    )


def compute_cancellation_effects(events: DataFrame) -> DataFrame:
    """Return each cancellation with the count and time range of the scans it was first to void."""
    is_scan = F.col("event_type_id").isin(*CANCELLED_BY)
    timeline = events.filter(
        is_scan | F.col("event_type_id").isin(*CANCELLED_BY.values())
    ).select(
        *VISIT_KEY,
        _cancel_type().alias("event_type_id"),
        "event_ts",
        is_scan.alias("is_scan"),
    )
    # A cancellation does not void scans with the same timestamp, so it sorts before them.
    window = SlicedWindow(
        timeline, [*VISIT_KEY, "event_type_id"], ["event_ts", "is_scan"]
    )
    next_cancel = {"cancel_ts": F.expr("if(is_scan, NULL, event_ts)")}
    matched = window.running(timeline, F.min, next_cancel, reverse=True).filter(
        "cancel_ts IS NOT NULL"
    )
    voided_ts = F.expr("if(is_scan, event_ts, NULL)")
    return (
        matched.groupBy("entity_id", "event_type_id", "trip_id", "cancel_ts")
        .agg(
            F.count(voided_ts).alias("voided_count"),
            F.min(voided_ts).alias("first_voided_ts"),
            F.max(voided_ts).alias("last_voided_ts"),
        )
        .withColumnRenamed("cancel_ts", "event_ts")
    )


def find_reinstated_trips(events: DataFrame) -> DataFrame:
    """Find entities that reverted to an older trip because their newer arrivals were cancelled."""
    visits = visit_summaries(
        events.filter(F.col("event_type_id").isin(ARRIVE, CANCEL_ARRIVE))
    )
    current_states = state_from_summaries(visits).select(
        "entity_id", "last_trip_id", "arrival_ts"
    )
    cancelled_visits = visits.filter("last_cancel_arrive_ts > last_arrive_ts")
    cancelled_arrivals = cancelled_visits.select("entity_id", "last_arrive_ts")
    hot_keys = SkewedGroups(
        events.filter(F.col("event_type_id") == CANCEL_ARRIVE), ["entity_id"]
    )
    return (
        salted_join(cancelled_arrivals, current_states, ["entity_id"], hot=hot_keys)
        .filter("last_arrive_ts > arrival_ts")
        .groupBy(*current_states.columns)
        .agg(
            F.count("*").alias("cancelled_trips"),
            F.max("last_arrive_ts").alias("latest_cancelled_ts"),
        )
    )
