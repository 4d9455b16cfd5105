"""Stay metrics for visits: effective arrival and departure, duration, gaps and occupancy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import (
    MICROS_PER_HOUR,
    day_start,
    date_range,
    micros_between,
    seconds_between,
    shift_days,
    timestamp_lit,
)
from eventstate.model import ARRIVE, LEAVE, LEDGER, VISIT_KEY
from eventstate.operators.ordered import SlicedWindow
from eventstate.operators.state import (
    HAS_ARRIVAL,
    effective_arrival,
    effective_departure,
    visit_summaries,
)

IS_COMPLETED = "departure_ts > arrival_ts"


def effective_visits(events: DataFrame) -> DataFrame:
    """Return each visit's latest non-cancelled arrival and departure, or null where missing."""
    return visit_summaries(events).select(
        *VISIT_KEY,
        effective_arrival().alias("arrival_ts"),
        effective_departure().alias("departure_ts"),
    )


def completed_stays(events: DataFrame) -> DataFrame:
    """Return the visits whose departure is strictly after their arrival."""
    return effective_visits(events).filter(IS_COMPLETED)


def trip_stays(events: DataFrame) -> DataFrame:
    """Return each visit with its ``stay_status`` and, if completed, its duration in seconds."""
    status = f"""
        CASE WHEN {IS_COMPLETED} THEN 'completed'
             WHEN departure_ts <= arrival_ts THEN 'reversed'
             WHEN arrival_ts IS NOT NULL THEN 'open'
             WHEN departure_ts IS NOT NULL THEN 'no_arrival'
             ELSE 'void' END
    """
    duration = seconds_between(F.col("arrival_ts"), F.col("departure_ts"))
    return effective_visits(events).withColumns(
        {
            "stay_status": F.expr(status),
            "stay_seconds": F.when(F.expr(IS_COMPLETED), duration),
        }
    )


def stay_gaps(events: DataFrame) -> DataFrame:
    """Return each stay after an entity's first, with the seconds since the previous departure.

    The gap is negative if the stays overlap, and null if the previous stay has no departure.
    """
    arrivals = events.filter(F.col("event_type_id") == ARRIVE)
    window = SlicedWindow(
        arrivals.withColumnRenamed("event_ts", "arrival_ts"),
        ["entity_id"],
        ["arrival_ts", "trip_id"],
    )
    stays = effective_visits(events).filter(HAS_ARRIVAL)
    lag_columns = {
        f"previous_{name}": F.col(name) for name in ("trip_id", "departure_ts")
    }
    gap = seconds_between(F.col("previous_departure_ts"), F.col("arrival_ts"))
    with_previous = window.lag(stays, lag_columns).filter(
        "previous_trip_id IS NOT NULL"
    )
    return with_previous.select(
        *VISIT_KEY, "arrival_ts", *lag_columns, gap.alias("gap_seconds")
    )


def daily_occupancy(events: DataFrame) -> DataFrame:
    """Aggregate completed stays into a stay count, entity count and occupied hours per day."""
    midnight = day_start(F.col("stay_day"))
    overlap_micros = micros_between(
        F.greatest("arrival_ts", midnight),
        F.least("departure_ts", shift_days(midnight, 1)),
    )
    stay_days = (
        completed_stays(events)
        .withColumn(
            "stay_day",
            F.explode(date_range(F.col("arrival_ts"), F.col("departure_ts"))),
        )
        .filter(midnight < F.col("departure_ts"))
    )
    # Sum as doubles because a day's total microseconds can overflow a 64-bit integer.
    return stay_days.groupBy("stay_day").agg(
        F.count("*").alias("stay_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        (F.sum(overlap_micros.cast("double")) / MICROS_PER_HOUR).alias(
            "occupied_hours"
        ),
    )


def singleton_visits(events: DataFrame) -> DataFrame:
    """Return the keys of visits with exactly one event, of any type."""
    return events.groupBy(*VISIT_KEY).count().filter("count = 1").select(*VISIT_KEY)


def closing_departures(events: DataFrame, now: datetime, max_visits: int) -> DataFrame:
    """Build ledger departures at ``now`` for the first ``max_visits`` singleton visits by key."""
    visits_to_close = singleton_visits(events).orderBy(*VISIT_KEY).limit(max_visits)
    departure_columns = {
        "event_type_id": F.lit(LEAVE).cast("bigint"),
        "event_ts": timestamp_lit(now),
        "loaded_ts": timestamp_lit(now),
    }
    return visits_to_close.withColumns(departure_columns).select(*LEDGER.columns)
