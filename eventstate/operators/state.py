"""Compute the latest state of each entity.

An arrival or departure is *effective* unless its visit has a strictly later cancellation of that
type. If a visit's latest scan is cancelled, so are all earlier scans of that type, so five maximum
timestamps per visit are enough to derive the state. ``max`` is insensitive to ordering and
duplicates and is partially aggregated before each shuffle, so the state needs one table scan and no
join, and the events of a hot entity are never all shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.functions.times import hours_between, timestamp_lit
from eventstate.model import (
    ARRIVE,
    CANCEL_ARRIVE,
    CANCEL_LEAVE,
    LEAVE,
    OTHER,
    STORED_STATE,
    VISIT_KEY,
)
from eventstate.operators.joins import lookup_join
from eventstate.operators.keys import KeySet
from eventstate.sources.scratch import Staged

LATEST_BY_TYPE = {
    "last_arrive_ts": ARRIVE,
    "last_cancel_arrive_ts": CANCEL_ARRIVE,
    "last_leave_ts": LEAVE,
    "last_cancel_leave_ts": CANCEL_LEAVE,
}
SUMMARY_TIMES = (*LATEST_BY_TYPE, "last_event_ts")

HAS_ARRIVAL = "arrival_ts IS NOT NULL"
ON_SITE = f"{HAS_ARRIVAL} AND departure_ts IS NULL"


@dataclass(frozen=True)
class EventMapping:
    """A mapping from an external event log to the ledger schema.

    The first four fields are column names or SQL expressions. The rest are the source's event type
    codes; unknown or null codes map to ``OTHER``.
    """

    entity: str
    trip: str
    kind: str
    time: str
    arrive: object = ARRIVE
    cancel_arrive: object = CANCEL_ARRIVE
    leave: object = LEAVE
    cancel_leave: object = CANCEL_LEAVE

    def to_events(self, source_df: DataFrame) -> DataFrame:
        """Convert to the ledger schema, dropping rows with a null entity, trip or timestamp."""
        source_type = F.expr(self.kind)
        event_type = (
            F.when(source_type == self.arrive, ARRIVE)
            .when(source_type == self.cancel_arrive, CANCEL_ARRIVE)
            .when(source_type == self.leave, LEAVE)
            .when(source_type == self.cancel_leave, CANCEL_LEAVE)
            .otherwise(OTHER)
        )
        return source_df.select(
            F.expr(self.entity).alias("entity_id"),
            event_type.cast("bigint").alias("event_type_id"),
            F.expr(self.trip).alias("trip_id"),
            F.expr(self.time).alias("event_ts"),
        ).dropna()


def times_by_type() -> dict[str, Column]:
    """Return one expression per event type: ``event_ts`` for events of that type, else null."""
    return {
        name: F.expr(f"if(event_type_id = {code}, event_ts, NULL)")
        for name, code in LATEST_BY_TYPE.items()
    }


def effective_arrival() -> Column:
    """Return a visit summary's latest arrival time, or null if it was cancelled."""
    return F.expr("if(last_cancel_arrive_ts > last_arrive_ts, NULL, last_arrive_ts)")


def effective_departure() -> Column:
    """Return a visit summary's latest departure time, or null if it was cancelled."""
    return F.expr("if(last_cancel_leave_ts > last_leave_ts, NULL, last_leave_ts)")


def visit_summaries(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each visit to its latest timestamps (per type and overall) and its event count."""
    return events.groupBy(*by, *VISIT_KEY).agg(
        *(F.max(ts).alias(name) for name, ts in times_by_type().items()),
        F.max("event_ts").alias("last_event_ts"),
        F.count("*").alias("event_count"),
    )


def combine_summary_value(name: str, old: Column, new: Column) -> Column:
    """Merge two summary values: add counts or take the later timestamp. ``old`` may be null."""
    return F.coalesce(old + new, new) if name == "event_count" else F.greatest(old, new)


def ranked_visit() -> Column:
    """Return a visit summary as a sortable struct whose maximum is the entity's current visit.

    It is null without an effective arrival, so cancelled visits contribute no trip or departure.
    """
    arrival = effective_arrival()
    visit = F.struct(
        arrival.alias("arrival_ts"),
        F.col("trip_id").alias("last_trip_id"),
        effective_departure().alias("departure_ts"),
    )
    return F.when(arrival.isNotNull(), visit)


def state_from_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate all of an entity's visit summaries to its state, summing any ``event_count``."""
    aggs = [
        F.max(ranked_visit()).alias("visit"),
        F.max("last_event_ts").alias("last_event_ts"),
    ]
    columns = [*by, *STORED_STATE.columns]
    if "event_count" in summaries.columns:
        aggs.append(F.sum("event_count").alias("event_count"))
        columns.append("event_count")
    return (
        summaries.groupBy(*by, "entity_id")
        .agg(*aggs)
        .select("*", "visit.*")
        .select(*columns)
    )


def latest_state(events: DataFrame, arranged: bool = False) -> DataFrame:
    """Return one row per entity: last trip, last event, and effective arrival and departure.

    The last trip is the one with the latest effective arrival; ties go to the highest trip ID. The
    departure is that trip's latest effective one, even if it precedes the arrival. Entities with no
    effective arrival are kept, with null trip, arrival and departure.

    Set ``arranged`` when the ledger's files are clustered by entity, e.g. after a bulk load. An
    eager first pass then shuffles about one row per entity instead of two per visit, and a second
    pass aggregates visits only for unresolved entities. The result does not depend on the data
    layout, but as in any ledger, ``entity_id`` must not be null.
    """
    if not arranged:
        return state_from_summaries(visit_summaries(events).drop("event_count"))
    candidates = Staged(_candidate_states(events)).rows
    unresolved_ids = candidates.filter("NOT is_certain").select("entity_id")
    recomputed_df = KeySet(
        unresolved_ids, unresolved_ids.count(), scattered=True
    ).restrict(events, latest_state)
    return candidates.filter("is_certain").drop("is_certain").unionByName(recomputed_df)


def _candidate_states(events: DataFrame) -> DataFrame:
    """Estimate each entity's state from its latest event per type, with an ``is_certain`` flag.

    The latest arrival is certain if no trip has a later arrival cancellation. The departure is
    certain if the entity's latest one is on the same trip and passes the equivalent check, or if
    the trip has none. A 64-bit Bloom filter of departed trips tests for the latter: an unset bit
    proves that the trip has no departure.
    """
    ts_exprs = times_by_type()
    bitmask_sql = "shiftleft(1L, hash({}))".format
    arrival = F.struct(F.col("event_ts").alias("arrival_ts"), "trip_id")
    latest_df = events.groupBy("entity_id").agg(
        F.max(F.when(ts_exprs.pop("last_arrive_ts").isNotNull(), arrival)).alias(
            "visit"
        ),
        *(F.max(ts).alias(name) for name, ts in ts_exprs.items()),
        F.max("event_ts").alias("last_event_ts"),
        F.max_by("trip_id", ts_exprs["last_leave_ts"]).alias("left_trip_id"),
        F.expr(
            f"bit_or(if(event_type_id = {LEAVE}, {bitmask_sql('trip_id')}, 0)) AS left_trips"
        ),
    )
    has_left = "left_trip_id = visit.trip_id AND (last_cancel_leave_ts > last_leave_ts) IS NOT TRUE"
    never_left = f"left_trips & {bitmask_sql('visit.trip_id')} = 0"
    is_effective = "(last_cancel_arrive_ts > visit.arrival_ts) IS NOT TRUE"
    return latest_df.selectExpr(
        "entity_id",
        "visit.trip_id AS last_trip_id",
        "last_event_ts",
        "visit.arrival_ts",
        f"if({has_left}, last_leave_ts, NULL) AS departure_ts",
        f"(visit IS NULL OR ({is_effective} AND ({has_left} OR {never_left}))) IS TRUE AS is_certain",
    )


def latest_state_sql(ledger_table: str) -> str:
    """Return the Spark SQL equivalent of :func:`latest_state`, for use in a catalog view."""
    max_exprs = ", ".join(
        f"max(event_ts) FILTER (WHERE event_type_id = {code}) AS {name}"
        for name, code in LATEST_BY_TYPE.items()
    )
    return f"""
        WITH summaries AS (
          SELECT entity_id, trip_id, {max_exprs}, max(event_ts) AS last_event_ts
          FROM {ledger_table} GROUP BY entity_id, trip_id
        ), visits AS (
          SELECT entity_id, trip_id, last_event_ts,
                 if(last_cancel_arrive_ts > last_arrive_ts, NULL, last_arrive_ts) AS arrival_ts,
                 if(last_cancel_leave_ts > last_leave_ts, NULL, last_leave_ts) AS departure_ts
          FROM summaries
        ), entities AS (
          SELECT entity_id, max(last_event_ts) AS last_event_ts,
                 max(struct(arrival_ts, trip_id, departure_ts)) FILTER (WHERE {HAS_ARRIVAL}) AS v
          FROM visits GROUP BY entity_id
        )
        SELECT entity_id, v.trip_id AS last_trip_id, last_event_ts, v.arrival_ts, v.departure_ts
        FROM entities
    """


def latest_arrival(events: DataFrame) -> DataFrame:
    """Return the latest effective arrival and its trip for each entity that has one."""
    arrival_events = events.filter(F.col("event_type_id").isin(ARRIVE, CANCEL_ARRIVE))
    states = latest_state(arrival_events).filter(HAS_ARRIVAL)
    return states.select("entity_id", "last_trip_id", "arrival_ts")


def latest_departure(events: DataFrame) -> DataFrame:
    """Return the latest effective departure for each visit that has one, ignoring arrivals."""
    departure_events = events.filter(F.col("event_type_id").isin(LEAVE, CANCEL_LEAVE))
    visits = visit_summaries(departure_events).withColumn(
        "departure_ts", effective_departure()
    )
    return visits.filter("departure_ts IS NOT NULL").select(*VISIT_KEY, "departure_ts")


def latest_state_all_ties(events: DataFrame) -> DataFrame:
    """Return the latest state with a row for every trip tied on arrival time, cancelled or not.

    :func:`latest_state` provides each entity's first row, so departures only need to be looked up
    for the additional tied visits.
    """
    states = Staged(latest_state(events))
    arrivals = events.filter(F.col("event_type_id") == ARRIVE).selectExpr(
        "entity_id", "event_ts AS arrival_ts", "trip_id"
    )
    latest_df = states.rows.drop("departure_ts")
    matched_df = lookup_join(
        arrivals, latest_df, ["entity_id", "arrival_ts"], size=states.size
    )
    ties = Staged(matched_df.filter("trip_id != last_trip_id").drop("last_trip_id"))
    departures = KeySet(ties.rows.select(*VISIT_KEY), ties.size).restrict(
        events, latest_departure
    )
    tied_states = ties.rows.join(departures, list(VISIT_KEY), "left")
    return states.rows.unionByName(
        tied_states.withColumnRenamed("trip_id", "last_trip_id")
    )


def onsite_count(states: DataFrame) -> DataFrame:
    """Return a single-row count of entities with an arrival and no departure."""
    return states.filter(ON_SITE).agg(F.count("*").alias("onsite_count"))


def presence_counts(states: DataFrame) -> DataFrame:
    """Return a single row of entity counts: on site, departed, and with no effective arrival."""
    return states.selectExpr(
        f"count_if({ON_SITE}) AS onsite_count",
        f"count_if({HAS_ARRIVAL} AND departure_ts IS NOT NULL) AS departed_count",
        "count_if(arrival_ts IS NULL) AS no_arrival_count",
    )


def longest_onsite(states: DataFrame, now: datetime, top_n: int) -> DataFrame:
    """Rank the ``top_n`` on-site entities by earliest arrival, with hours on site as of ``now``."""
    order_cols = ["arrival_ts", "entity_id"]
    top_df = states.filter(ON_SITE).orderBy(*order_cols).limit(top_n)
    return top_df.select(
        F.row_number()
        .over(Window.orderBy(*order_cols))
        .cast("bigint")
        .alias("rank_no"),
        "entity_id",
        "last_trip_id",
        "arrival_ts",
        hours_between(F.col("arrival_ts"), timestamp_lit(now)).alias("onsite_hours"),
    )
