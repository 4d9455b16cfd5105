"""Historical entity state: snapshots, restatements, version history and daily counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.functions.times import day_start, date_range, timestamp_lit
from eventstate.model import CANCEL_ARRIVE, EVENT_KEY, STORED_STATE, VISIT_KEY
from eventstate.operators.intervals import upper_envelope
from eventstate.operators.keys import KeySet
from eventstate.operators.ordered import RunningAggregate, SlicedWindow
from eventstate.operators.skew import SkewedGroups, Sample
from eventstate.operators.state import (
    HAS_ARRIVAL,
    SUMMARY_TIMES,
    ranked_visit,
    effective_arrival,
    effective_departure,
    times_by_type,
    visit_summaries,
)
from eventstate.settings import get_shuffle_partitions
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import estimated_rows

_VISIT_FIELDS = ("last_trip_id", "arrival_ts", "departure_ts")
_INSTANT_KEY = ("entity_id", "event_ts")
_CANDIDATE_STATE_EXPR = (
    "struct(arrival_ts, trip_id AS last_trip_id, event_ts, turn, departure_ts)"
)
_CANDIDATE_COLUMNS = ("lasting", "passing")

# A refresh run's (starting cursor, start time).
Period = tuple[datetime, datetime]


def _compute_cumulative_states(
    events: DataFrame, first_stage: Column, num_stages: int, row_estimate: int
) -> DataFrame:
    """Compute the states at each zero-based ``stage``, counting events from their ``first_stage``.

    The ledger is scanned once, and each window holds at most one row per stage. A visit's final
    summary (``lasting``) is emitted once and propagated to later stages by a running maximum. Only
    an intermediate summary (``passing``) is repeated for each stage until it is superseded.

    The number of sort partitions scales with ``row_estimate``, the approximate event count.
    """
    summaries = visit_summaries(events.withColumn("stage", first_stage), by=["stage"])
    # Each task sorts these rows twice, so prevent partition coalescing based on compressed size.
    summaries = summaries.repartition(
        get_shuffle_partitions(events.sparkSession, row_estimate), *VISIT_KEY
    )
    visit_window = Window.partitionBy(*VISIT_KEY).orderBy("stage")
    versions = summaries.select(
        *VISIT_KEY,
        "stage",
        *(F.max(name).over(visit_window).alias(name) for name in SUMMARY_TIMES),
        F.lead("stage").over(visit_window).alias("replaced"),
    )
    active_stages = F.sequence("stage", F.coalesce(F.col("replaced") - 1, "stage"))
    candidates = (
        versions.withColumn("stage", F.explode(active_stages))
        .groupBy("entity_id", "stage")
        .agg(
            F.max(F.when(F.isnull("replaced"), ranked_visit())).alias("lasting"),
            F.max(F.when(F.isnotnull("replaced"), ranked_visit())).alias("passing"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
    )
    # An intermediate summary always has a row at the next stage, so it is never forward-filled.
    entity_window = Window.partitionBy("entity_id").orderBy("stage")
    states = candidates.select(
        "entity_id",
        F.greatest(F.max("lasting").over(entity_window), "passing").alias("visit"),
        F.max("last_event_ts").over(entity_window).alias("last_event_ts"),
        F.sequence(
            "stage", F.lead("stage", 1, num_stages).over(entity_window) - 1
        ).alias("stages"),
    )
    flattened = states.select("*", "visit.*")
    return flattened.select(F.explode("stages").alias("stage"), *STORED_STATE.columns)


def state_as_of(events: DataFrame, timestamps: Iterable[datetime]) -> DataFrame:
    """Return every entity's state at each timestamp (``as_of_ts``), using strictly earlier events."""
    cutoffs = [timestamp_lit(ts) for ts in sorted(set(timestamps))]
    if not cutoffs:
        raise ValueError("Give at least one moment")
    event_ts = F.col("event_ts")
    first_stage = F.when(event_ts < cutoffs[0], 0)
    for stage, cutoff in enumerate(cutoffs[1:], start=1):
        first_stage = first_stage.when(event_ts < cutoff, stage)
    prior_events = events.filter(event_ts < cutoffs[-1])
    states = _compute_cumulative_states(
        prior_events, first_stage, len(cutoffs), estimated_rows(events)
    )
    return states.select(
        F.get(F.array(*cutoffs), "stage").alias("as_of_ts"), *STORED_STATE.columns
    )


def states_by_run(
    ledger: DataFrame, periods: Sequence[Period], load_time_col: str
) -> DataFrame:
    """Compute in one scan the states each cursor refresh would merge, by zero-based ``run_no``.

    A run reads the rows loaded by its start time and selects entities with an event after its cursor.
    """
    cursors, starts = (
        [timestamp_lit(ts) for ts in timestamps]
        for timestamps in zip(*periods, strict=True)
    )
    first_run = sum((F.col(load_time_col) > start).cast("int") for start in starts)
    loaded_events = ledger.filter(F.col(load_time_col) <= starts[-1])
    states = _compute_cumulative_states(
        loaded_events, first_run, len(starts), estimated_rows(ledger)
    )
    states_to_merge = states.filter(
        F.col("last_event_ts") > F.get(F.array(*cursors), "stage")
    )
    return states_to_merge.select(F.col("stage").alias("run_no"), *STORED_STATE.columns)


def find_state_restatements(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the entities whose state at ``as_of`` was changed by late-arriving events."""
    cutoff = timestamp_lit(as_of)
    loaded_late = F.col("loaded_ts") >= cutoff
    known_fields = ("known_trip_id", "known_arrival_ts", "known_departure_ts")

    def pivot_states(events: DataFrame) -> DataFrame:
        states = _compute_cumulative_states(
            events, loaded_late.cast("int"), 2, estimated_rows(ledger)
        )
        return states.groupBy("entity_id").agg(
            *(
                F.expr(f"max({field}) FILTER (WHERE stage = {stage}) AS {alias}")
                for stage, aliases in enumerate([known_fields, _VISIT_FIELDS])
                for field, alias in zip(_VISIT_FIELDS, aliases, strict=True)
            )
        )

    prior_events = ledger.filter(F.col("event_ts") < cutoff)
    affected = Staged(prior_events.filter(loaded_late).select("entity_id").distinct())
    comparison = KeySet(affected.rows, affected.size).restrict(
        prior_events, pivot_states
    )
    return comparison.filter(F.struct(*known_fields) != F.struct(*_VISIT_FIELDS))


def _with_tiebreak_order(events: DataFrame) -> DataFrame:
    """Add the ``turn`` tiebreaker: arrival cancellations sort first, as they only affect earlier arrivals."""
    is_arrival_cancellation = f"event_type_id = {CANCEL_ARRIVE}"
    return events.selectExpr(
        *EVENT_KEY, f"if({is_arrival_cancellation}, NULL, event_type_id) AS turn"
    )


def _build_candidate_states(events: DataFrame, sample: Sample) -> DataFrame:
    """Return the visit's effective arrival, departure and expiry (``until``) after each event.

    A row with an arrival is a *candidate* for the entity's state. Candidates rank by arrival, then
    trip, then recency, so a visit's newer candidate outranks its older ones. A candidate expires
    when its arrival is cancelled; ``until`` is null if that never happens. The state at any time
    is the highest-ranked candidate that has started and not yet expired.
    """
    time_columns = times_by_type()
    with_times = events.withColumns(
        {**time_columns, "until": F.expr("if(turn IS NULL, event_ts, NULL)")}
    )
    aggregates = [
        *(RunningAggregate(name, F.max) for name in time_columns),
        RunningAggregate("until", F.min, reverse=True),
    ]
    visits = SlicedWindow(sample, VISIT_KEY, ["event_ts", "turn"]).totals(
        with_times, aggregates
    )
    return visits.select(
        *VISIT_KEY,
        "event_ts",
        "turn",
        effective_arrival().alias("arrival_ts"),
        effective_departure().alias("departure_ts"),
        "until",
    ).withColumn("lapses", F.expr(f"{HAS_ARRIVAL} AND until IS NOT NULL"))


def _build_state_updates(
    candidates: DataFrame, envelope: DataFrame, sample: Sample
) -> DataFrame:
    """Build state updates from permanent candidates (``lasting``) and the envelope (``passing``).

    Expiring candidates are skipped because the envelope has a row at each of their timestamps.
    Updates for a hot (entity, timestamp) key are aggregated to one row, because a single timestamp
    cannot be split across slices.
    """
    permanent = candidates.filter("NOT lapses").selectExpr(
        *_INSTANT_KEY,
        f"if({HAS_ARRIVAL} AND until IS NULL, {_CANDIDATE_STATE_EXPR}, NULL) AS lasting",
    )
    expiring = envelope.selectExpr(
        "entity_id", "at AS event_ts", "struct(position, value) AS passing"
    )
    updates = permanent.unionByName(expiring, allowMissingColumns=True)
    if hot_keys := SkewedGroups(sample, _INSTANT_KEY):
        max_exprs = (F.max(name).alias(name) for name in _CANDIDATE_COLUMNS)
        aggregated = (
            updates.filter(hot_keys.is_hot()).groupBy(*_INSTANT_KEY).agg(*max_exprs)
        )
        return updates.filter(~hot_keys.is_hot()).unionByName(aggregated)
    return updates


@contextmanager
def _changes(
    events: DataFrame, sample: Sample, keep: bool = False
) -> Iterator[DataFrame]:
    """Yield the output of :func:`_build_state_updates` for :func:`_detect_state_changes`.

    The top permanent candidate is a running maximum. The few expiring candidates are intervals,
    whose maximum is their upper envelope. The staging tables behind the result are deleted when
    the context exits; with ``keep``, they are deleted only on error.
    """
    with ExitStack() as stack:
        candidates = stack.enter_context(
            Staged(_build_candidate_states(events, sample), split_by="lapses")
        )
        expiring = candidates.rows.filter("lapses").selectExpr(
            "entity_id",
            "event_ts AS start",
            "until AS end",
            f"{_CANDIDATE_STATE_EXPR} AS value",
        )
        envelope = stack.enter_context(upper_envelope(expiring, ["entity_id"]))
        yield _build_state_updates(candidates.rows, envelope.rows, sample)
        if keep:
            stack.pop_all()


def _entity_window(sample: Sample) -> SlicedWindow:
    return SlicedWindow(sample, ["entity_id"], ["event_ts"])


def _detect_state_changes(updates: DataFrame, window: SlicedWindow) -> DataFrame:
    """Return the timestamps at which an entity's ``state`` differs from its previous one (``before``).

    ``before`` is null at an entity's first timestamp. ``next_ts`` is its next change, if that is in
    the same slice. ``at_edge`` flags the first and last change in each slice of a hot entity.

    The last update at each timestamp takes precedence. A slice's seed row is processed as a
    separate timestamp, so it supplies ``before`` for the next one.
    """
    window_spec = window.spec()
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    changes = (
        window.with_seeds(updates, F.max, _CANDIDATE_COLUMNS)
        .withColumns(
            {
                **{
                    name: F.max(name).over(running_window)
                    for name in _CANDIDATE_COLUMNS
                },
                "next_step_ts": F.lead("event_ts").over(window_spec),
            }
        )
        .filter("NOT next_step_ts <=> event_ts")
        .withColumn("best", F.greatest("lasting", "passing.value"))
        .withColumn("state", F.struct(*(f"best.{name}" for name in _VISIT_FIELDS)))
        .withColumn("before", F.lag("state").over(window_spec))
        .filter("NOT before <=> state")
        .withColumn("previous_ts", F.lag("event_ts").over(window_spec))
        .withColumn("next_ts", F.lead("event_ts").over(window_spec))
    )
    is_slice_boundary = window.is_sliced() & (
        F.isnull("previous_ts") | F.isnull("next_ts")
    )
    return window.without_seeds(changes).withColumn("at_edge", is_slice_boundary)


def build_state_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each entity's trip, arrival and departure.

    A version starts at an entity's first event and whenever one of the three fields changes.
    The current version has a null ``valid_to``. ``events`` must not contain duplicates.
    """
    events = _with_tiebreak_order(events)
    columns = (*_INSTANT_KEY, "at_edge", "next_ts", "state.*")
    with Sample.staged(events) as sample, _changes(
        events, sample, keep=True
    ) as updates:
        # Only hot entities are sliced, so only their versions must be staged and linked across
        # slices. All other entities use a regular window and go directly into the result.
        sliced_window = _entity_window(sample)
        unsliced_window = _entity_window(replace(sample, slices=1))
        unsliced_versions = _detect_state_changes(
            updates.filter(~sliced_window.is_sliced()), unsliced_window
        ).select(*columns)
        sliced_versions = _detect_state_changes(
            updates.filter(sliced_window.is_sliced()), sliced_window
        ).select(*columns)
        staged_versions = Staged(sliced_versions).rows
    # Only a slice's last version has no end time, so the window needs at most two rows per slice.
    is_slice_boundary = F.col("at_edge")
    next_change_ts = F.lead("event_ts").over(
        Window.partitionBy("entity_id").orderBy("event_ts")
    )
    boundary_versions = staged_versions.filter(is_slice_boundary).withColumn(
        "next_ts", F.coalesce("next_ts", next_change_ts)
    )
    return (
        unsliced_versions.unionByName(boundary_versions)
        .unionByName(staged_versions.filter(~is_slice_boundary))
        .selectExpr(
            "entity_id", "event_ts AS valid_from", "next_ts AS valid_to", *_VISIT_FIELDS
        )
    )


def compute_daily_onsite_count(events: DataFrame) -> DataFrame:
    """Compute the closing and peak on-site counts for each day from the first event to the last."""

    def on_site_expr(state_col: str) -> str:
        return f"int({state_col}.arrival_ts IS NOT NULL AND {state_col}.departure_ts IS NULL)"

    events = _with_tiebreak_order(events)
    # Collect timestamps as strings so that values outside Python's datetime range round-trip.
    stats = events.selectExpr(
        "count(*)", "string(min(event_ts))", "string(max(event_ts))"
    )
    event_count, *bounds = stats.first()
    # A zero delta at each midnight carries the count into every day, including days without events.
    midnights = (
        events.sparkSession.range(1, numPartitions=1)
        .select(F.explode(date_range(*map(F.lit, bounds))).alias("day"))
        .select(day_start(F.col("day")).alias("event_ts"), F.lit(0).alias("move"))
    )
    with Sample.staged(events, event_count) as sample, _changes(
        events, sample
    ) as updates:
        changes = _detect_state_changes(updates, _entity_window(sample))
        deltas = changes.selectExpr(
            "event_ts", f"{on_site_expr('state')} - {on_site_expr('before')} AS move"
        )
        deltas = deltas.filter("move != 0").unionByName(midnights)
        net_deltas = Staged(deltas.groupBy("event_ts").agg(F.sum("move").alias("move")))
        global_window = SlicedWindow(sample, [], ["event_ts"])
    counts = global_window.running(net_deltas.rows, F.sum, {"count": F.col("move")})
    return counts.groupBy(F.to_date("event_ts").alias("event_day")).agg(
        F.max_by("count", "event_ts").alias("closing_count"),
        F.max("count").alias("peak_count"),
    )
