"""Measure load delays and the impact of late-arriving events on event-time refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.functions.numbers import format_label
from eventstate.functions.times import elapsed_ms, format_time_of_day, timestamp_lit
from eventstate.model import EVENT_KEY, INITIAL_CURSOR
from eventstate.operators.joins import salted_join
from eventstate.operators.ordered import SlicedWindow, forward_asof_join
from eventstate.operators.skew import SkewedGroups


def label_load_delays(ledger: DataFrame) -> DataFrame:
    """Return each event with its time of day, load delay in milliseconds and formatted delay."""
    delays = ledger.select(
        *EVENT_KEY,
        format_time_of_day(F.col("event_ts")).alias("event_clock"),
        elapsed_ms(F.col("event_ts"), F.col("loaded_ts")).alias("delay_ms"),
    )
    return delays.withColumn(
        "delay_label", format_label("elapsed: ", F.col("delay_ms"))
    )


def find_events_missed_by_cursor(ledger: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Return the events that were already at or before the cursor when first visible to a run.

    ``first_seen_ts`` is that run's start time. ``merged_ts`` is the start time of the first run from
    then on that merged the entity because of another event.

    Because the cursor advances, a run with no new events for an entity merges it only if the
    previous run did too. Only runs with new events need to be checked, so an entity's window holds
    at most one row per run regardless of its event count.
    """
    events_with_runs = forward_asof_join(
        ledger, "loaded_ts", _get_run_cursors(load_runs), "first_seen_ts"
    )
    entity_window = Window.partitionBy("entity_id")
    ascending_window = entity_window.orderBy(F.asc_nulls_last("first_seen_ts"))
    descending_window = entity_window.orderBy(F.desc("first_seen_ts"))
    is_merged = F.max("newest_ts").over(ascending_window) > F.col("cursor")
    merge_times = (
        events_with_runs.groupBy("entity_id", "first_seen_ts", "cursor")
        .agg(F.max("event_ts").alias("newest_ts"))
        .withColumn("merging_ts", F.when(is_merged, F.col("first_seen_ts")))
        .withColumn("merged_ts", F.min("merging_ts").over(descending_window))
        .select("entity_id", "first_seen_ts", "merged_ts")
    )
    missed = events_with_runs.filter("event_ts <= cursor").select(
        *EVENT_KEY, "first_seen_ts"
    )
    hot_keys = SkewedGroups(ledger, ["entity_id"])
    joined = salted_join(
        missed, merge_times, ["entity_id", "first_seen_ts"], hot=hot_keys
    )
    return joined.select(*missed.columns, "merged_ts")


def _get_run_cursors(load_runs: DataFrame) -> DataFrame:
    """Return each finished run's start time, with the previous one's start time as ``cursor``."""
    finished = load_runs.filter("finished_ts IS NOT NULL")
    starts = finished.selectExpr("started_ts AS first_seen_ts").distinct()
    runs = SlicedWindow(starts, [], starts.columns).lag(
        starts, {"cursor": F.col("first_seen_ts")}
    )
    return runs.withColumn(
        "cursor", F.coalesce("cursor", timestamp_lit(INITIAL_CURSOR))
    )


def compute_lookback_coverage(
    ledger: DataFrame, now: datetime, lookback_hours: Sequence[int]
) -> DataFrame:
    """For each lookback window, count the events loaded too late and the entities queued at ``now``."""

    def count_late_events(hours: int) -> Column:
        return F.expr(
            f"count_if(loaded_ts - event_ts > INTERVAL {hours} HOURS) AS late_{hours}"
        )

    def build_coverage_metrics(hours: int) -> Column:
        is_queued = F.col("last_event_ts") >= timestamp_lit(
            now - timedelta(hours=hours)
        )
        return F.struct(
            F.expr(f"bigint({hours}) AS lookback_hours"),
            F.expr(f"coalesce(sum(late_{hours}), 0) AS uncovered_events"),
            F.expr(f"count_if(late_{hours} > 0) AS uncovered_entities"),
            F.expr(f"sum(events - late_{hours}) / sum(events) AS covered_share"),
            F.count_if(is_queued).alias("queued_entities"),
        )

    lookbacks = sorted(set(lookback_hours))
    entity_stats = ledger.groupBy("entity_id").agg(
        F.count("*").alias("events"),
        F.max("event_ts").alias("last_event_ts"),
        *map(count_late_events, lookbacks),
    )
    return entity_stats.agg(
        F.array(*map(build_coverage_metrics, lookbacks)).alias("rows")
    ).select(F.inline("rows"))


def summarize_refresh_backlog(
    ledger: DataFrame, queue: DataFrame, cursor: datetime
) -> DataFrame:
    """Return a one-row summary of the refresh backlog and the entities the cursor has skipped."""
    cursor_ts = timestamp_lit(cursor)
    is_pending = F.col("event_ts") > cursor_ts
    entity_stats = (
        ledger.filter(is_pending | (F.col("loaded_ts") > cursor_ts))
        .groupBy("entity_id")
        .agg(F.count_if(is_pending).alias("pending"))
    )
    totals = entity_stats.selectExpr(
        "coalesce(sum(pending), 0) AS pending_events",
        "count_if(pending > 0) AS pending_entities",
        "count_if(pending = 0) AS passed_over_entities",
    )
    return totals.select(
        cursor_ts.alias("cursor_ts"),
        ledger.agg(F.max("event_ts")).scalar().alias("max_event_ts"),
        *totals.columns,
        queue.agg(F.count("*")).scalar().alias("queue_depth"),
    )
