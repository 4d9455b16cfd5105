"""Store operations: replication, access paths, validated writes, time zones and load rollback."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, replace
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import (
    DEFAULT_LOOKBACK,
    EVENT_TYPES,
    INBOX,
    LEDGER,
    PARAMETERS,
    STORED_STATE,
    Table,
)
from eventstate.operators.intake import VALID, flag_invalid_events, find_new_events
from eventstate.operators.merge import ACTION, ALWAYS, NONE
from eventstate.operators.state import HAS_ARRIVAL, latest_state, onsite_count
from eventstate.plans import checked, ingest, load, queue, refresh
from eventstate.plans.merging import CHANGE_NO, change_feed, replay_changes
from eventstate.plans.parameters import read_cursor, set_cursor
from eventstate.plans.setup import set_site_zone
from eventstate.plans.views import ENTITY_STATE
from eventstate.queries.common import NOW, union_all, clone_store
from eventstate.queries.loading import departures_sql
from eventstate.queries.refresh import schedule_sql
from eventstate.queries.rules_sql import (
    EVENT_COLUMNS,
    LEDGER_AND_INBOX_SQL,
    VALID_INBOX_SQL,
    merge_sql,
    rebuild_sql,
    state_sql,
    target_sql,
)
from eventstate.sources.access import keep_time_copy
from eventstate.sources.scratch import Staged
from eventstate.sources.store import Snapshot
from eventstate.sources.tables import (
    create_dataframe,
    read_parquet,
    read_table,
    table_path,
)

NEXT_DAY = datetime(2024, 7, 2)
NEXT_WEEK = datetime(2024, 7, 8)
FAULTY_LOAD = (datetime(2024, 6, 25), datetime(2024, 6, 29))
STATE_COPY = replace(STORED_STATE, name="state_copy")

# Daylight saving time starts between the first two runs; departures are added before the last.
SITE_ZONE = "America/New_York"
RUN_INSTANTS = [
    datetime(2024, 3, 9, 12, tzinfo=UTC),
    datetime(2024, 3, 10, 12, tzinfo=UTC),
    datetime(2024, 7, 1, 12, tzinfo=UTC),
    datetime(2024, 7, 1, 13, tzinfo=UTC),
]
CLOSING_INSTANT = datetime(2024, 7, 1, 12, 30, tzinfo=UTC)


def replay_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge before and after ingesting the inbox, then sync a replica using only the change feed.

    Returns each entity's replica row with its change count and latest change.
    """
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, EVENT_TYPES)
    base_version = store.snapshot().version
    refresh.merge_changed(store, now=NEXT_WEEK)
    first_merge_version = store.snapshot().version
    ingest.append_events(store, read_table(spark, data_dir, INBOX))
    refresh.merge_changed(store, now=NEXT_WEEK)

    changes = change_feed(store, STORED_STATE, base_version)
    replica = clone_store(spark, data_dir)
    replica.adopt({STATE_COPY: [table_path(data_dir, STORED_STATE)]})
    replay_changes(replica, STATE_COPY, changes)

    merge_no = F.when(F.max(CHANGE_NO) > first_merge_version, 2).otherwise(1)
    change_summary = changes.groupBy("entity_id").agg(
        F.count("*").alias("change_count"),
        merge_no.cast("bigint").alias("last_merge_no"),
        F.max_by(ACTION, CHANGE_NO).alias("last_action"),
    )
    entities = replica.read(STATE_COPY).join(change_summary, "entity_id", "full")
    return entities.fillna({"change_count": 0, "last_action": NONE})


REPLAY_CHANGE_FEED_SQL = f"""
    WITH grown AS MATERIALIZED ({LEDGER_AND_INBOX_SQL}), one AS MATERIALIZED ({merge_sql()}),
         two AS ({merge_sql("SELECT entity_id FROM grown", target_sql("FROM one"), "FROM grown")}),
         paired AS (
           SELECT entity_id, two.* EXCLUDE (entity_id, merge_action),
                  nullif(one.merge_action, 'none') AS did_1,
                  nullif(two.merge_action, 'none') AS did_2
           FROM one FULL JOIN two USING (entity_id)
         )
    SELECT * EXCLUDE (did_1, did_2), list_count([did_1, did_2]) AS change_count,
           if(did_2 IS NOT NULL, 2, if(did_1 IS NOT NULL, 1, NULL))::BIGINT AS last_merge_no,
           coalesce(did_2, did_1, 'none') AS last_action
    FROM paired
"""


def maintain_access_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger clustered by entity and by time, then append and refresh in two batches.

    Returns the entities merged in each run, with their event counts and stored rows.
    """
    store = clone_store(spark, data_dir, EVENT_TYPES)
    keep_time_copy(store)
    load.bulk_load(store, read_table(spark, data_dir, LEDGER), NOW, check_types=False)
    refresh.refresh_full(store)
    set_cursor(store, ENTITY_STATE.cursor, NOW)

    inbox = read_table(spark, data_dir, INBOX)
    in_first_batch = F.col("received_ts") < timestamp_lit(NEXT_DAY)
    runs = [(in_first_batch, NOW, NEXT_DAY), (~in_first_batch, NEXT_DAY, NEXT_WEEK)]
    snapshots, targets, actions = [], [], []
    for run_no, (batch_filter, _, start_ts) in enumerate(runs, start=1):
        ingest.append_events(store, inbox.filter(batch_filter))
        changes = refresh.refresh_incremental(store, start_ts).changes
        snapshots.append(store.snapshot())
        targets.append(store.read(STORED_STATE).select(_run_no(run_no), "*"))
        actions.append(changes.select(_run_no(run_no), "entity_id", ACTION))

    counts = _event_counts(spark, snapshots, [cursor for _, cursor, _ in runs])
    join_keys = ["run_no", "entity_id"]
    merged = counts.filter("recent_events > 0").join(
        union_all(targets), join_keys, "left"
    )
    return merged.join(union_all(actions), join_keys, "left").fillna({ACTION: NONE})


def _run_no(run_no: int) -> Column:
    return F.lit(run_no).cast("bigint").alias("run_no")


def _event_counts(
    spark: SparkSession, snapshots: Sequence[Snapshot], cursors: Sequence[datetime]
) -> DataFrame:
    """Count total events and events after the run's cursor, per run and entity, in one scan.

    The ledger is append-only between the runs' ``snapshots``, so each file counts towards the
    first run that includes it and all later runs.
    """
    added_paths = (
        new.paths_since(old, LEDGER)
        for old, new in pairwise([Snapshot(spark), *snapshots])
    )
    events = union_all(
        read_parquet(spark, LEDGER.schema, paths).withColumn("first_run", F.lit(run_no))
        for run_no, paths in enumerate(added_paths, start=1)
    )

    def count_run_events(run_no: int, cursor: datetime) -> Column:
        is_visible = F.col("first_run") <= run_no
        return F.struct(
            _run_no(run_no),
            F.count_if(is_visible & (F.col("event_ts") > timestamp_lit(cursor))).alias(
                "recent_events"
            ),
            F.count_if(is_visible).alias("history_events"),
        )

    counts_by_run = F.array(
        *(
            count_run_events(run_no, cursor)
            for run_no, cursor in enumerate(cursors, start=1)
        )
    )
    entity_counts = events.groupBy("entity_id").agg(counts_by_run.alias("runs"))
    return entity_counts.select("entity_id", F.inline("runs"))


def _clustered_run_sql(run_no: int, cursor: datetime, inbox_filter: str) -> str:
    events_query = f"FROM events_{run_no}"
    merge_query = merge_sql(
        f"SELECT entity_id FROM counts_{run_no}",
        f"FROM target_{run_no - 1}",
        events_query,
    )
    return f"""
        events_{run_no} AS MATERIALIZED (
          SELECT {EVENT_COLUMNS} FROM event_ledger
          UNION SELECT {EVENT_COLUMNS} FROM ({VALID_INBOX_SQL}) WHERE {inbox_filter}
        ), counts_{run_no} AS (
          SELECT {run_no}::BIGINT AS run_no, entity_id,
                 count(*) FILTER (event_ts > '{cursor}') AS recent_events,
                 count(*) AS history_events
          {events_query} GROUP BY ALL HAVING recent_events > 0
        ), merge_{run_no} AS MATERIALIZED ({merge_query}),
        target_{run_no} AS ({target_sql(f"FROM merge_{run_no}")})
    """


MAINTAIN_ACCESS_PATHS_SQL = f"""
    WITH target_0 AS MATERIALIZED ({rebuild_sql()}),
         {_clustered_run_sql(1, NOW, f"received_ts < '{NEXT_DAY}'")},
         {_clustered_run_sql(2, NEXT_DAY, "true")}
    SELECT * REPLACE (coalesce(merge_action, 'none') AS merge_action) FROM (
      FROM counts_1 LEFT JOIN merge_1 USING (entity_id)
      UNION ALL FROM counts_2 LEFT JOIN merge_2 USING (entity_id)
    )
"""


def checked_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt six validated writes in sequence and report any constraint violations for each."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, EVENT_TYPES)
    report = []

    def attempt_write(
        write_fn: Callable[..., checked.ValidationResult], table: Table, *args: object
    ) -> None:
        result = write_fn(store, table, *args)
        status = "written" if result.is_accepted else "refused"
        report.append(
            (len(report) + 1, *astuple(result), status, store.read(table).count())
        )

    inbox = read_table(spark, data_dir, INBOX)
    valid_events = flag_invalid_events(inbox, store.read(EVENT_TYPES)).filter(VALID)
    attempt_write(
        checked.checked_append,
        LEDGER,
        inbox.withColumnRenamed("received_ts", "loaded_ts"),
    )
    attempt_write(
        checked.checked_append,
        LEDGER,
        find_new_events(store.read(LEDGER), valid_events, "received_ts"),
    )
    attempt_write(
        checked.checked_update,
        STORED_STATE,
        ALWAYS,
        {"arrival_ts": F.col("departure_ts")},
    )
    with Staged(latest_state(store.read(LEDGER))) as states:
        attempt_write(checked.checked_upsert, STORED_STATE, states.rows)
        attempt_write(
            checked.checked_upsert, STORED_STATE, states.rows.filter(HAS_ARRIVAL)
        )
    attempt_write(
        checked.checked_append, PARAMETERS, read_table(spark, data_dir, PARAMETERS)
    )
    schema = (
        "write_no bigint, offered_rows bigint, null_rows bigint, limit_rows bigint, "
        "type_rows bigint, key_rows bigint, write_status string, table_rows bigint"
    )
    return create_dataframe(spark, report, schema)


CHECKED_WRITES_SQL = f"""
    WITH offers AS (
      SELECT *, entity_id IS NULL OR event_type_id IS NULL OR trip_id IS NULL OR event_ts IS NULL
                  AS has_null,
             loaded_ts IS NOT NULL OR count(*) OVER (PARTITION BY {EVENT_COLUMNS}) > 1 AS clashes
      FROM event_inbox LEFT JOIN event_ledger USING ({EVENT_COLUMNS})
    ), fresh AS (
      SELECT {EVENT_COLUMNS} FROM ({VALID_INBOX_SQL})
      EXCEPT SELECT {EVENT_COLUMNS} FROM event_ledger
    ), wild AS (FROM fresh WHERE event_type_id NOT BETWEEN 0 AND 255),
    grown AS MATERIALIZED (
      SELECT {EVENT_COLUMNS} FROM event_ledger UNION ALL FROM fresh WHERE NOT EXISTS (FROM wild)
    ), states AS MATERIALIZED ({state_sql("FROM grown")}),
    sizes AS (
      SELECT count(stored_state.entity_id) AS stored, count(*) AS upserted
      FROM stored_state FULL JOIN (FROM states WHERE arrival_ts IS NOT NULL) USING (entity_id)
    ), writes(write_no, offered_rows, null_rows, limit_rows, type_rows, key_rows, table_rows) AS (
      SELECT 1::BIGINT, count(*), count(*) FILTER (has_null),
             count(*) FILTER (event_type_id NOT BETWEEN 0 AND 255),
             count(event_type_id)
               FILTER (event_type_id NOT IN (SELECT event_type_id FROM event_types)),
             count(*) FILTER (clashes AND NOT has_null), (SELECT count(*) FROM event_ledger)
      FROM offers
      UNION ALL
      SELECT 2, count(*), 0, (SELECT count(*) FROM wild), 0, 0, (SELECT count(*) FROM grown)
      FROM fresh
      UNION ALL
      SELECT 3, count(*), count(*) - count(departure_ts), 0, 0, 0, count(*) FROM stored_state
      UNION ALL
      SELECT 4, count(*), count(*) - count(arrival_ts) AS lacking, 0, 0, 0,
             if(lacking = 0, (SELECT upserted FROM sizes), (SELECT stored FROM sizes))
      FROM states
      UNION ALL
      SELECT 5, count(arrival_ts), 0, 0, 0, 0, (SELECT upserted FROM sizes) FROM states
      UNION ALL
      SELECT 6, count(*), 0,
             count(*) FILTER (length(key_name) > 100 OR length(key_value) > 1000) AS too_long,
             0, 0, if(too_long = 0, count(*), 0)
      FROM job_parameters
    )
    SELECT * EXCLUDE (table_rows),
           if(null_rows + limit_rows + type_rows + key_rows = 0, 'written', 'refused')
             AS write_status,
           table_rows
    FROM writes
"""


def site_clock_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four refresh and queue refill cycles in the site's time zone and report each run."""
    store = clone_store(spark, data_dir, LEDGER)
    set_site_zone(store, SITE_ZONE)
    report = []
    for run_no, instant in enumerate(RUN_INSTANTS, start=1):
        if instant > CLOSING_INSTANT:
            ingest.close_singleton_trips(store, CLOSING_INSTANT)
        (merge_result,) = refresh.catch_up_schedule(store, [instant]).values()
        cursor = read_cursor(store.read(PARAMETERS), ENTITY_STATE.cursor)
        num_onsite = onsite_count(store.read(STORED_STATE)).first()[0]
        refill_result = queue.refill_queue(store, instant)
        report.append(
            (
                run_no,
                cursor,
                merge_result.affected,
                num_onsite,
                refill_result.start,
                refill_result.depth,
            )
        )
    schema = (
        "run_no bigint, cursor_ts timestamp_ntz, changed_rows bigint, onsite_rows bigint, "
        "queue_start_ts timestamp_ntz, queue_depth bigint"
    )
    return create_dataframe(spark, report, schema)


# RUN_INSTANTS in the site's local time.
_SITE_TIMES = [
    datetime(2024, *time) for time in [(3, 9, 7), (3, 10, 8), (7, 1, 8), (7, 1, 9)]
]
_SITE_REPORTS_SQL = " UNION ALL ".join(f"""
    SELECT {run_no}::BIGINT AS run_no, TIMESTAMP '{now}' AS cursor_ts,
           (SELECT count(*) FROM merge_{run_no} WHERE merge_action != 'none') AS changed_rows,
           (SELECT count(*) FROM target_{run_no} WHERE departure_ts IS NULL) AS onsite_rows,
           TIMESTAMP '{now - DEFAULT_LOOKBACK}' AS queue_start_ts,
           count(DISTINCT entity_id) AS queue_depth
    FROM closed WHERE loaded_ts <= '{now}' AND event_ts >= '{now - DEFAULT_LOOKBACK}'
    """ for run_no, now in enumerate(_SITE_TIMES, start=1))
SITE_CLOCK_CYCLE_SQL = f"""
    WITH closed AS MATERIALIZED (
      FROM event_ledger UNION ALL
      SELECT *, event_ts FROM ({departures_sql("TIMESTAMP '2024-07-01 08:30:00'")})
      ANTI JOIN event_ledger USING ({EVENT_COLUMNS})
    ), {schedule_sql(_SITE_TIMES, "closed")}
    {_SITE_REPORTS_SQL}
"""


def retract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target, roll back four days of loads and return the changed rows."""
    store = clone_store(spark, data_dir, LEDGER)
    refresh.refresh_full(store)
    return load.retract_load(store, *FAULTY_LOAD).changes


_REMAINING_SQL = f"""
    FROM event_ledger WHERE loaded_ts < '{FAULTY_LOAD[0]}' OR loaded_ts >= '{FAULTY_LOAD[1]}'
"""
RETRACT_LOAD_SQL = f"""
    WITH built AS ({rebuild_sql()}), rebuilt AS ({rebuild_sql(_REMAINING_SQL)})
    SELECT entity_id, rebuilt.* EXCLUDE (entity_id),
           CASE WHEN built.entity_id IS NULL THEN 'insert'
                WHEN rebuilt.entity_id IS NULL THEN 'delete' ELSE 'update' END AS merge_action
    FROM built FULL JOIN rebuilt USING (entity_id) WHERE built IS DISTINCT FROM rebuilt
"""
