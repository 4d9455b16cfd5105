"""Simple diagnostic queries on the ledger, the target and the queue.

Each query exposes one step of a larger job to help debug failed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.functions import numbers, times
from eventstate.model import (
    CANCEL_ARRIVE,
    EVENT_KEY,
    INBOX,
    LEDGER,
    PARAMETERS,
    QUEUE,
    STORED_STATE,
    VISIT_KEY,
)
from eventstate.operators import merge, state, stays
from eventstate.operators.keys import KeySet
from eventstate.plans.ingest import SINGLETONS_PER_RUN
from eventstate.plans.parameters import read_cursor
from eventstate.plans.views import ENTITY_STATE
from eventstate.queries.common import LAST_WEEK, NOW, row_count, union_all
from eventstate.queries.integrity import CURSOR_SQL
from eventstate.queries.rules_sql import EVENT_COLUMNS, state_sql, visits_sql
from eventstate.queries.upkeep import MAX_OPEN_STAY_DAYS
from eventstate.sources.tables import read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its declared schema."""
    return read_table(spark, data_dir, LEDGER)


TABLE_SCAN_SQL = f"SELECT {EVENT_COLUMNS}, loaded_ts FROM event_ledger"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's stored visit, aliased to the column names used for stays."""
    stored = read_table(spark, data_dir, STORED_STATE)
    return stored.selectExpr(
        "entity_id", "last_trip_id AS trip_id", "arrival_ts", "departure_ts"
    )


PROJECT_ALIAS_SQL = """
    SELECT entity_id, last_trip_id AS trip_id, arrival_ts, departure_ts FROM stored_state
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all arrival cancellation events."""
    return read_table(spark, data_dir, LEDGER).filter(
        F.col("event_type_id") == CANCEL_ARRIVE
    )


FILTER_EQUALS_SQL = "SELECT * FROM event_ledger WHERE event_type_id = 2"


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's events, using the queue's inclusive lower bound.

    ``at_start`` flags events exactly on the boundary, which a cursor would exclude.
    """
    start_ts = times.timestamp_lit(LAST_WEEK)
    recent_events = read_table(spark, data_dir, LEDGER).filter(
        F.col("event_ts") >= start_ts
    )
    return recent_events.select(
        *EVENT_KEY, (F.col("event_ts") == start_ts).alias("at_start")
    )


FILTER_SINCE_SQL = f"""
    SELECT {EVENT_COLUMNS}, event_ts = '{LAST_WEEK}' AS at_start
    FROM event_ledger WHERE event_ts >= '{LAST_WEEK}'
"""


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows for on-site entities."""
    return read_table(spark, data_dir, STORED_STATE).filter(state.ON_SITE)


FILTER_NULLS_SQL = """
    SELECT * FROM stored_state WHERE arrival_ts IS NOT NULL AND departure_ts IS NULL
"""


def lookup_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events dated after the stored cursor, which the next scheduled load will process."""
    cursor = read_cursor(read_table(spark, data_dir, PARAMETERS), ENTITY_STATE.cursor)
    return read_table(spark, data_dir, LEDGER).filter(
        F.col("event_ts") > times.timestamp_lit(cursor)
    )


LOOKUP_PARAMETER_SQL = f"SELECT * FROM event_ledger WHERE event_ts > ({CURSOR_SQL})"


def _classify_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    states = state.latest_state(read_table(spark, data_dir, LEDGER))
    stored = read_table(spark, data_dir, STORED_STATE)
    return merge.classify_changes(stored, states, STORED_STATE, state.HAS_ARRIVAL)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge and return the action for each entity in the ledger or the target."""
    return _classify_state_changes(spark, data_dir).select("entity_id", merge.ACTION)


CLASSIFY_CHANGES_SQL = f"""
    SELECT entity_id,
           CASE WHEN new.entity_id IS NULL THEN 'keep'
                WHEN old.entity_id IS NULL THEN if(new.arrival_ts IS NULL, 'skip', 'insert')
                WHEN new.arrival_ts IS NULL THEN 'delete'
                ELSE if(old IS DISTINCT FROM new, 'update', 'unchanged') END AS merge_action
    FROM stored_state old FULL JOIN ({state_sql()}) new USING (entity_id)
"""


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new values for stale stored rows, using null-safe comparison."""
    updates = _classify_state_changes(spark, data_dir).filter(
        F.col(merge.ACTION) == merge.UPDATE
    )
    return updates.select("entity_id", "new.*")


CHANGED_ROWS_SQL = f"""
    SELECT * FROM ({state_sql()}) SEMI JOIN stored_state USING (entity_id)
    WHERE arrival_ts IS NOT NULL EXCEPT SELECT * FROM stored_state
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued entity with its stored row, or nulls if it has none."""
    stored = read_table(spark, data_dir, STORED_STATE)
    return read_table(spark, data_dir, QUEUE).join(stored, "entity_id", "left")


JOIN_LEFT_SQL = "SELECT * FROM refresh_queue LEFT JOIN stored_state USING (entity_id)"


def join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current state of the queued entities."""
    queued_keys = KeySet.counted(read_table(spark, data_dir, QUEUE))
    return queued_keys.restrict(read_table(spark, data_dir, LEDGER), state.latest_state)


JOIN_KEYS_SQL = f"SELECT * FROM ({state_sql()}) JOIN refresh_queue USING (entity_id)"


def anti_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox entities that are not yet queued."""
    queue = read_table(spark, data_dir, QUEUE)
    return merge.delete_keys(distinct_keys(spark, data_dir), queue, QUEUE.key)


ANTI_JOIN_KEYS_SQL = """
    SELECT entity_id FROM event_inbox WHERE entity_id IS NOT NULL EXCEPT SELECT * FROM refresh_queue
"""


def correlated_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored visit with its latest non-cancelled departure from the ledger."""
    departures = state.latest_departure(read_table(spark, data_dir, LEDGER))
    ledger_departures = departures.withColumnRenamed(
        "departure_ts", "ledger_departure_ts"
    )
    return project_alias(spark, data_dir).join(
        ledger_departures, list(VISIT_KEY), "left"
    )


CORRELATED_MAX_SQL = f"""
    SELECT *, (SELECT max(v.departure_ts) FROM ({visits_sql()}) v
               WHERE v.entity_id = s.entity_id AND v.trip_id = s.trip_id) AS ledger_departure_ts
    FROM ({PROJECT_ALIAS_SQL}) s
"""


def last_event_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event timestamp for each entity."""
    ledger = read_table(spark, data_dir, LEDGER)
    return ledger.groupBy("entity_id").agg(F.max("event_ts").alias("last_event_ts"))


LAST_EVENT_PER_ENTITY_SQL = """
    SELECT entity_id, max(event_ts) AS last_event_ts FROM event_ledger GROUP BY ALL
"""


def max_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event timestamp, or null if the ledger is empty."""
    return read_table(spark, data_dir, LEDGER).agg(
        F.max("event_ts").alias("max_event_ts")
    )


MAX_EVENT_TIME_SQL = "SELECT max(event_ts) AS max_event_ts FROM event_ledger"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the ledger, inbox, target and queue."""
    return union_all(
        row_count(read_table(spark, data_dir, table), table)
        for table in (LEDGER, INBOX, STORED_STATE, QUEUE)
    )


COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("event_ledger", "event_inbox", "stored_state", "refresh_queue")
)


def singleton_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits with exactly one event."""
    return stays.singleton_visits(read_table(spark, data_dir, LEDGER))


SINGLETON_GROUPS_SQL = """
    SELECT entity_id, trip_id FROM event_ledger GROUP BY ALL HAVING count(*) = 1
"""


def take_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of single-event visits to close."""
    return (
        singleton_groups(spark, data_dir).orderBy(*VISIT_KEY).limit(SINGLETONS_PER_RUN)
    )


TAKE_N_SQL = (
    f"{SINGLETON_GROUPS_SQL} ORDER BY entity_id, trip_id LIMIT {SINGLETONS_PER_RUN}"
)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null entity IDs in the inbox."""
    return read_table(spark, data_dir, INBOX).select("entity_id").dropna().distinct()


DISTINCT_KEYS_SQL = (
    "SELECT DISTINCT entity_id FROM event_inbox WHERE entity_id IS NOT NULL"
)


def stamp_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities stored as on site, all with the same ``NOW`` timestamp."""
    now = times.timestamp_lit(NOW)
    return filter_nulls(spark, data_dir).select("entity_id", now.alias("called_ts"))


STAMP_NOW_SQL = (
    f"SELECT entity_id, TIMESTAMP '{NOW}' AS called_ts FROM ({FILTER_NULLS_SQL})"
)


def shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp at which each stored open stay becomes overdue."""
    overdue_ts = times.shift_days(F.col("arrival_ts"), MAX_OPEN_STAY_DAYS)
    return filter_nulls(spark, data_dir).select(
        "entity_id", overdue_ts.alias("overdue_ts")
    )


SHIFT_DAYS_SQL = f"""
    SELECT entity_id, arrival_ts + INTERVAL {MAX_OPEN_STAY_DAYS} DAY AS overdue_ts
    FROM ({FILTER_NULLS_SQL})
"""


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored arrival and departure as a time-of-day string."""
    return read_table(spark, data_dir, STORED_STATE).select(
        "entity_id",
        times.format_time_of_day(F.col("arrival_ts")).alias("arrival_clock"),
        times.format_time_of_day(F.col("departure_ts")).alias("departure_clock"),
    )


TIME_OF_DAY_SQL = """
    SELECT entity_id, strftime(arrival_ts, '%H:%M:%S:%g') AS arrival_clock,
           strftime(departure_ts, '%H:%M:%S:%g') AS departure_clock
    FROM stored_state
"""


def elapsed_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox row with its delivery latency in milliseconds."""
    delay_ms = times.elapsed_ms(F.col("event_ts"), F.col("received_ts"))
    return read_table(spark, data_dir, INBOX).withColumn("delay_ms", delay_ms)


ELAPSED_MS_SQL = """
    SELECT *, date_diff('millisecond', event_ts, received_ts) AS delay_ms FROM event_inbox
"""


def format_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's loaded row count as a fixed-width log line."""
    by_load_day = read_table(spark, data_dir, LEDGER).groupBy(
        F.to_date("loaded_ts").alias("load_day")
    )
    return by_load_day.agg(
        numbers.format_label("loaded: ", F.count("*")).alias("label")
    )


FORMAT_LABEL_SQL = """
    SELECT loaded_ts::DATE AS load_day, printf('loaded: %10d', count(*)) AS label
    FROM event_ledger GROUP BY ALL
"""
