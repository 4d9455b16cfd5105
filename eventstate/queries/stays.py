"""Queries for stays, cancellations and shared trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import LEDGER
from eventstate.operators import cancellations, groups, stays
from eventstate.queries.rules_sql import (
    EVENT_COLUMNS,
    rebuild_sql,
    uncancelled_events_sql,
    visits_sql,
)
from eventstate.sources.tables import read_table

COMPLETED_STAYS_SQL = f"SELECT * FROM ({visits_sql()}) WHERE departure_ts > arrival_ts"


def trip_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective arrival, departure, status and duration per entity and trip."""
    return stays.trip_stays(read_table(spark, data_dir, LEDGER))


TRIP_STAYS_SQL = f"""
    SELECT entity_id, trip_id, arrival_ts, departure_ts,
           CASE WHEN arrival_ts IS NULL THEN if(departure_ts IS NULL, 'void', 'no_arrival')
                WHEN departure_ts IS NULL THEN 'open'
                ELSE if(departure_ts > arrival_ts, 'completed', 'reversed') END AS stay_status,
           CASE WHEN stay_status = 'completed'
                THEN date_diff('microsecond', arrival_ts, departure_ts) / 1e6 END AS stay_seconds
    FROM (SELECT DISTINCT entity_id, trip_id FROM event_ledger)
    LEFT JOIN ({visits_sql()}) USING (entity_id, trip_id)
"""


def stay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time gaps between each entity's consecutive stays."""
    return stays.stay_gaps(read_table(spark, data_dir, LEDGER))


STAY_GAPS_SQL = f"""
    SELECT entity_id, trip_id, arrival_ts,
           lag(trip_id) OVER in_order AS previous_trip_id,
           lag(departure_ts) OVER in_order AS previous_departure_ts,
           date_diff('microsecond', previous_departure_ts, arrival_ts) / 1e6 AS gap_seconds
    FROM ({visits_sql()}) WHERE arrival_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY entity_id ORDER BY arrival_ts, trip_id)
    QUALIFY previous_trip_id IS NOT NULL
"""


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied hours per day across completed stays."""
    return stays.daily_occupancy(read_table(spark, data_dir, LEDGER))


DAILY_OCCUPANCY_SQL = f"""
    WITH spread AS (
      SELECT *, unnest(range(arrival_ts::DATE::TIMESTAMP, departure_ts, INTERVAL 1 DAY)) AS midnight
      FROM ({COMPLETED_STAYS_SQL})
    )
    SELECT midnight::DATE AS stay_day, count(*) AS stay_count,
           count(DISTINCT entity_id) AS entity_count,
           sum(date_diff('microsecond', greatest(arrival_ts, midnight),
                         least(departure_ts, midnight + INTERVAL 1 DAY))) / 3.6e9 AS occupied_hours
    FROM spread GROUP BY ALL
"""


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all arrivals and departures that have not been cancelled."""
    return cancellations.drop_cancelled(read_table(spark, data_dir, LEDGER))


DROP_CANCELLED_SQL = uncancelled_events_sql()


def daily_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival and departure counts with the fraction later cancelled."""
    return cancellations.compute_daily_cancellation_rates(
        read_table(spark, data_dir, LEDGER)
    )


MARKED_SCANS_SQL = f"""
    SELECT {EVENT_COLUMNS}, stands IS NULL AS was_cancelled
    FROM event_ledger LEFT JOIN (SELECT *, true AS stands FROM ({DROP_CANCELLED_SQL}))
    USING ({EVENT_COLUMNS}) WHERE event_type_id IN (1, 3)
"""
DAILY_CANCELLATION_RATES_SQL = f"""
    SELECT event_ts::DATE AS event_day, event_type_id, count(*) AS event_count,
           count(*) FILTER (was_cancelled) AS cancelled_count,
           cancelled_count / event_count AS cancelled_share
    FROM ({MARKED_SCANS_SQL}) GROUP BY event_day, event_type_id
"""


def cancellation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cancellation with the count and time range of any events it voided."""
    return cancellations.compute_cancellation_effects(
        read_table(spark, data_dir, LEDGER)
    )


CANCELLATION_EFFECTS_SQL = f"""
    WITH voided AS (
      SELECT cancel.entity_id, cancel.event_type_id, cancel.trip_id, scan.event_ts AS scan_ts,
             min(cancel.event_ts) AS event_ts
      FROM event_ledger scan JOIN event_ledger cancel USING (entity_id, trip_id)
      WHERE cancel.event_type_id = scan.event_type_id + 1 AND cancel.event_ts > scan.event_ts
      GROUP BY ALL
    )
    SELECT {EVENT_COLUMNS}, count(scan_ts) AS voided_count,
           min(scan_ts) AS first_voided_ts, max(scan_ts) AS last_voided_ts
    FROM event_ledger LEFT JOIN voided USING ({EVENT_COLUMNS})
    WHERE event_type_id IN (2, 4) GROUP BY ALL
"""


def revived_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that reverted to an earlier trip because later arrivals were cancelled."""
    return cancellations.find_reinstated_trips(read_table(spark, data_dir, LEDGER))


REVIVED_TRIPS_SQL = f"""
    SELECT entity_id, last_trip_id, arrival_ts,
           count(DISTINCT trip_id) AS cancelled_trips, max(event_ts) AS latest_cancelled_ts
    FROM ({rebuild_sql()}) JOIN ({MARKED_SCANS_SQL}) USING (entity_id)
    WHERE event_type_id = 1 AND was_cancelled AND event_ts > arrival_ts GROUP BY ALL
"""


def shared_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of entities linked by shared trips.

    Each component can be moved as a unit without splitting a trip.
    """
    return groups.group_by_shared_trips(read_table(spark, data_dir, LEDGER))
