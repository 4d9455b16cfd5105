"""Queries for constraint checks, identity assignment and control date parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.functions.times import parse_control_date, format_control_date
from eventstate.model import (
    EVENT_KEY,
    EVENT_TYPES,
    INITIAL_CURSOR,
    INBOX,
    LEDGER,
    PARAMETERS,
)
from eventstate.operators import integrity, ordered
from eventstate.queries.common import union_all
from eventstate.queries.rules_sql import EVENT_COLUMNS
from eventstate.sources.tables import read_table

LOAD_ORDER = ("loaded_ts", "entity_id", "event_type_id", "event_ts", "trip_id")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate event keys in the inbox."""
    return integrity.check_primary_key(read_table(spark, data_dir, INBOX), LEDGER.key)


CHECK_PRIMARY_KEY_SQL = f"""
    SELECT {EVENT_COLUMNS}, count(*) AS copies FROM event_inbox GROUP BY ALL HAVING count(*) > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbox rows whose event type is missing from the lookup table."""
    event_types = read_table(spark, data_dir, EVENT_TYPES)
    return integrity.check_foreign_key(
        read_table(spark, data_dir, INBOX), event_types, EVENT_TYPES.key
    )


CHECK_FOREIGN_KEY_SQL = """
    SELECT * FROM event_inbox
    WHERE event_type_id IS NOT NULL AND event_type_id NOT IN (SELECT event_type_id FROM event_types)
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbox rows with nulls in the event key, along with the null column names."""
    return integrity.check_not_null(read_table(spark, data_dir, INBOX), EVENT_KEY)


CHECK_NOT_NULL_SQL = f"""
    SELECT *, concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in EVENT_KEY)})
              AS null_columns
    FROM event_inbox WHERE null_columns != ''
"""


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range and length violations in the inbox, event type and parameter tables."""
    return union_all(
        integrity.check_domain(read_table(spark, data_dir, table), table)
        for table in (INBOX, EVENT_TYPES, PARAMETERS)
    )


CHECK_DOMAIN_SQL = """
    SELECT * EXCLUDE (most) FROM (
      SELECT 'event_inbox', 'event_type_id', event_type_id::TEXT, event_type_id, 255
      FROM event_inbox
      UNION ALL
      SELECT 'event_types', 'event_type_id', event_type_id::TEXT, event_type_id, 255
      FROM event_types
      UNION ALL
      SELECT 'event_types', 'code', code, length(code), 20 FROM event_types
      UNION ALL
      SELECT 'event_types', 'description', description, length(description), 100 FROM event_types
      UNION ALL
      SELECT 'job_parameters', 'key_name', key_name, length(key_name), 100 FROM job_parameters
      UNION ALL
      SELECT 'job_parameters', 'key_value', key_value, length(key_value), 1000 FROM job_parameters
    ) cells(table_name, column_name, bad_value, measured, most)
    WHERE measured NOT BETWEEN 0 AND most
"""


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ledger row a gapless sequence number in load order."""
    numbered = ordered.assign_identity(
        read_table(spark, data_dir, LEDGER), LOAD_ORDER, "event_no"
    )
    return numbered.select(*EVENT_KEY, "event_no")


ASSIGN_IDENTITY_SQL = f"""
    SELECT {EVENT_COLUMNS}, row_number() OVER (ORDER BY {", ".join(LOAD_ORDER)}) AS event_no
    FROM event_ledger
"""


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job parameter as a control date and convert it back to the storage format."""
    parsed = read_table(spark, data_dir, PARAMETERS).select(
        "key_name", parse_control_date(F.col("key_value")).alias("parsed_ts")
    )
    return parsed.withColumn("stored_text", format_control_date(F.col("parsed_ts")))


TIMESTAMP_TEXT_SQL = r"""
    WITH texts AS (SELECT key_name, trim(key_value, ' ') AS text FROM job_parameters),
    times AS (
      SELECT key_name,
             CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,7})?'
                  THEN TRY_CAST(text[:26] AS TIMESTAMP)
                  WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}'
                  THEN try_strptime(text, '%m/%d/%Y') END AS moment
      FROM texts
    )
    SELECT key_name, if(year(moment) > 0, moment, NULL) AS parsed_ts,
           strftime(parsed_ts, '%Y-%m-%d %H:%M:%S.%f0') AS stored_text
    FROM times
"""

CURSOR_SQL = f"""
    SELECT coalesce(max(parsed_ts), TIMESTAMP '{INITIAL_CURSOR}') AS cursor_ts
    FROM ({TIMESTAMP_TEXT_SQL}) WHERE key_name = 'last_load_date'
"""
