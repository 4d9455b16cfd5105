"""Validate and deduplicate incoming events and export lines before loading them into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.model import EVENT_KEY, INBOX, TIME
from eventstate.operators.integrity import any_null
from eventstate.operators.joins import lookup_join, salted_join
from eventstate.operators.keys import KeySet
from eventstate.operators.parsing import LineReader
from eventstate.operators.skew import SkewedGroups
from eventstate.sources.scratch import Staged

NULL_VALUE = "null_value"
MALFORMED = "malformed"
UNKNOWN_TYPE = "unknown_type"
ALREADY_LOADED = "already_loaded"
DUPLICATE = "repeat"
APPENDED = "appended"

VALID = "problem IS NULL"
INVALID = "problem IS NOT NULL"


def flag_invalid_events(
    events: DataFrame, event_types: DataFrame, null_reason: str = NULL_VALUE
) -> DataFrame:
    """Add ``problem``, flagging null event columns first, then unknown types. It is null if valid."""
    known_types = event_types.selectExpr("event_type_id", "true AS is_known")
    problem = F.when(any_null(EVENT_KEY), null_reason).when(
        F.isnull("is_known"), UNKNOWN_TYPE
    )
    flagged = lookup_join(events, known_types, ["event_type_id"], "left")
    return flagged.select(*events.columns, problem.alias("problem"))


def parse_lines(
    lines: DataFrame, reader: LineReader, event_types: DataFrame
) -> DataFrame:
    """Parse export lines into event columns and ``problem``. Only invalid lines keep their text."""
    flagged = flag_invalid_events(reader(lines), event_types, MALFORMED)
    return flagged.withColumn("line_text", F.expr(f"if({INVALID}, line_text, NULL)"))


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's line counts and its all-or-nothing status, ``loaded`` or ``refused``."""
    valid_event = F.when(F.expr(VALID), F.struct(*EVENT_KEY))
    file_stats = parsed_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count("problem").alias("bad_lines"),
        (F.count(valid_event) - F.count_distinct(valid_event)).alias("repeated_lines"),
    )
    status = "if(bad_lines = 0 AND repeated_lines = 0, 'loaded', 'refused')"
    return file_stats.withColumn("load_status", F.expr(status))


def deduplicate_events(events: DataFrame, time_col: str) -> DataFrame:
    """Return one ledger row per distinct event, with its earliest ``time_col`` as ``loaded_ts``."""
    return events.groupBy(*EVENT_KEY).agg(F.min(time_col).alias("loaded_ts"))


def find_existing_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return the keys of the ``events`` that already exist in the ledger.

    Only ledger rows within the events' time range are read, and they are shuffled only if there
    are too many events to broadcast.
    """
    # Collect timestamps as strings so that out-of-range values in unvalidated input round-trip.
    stats = events.selectExpr(
        "count(*)", "string(min(event_ts))", "string(max(event_ts))"
    )
    event_count, *bounds = stats.first()
    ledger = ledger.filter(
        F.col("event_ts").between(*(F.lit(bound).cast(TIME) for bound in bounds))
    )
    return KeySet(events.select(*EVENT_KEY), event_count).restrict(
        ledger.select(*EVENT_KEY)
    )


def find_new_events(ledger: DataFrame, events: DataFrame, time_col: str) -> DataFrame:
    """Apply :func:`deduplicate_events` and return the events that are not yet in the ledger."""
    deduplicated = deduplicate_events(events, time_col)
    return deduplicated.join(
        find_existing_events(ledger, events), list(EVENT_KEY), "left_anti"
    )


def classify_batch_rows(
    batch: DataFrame, ledger: DataFrame, event_types: DataFrame
) -> Staged:
    """Assign an ``outcome`` to every row in the batch.

    Invalid rows get their ``problem``, and events in the ledger get ``already_loaded``. Otherwise,
    exactly one earliest occurrence of an event gets ``appended`` and its duplicates get ``repeat``.
    Row IDs distinguish identical rows, and are staged before use so a task retry cannot change them.
    """
    flagged = flag_invalid_events(batch, event_types)
    with Staged(
        flagged.withColumn("row_no", F.monotonically_increasing_id())
    ) as numbered:
        valid = numbered.rows.filter(VALID)
        sort_key = F.struct("received_ts", "row_no")
        existing_events = find_existing_events(ledger, valid).withColumn(
            "is_loaded", F.lit(True)
        )
        event_status = (
            valid.groupBy(*EVENT_KEY)
            .agg(F.min(sort_key).alias("first_copy"))
            .join(existing_events, list(EVENT_KEY), "left")
        )
        outcome = (
            F.when(F.col("is_loaded"), ALREADY_LOADED)
            .when(sort_key == F.col("first_copy"), APPENDED)
            .otherwise(DUPLICATE)
        )
        hot_keys = SkewedGroups(valid, EVENT_KEY, size=numbered.size)
        joined = salted_join(valid, event_status, EVENT_KEY, hot=hot_keys)
        invalid = numbered.rows.filter(INVALID).select(*INBOX.columns, "problem")
        return Staged(
            joined.select(*INBOX.columns, outcome.alias("outcome")).union(invalid)
        )
