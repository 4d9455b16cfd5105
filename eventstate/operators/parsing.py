"""Strict line parsers for export files.

Each parser adds the four event columns to a DataFrame with a ``line_text`` column. For a malformed
line, at least one of the four is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import TIME_PATTERN, DATE_PATTERN
from eventstate.model import EVENT_KEY, LEDGER, TIME

LineReader = Callable[[DataFrame], DataFrame]

_FRACTION = r"(?:\.[0-9]{1,6})?"

_CSV_LINE = (
    rf"\A(?: *+-?[0-9]++ *+,){{3}} *+{DATE_PATTERN} {TIME_PATTERN}{_FRACTION} *+\z"
)

_JSON_TIME = rf"\A{DATE_PATTERN}T{TIME_PATTERN}{_FRACTION}\z"
_JSON_SCHEMA = "entity_id bigint, event_type_id bigint, trip_id bigint, event_ts string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def csv_events(lines: DataFrame) -> DataFrame:
    """Parse ``entity,type,trip,yyyy-MM-dd HH:mm:ss[.ffffff]``, ignoring spaces around the fields.

    Spark's casts are too lenient (they accept a plus sign or a bare date), so the format is first
    validated with a regex. The casts then reject 64-bit overflows and invalid dates.
    """
    line = F.col("line_text")
    split_df = lines.withColumn(
        "_fields", F.when(line.rlike(_CSV_LINE), F.split(line, ","))
    )
    event_cols = {
        name: F.get("_fields", i).try_cast(LEDGER.types[name])
        for i, name in enumerate(EVENT_KEY)
    }
    return split_df.withColumns(event_cols).drop("_fields")


def json_events(lines: DataFrame) -> DataFrame:
    """Parse each line as a JSON object with three integer fields and an ISO timestamp string."""
    parsed_df = with_json_fields(lines, "line_text", _JSON_SCHEMA)
    raw_ts = F.col("event_ts")
    return parsed_df.withColumn(
        "event_ts", F.when(raw_ts.rlike(_JSON_TIME), raw_ts).try_cast(TIME)
    )


def with_json_fields(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Extract the ``fields_ddl`` fields from ``json_col``; null unless it is one valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array and followed by a sentinel object holding the input's hash, which the input cannot
    forge. The sentinel is the second element only if the input is exactly one JSON value.
    """
    text_hash = F.xxhash64(json_col).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['),
        json_col,
        F.lit(',{"_text_hash":"'),
        text_hash,
        F.lit('"}]}'),
    )
    schema = f"pair array<struct<{fields_ddl}, _text_hash string>>, _corrupt string"
    is_valid = F.isnull("_frame._corrupt") & (
        F.get("_frame.pair", 1)["_text_hash"] == text_hash
    )
    return (
        df.withColumn("_frame", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        .withColumn("_object", F.when(is_valid, F.get("_frame.pair", 0)))
        .select(*df.columns, "_object.*")
        .drop("_text_hash")
    )
