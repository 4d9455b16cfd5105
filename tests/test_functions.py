from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from eventstate.functions import times
from eventstate.functions.numbers import floor_div, format_label
from eventstate.model import EVENT_KEY
from eventstate.operators.parsing import csv_events, json_events
from eventstate.sources.tables import create_dataframe
from tests.samples import MAX_ID
from tests.sessions import session_with

# This local time falls in the DST gap, so it does not exist in the test session's time zone.
DST_GAP_TS = datetime(2024, 3, 10, 2, 30, 1, 120999)
NOON = datetime(2024, 2, 29, 12)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    return session_with(spark, {"spark.sql.ansi.enabled": request.param})


def evaluate(session, schema, rows, expression):
    return [
        row[0]
        for row in create_dataframe(session, rows, schema).select(expression).collect()
    ]


def read(session, parser, lines):
    events_df = parser(
        create_dataframe(session, [(line,) for line in lines], "line_text string")
    )
    rows = events_df.select("line_text", *EVENT_KEY).collect()
    return {row[0]: None if None in tuple(row) else row[1:] for row in rows}


def test_time_functions_ignore_session_time_zone(session):
    t = F.col("t")
    results = F.struct(
        times.format_time_of_day(t),
        times.format_control_date(t),
        times.hour_start(t),
        times.week_start(t),
        times.shift_days(t, -1),
        times.micros_between(times.day_start(t), t),
        F.size(times.date_range(times.shift_days(t, -2), times.shift_days(t, 2))),
    )
    assert tuple(evaluate(session, "t timestamp_ntz", [(DST_GAP_TS,)], results)[0]) == (
        "02:30:01:120",
        "2024-03-10 02:30:01.1209990",
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        DST_GAP_TS.replace(day=9),
        9_001_120_999,
        5,
    )


def test_elapsed_ms_counts_boundaries_crossed(session):
    def make_ts(micros, year=2024):
        return datetime(year, 1, 1, microsecond=micros)

    cases = {
        (make_ts(999), make_ts(1000)): 1,
        (make_ts(0), make_ts(999)): 0,
        (make_ts(1000), make_ts(999)): -1,
        (make_ts(999, 1900), make_ts(1000, 1900)): 1,
        (make_ts(1000, 1900), make_ts(1999, 1900)): 0,
        (datetime.min, datetime.max): 315_537_897_599_999,
        (None, make_ts(0)): None,
    }
    elapsed = times.elapsed_ms(F.col("a"), F.col("b"))
    actual = evaluate(session, "a timestamp_ntz, b timestamp_ntz", cases, elapsed)
    assert actual == [*cases.values()]


def test_control_dates_parse_in_both_formats_and_round_trip(session):
    cases = {
        "2024-02-29 12:00:00": NOON,
        "  2024-02-29 12:00:00.9999999 ": NOON.replace(microsecond=999_999),
        "2024-02-29 12:00:00.5": NOON.replace(microsecond=500_000),
        "1/1/1900": datetime(1900, 1, 1),
        " 03/4/2024": datetime(2024, 3, 4),
        "1/1/0001": datetime.min,
    }
    invalid = [None, "", "31/5/2024", "2/29/2023", "1/1/24", "1/1/0000", "2024-02-29"]
    invalid += ["2024-02-30 00:00:00", "2024-02-29 24:00:00", "2024-02-29T12:00:00"]
    invalid += [
        "2024-02-29 12:00:00.",
        "2024-02-29 12:00:00.12345678",
        "2024-02-29 12:00:00\n",
    ]
    cases |= dict.fromkeys(invalid)
    parsed = times.parse_control_date(F.col("text"))
    for expression in (
        parsed,
        times.parse_control_date(times.format_control_date(parsed)),
    ):
        assert evaluate(session, "text string", zip(cases), expression) == [
            *cases.values()
        ]


def test_timestamp_lit_rejects_tz_aware_datetime(spark):
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp_lit(datetime.now(UTC))


def test_labels_are_padded_but_not_truncated(session):
    numbers = [(-5,), (12_345_678_901,), (None,)]
    labels = evaluate(session, "n bigint", numbers, format_label("n: ", F.col("n")))
    assert labels == ["n:         -5", "n: 12345678901", None]


def test_floor_div_is_exact_beyond_double_precision(session):
    numbers = [MAX_ID, -1, -16, 15]
    actual = evaluate(session, "n bigint", zip(numbers), floor_div(F.col("n"), 16))
    assert actual == [number // 16 for number in numbers]


def test_csv_line_parsing(session):
    valid = {
        "1,2,3,2024-02-29 12:00:00": (1, 2, 3, NOON),
        " -1 , 02,-0  , 2024-02-29 12:00:00.05 ": (
            -1,
            2,
            0,
            NOON.replace(microsecond=50_000),
        ),
        f"{MAX_ID},1,{-MAX_ID - 1},{DST_GAP_TS}": (MAX_ID, 1, -MAX_ID - 1, DST_GAP_TS),
        f"{'0' * 9000}7,1,1,2024-02-29 12:00:00{' ' * 9000}": (7, 1, 1, NOON),
    }
    # Intentionally malformed lines.
    bad_ids = [
        "+1",
        "1.0",
        "1e3",
        "",
        "1 1",
        "\t1",
        '"1"',
        "\N{FULLWIDTH DIGIT ONE}",
        MAX_ID + 1,
    ]
    bad_times = [
        "24:00:00",
        "23:59:60",
        "1:00:00",
        "12:00",
        "12:00:00.",
        "12:00:00.1234567",
    ]
    bad_times += ["12:00:00Z", "12:00:00,", "12:00:00\n", "12:00:00\r"]
    invalid = [
        None,
        "",
        "entity_id,event_type_id,trip_id,event_ts",
        "1;2;3;2024-02-29 12:00:00",
    ]
    invalid += [f"{text},2,3,2024-02-29 12:00:00" for text in bad_ids]
    invalid += [f"1,2,3,2024-02-29 {text}" for text in bad_times]
    invalid += [
        f"1,2,3,{day} 12:00:00" for day in ("2023-02-29", "2024-13-01", "0000-01-01")
    ]
    assert read(session, csv_events, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_json_line_parsing(session):
    def line(entity="1", event_ts='"2024-02-29T12:00:00"', extra=""):
        return f'{{"entity_id":{entity},"event_type_id":2,"trip_id":3,"event_ts":{event_ts}{extra}}}'

    equivalent = [
        line(),
        '\t{ "event_ts": "2024-02-29T12:00:00", "trip_id": 3,\n"entity_id":1, "event_type_id":2} ',
        line(extra=',"reader":{"entity_id":9,"lanes":[1,{"a":null}]},"ENTITY_ID":8'),
        line(extra=f',"note":"{"}]\N{SNOWMAN}" * 5000}"'),
        line(extra=',"entity_id":1'),
        line(extra=',"_text_hash":[1]'),
        line().replace("trip_id", "trip\\u005fid"),
    ]
    valid = dict.fromkeys(equivalent, (1, 2, 3, NOON)) | {
        line(-MAX_ID - 1): (-MAX_ID - 1, 2, 3, NOON)
    }
    # Intentionally malformed lines.
    invalid = [
        None,
        "",
        " ",
        "null",
        "{}",
        f"[{line()}]",
        line()[:-1],
        line().replace('"', "'"),
    ]
    invalid += [
        line(text)
        for text in ('"1"', "1.0", "1e2", "01", "+1", "null", "[1]", MAX_ID + 1)
    ]
    invalid += [
        line(event_ts=f'"2024-02-{t}"')
        for t in ("29 12:00:00", "30T12:00:00", "29T12:00:00Z")
    ]
    invalid += [
        line(extra=text) for text in (",", ',"x":NaN', ',"x":"\\q"', ',"x":[1', ",x:1")
    ]
    invalid += [
        line() + suffix
        for suffix in (" x", ",", "]", "}", line(), ',{"_text_hash":"1"}]', ",1")
    ]
    invalid += [line(extra=',"entity_id":tru'), line() + ',{"_text_hash":"1"}]}']
    invalid += [line(event_ts="1709208000"), line().replace("entity_id", "Entity_ID")]
    assert read(session, json_events, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
