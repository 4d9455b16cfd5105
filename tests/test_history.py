from __future__ import annotations

import random
from itertools import pairwise
from unittest.mock import patch

import pytest
from eventstate.operators import groups, skew
from eventstate.operators import history as past
from eventstate.queries import stays
from tests import brute_force
from tests.comparing import assert_rows, connect_duckdb
from tests.samples import (
    RULE_EVENTS,
    START,
    make_df,
    history,
    minute,
    generate_skewed_ledger,
)
from tests.sessions import session_with


def test_state_history_matches_brute_force_replay(any_spark):
    events = generate_skewed_ledger(5, 600)
    assert_rows(
        past.build_state_history(make_df(any_spark, events)),
        brute_force.expected_versions(events),
    )


def test_successive_cancellations_restore_earlier_arrivals(scaled_spark):
    trips = range(1, 150)
    arrivals = " ".join(f"A{trip}@{2 * trip} L{trip}@{2 * trip + 3}" for trip in trips)
    newest_first = " ".join(f"a{trip}@{1000 - trip}" for trip in trips)
    oldest_first = " ".join(f"a{trip}@{1000 + trip}" for trip in trips[:40])
    events = history(100, f"{arrivals} {newest_first}") + history(
        101, f"{arrivals} {oldest_first}"
    )
    events += RULE_EVENTS
    assert_rows(
        past.build_state_history(make_df(scaled_spark, events)),
        brute_force.expected_versions(events),
    )


def test_state_history_handles_null_keys_duplicates_and_empty_ledger(any_spark):
    assert_rows(past.build_state_history(make_df(any_spark, [])), [])
    null_key_events = history(
        None, " ".join(f"A{i}@{i} L{i}@{i + 1}" for i in range(60)) + " a59@70"
    )
    events = (
        null_key_events
        + RULE_EVENTS
        + history(2, "A1@10 L1@20")
        + [(30, None, None, START, START)]
    )
    assert_rows(
        past.build_state_history(make_df(any_spark, events)),
        brute_force.expected_versions(events),
    )


@pytest.mark.parametrize("guess", [0, 20_000, 100_000, 10**7, 10**12])
def test_staged_sample_size_is_independent_of_row_estimate(spark, guess):
    df = spark.range(100_000)
    estimate_patch = patch.object(skew, "estimated_rows", return_value=guess)
    with estimate_patch, skew.Sample.staged(df) as sample:
        assert sample.slices == skew.Sample.of(df).slices
        assert sample.rows.count() == pytest.approx(
            sample.slices * skew.SAMPLES_PER_SLICE, rel=0.2
        )


def test_daily_counts_fill_date_gaps_and_apply_midnight_events_first(any_spark):
    day = 1440
    events = history(1, f"A1@10 L1@{day}") + history(2, f"A1@20 L1@30 l1@{3 * day + 5}")
    events += history(3, f"A1@{4 * day} L1@{4 * day}") + history(
        4, f"A1@30 a1@{day} X1@{6 * day}"
    )
    result_df = past.compute_daily_onsite_count(make_df(any_spark, events))
    assert_rows(result_df, brute_force.expected_daily_counts(events))


def max_operator_output_rows(df) -> int:
    """Return the largest output row count of any plan operator. Requires AQE to be disabled."""
    df.collect()
    max_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
    return max_rows


def test_state_as_of_avoids_row_explosion(spark):
    session = session_with(spark, {"spark.sql.adaptive.enabled": False})
    events = RULE_EVENTS + history(
        100, " ".join(f"A{trip}@{trip % 9}" for trip in range(1000))
    )
    cutoffs = [minute(offset) for offset in range(5, 55, 5)]
    result_df = past.state_as_of(make_df(session, events), cutoffs)
    assert max_operator_output_rows(result_df) < 2 * len(events)
    events_before = {ts: [event for event in events if event[3] < ts] for ts in cutoffs}
    assert_rows(
        result_df,
        [
            (ts, *state)
            for ts in cutoffs
            for state in brute_force.expected_states(events_before[ts])
        ],
    )


def test_states_by_run_avoids_row_explosion_and_handles_late_events(spark):
    session = session_with(spark, {"spark.sql.adaptive.enabled": False})
    rng = random.Random(8)
    ranges = [
        range(100),
        range(1, 6),
        range(3),
        *[[minute(offset) for offset in range(80)]] * 2,
    ]
    events = [tuple(map(rng.choice, ranges)) for _ in range(1000)]
    events += history(100, " ".join(f"A{trip}@1" for trip in range(2000)))
    periods = list(pairwise(map(minute, range(0, 80, 10))))
    result_df = past.states_by_run(make_df(session, events), periods, "loaded_ts")
    assert max_operator_output_rows(result_df) < 2 * len(events)
    expected = [
        (run_no, *state)
        for run_no, (watermark, start) in enumerate(periods)
        for state in brute_force.expected_states(
            [event for event in events if event[4] <= start]
        )
        if state[2] > watermark
    ]
    assert_rows(result_df, expected)


def test_trip_groups_match_brute_force(spark, data_dir):
    events = connect_duckdb(data_dir).sql("FROM event_ledger").fetchall()
    assert_rows(
        stays.shared_trip_groups(spark, data_dir),
        brute_force.expected_trip_groups(events),
    )


@pytest.mark.parametrize(
    "events", [[], generate_skewed_ledger(3, 120)], ids=["empty", "tangled"]
)
def test_trip_groups_with_hot_trip_and_extreme_ids(scaled_spark, events):
    result_df = groups.group_by_shared_trips(make_df(scaled_spark, events))
    assert_rows(result_df, brute_force.expected_trip_groups(events))


def test_long_chains_converge_in_few_iterations(spark, caplog):
    ascending = list(range(1000))
    zigzag = [entity for low in range(1000, 1500) for entity in (low, 2999 - low)]
    shuffled = random.Random(1).sample(range(2000, 3000), 1000)
    edges = [
        edge for chain in (ascending, zigzag, shuffled) for edge in pairwise(chain)
    ]
    events = [
        (entity, 5, trip, START, START)
        for trip, edge in enumerate(edges)
        for entity in edge
    ]
    with caplog.at_level("INFO", groups.__name__):
        result_df = groups.group_by_shared_trips(make_df(spark, events))
    assert_rows(
        result_df, [(entity, entity // 1000 * 1000, 1000) for entity in range(3000)]
    )
    assert len(caplog.records) <= 20
