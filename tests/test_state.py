from __future__ import annotations

from itertools import combinations, product
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from eventstate import EventMapping, latest_state, onsite_count
from eventstate.operators import state
from eventstate.operators.merge import (
    apply_changes,
    to_change_records,
    classify_changes,
    filter_effective_changes,
)
from eventstate.plans.summaries import TRIP_SUMMARY
from eventstate.queries import state as state_queries
from eventstate.sources.tables import conform_to_schema, create_dataframe
from tests import brute_force
from tests.comparing import assert_rows, column_values, physical_plan
from tests.samples import RULE_EVENTS, RULE_STATES, make_df, history, minute, state_row

EVENTS = st.builds(
    lambda entity, event_type, trip, offset: (
        entity,
        event_type,
        trip,
        minute(offset),
        minute(offset),
    ),
    st.integers(0, 2),
    st.integers(1, 5),
    st.integers(-1, 1),
    st.integers(0, 4),
)


def test_latest_state_applies_each_rule(spark):
    assert_rows(latest_state(make_df(spark, RULE_EVENTS)), RULE_STATES)


def test_latest_state_matches_brute_force_for_histories_up_to_four_events(spark):
    event_options = list(product([1, 2, 3, 4], [1, 2], map(minute, [10, 20, 30])))
    histories = [
        subset for size in (1, 2, 3, 4) for subset in combinations(event_options, size)
    ]
    events = [
        (entity, *e, e[-1]) for entity, subset in enumerate(histories) for e in subset
    ]
    assert_rows(
        latest_state(make_df(spark, events)), brute_force.expected_states(events)
    )


def test_arranged_plan_is_correct_for_any_ledger_layout(any_spark):
    event_options = list(product([1, 2, 3, 4], [1, 2], map(minute, [10, 20, 30])))
    histories = [
        subset for size in (1, 2, 3, 4) for subset in combinations(event_options, size)
    ]
    events = [
        (-entity, *e, e[-1])
        for entity, subset in enumerate(histories, 100)
        for e in subset
    ]
    events += RULE_EVENTS + [
        (99, 3, trip, minute(trip), minute(0)) for trip in range(500)
    ]
    events.append((99, 1, 7, minute(600), minute(600)))
    assert_rows(
        latest_state(make_df(any_spark, events), arranged=True),
        brute_force.expected_states(events),
    )


def test_arranged_plan_computes_visit_summaries_only_for_ambiguous_entities(spark):
    history_spec = " ".join(
        f"A{trip}@{2 * trip} L{trip}@{2 * trip + 1}" for trip in range(1, 20)
    )
    events = [event for entity in range(50) for event in history(entity, history_spec)]
    events += history(7, "a19@99")
    with patch.object(
        state, "visit_summaries", wraps=state.visit_summaries
    ) as summaries_spy:
        assert_rows(
            latest_state(make_df(spark, events), arranged=True),
            brute_force.expected_states(events),
        )
    assert [
        set(column_values(call.args[0])) for call in summaries_spy.call_args_list
    ] == [{7}]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(EVENTS, max_size=40), st.integers(0, 40))
def test_merging_overlapping_batch_summaries_matches_full_recompute(
    spark, events, split_index
):
    stored_df, incoming_df = (
        conform_to_schema(state.visit_summaries(make_df(spark, batch)), TRIP_SUMMARY)
        for batch in (events[:split_index], events[split_index // 2 :])
    )
    classified_df = classify_changes(
        stored_df, incoming_df, TRIP_SUMMARY, combine=state.combine_summary_value
    )
    changes_df = to_change_records(
        filter_effective_changes(classified_df), TRIP_SUMMARY
    )
    states_df = state.state_from_summaries(
        apply_changes(stored_df, changes_df, TRIP_SUMMARY)
    )
    assert_rows(states_df, brute_force.expected_states(events))


def test_all_ties_returns_one_row_per_trip_including_cancelled_arrivals(any_spark):
    tied_rows = [
        state_row(19, 1, 10, 10, None),
        *(state_row(e, 2, 20, 10, None) for e in (20, 21)),
    ]
    assert_rows(
        state.latest_state_all_ties(make_df(any_spark, RULE_EVENTS)),
        RULE_STATES + tied_rows,
    )


def test_onsite_and_presence_counts(spark):
    states_df = latest_state(make_df(spark, RULE_EVENTS))
    assert_rows(onsite_count(states_df), [(12,)])
    assert_rows(state.presence_counts(states_df), [(12, 5, 4)])


def test_latest_state_sql_applies_each_rule(spark):
    make_df(spark, RULE_EVENTS).createOrReplaceTempView("rule_events")
    assert_rows(spark.sql(state.latest_state_sql("rule_events")), RULE_STATES)


def test_event_mapping_converts_custom_log_schema(spark):
    codes = {1: "in", 2: "undo in", 3: "out", 4: "undo out", 5: None}
    rows = [
        (f"tag {e}", codes[event_type], trip, ts)
        for e, event_type, trip, ts, _ in RULE_EVENTS
    ] * 2
    rows += [
        (None, "in", 1, minute(1)),
        ("x", "in", None, minute(1)),
        ("x", "in", 1, None),
    ]
    rows += [("tag 99", "IN", 1, minute(5))]
    log_df = create_dataframe(
        spark, rows, "tag string, what string, load bigint, at timestamp_ntz"
    )
    mapping = EventMapping(
        "tag", "load", "what", "at", "in", "undo in", "out", "undo out"
    )
    expected = [*RULE_STATES, state_row(99, None, 5, None, None)]
    assert_rows(
        latest_state(mapping.to_events(log_df)),
        [(f"tag {e}", *r) for e, *r in expected],
    )


def test_latest_state_query_replaces_existing_temp_view(spark, data_dir):
    session = spark.newSession()
    session.range(1).createOrReplaceTempView("latest_state")
    assert_rows(
        state_queries.latest_state(session, data_dir), session.table("latest_state")
    )


def test_latest_state_plan_has_one_pruned_scan_two_shuffles_and_no_join(
    spark, data_dir
):
    plan = physical_plan(state_queries.latest_state(spark, data_dir))
    assert plan.count("ReadSchema") == 1
    assert plan.count("hashpartitioning") == 2
    assert "Join" not in plan
    assert "loaded_ts" not in plan
    assert "count(" not in plan
