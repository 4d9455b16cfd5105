from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventstate import latest_state
from eventstate.model import (
    PARAMETERS,
    QUEUE,
    STORED_STATE,
    Table,
)
from eventstate.operators.merge import classify_changes
from eventstate.operators.state import HAS_ARRIVAL, latest_state_all_ties
from eventstate.plans import queue
from eventstate.plans.strategies import benchmark_strategies
from tests.comparing import assert_rows
from tests.samples import (
    RULE_EVENTS,
    RULE_STATES,
    make_df,
    history,
    state_row,
)

STORED = [
    state_row(1, 1, 10, 10, None),
    state_row(2, 1, 10, 10, None),
    state_row(3, 1, 10, 10, None),
    state_row(4, 1, 20, 10, 20),
    state_row(11, 1, 20, 20, None),
    state_row(17, 1, 40, 10, 30),
    state_row(99, 1, 10, 10, None),
]
# Entities 11 and 17 test null-safe comparison: they differ from their stored rows only by a null.
ACTIONS = {
    1: "unchanged",
    2: "update",
    3: "delete",
    4: "update",
    5: "insert",
    10: "skip",
    11: "update",
    17: "update",
    99: "keep",
}
EVENTS = [event for event in RULE_EVENTS if event[0] in ACTIONS]
REBUILT = [state for state in RULE_STATES if state[0] in (1, 2, 4, 5, 11, 17)]


@pytest.mark.parametrize("as_text", [False, True])
def test_classifies_all_merge_actions_using_schema_types(spark, as_text):
    states_df = latest_state(make_df(spark, EVENTS))
    if as_text:
        states_df = states_df.select(
            *(F.col(name).cast("string") for name in reversed(states_df.columns))
        )
    changes_df = classify_changes(
        make_df(spark, STORED, STORED_STATE), states_df, STORED_STATE, HAS_ARRIVAL
    )
    assert_rows(changes_df.select("entity_id", "merge_action"), ACTIONS.items())


CUTOFF = datetime(2024, 6, 26)
