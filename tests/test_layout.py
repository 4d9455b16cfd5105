from __future__ import annotations

import pytest

from eventstate import latest_state
from eventstate.model import VISIT_KEY
from eventstate.sources import layout
from tests import brute_force
from tests.comparing import assert_rows, column_values, physical_plan
from tests.samples import make_df, history, generate_skewed_ledger

EVENTS = generate_skewed_ledger(6)


def test_bucketing_avoids_large_shuffle_in_latest_state(spark, tmp_path):
    path = str(tmp_path / "bucketed")
    bucketed_df = layout.write_bucketed(
        make_df(spark, EVENTS), "by_visit", path, VISIT_KEY, buckets=4
    )
    assert physical_plan(latest_state(bucketed_df)).count("hashpartitioning") == 1
    assert_rows(latest_state(bucketed_df), brute_force.expected_states(EVENTS))


def test_bucketed_write_splits_hot_visit_across_tasks(scaled_spark, tmp_path):
    events = EVENTS + history(
        7_000, " ".join(f"X1@{offset}" for offset in range(2_000))
    )
    events_df = make_df(scaled_spark, events)
    path = str(tmp_path / "bucketed")
    bucketed_df = layout.write_bucketed(
        events_df, "with_hot_visit", path, VISIT_KEY, buckets=8
    )
    rows_per_file_df = (
        bucketed_df.filter("entity_id = 7000").groupBy("_metadata.file_name").count()
    )
    assert max(column_values(rows_per_file_df, "count")) < 2_000 / 4
    assert_rows(latest_state(bucketed_df), brute_force.expected_states(events))
