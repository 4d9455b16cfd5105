"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from __future__ import annotations

import pytest

from eventstate.queries import integrity, loading, refresh, stays
from tests.comparing import assert_matches_sql
from tests.sessions import (
    LARGE_SCALE_CONF,
    NO_COALESCE_CONF,
    run_with_shuffle_loss,
    session_with,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (refresh.merge_since, refresh.MERGE_SINCE_SQL),
        (loading.append_events, loading.APPEND_EVENTS_SQL),
        (stays.drop_cancelled, stays.DROP_CANCELLED_SQL),
        (integrity.assign_identity, integrity.ASSIGN_IDENTITY_SQL),
    ],
    ids=["merge", "numbered_copies", "salted_join", "sliced_window"],
)
def test_results_are_unchanged_after_shuffle_loss(spark, data_folders, query, sql):
    folder = data_folders["odd"]
    # Use many more tasks than cores so a stage is still running when its shuffle input is lost.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 8 * spark.sparkContext.defaultParallelism
    }
    session = session_with(spark, LARGE_SCALE_CONF | NO_COALESCE_CONF | shuffle_conf)
    for _ in range(5):
        rows, was_retried = run_with_shuffle_loss(
            session, lambda: query(session, folder).toArrow()
        )
        assert_matches_sql(rows, sql, folder)
        if was_retried:
            return
    pytest.fail("The loss never struck while a stage was running")
