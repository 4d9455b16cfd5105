"""Test that operators that number or group rows stay deterministic after shuffle output loss."""

from __future__ import annotations

import pytest

from eventstate.llm.queries import nearest_neighbours, packed_pieces
from tests.comparing import assert_rows
from tests.sessions import NO_COALESCE_CONF, run_with_shuffle_loss, session_with


@pytest.mark.parametrize("query", [packed_pieces, nearest_neighbours])
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 8 * spark.sparkContext.defaultParallelism
    }
    session = session_with(spark, NO_COALESCE_CONF | shuffle_conf)
    expected = query(session, data_dir).collect()
    for _ in range(5):
        rows, was_retried = run_with_shuffle_loss(
            session, lambda: query(session, data_dir).collect()
        )
        assert_rows(rows, expected)
        if was_retried:
            return
    pytest.fail("The loss never struck while a stage was running")
