"""Tests that skew handling splits hot keys without changing results."""

from __future__ import annotations

import json
import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventstate import latest_state
from eventstate.model import LEDGER
from eventstate.operators.intervals import upper_envelope
from eventstate.operators.joins import lookup_join, salted_join
from eventstate.operators.keys import KeySet
from eventstate.operators.ordered import (
    SlicedWindow,
    assign_identity,
    take_first_rows,
    forward_asof_join,
)
from eventstate.operators.search import SortedRows
from eventstate.operators.skew import SkewedGroups
from eventstate.settings import BROADCAST_ROWS
from eventstate.sources.tables import create_dataframe, read_table
from tests.comparing import assert_rows, column_values, in_order, physical_plan
from tests.samples import minute
from tests.sessions import LARGE_SCALE_CONF, NO_COALESCE_CONF, session_with

SIZE = 3000


@pytest.fixture(scope="module")
def skewed(scaled_spark):
    """Build a skewed DataFrame (about 33% hot key, 20% null key) with some null timestamps and values."""
    rng = random.Random(3)
    groups = ["hot"] * 33 + [None] * 20 + [f"g{i}" for i in range(47)]
    timestamps = (
        [None] * 5 + [minute(7)] * 40 + [minute(step / 7) for step in range(55)]
    )
    rows = [
        (
            rng.choice(groups),
            rng.choice(timestamps),
            serial,
            rng.choice([None, rng.randint(-99, 99)]),
        )
        for serial in range(SIZE)
    ]
    return create_dataframe(
        scaled_spark, rows, "g string, t timestamp_ntz, serial bigint, v bigint"
    )


def max_partition_rows(df) -> int:
    return max(column_values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("length", [*range(13), 21, 40])
def test_count_below_is_exact_for_any_number_of_sorted_rows(spark, length):
    pairs = in_order(product([None, *range(8)], [None, *"abcdefgh"]))
    boundaries = pairs[::2][:length]
    df = create_dataframe(spark, pairs, "a int, b string")
    sorted_rows = SortedRows(
        [json.dumps({"a": a, "b": b}) for a, b in boundaries], df.schema
    )
    expected = [
        (*pair, len(set(boundaries) & set(pairs[:i]))) for i, pair in enumerate(pairs)
    ]
    assert_rows(sorted_rows.count_below(df, ["a", "b"], "below"), expected)


def test_slice_size_is_bounded_with_skewed_key_and_timestamp(skewed):
    sliced_df = SkewedGroups(skewed, ["g"], ["t", "serial"]).with_slice(skewed, "part")
    assert (
        max(column_values(sliced_df.groupBy("g", "part").count(), "count")) < SIZE / 12
    )


def test_unskewed_groups_use_native_window(skewed):
    window = SlicedWindow(skewed, ["serial"], ["t"])
    assert "Union" not in physical_plan(window.row_number(skewed, "n"))


@pytest.mark.parametrize("group", [["g"], []], ids=["grouped", "whole"])
@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("total", [F.sum, F.max, F.min])
def test_running_aggregates_match_native_window(skewed, group, total, reverse):
    frame = (
        (0, Window.unboundedFollowing) if reverse else (Window.unboundedPreceding, 0)
    )
    native_window = (
        Window.partitionBy(*group).orderBy("t", "serial").rowsBetween(*frame)
    )
    window = SlicedWindow(skewed, group, ["t", "serial"])
    actual_df = window.running(skewed, total, {"x": F.col("v")}, reverse)
    assert_rows(actual_df, skewed.withColumn("x", total("v").over(native_window)))


@pytest.mark.parametrize(
    "kept", ["true", "serial % 97 = 0"], ids=["dense", "with_empty_slices"]
)
def test_lag_and_lead_match_native_window(skewed, kept):
    df = skewed.filter(kept)
    native_window = Window.partitionBy("g").orderBy("t", "serial")
    window = SlicedWindow(skewed, ["g"], ["t", "serial"])
    actual_df = window.lead(
        window.lag(df, {"before": F.col("v")}), {"after": F.col("v")}
    )
    assert_rows(
        actual_df,
        df.select("*", F.lag("v").over(native_window), F.lead("v").over(native_window)),
    )


def test_identity_is_gapless_regardless_of_partitioning(skewed):
    sorted_rows = in_order(skewed.select("t", "serial"))
    expected = [(*row, row_id) for row_id, row in enumerate(sorted_rows, start=2**40)]
    for num_partitions in (1, 7):
        df = skewed.select("t", "serial").repartition(num_partitions)
        assert_rows(assign_identity(df, ["t", "serial"], "n", start=2**40), expected)
    assert_rows(take_first_rows(df, ["t", "serial"], 1234), sorted_rows[:1234])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("g != 'g1'").groupBy("g").agg(F.max("v").alias("top"))
    assert_rows(
        salted_join(skewed, lookup_df, ["g"], how), skewed.join(lookup_df, "g", how)
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["g"], "full")


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "int"), ("string", "bigint")]
)
def test_join_results_match_above_and_below_size_thresholds(spark, scaled_spark, types):
    def run_joins(session):
        left_key, right_key = (
            f"CAST(if(id < 200, 3, id % 9) AS {dtype}) AS key" for dtype in types
        )
        df = session.range(300).selectExpr(left_key, "id", "map('id', id) AS _salt")
        lookup_df = session.range(200, 205).selectExpr(right_key)
        marks_df = session.range(0, 250, 40).selectExpr("int(id) AS mark")
        results = lookup_join(df, lookup_df, ["key"], "left_anti"), forward_asof_join(
            df, "id", marks_df, "mark"
        )
        return [
            sorted(result_df.collect(), key=lambda row: row.id) for result_df in results
        ]

    assert run_joins(scaled_spark) == run_joins(spark)


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    session = session_with(spark, LARGE_SCALE_CONF | NO_COALESCE_CONF)
    duplicates_df = session.range(0, SIZE, numPartitions=30).selectExpr(
        "id div 1000000 AS id"
    )
    assert max_partition_rows(duplicates_df.join(session.range(9), "id")) == SIZE
    assert (
        max_partition_rows(salted_join(duplicates_df, session.range(9), ["id"]))
        < SIZE / 2
    )


def test_lookup_is_broadcast_only_within_threshold(spark, scaled_spark):
    def get_join_plan(session):
        return physical_plan(lookup_join(session.range(99), session.range(5), ["id"]))

    assert "Broadcast" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(scaled_spark)


def test_ledger_filter_strategy_depends_on_key_count(spark, scaled_spark, data_dir):
    def get_state_for_keys(session, declared_size):
        keys_df = create_dataframe(
            session, [(1_000_011,), (9_999_999_999,), (5,)], "entity_id bigint"
        )
        ledger_df = read_table(session, data_dir, LEDGER)
        return KeySet(keys_df, declared_size).restrict(ledger_df, latest_state)

    pushdown_df = get_state_for_keys(spark, 3)
    broadcast_df = get_state_for_keys(spark, 5000)
    sort_merge_df = get_state_for_keys(scaled_spark, 3)
    assert "PushedFilters: [In(entity_id" in physical_plan(pushdown_df)
    broadcast_plan, sort_merge_plan = (
        physical_plan(df).split("\n\n")[0] for df in (broadcast_df, sort_merge_df)
    )
    assert broadcast_plan.index("BroadcastHashJoin") > broadcast_plan.rindex(
        "Aggregate"
    )
    assert sort_merge_plan.index("SortMergeJoin") < sort_merge_plan.index("Aggregate")
    assert_rows(broadcast_df, pushdown_df)
    assert_rows(sort_merge_df, pushdown_df)


@pytest.mark.parametrize(
    "key", [["int(id) AS a"], ["id div 7 AS a", "string(id) AS b"]]
)
def test_keys_above_broadcast_threshold_prefilter_rows_before_shuffle(spark, key):
    session = session_with(spark, {BROADCAST_ROWS.name: 100})
    keys_df = session.range(0, 100_000, 50).selectExpr(*key)
    df = (
        session.range(100_000)
        .selectExpr(*key)
        .withColumn("a", F.col("a").cast("bigint"))
    )
    candidate_counts = []

    def record_count(candidates_df):
        candidate_counts.append(candidates_df.count())
        return candidates_df

    assert_rows(KeySet.counted(keys_df).restrict(df, record_count), keys_df)
    assert 2000 < candidate_counts[0] < 7000


@pytest.mark.parametrize("mark_minutes", [[], [5], [0, 3, 4, 9, 15, 16, 17, 19]])
def test_forward_asof_join_matches_first_mark_at_or_after_timestamp(
    any_spark, mark_minutes
):
    minutes = [*range(21), *[9] * 30]
    df = create_dataframe(
        any_spark, enumerate(map(minute, minutes)), "serial int, t timestamp_ntz"
    )
    mark_rows = [(m, minute(m)) for m in mark_minutes]
    marks_df = create_dataframe(any_spark, mark_rows, "m int, at timestamp_ntz")
    next_marks = [
        min((m for m in mark_minutes if m >= t), default=None) for t in minutes
    ]
    expected = [(n, minute(minutes[n]), m, minute(m)) for n, m in enumerate(next_marks)]
    assert_rows(forward_asof_join(df, "t", marks_df, "at"), expected)


@pytest.mark.parametrize("count", [1, 8, 129, 400])
def test_upper_envelope_returns_max_active_value_at_each_endpoint(scaled_spark, count):
    rng = random.Random(count)
    starts = [rng.randrange(600) for _ in range(count)]
    lengths = [rng.choice([1, 1, 2, 9, 70, 600]) for _ in range(count)]
    # Give long intervals low values so they are the maximum only in the gaps between shorter ones.
    intervals = [
        (1, start, start + length, i - 1000 * length)
        for i, (start, length) in enumerate(zip(starts, lengths, strict=True))
    ] + [(2, 0, 5, 0)]
    df = create_dataframe(
        scaled_spark, intervals, "g int, start int, end int, value int"
    )
    with upper_envelope(df, ["g"]) as envelope:
        actual = {(g, t): value for g, _, t, value in in_order(envelope.rows)}
    assert actual == {
        (g, t): max(
            (v for group, s, e, v in intervals if group == g and s <= t < e),
            default=None,
        )
        for g, start, end, _ in intervals
        for t in (start, end)
    }
