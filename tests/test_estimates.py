"""Tests that estimates meet their error bounds and models beat baselines on held-out events."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from eventstate.model import LEDGER, STORED_STATE
from eventstate.operators import prediction
from eventstate.operators.estimates import estimate_drift_rate, find_hot_entities
from eventstate.queries import estimates
from eventstate.queries.estimates import TRAINING_END
from eventstate.queries.rules_sql import state_sql
from eventstate.queries.stays import COMPLETED_STAYS_SQL, MARKED_SCANS_SQL
from eventstate.sources.tables import create_dataframe, read_table
from tests.comparing import assert_rows, connect_duckdb
from tests.samples import make_df, generate_skewed_ledger

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def folder(request, data_folders):
    return data_folders[request.param]


def fetch(folder, sql="FROM event_ledger"):
    return connect_duckdb(folder).sql(sql).fetchall()


def assert_quantiles(result_df, values_by_group):
    rows = result_df.collect()
    assert {row[0] for row in rows} == set(values_by_group)
    for group, count, *quantiles in rows:
        values = sorted(values_by_group[group])
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low, high = (
                values[math.ceil((prob + error) * count) - 1]
                for error in (-0.005, 0.005)
            )
            assert low <= quantile <= high


def test_changed_entities(spark, folder):
    by_day = defaultdict(list)
    for entity, _, _, event_ts, _ in fetch(folder):
        by_day[event_ts.date()].append(entity)
    rows = estimates.approx_changed_entities(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows], [(day, len(ids)) for day, ids in by_day.items()]
    )
    for day, _, *approx_counts in rows:
        for estimate, days in zip(approx_counts, (1, 7), strict=True):
            exact = len(
                {e for lag in range(days) for e in by_day.get(day - timedelta(lag), [])}
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_load_delay_quantiles(spark, folder):
    delays = defaultdict(list)
    for _, event_type, _, event_ts, loaded_ts in fetch(folder):
        delays[event_type].append((loaded_ts - event_ts).total_seconds())
    assert_quantiles(estimates.approx_load_delay_quantiles(spark, folder), delays)


def test_stay_quantiles(spark, folder):
    hours = defaultdict(list)
    for _, _, arrival, departure in fetch(folder, COMPLETED_STAYS_SQL):
        hours[arrival.date() - timedelta(arrival.weekday())].append(
            (departure - arrival) / HOUR
        )
    assert_quantiles(estimates.approx_stay_quantiles(spark, folder), hours)


def assert_heavy_hitters(result_df, counts):
    rows, total = result_df.collect(), counts.total()
    assert {row[0] for row in rows} >= {
        e for e, count in counts.items() if count >= 0.002 * total
    }
    for entity, estimate, total_events in rows:
        assert total_events == total
        assert counts[entity] >= 0.001 * total
        assert abs(estimate - counts[entity]) <= 0.001 * total


def test_hot_entities(spark, folder):
    counts = Counter(event[0] for event in fetch(folder))
    assert_heavy_hitters(estimates.approx_hot_entities(spark, folder), counts)


def test_hot_entities_when_cardinality_exceeds_sketch_size(spark):
    entity_expr = "if(id % 500 = 0, -1, if(id % 1010 = 1, -2, id)) AS entity_id"
    events_df = spark.range(0, 300_000, numPartitions=12).selectExpr(entity_expr)
    assert_heavy_hitters(
        find_hot_entities(events_df),
        Counter(events_df.toArrow()["entity_id"].to_pylist()),
    )


def test_drift_rate_is_exact_for_small_target(spark, folder):
    stored = fetch(folder, "FROM stored_state")
    drifted = set(stored) - set(fetch(folder, state_sql()))
    expected_rate = pytest.approx(len(drifted) / len(stored)) if stored else None
    assert tuple(estimates.approx_drift_rate(spark, folder).first()) == (
        len(stored),
        expected_rate,
    )


def test_sampled_drift_rate_is_accurate_and_deterministic(spark):
    ts_literal = "TIMESTAMP_NTZ '2024-01-01'"
    entities_df = spark.range(100_000).toDF("entity_id")
    events_df = entities_df.selectExpr("*", "1L", "0L", ts_literal).toDF(*LEDGER.key)
    stored_df = entities_df.selectExpr(
        "*",
        "bigint(entity_id < 40000)",
        ts_literal,
        ts_literal,
        "CAST(NULL AS TIMESTAMP_NTZ)",
    ).toDF(*STORED_STATE.columns)
    estimate = estimate_drift_rate(stored_df, events_df).first()
    assert tuple(estimate) == (100_000, pytest.approx(0.4, abs=0.02))
    assert estimate_drift_rate(stored_df.repartition(3), events_df).first() == estimate


def test_every_recent_stay_gets_a_finite_prediction(spark, folder):
    rows = estimates.predict_stay_length(spark, folder).collect()
    stays = fetch(folder, f"{COMPLETED_STAYS_SQL} AND arrival_ts >= '{TRAINING_END}'")
    assert_rows(
        [row[:4] for row in rows], [(*s[:3], (s[3] - s[2]) / HOUR) for s in stays]
    )
    assert all(0 <= row.predicted_hours < math.inf for row in rows)


def test_every_recent_arrival_gets_a_score(spark, folder):
    rows = estimates.predict_arrival_cancellation(spark, folder).collect()
    events = fetch(folder, f"{MARKED_SCANS_SQL} AND event_ts >= '{TRAINING_END}'")
    assert_rows(
        [row[:4] for row in rows],
        [(e, *rest) for e, event_type, *rest in events if event_type == 1],
    )
    assert all(0 <= row.cancel_score <= 1 for row in rows)


def test_stay_predictions_beat_median_baseline(spark, data_dir):
    result = prediction.backtest_stay_length(
        read_table(spark, data_dir, LEDGER), TRAINING_END
    )
    train_stays = fetch(
        data_dir, f"{COMPLETED_STAYS_SQL} AND departure_ts < '{TRAINING_END}'"
    )
    median = statistics.median(
        math.log1p((stay[3] - stay[2]) / HOUR) for stay in train_stays
    )
    pairs = [
        (math.log1p(row[3]), math.log1p(row[4])) for row in result.scored.collect()
    ]
    error = statistics.mean(abs(actual - predicted) for actual, predicted in pairs)
    baseline = statistics.mean(abs(actual - median) for actual, _ in pairs)
    assert error <= 0.85 * baseline
    assert result.metrics == pytest.approx(
        {"model_error": error, "baseline_error": baseline}, 1e-3
    )


def test_cancellation_scores_rank_cancelled_arrivals_higher(spark, data_dir):
    ledger_df = read_table(spark, data_dir, LEDGER)
    result = prediction.backtest_arrival_cancellation(ledger_df, TRAINING_END)
    assert result.metrics["area_under_roc"] >= 0.6
    rerun_result = prediction.backtest_arrival_cancellation(
        ledger_df.repartition(5), TRAINING_END
    )
    assert_rows(rerun_result.scored, result.scored)


@pytest.mark.parametrize(
    "backtest",
    [prediction.backtest_stay_length, prediction.backtest_arrival_cancellation],
)
def test_no_data_leakage_from_held_out_events(scaled_spark, backtest):
    def predict(events):
        scored_df = backtest(make_df(scaled_spark, events), TRAINING_END).scored
        return {row[:3]: row[-1] for row in scored_df.collect()}

    events = generate_skewed_ledger(9)
    full_predictions = predict(events)
    filtered_predictions = predict(
        [e for e in events if e[3] < TRAINING_END or e[1] in (1, 3)]
    )
    common_keys = full_predictions.keys() & filtered_predictions.keys()
    assert common_keys
    assert all(
        full_predictions[key] == filtered_predictions[key] for key in common_keys
    )


def test_area_under_roc_is_exact(any_spark):
    rng = random.Random(2)
    rows = [(rng.randrange(40) / 40, rng.random() < 0.3) for _ in range(400)]
    pair_scores = [
        (p > n) + (p == n) / 2
        for p, p_label in rows
        if p_label
        for n, n_label in rows
        if not n_label
    ]
    scored_df = create_dataframe(any_spark, rows, "score double, label boolean")
    auc = prediction.area_under_roc(scored_df, "score", "label")
    assert auc == pytest.approx(statistics.mean(pair_scores))
    assert (
        prediction.area_under_roc(scored_df.filter("label"), "score", "label") is None
    )
