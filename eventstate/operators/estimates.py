"""Cheap estimates for planning refreshes, using fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import hours_between, seconds_between, week_start
from eventstate.model import STORED_STATE
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import ACTION, UNCHANGED, classify_changes
from eventstate.operators.state import latest_state
from eventstate.operators.stays import completed_stays

PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 256
_HASH_RANGE = 1 << 52


def estimate_changed_entities(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct entities for each day with events and for its trailing ``window_days``."""
    daily_sketches = events.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("entity_id", _SKETCH_BITS).alias("sketch"),
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    windows = exploded.groupBy(F.date_add("day", "age").alias("event_day")).agg(
        F.expr("max(events) FILTER (WHERE age = 0) AS event_count"),
        F.expr(
            "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_entities"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_entities"),
    )
    return windows.filter("event_count IS NOT NULL")


def estimate_load_delay_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate percentiles of the event-to-load delay in seconds, per event type."""
    delay = seconds_between(F.col("event_ts"), F.col("loaded_ts"))
    return _approx_quantiles(ledger, "event_type_id", delay, "event_count", "seconds")


def estimate_stay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of completed stay duration in hours, per arrival week."""
    stays = completed_stays(events).withColumn(
        "week_start", week_start(F.col("arrival_ts"))
    )
    duration = hours_between(F.col("arrival_ts"), F.col("departure_ts"))
    return _approx_quantiles(stays, "week_start", duration, "stay_count", "hours")


def _approx_quantiles(
    df: DataFrame, group_col: str, value: Column, count_col: str, unit: str
) -> DataFrame:
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = df.groupBy(group_col).agg(
        F.count("*").alias(count_col),
        F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias("q"),
    )
    quantile_exprs = (
        f"q[{i}] AS p{percentile}_{unit}" for i, percentile in enumerate(PERCENTILES)
    )
    return quantiles.selectExpr(group_col, count_col, *quantile_exprs)


def find_hot_entities(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all entities with at least ``min_share`` of the events, and none below half of that.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the rows, here under
    a quarter of ``min_share``. Partial sketches are merged in two stages so that no single task
    receives them all.
    """
    num_counters = round(20 / min_share)
    partial_sketches = events.groupBy(
        (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger")
    ).agg(
        F.expr(f"approx_top_k_accumulate(entity_id, {num_counters}) AS sketch"),
        F.count("*").alias("events"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit(0).alias("whole")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("events").alias("total_events"),
    )
    top_entities = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (entity_id, estimated_events)",
        "total_events",
    )
    return top_entities.filter(
        F.col("estimated_events") >= F.col("total_events") * (0.75 * min_share)
    )


def estimate_drift_rate(
    target: DataFrame, events: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Return one row with the target's row count and its estimated share of incorrect rows.

    About ``sample_size`` rows are sampled by entity id hash, so the sample is deterministic. At the
    default size the standard error is at most 0.0036.
    """
    row_count = target.count()
    cutoff = _HASH_RANGE * min(1.0, sample_size / max(row_count, 1))
    sample = target.filter(F.pmod(F.xxhash64("entity_id"), F.lit(_HASH_RANGE)) < cutoff)
    expected_states = KeySet.counted(sample.select("entity_id")).restrict(
        events, latest_state
    )
    is_mismatch = (F.col(ACTION) != UNCHANGED).cast("double")
    return classify_changes(sample, expected_states, STORED_STATE).agg(
        F.lit(row_count).cast("bigint").alias("stored_rows"),
        F.avg(is_mismatch).alias("wrong_share"),
    )
