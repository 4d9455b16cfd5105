"""Predict stay length and cancellation probability for new arrivals.

Both use the same additive model: a global mean, effects for the hour and weekday of arrival, and a
per-entity effect. The per-entity parameters are too many for one machine, so the model is fitted
with aggregations and applied with a join.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventstate.functions.times import hours_between, timestamp_lit
from eventstate.model import ARRIVE, VISIT_KEY
from eventstate.operators.cancellations import mark_cancelled
from eventstate.operators.joins import lookup_join
from eventstate.operators.stays import completed_stays
from eventstate.sources.scratch import Staged

log = logging.getLogger(__name__)

# Regularization pseudo-counts: effects shrink towards zero as if this many average examples were
# added. One stay length is a strong signal for its entity; one uncancelled scan is a very weak one.
CALENDAR_PRIOR = 30.0
STAY_PRIOR = 0.5
CANCELLATION_PRIOR = 25.0

SCORE_DECIMALS = 4

# Targets are summed as integer multiples of this step, so sums do not depend on row order.
_FIXED_POINT_STEP = 2.0**-16


@dataclass(frozen=True)
class CalendarEffects:
    """The time-only part of the model: a global mean plus hour and weekday effects."""

    level: float
    by_hour: Sequence[float]
    by_weekday: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> CalendarEffects:
        """Fit ``target`` against ``at`` using aggregates for the 168 hours of the week."""
        buckets = sorted(
            train_df.groupBy(
                F.hour("at").alias("hour"), F.weekday("at").alias("weekday")
            )
            .agg(
                F.count("*").alias("examples"),
                _fixed_point_sum(F.col("target")).alias("total"),
            )
            .collect()
        )
        mean = sum(row.total for row in buckets) / max(
            sum(row.examples for row in buckets), 1
        )
        by_hour = _fit_regularized_effects(buckets, "hour", 24, lambda row: mean)
        by_weekday = _fit_regularized_effects(
            buckets, "weekday", 7, lambda row: mean + by_hour[row.hour]
        )
        return cls(mean, by_hour, by_weekday)

    def expected(self, time_col: str) -> Column:
        hour_effect = F.get(F.lit(list(self.by_hour)), F.hour(time_col))
        return (
            hour_effect
            + F.get(F.lit(list(self.by_weekday)), F.weekday(time_col))
            + self.level
        )


@dataclass(frozen=True)
class EffectsModel:
    """An additive model combining calendar effects with a table of per-entity effects."""

    calendar: CalendarEffects
    entity_effects: Staged

    @classmethod
    def fit(cls, train_df: DataFrame, entity_prior: float) -> EffectsModel:
        """Fit the model on a DataFrame with ``entity_id``, ``at`` and ``target`` columns."""
        calendar = CalendarEffects.fit(train_df)
        residual_sum = _fixed_point_sum(F.col("target") - calendar.expected("at"))
        effect = residual_sum / (F.count("*") + entity_prior)
        return cls(
            calendar, Staged(train_df.groupBy("entity_id").agg(effect.alias("effect")))
        )

    def predict(
        self, df: DataFrame, time_col: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``prediction`` column. Unseen entities fall back to the calendar prediction.

        If ``df`` is expensive to compute, pass ``like`` as a proxy table for detecting hot keys.
        """
        effects = self.entity_effects
        joined_df = lookup_join(
            df, effects.rows, ["entity_id"], "left", effects.size, like
        )
        prediction = self.calendar.expected(time_col) + F.coalesce("effect", F.lit(0.0))
        return joined_df.withColumn("prediction", prediction).drop("effect")


@dataclass(frozen=True)
class Backtest:
    """Backtest results: predictions with actual outcomes, and evaluation metrics."""

    scored: DataFrame
    metrics: dict[str, float | None]


def backtest_stay_length(events: DataFrame, cutoff: datetime) -> Backtest:
    """Train on events before ``cutoff`` and predict the length in hours of stays from then on.

    The metric is mean absolute error on ln(1 + hours). The baseline predicts the training median.
    """
    hours = hours_between(F.col("arrival_ts"), F.col("departure_ts"))
    train_df, test_df = _train_test_split(events, cutoff)
    examples = completed_stays(train_df).select(
        "entity_id", F.col("arrival_ts").alias("at"), F.log1p(hours).alias("target")
    )
    with Staged(examples) as training:
        model = EffectsModel.fit(training.rows, STAY_PRIOR)
        median = training.rows.agg(F.percentile_approx("target", 0.5)).first()[0]
    predictions = model.predict(
        completed_stays(test_df), "arrival_ts", like=test_df
    ).select(
        *VISIT_KEY,
        "arrival_ts",
        hours.alias("actual_hours"),
        F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted_hours"),
    )
    scored_df = Staged(predictions).rows
    log_actual = F.log1p("actual_hours")
    metrics_df = scored_df.agg(
        F.avg(F.abs(log_actual - F.log1p("predicted_hours"))).alias("model_error"),
        F.avg(F.abs(log_actual - median)).alias("baseline_error"),
    )
    return _report_backtest("Stay length", scored_df, metrics_df.first().asDict())


def backtest_arrival_cancellation(events: DataFrame, cutoff: datetime) -> Backtest:
    """Train on events before ``cutoff`` and score arrivals from then on for cancellation."""
    train_df, test_df = _train_test_split(events, cutoff)
    examples = mark_cancelled(train_df, [ARRIVE]).selectExpr(
        "entity_id", "event_ts AS at", "double(was_cancelled) AS target"
    )
    with Staged(examples) as training:
        model = EffectsModel.fit(training.rows, CANCELLATION_PRIOR)
    predictions = model.predict(
        mark_cancelled(test_df, [ARRIVE]), "event_ts", like=test_df
    )
    score = _clip_probability(F.col("prediction")).alias("cancel_score")
    scored_df = Staged(
        predictions.select(*VISIT_KEY, "event_ts", "was_cancelled", score)
    ).rows
    auc = area_under_roc(scored_df, "cancel_score", "was_cancelled")
    return _report_backtest("Arrival cancellation", scored_df, {"area_under_roc": auc})


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half.

    Scores are clipped to [0, 1] and rounded to ``SCORE_DECIMALS`` places, which bounds the size of
    the histogram collected to the driver. Returns ``None`` unless both classes are present.
    """
    histogram = df.groupBy(
        F.round(_clip_probability(F.col(score_col)), SCORE_DECIMALS)
    ).agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _clip_probability(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))


def _train_test_split(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split events into a training set (before ``cutoff``) and a test set (at or after it).

    Cancellations only affect earlier events and a completed stay ends after it starts, so the test
    set alone determines the outcome of any arrival at or after ``cutoff``.
    """
    is_train = F.col("event_ts") < timestamp_lit(cutoff)
    return events.filter(is_train), events.filter(~is_train)


def _fixed_point_sum(value: Column) -> Column:
    return F.sum(F.rint(value / _FIXED_POINT_STEP).cast("bigint")) * _FIXED_POINT_STEP


def _fit_regularized_effects(
    buckets: Sequence[Row],
    factor: str,
    num_levels: int,
    baseline_fn: Callable[[Row], float],
) -> list[float]:
    residuals = defaultdict(float)
    weights = defaultdict(float)
    for row in buckets:
        residuals[row[factor]] += row.total - row.examples * baseline_fn(row)
        weights[row[factor]] += row.examples
    return [
        residuals[level] / (weights[level] + CALENDAR_PRIOR)
        for level in range(num_levels)
    ]


def _report_backtest(
    name: str, scored_df: DataFrame, metrics: dict[str, float | None]
) -> Backtest:
    log.info("%s: %s", name, metrics)
    return Backtest(scored_df, metrics)
