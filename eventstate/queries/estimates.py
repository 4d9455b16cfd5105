"""Approximate queries and predictions, tested against error bounds rather than exact results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import LEDGER, STORED_STATE
from eventstate.operators import estimates, prediction
from eventstate.sources.tables import read_table

TRAINING_END = datetime(2024, 5, 1)


def approx_changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per day and within 5%, how many entities daily and weekly refreshes process."""
    return estimates.estimate_changed_entities(read_table(spark, data_dir, LEDGER))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load delay percentiles per event type, for sizing the lookback window."""
    return estimates.estimate_load_delay_quantiles(read_table(spark, data_dir, LEDGER))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay percentiles per arrival week."""
    return estimates.estimate_stay_quantiles(read_table(spark, data_dir, LEDGER))


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot entities with at least 0.2% of all events, whose histories dominate refresh cost."""
    return estimates.find_hot_entities(read_table(spark, data_dir, LEDGER))


def approx_drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of incorrect stored rows within 0.02, to see if a full merge is due."""
    stored_df = read_table(spark, data_dir, STORED_STATE)
    return estimates.estimate_drift_rate(stored_df, read_table(spark, data_dir, LEDGER))


def predict_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hours for stays from May onward, and log the error metrics."""
    return prediction.backtest_stay_length(
        read_table(spark, data_dir, LEDGER), TRAINING_END
    ).scored


def predict_arrival_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability of each arrival from May onward, and log the ROC AUC."""
    ledger_df = read_table(spark, data_dir, LEDGER)
    return prediction.backtest_arrival_cancellation(ledger_df, TRAINING_END).scored
