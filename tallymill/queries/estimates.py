"""Approximate aggregations and ML models over a dataset's history. Predictions use held-out days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models import behaviour, forecast
from tallymill.models.blocking import BlockingModel, label_operations
from tallymill.models.segments import SegmentModel, sender_profiles
from tallymill.models.settlement import SettlementModel, settled_operations
from tallymill.queries.setup import create_temp_store
from tallymill.reports import sketches
from tallymill.sources.dataset import Dataset
from tallymill.sources.scratch import Scratch, materialize

FIRST_SCORED_DAY = date(2022, 10, 25)
FIRST_FORECAST_DAY = date(2022, 10, 26)


def approx_active_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sender sketch per day and currency, and use them to estimate distinct senders per period."""
    sketch_table = create_temp_store(spark).table(sketches.SENDER_SKETCHES)
    sketch_table.replace_all(
        sketches.daily_sender_sketches(Dataset(spark, sf_dir).transactions)
    )
    return sketches.active_senders(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per currency and transaction type."""
    return sketches.amount_quantiles(Dataset(spark, sf_dir).transactions)


def approx_heavy_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the top ten sender and recipient accounts (heavy hitters) per currency."""
    return sketches.heavy_accounts(Dataset(spark, sf_dir).transactions)


def approx_currency_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of currencies."""
    return sketches.currency_overlap(Dataset(spark, sf_dir).transactions)


def blocked_operation_model(
    spark: SparkSession, sf_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the blocking model, then score operations that start after the training period."""
    labelled_df = materialize(
        label_operations(Dataset(spark, sf_dir).transactions, FIRST_SCORED_DAY)
    )
    model = BlockingModel.train(labelled_df, model_dir or Scratch(spark).new_path())
    predictions_df = model.score(
        labelled_df.filter(F.col("transaction_dt") >= FIRST_SCORED_DAY)
    )
    return predictions_df.select("operation_id", "was_blocked", "blocked_probability")


def settlement_time_model(
    spark: SparkSession, sf_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the settlement time model, then score operations queued after the training period."""
    settled_df = materialize(settled_operations(Dataset(spark, sf_dir).transactions))
    train_df = settled_df.filter(F.col("done_dt") < FIRST_SCORED_DAY)
    model = SettlementModel.train(train_df, model_dir or Scratch(spark).new_path())
    predictions_df = model.predict(
        settled_df.filter(F.col("transaction_dt") >= FIRST_SCORED_DAY)
    )
    return predictions_df.select("operation_id", "actual_ms", "predicted_ms")


def volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly payment counts per currency for the schedule's last week."""
    return forecast.volume_forecast(
        Dataset(spark, sf_dir).transactions, FIRST_FORECAST_DAY
    )


def sender_segments(
    spark: SparkSession, sf_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the segmentation model, then assign each sender to one of five segments."""
    data = Dataset(spark, sf_dir)
    profiles_df = materialize(sender_profiles(data.transactions, data.rates))
    return SegmentModel.train(
        profiles_df, model_dir or Scratch(spark).new_path()
    ).assign(profiles_df)


def unusual_account_behaviour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each day's senders by deviation from their baseline behaviour."""
    return behaviour.unusual_account_days(Dataset(spark, sf_dir).transactions)


def takeover_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the most recent week's account-days by takeover risk, alongside their payment disputes."""
    data = Dataset(spark, sf_dir)
    return behaviour.takeover_review(
        data.transactions,
        data.read("recent_transactions"),
        data.read("payment_disputes"),
    )
