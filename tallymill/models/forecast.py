"""Forecast hourly payment counts per currency, as a baseline for detecting incomplete loads."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import HOUR_MS, add_millis
from tallymill.operators.groups import cross_join_currencies
from tallymill.operators.metrics import filter_payments, transaction_day
from tallymill.session import create_local_df
from tallymill.sources.scratch import materialize

# Payment count at which a currency's own seasonality and the pooled seasonality get equal weight.
PRIOR_PAYMENTS = 5_000
# A day's weight drops to a quarter at this age, or at this factor above or below the median volume.
QUARTER_WEIGHT_AGE_DAYS = 56
QUARTER_WEIGHT_FACTOR = 3

# Weights are scaled to integers so that their sums don't depend on row order.
_FULL_WEIGHT = 10**9


def volume_forecast(
    transactions: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual counts for every hour from ``start_date`` on, fitted on earlier data.

    The forecast is a currency's mean hourly count multiplied by day-of-week and hour-of-day factors.
    Factors of low-volume currencies are shrunk towards those pooled across all currencies. Every
    earlier day with payments is used, but old days and volume outliers are down-weighted.
    """
    day = F.col("day")
    hourly_counts = materialize(
        filter_payments(transactions)
        .groupBy(
            "currency_code",
            transaction_day().alias("day"),
            F.hour("transaction_dt").alias("hour"),
        )
        .count()
    )
    history = hourly_counts.filter(day < start_date)
    forecast_days = [
        (start_date + timedelta(offset), 0) for offset in range(horizon_days)
    ]
    days = _day_weights(history).union(
        create_local_df(
            hourly_counts.sparkSession, forecast_days, "day date, weight bigint"
        )
    )
    grid = (
        cross_join_currencies(days, history.select("currency_code"), "currency_code")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(hourly_counts, ["currency_code", "day", "hour"], "left")
        .withColumns({"actual_count": F.zeroifnull("count"), "weekday": F.weekday(day)})
        .withColumn(
            "weighted", F.col("weight").cast("decimal(10)") * F.col("actual_count")
        )
    )
    pooled_means = {
        f"all_by_{season_col}": _mean_by(season_col)
        for season_col in ["weekday", "hour"]
    }
    return (
        grid.withColumns(pooled_means)
        .withColumn(
            "overall",
            grid.agg(
                F.try_divide(F.sum("weighted").cast("double"), F.sum("weight"))
            ).scalar(),
        )
        .withColumn(
            "forecast_count",
            _mean_by("currency_code")
            * _seasonal_factor("weekday")
            * _seasonal_factor("hour"),
        )
        .filter(day >= start_date)
        .select(
            "currency_code",
            add_millis(day.cast("timestamp_ntz"), F.col("hour") * HOUR_MS).alias(
                "hour_start"
            ),
            "actual_count",
            "forecast_count",
        )
    )


def _day_weights(hourly_counts: DataFrame) -> DataFrame:
    """Compute a positive ``weight`` per day. The unpartitioned windows hold only one row per day.

    The typical volume is a median weighted by recency and the square root of each day's volume, so
    neither many near-empty days nor a single spike can dominate it.
    """
    day = F.col("day")
    total = F.col("total")
    global_window = Window.partitionBy()
    recency_weight = (
        1 + F.datediff(F.max(day).over(global_window), day) / QUARTER_WEIGHT_AGE_DAYS
    ) ** -2
    median_weight = F.col("freshness") * F.sqrt(total)
    is_upper_half = F.sum(median_weight).over(Window.orderBy(total)) * 2 >= F.sum(
        median_weight
    ).over(global_window)
    log_deviation = F.log(total / F.col("usual")) / math.log(QUARTER_WEIGHT_FACTOR)
    return (
        hourly_counts.groupBy(day)
        .agg(F.sum("count").alias("total"))
        .withColumn("freshness", recency_weight)
        .withColumn("upper_half", is_upper_half)
        .withColumn(
            "usual", F.min(F.when(F.col("upper_half"), total)).over(global_window)
        )
        .select(
            day,
            F.ceil(
                F.col("freshness") * (1 + log_deviation**4) ** -2 * _FULL_WEIGHT
            ).alias("weight"),
        )
    )


def _sum_by(column: str, *keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys)).cast("double")


def _mean_by(*keys: str) -> Column:
    return F.try_divide(_sum_by("weighted", *keys), _sum_by("weight", *keys))


def _seasonal_factor(season_col: str) -> Column:
    currency_factor = F.try_divide(
        _mean_by("currency_code", season_col), _mean_by("currency_code")
    )
    pooled_factor = F.try_divide(f"all_by_{season_col}", "overall")
    sample_size = _sum_by("weighted", "currency_code") / _FULL_WEIGHT
    currency_weight = sample_size / (sample_size + PRIOR_PAYMENTS)
    return F.coalesce(
        currency_weight * currency_factor + (1 - currency_weight) * pooled_factor,
        F.lit(1.0),
    )
