"""Turnover reports: period rollups, trends, country and type breakdowns, and mart exclusions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import (
    EXACT_AMOUNT_TYPE,
    convert_amount,
    convert_and_round,
)
from tallymill.functions.times import period_starts
from tallymill.operators.columns import as_map
from tallymill.operators.groups import fill_missing_days
from tallymill.operators.metrics import (
    MART_KEY_COLUMNS,
    DONE,
    REVERSED,
    account_daily_totals,
    daily_turnover,
    eligible_transactions,
    with_base_rate,
    with_mart_key,
)
from tallymill.sources.scratch import materialize

PERIOD_KEY = ["grain", "period_start", "currency_from"]


def eligibility_funnel(transactions: DataFrame) -> DataFrame:
    """Count the rows excluded from the mart by each successive filter, per day and currency."""
    is_done = F.col("status") == DONE
    sender_eligible = F.col("account_number_from") > 0
    recipient_eligible = F.col("account_number_to") > 0
    return (
        with_mart_key(transactions)
        .groupBy(MART_KEY_COLUMNS)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(~is_done).alias("not_done"),
            F.count_if(is_done & ~sender_eligible).alias("technical_sender"),
            F.count_if(is_done & sender_eligible & ~recipient_eligible).alias(
                "technical_recipient"
            ),
            F.count_if(is_done & sender_eligible & recipient_eligible).alias(
                "eligible_rows"
            ),
            F.count_if(~is_done & F.col("status").rlike(rf"(?i)\A *{DONE} *\z")).alias(
                "misspelt_done"
            ),
        )
    )


def expand_to_periods(daily: DataFrame) -> DataFrame:
    """Explode each row to day, week and month grains, for its own currency and all currencies (null)."""
    currencies = F.explode(F.array("currency_from", F.lit(None)))
    periods = F.explode(as_map(period_starts(F.col("date_update")))).alias(
        "grain", "period_start"
    )
    return daily.select("*", periods).withColumn("currency_from", currencies)


def period_metrics(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute turnover, payment counts and exact distinct senders by day, week and month.

    Turnover is the sum of the rounded daily totals, so it reconciles with the mart. A sender is counted
    at its first appearance in a period, which makes sender counts additive across days and currencies.
    """
    day = F.col("date_update")

    def count_first_appearances(last_seen_column: str) -> Column:
        last_seen = F.col(last_seen_column)
        starts = period_starts(day)
        return as_map(
            {
                grain: F.count_if(last_seen.isNull() | (last_seen < start))
                for grain, start in starts.items()
            }
        )

    def get_previous_active_day(*keys: str) -> Column:
        return F.lag(day).over(
            Window.partitionBy("account_number_from", *keys).orderBy(MART_KEY_COLUMNS)
        )

    daily = (
        account_daily_totals(eligible_transactions(transactions))
        .withColumn("seen", get_previous_active_day())
        .withColumn("seen_in_currency", get_previous_active_day("currency_from"))
        .groupBy(MART_KEY_COLUMNS)
        .agg(
            F.sum("amount_sum").alias("amount_local"),
            F.sum("cnt_transactions").alias("cnt_transactions"),
            count_first_appearances("seen").alias("new"),
            count_first_appearances("seen_in_currency").alias("new_in_currency"),
        )
    )
    new_senders = F.nvl2("currency_from", "new_in_currency", "new")[F.col("grain")]
    return (
        expand_to_periods(_with_amount_total(daily, rates))
        .groupBy(PERIOD_KEY)
        .agg(
            F.sum("amount_total").alias("amount_total"),
            F.sum("cnt_transactions").alias("cnt_transactions"),
            F.sum(new_senders).alias("cnt_senders"),
        )
        .withColumn("avg_per_sender", F.col("cnt_transactions") / F.col("cnt_senders"))
    )


def turnover_trend(
    transactions: DataFrame, rates: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute turnover, day-over-day change and rolling sums per currency for every day in a date range.

    Days before ``start_date`` still contribute to the change and the sums.
    """
    daily = _with_amount_total(daily_turnover(transactions), rates).select(
        *MART_KEY_COLUMNS, "amount_total"
    )
    currency_window = Window.partitionBy("currency_from").orderBy(
        F.unix_date("date_update")
    )

    def sum_turnover(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("amount_total").over(
                currency_window.rangeBetween(start_offset, end_offset)
            )
        )

    return (
        fill_missing_days(daily, "currency_from", "date_update", start_date, end_date)
        .select(
            *daily.columns,
            (F.col("amount_total") - sum_turnover(-1, -1)).alias("day_change"),
            sum_turnover(-6, 0).alias("total_7d"),
            sum_turnover(Window.unboundedPreceding, 0).alias("total_to_date"),
        )
        .filter(F.col("date_update").between(start_date, end_date))
    )


def country_type_breakdown(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute unrounded converted turnover and senders by country and type, with subtotals and a grand total."""
    dimensions = ["country", "transaction_type"]
    grouping_label = F.lit(["country_type", "country", "type", "all"])[F.grouping_id()]
    return (
        with_base_rate(eligible_transactions(transactions), rates)
        .groupBy(*dimensions, "account_number_from")
        .agg(
            F.sum(convert_amount(F.col("amount"), F.col("rate"))).alias("amount"),
            F.count("*").alias("rows"),
        )
        .cube(*dimensions)
        .agg(
            grouping_label.alias("breakdown"),
            F.sum("amount").cast(EXACT_AMOUNT_TYPE).alias("amount_converted"),
            F.sum("rows").alias("cnt_transactions"),
            F.count_distinct("account_number_from").alias("cnt_senders"),
        )
        .select(
            "breakdown",
            *dimensions,
            "amount_converted",
            "cnt_transactions",
            "cnt_senders",
        )
    )


def reversal_exposure(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each mart total alongside the total net of later reversals.

    The mart counts a payment on the day it completes and never adjusts for reversals.
    """
    reversals = (
        transactions.filter(F.col("status") == REVERSED)
        .groupBy("operation_id")
        .agg(F.max("transaction_dt").alias("reversed_dt"))
    )
    is_reversed = F.coalesce(
        F.col("reversed_dt") >= F.col("transaction_dt"), F.lit(False)
    )
    daily = (
        eligible_transactions(transactions)
        .join(materialize(reversals), "operation_id", "left")
        .groupBy(MART_KEY_COLUMNS)
        .agg(
            F.count("*").alias("cnt_transactions"),
            F.count_if(is_reversed).alias("cnt_reversed"),
            F.sum("amount").alias("amount_local"),
            F.sum(F.when(is_reversed, 0).otherwise(F.col("amount"))).alias(
                "standing_local"
            ),
        )
    )
    return _with_amount_total(daily, rates).select(
        *MART_KEY_COLUMNS,
        "cnt_transactions",
        "cnt_reversed",
        "amount_total",
        convert_and_round(F.col("standing_local"), F.col("rate")).alias(
            "amount_standing"
        ),
    )


def _with_amount_total(daily: DataFrame, rates: DataFrame) -> DataFrame:
    total = convert_and_round(F.col("amount_local"), F.col("rate"))
    return with_base_rate(daily, rates).withColumn("amount_total", total)
