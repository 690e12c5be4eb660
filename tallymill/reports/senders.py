"""Sender reports: top senders, active senders, cohort retention and net flow per account."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.groups import fill_missing_days, top_n_per_group
from tallymill.operators.metrics import (
    MART_KEY_COLUMNS,
    account_daily_totals,
    eligible_transactions,
    filter_payments,
    transaction_day,
)
from tallymill.sources.scratch import materialize


def top_senders(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top senders by turnover per day and currency, with the currency's daily total."""
    account_totals = materialize(
        account_daily_totals(eligible_transactions(transactions))
    )
    currency_totals = account_totals.groupBy(MART_KEY_COLUMNS).agg(
        F.sum("amount_sum").alias("currency_amount_sum")
    )
    order_by = [F.desc("amount_sum"), "account_number_from"]
    top_accounts = top_n_per_group(
        account_totals, MART_KEY_COLUMNS, order_by, top_n, "sender_rank"
    )
    return top_accounts.join(currency_totals, MART_KEY_COLUMNS).select(
        *MART_KEY_COLUMNS,
        "sender_rank",
        "account_number_from",
        "amount_sum",
        "cnt_transactions",
        "currency_amount_sum",
    )


def rolling_active_senders(
    transactions: DataFrame,
    start_date: date,
    end_date: date,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Compute exact rolling distinct sender counts and new senders per currency and day in a date range.

    A sender is counted on its first active day in each window. Identifying that day requires only
    the gap since the sender's previous active day, so senders are aggregated by gap before rows
    are exploded across the days of the window.
    """
    sender_window = Window.partitionBy("currency_from", "account_number_from").orderBy(
        "date_update"
    )
    gap, age = F.col("gap"), F.col("age")

    def count_senders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    active_counts = [
        count_senders((age < days) & (gap.isNull() | (gap + age >= days))).alias(
            f"senders_{days}d"
        )
        for days in window_days
    ]
    daily = (
        eligible_transactions(transactions)
        .select(*MART_KEY_COLUMNS, "account_number_from")
        .distinct()
        .withColumn(
            "gap", F.datediff("date_update", F.lag("date_update").over(sender_window))
        )
        .groupBy(*MART_KEY_COLUMNS, "gap")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
        .groupBy(F.date_add("date_update", age).alias("date_update"), "currency_from")
        .agg(
            *active_counts,
            count_senders((age == 0) & gap.isNull()).alias("new_senders"),
        )
    )
    return (
        fill_missing_days(daily, "currency_from", "date_update", start_date, end_date)
        .filter(F.col("date_update").between(start_date, end_date))
        .select(*daily.columns)
    )


def sender_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by the week of the first payment."""
    cohort_activity = materialize(
        filter_payments(transactions)
        .select("account_number_from", F.trunc(transaction_day(), "week").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("account_number_from"))
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    return (
        cohort_activity.filter(F.col("week") == F.col("cohort_week"))
        .select("cohort_week", F.col("count").alias("cohort_size"))
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .withColumn("week", F.explode(weeks))
        .join(cohort_activity, ["cohort_week", "week"], "left")
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
            "cohort_size",
            F.zeroifnull("count").alias("active_senders"),
        )
        .withColumn("retention", F.col("active_senders") / F.col("cohort_size"))
    )


def account_net_flow(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow and the running net position per account, currency and active day."""

    def make_leg(account_column: str, amount_in: Column, amount_out: Column) -> Column:
        return F.struct(
            F.col(account_column).alias("account_number"),
            amount_in.alias("amount_in"),
            amount_out.alias("amount_out"),
        )

    amount = F.col("amount")
    zero = F.lit(0).cast("bigint")
    legs = F.array(
        make_leg("account_number_to", amount, zero),
        make_leg("account_number_from", zero, amount),
    )
    cumulative_window = Window.partitionBy("account_number", "currency_code").orderBy(
        "transaction_date"
    )
    return (
        filter_payments(transactions)
        .select(
            "currency_code", transaction_day().alias("transaction_date"), F.inline(legs)
        )
        .groupBy("account_number", "currency_code", "transaction_date")
        .agg(
            F.sum("amount_in").alias("amount_in"),
            F.sum("amount_out").alias("amount_out"),
        )
        .withColumn(
            "net_to_date",
            F.sum(F.col("amount_in") - F.col("amount_out")).over(cumulative_window),
        )
    )
