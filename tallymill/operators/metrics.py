"""Data mart metrics: converted turnover and sender activity per day and currency.

Every step includes the day in its keys, so a single day and the full history use the same query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import BASE_CURRENCY, convert_amount, round_to_integer
from tallymill.schemas import MART
from tallymill.sources.scratch import materialize

QUEUED = "queued"
DONE = "done"
BLOCKED = "blocked"
REVERSED = "reversed"
FINAL_STATUSES = (DONE, BLOCKED)

MART_KEY_COLUMNS = list(MART.key)


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Keep completed transactions between customers. Account numbers of zero or less are technical accounts."""
    return transactions.filter(
        (F.col("status") == DONE)
        & (F.col("account_number_from") > 0)
        & (F.col("account_number_to") > 0)
    )


def transaction_day() -> Column:
    return F.col("transaction_dt").cast("date")


def with_mart_key(transactions: DataFrame) -> DataFrame:
    """Add the mart key columns, ``date_update`` and ``currency_from``."""
    return transactions.withColumns(
        {"date_update": transaction_day(), "currency_from": F.col("currency_code")}
    )


def eligible_transactions(transactions: DataFrame) -> DataFrame:
    """Return completed customer payments with the mart key columns added."""
    return with_mart_key(filter_payments(transactions))


def base_rates(rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Return the ``rate`` per day and currency that amounts are multiplied by to convert them to ``base``."""
    return rates.filter(F.col("currency_code") == base).select(
        "date_update",
        F.col("currency_code_with").alias("currency_from"),
        F.col("currency_with_div").alias("rate"),
    )


def currency_txn_count(payments: DataFrame) -> DataFrame:
    """Add the transaction count for each row's day and currency.

    A window would send a whole currency through one task. The counts are materialized instead, so
    Spark knows their size and can broadcast them without shuffling the payments.
    """
    counts = payments.groupBy(MART_KEY_COLUMNS).agg(
        F.count("*").alias("total_currency_transactions")
    )
    return payments.join(materialize(counts), MART_KEY_COLUMNS)


def account_daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate ``amount_sum`` and ``cnt_transactions`` per sender, day and currency."""
    return payments.groupBy(*MART_KEY_COLUMNS, "account_number_from").agg(
        F.sum("amount").alias("amount_sum"), F.count("*").alias("cnt_transactions")
    )


def currency_daily_totals(
    account_totals: DataFrame, senders: Column | None = None
) -> DataFrame:
    """Roll up sender totals by day and currency, without currency conversion or rounding.

    With one row per sender in ``account_totals``, the row count is the exact distinct sender count.
    If a sender can have several rows, pass the aggregate that counts senders as ``senders``.
    """
    return (
        account_totals.groupBy(MART_KEY_COLUMNS)
        .agg(
            F.sum("amount_sum").alias("amount_local"),
            F.sum("cnt_transactions").alias("cnt_transactions"),
            (F.count("*") if senders is None else senders).alias(
                "cnt_accounts_make_transactions"
            ),
        )
        .withColumn(
            "avg_exact",
            F.try_divide("cnt_transactions", "cnt_accounts_make_transactions"),
        )
    )


def daily_turnover(transactions: DataFrame) -> DataFrame:
    """Aggregate ``amount_local`` and ``cnt_transactions`` per day and currency.

    Without sender counts, only one row per day, currency and task is shuffled.
    """
    return (
        eligible_transactions(transactions)
        .groupBy(MART_KEY_COLUMNS)
        .agg(
            F.sum("amount").alias("amount_local"),
            F.count("*").alias("cnt_transactions"),
        )
    )


def with_base_rate(
    df: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY
) -> DataFrame:
    """Add the base ``rate`` for each row's day and currency, or null if it is missing."""
    return df.join(base_rates(rates, base), MART_KEY_COLUMNS, "left")


def convert_totals(
    totals: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY
) -> DataFrame:
    """Add ``rate`` and ``amount_exact``, which is ``amount_local`` converted to ``base`` without rounding."""
    exact_amount = convert_amount(F.col("amount_local"), F.col("rate"))
    return with_base_rate(totals, rates, base).withColumn("amount_exact", exact_amount)


def with_integer_metrics(converted_totals: DataFrame) -> DataFrame:
    """Add the two metrics that the mart stores as integers, each rounded once."""
    return converted_totals.withColumns(
        {
            "amount_total": round_to_integer(F.col("amount_exact")),
            "avg_transactions_per_account": round_to_integer(F.col("avg_exact")),
        }
    )


def compute_mart_metrics(
    totals: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY
) -> DataFrame:
    """Build mart rows from ``currency_daily_totals`` output, keeping the unrounded metrics as well."""
    return with_integer_metrics(convert_totals(totals, rates, base))


def local_totals(transactions: DataFrame) -> DataFrame:
    """Compute ``currency_daily_totals`` directly from transactions."""
    return currency_daily_totals(
        account_daily_totals(eligible_transactions(transactions))
    )


def global_metrics(
    transactions: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY
) -> DataFrame:
    """Build the mart rows for every day in ``transactions``."""
    return compute_mart_metrics(local_totals(transactions), rates, base).select(
        *MART.columns
    )
