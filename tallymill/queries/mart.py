"""Queries for the mart and its intermediate transformations over a dataset's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import metrics
from tallymill.operators.metrics import MART_KEY_COLUMNS
from tallymill.queries.sql_parts import BASE_RATES, MART_METRICS, PAYMENTS
from tallymill.schemas import MART
from tallymill.sources.dataset import Dataset

_PAYMENT = [
    "operation_id",
    "transaction_dt",
    *MART_KEY_COLUMNS,
    "account_number_from",
    "amount",
]


def global_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute converted turnover, payment counts and sender activity per day and currency."""
    data = Dataset(spark, sf_dir)
    return metrics.global_metrics(data.transactions, data.rates)


GLOBAL_METRICS_SQL = (
    f"WITH {MART_METRICS} SELECT {', '.join(MART.columns)} FROM figures"
)


def eligible_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions eligible for the mart, with their mart key columns."""
    return metrics.eligible_transactions(Dataset(spark, sf_dir).transactions).select(
        _PAYMENT
    )


ELIGIBLE_TRANSACTIONS_SQL = (
    f"WITH {PAYMENTS} SELECT {', '.join(_PAYMENT)} FROM payments"
)


def currency_txn_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return eligible transactions with the total transaction count for their day and currency."""
    counted_df = metrics.currency_txn_count(eligible_transactions(spark, sf_dir))
    return counted_df.select(*_PAYMENT, "total_currency_transactions")


CURRENCY_TXN_COUNT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY date_update, currency_from) AS total_currency_transactions
FROM ({ELIGIBLE_TRANSACTIONS_SQL})"""


def account_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate payment amounts and counts by sender, day and currency."""
    return metrics.account_daily_totals(eligible_transactions(spark, sf_dir))


ACCOUNT_DAILY_TOTALS_SQL = f"""
WITH {PAYMENTS}
SELECT date_update, currency_from, account_number_from,
       sum(amount)::BIGINT AS amount_sum, count(*) AS cnt_transactions
FROM payments GROUP BY ALL"""


def currency_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate metrics by day and currency, before conversion or rounding."""
    return metrics.currency_daily_totals(account_daily_totals(spark, sf_dir))


CURRENCY_DAILY_TOTALS_SQL = f"""
WITH {MART_METRICS}
SELECT date_update, currency_from, amount_local, cnt_transactions, cnt_accounts_make_transactions,
       avg_exact
FROM figures"""


def base_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each base rate with the number of payments it applies to."""
    data = Dataset(spark, sf_dir)
    payment_counts_df = metrics.daily_turnover(data.transactions).drop("amount_local")
    return (
        metrics.base_rates(data.rates)
        .join(payment_counts_df, MART_KEY_COLUMNS, "left")
        .fillna(0)
    )


BASE_RATES_SQL = f"""
WITH {PAYMENTS}, {BASE_RATES}
SELECT date_update, currency_from, rate, count(operation_id) AS cnt_transactions
FROM base_rates LEFT JOIN payments USING (date_update, currency_from) GROUP BY ALL"""


def rate_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join local turnover per day and currency to its base rate, leaving missing rates null."""
    data = Dataset(spark, sf_dir)
    return metrics.with_base_rate(metrics.daily_turnover(data.transactions), data.rates)


RATE_LOOKUP_SQL = f"""
WITH {MART_METRICS}
SELECT date_update, currency_from, amount_local, cnt_transactions, rate FROM figures"""


def convert_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert turnover per day and currency at the base rate, without rounding."""
    data = Dataset(spark, sf_dir)
    turnover_df = metrics.daily_turnover(data.transactions).drop("cnt_transactions")
    return metrics.convert_totals(turnover_df, data.rates)


CONVERT_AMOUNT_SQL = f"""
WITH {MART_METRICS}
SELECT date_update, currency_from, amount_local, rate, amount_exact FROM figures"""


def integer_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return converted turnover and average transactions per account, before and after rounding."""
    metrics_df = metrics.compute_mart_metrics(
        currency_daily_totals(spark, sf_dir), Dataset(spark, sf_dir).rates
    )
    return metrics_df.select(
        *MART_KEY_COLUMNS,
        "amount_exact",
        "amount_total",
        "avg_exact",
        "avg_transactions_per_account",
    )


INTEGER_METRICS_SQL = f"""
WITH {MART_METRICS}
SELECT date_update, currency_from, amount_exact, amount_total, avg_exact, avg_transactions_per_account
FROM figures"""
