"""Approximate reports built on mergeable, bounded-size sketches to minimize shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import as_map
from tallymill.operators.groups import cross_join_currencies, top_n_per_group
from tallymill.operators.metrics import (
    MART_KEY_COLUMNS,
    eligible_transactions,
    filter_payments,
)
from tallymill.reports.turnover import PERIOD_KEY, expand_to_periods
from tallymill.schemas import Field, TableSpec, bigints
from tallymill.sources.scratch import materialize

# 2^14 HyperLogLog registers: 16 KB and a standard error of 0.8%.
HLL_BITS = 14
# 2^16 theta sketch entries: 512 KB and a standard error of 0.4%.
THETA_BITS = 16
# A KLL sketch of this size has a maximum rank error of about 0.04%.
KLL_SIZE = 8192

SENDER_SKETCHES = TableSpec(
    name="sender_sketches",
    fields=(
        Field("date_update", "date"),
        *bigints("currency_from", "cnt_transactions"),
        Field("senders", "binary"),
    ),
    time_column="date_update",
    day_column="date_update",
    key=tuple(MART_KEY_COLUMNS),
    small_days=True,
)


def daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Build an HLL sketch of senders per day and currency, to be stored as ``SENDER_SKETCHES``."""
    return (
        eligible_transactions(transactions)
        .groupBy(MART_KEY_COLUMNS)
        .agg(
            F.count("*").alias("cnt_transactions"),
            F.hll_sketch_agg("account_number_from", HLL_BITS).alias("senders"),
        )
    )


def active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders by day, week and month using only the daily sketches."""
    return (
        expand_to_periods(sketches)
        .groupBy(PERIOD_KEY)
        .agg(
            F.sum("cnt_transactions").alias("cnt_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders_estimate"),
        )
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate payment amount quantiles per currency and transaction type.

    The sketch stores 64-bit integers, so each estimate is an actual input amount, even for large values.
    """
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("amount", KLL_SIZE),
        F.lit([pct / 100 for pct in percentiles]),
    )
    return (
        filter_payments(transactions)
        .groupBy("currency_code", "transaction_type")
        .agg(F.count("*").alias("cnt_transactions"), quantiles.alias("amounts"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts")).alias(
                "pct", "amount_estimate"
            ),
        )
        .select(
            "currency_code",
            "transaction_type",
            "pct",
            "cnt_transactions",
            "amount_estimate",
        )
    )


def heavy_accounts(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top sender and recipient accounts by payment count in each currency.

    The counts are exact. A frequent-items sketch would return no accounts for a currency whose
    traffic is evenly distributed.
    """
    payments = filter_payments(transactions)
    accounts_by_role = as_map(
        {
            "sender": F.col("account_number_from"),
            "recipient": F.col("account_number_to"),
        }
    )
    counts = (
        payments.select(
            "currency_code", F.explode(accounts_by_role).alias("side", "account_number")
        )
        .groupBy("currency_code", "side", "account_number")
        .agg(F.count("*").alias("rows_estimate"))
    )
    group_keys = ["currency_code", "side"]
    order_by = [F.desc("rows_estimate"), "account_number"]
    return (
        top_n_per_group(counts, group_keys, order_by, top_n, "place")
        .join(
            counts.groupBy(group_keys).agg(
                F.sum("rows_estimate").alias("currency_rows")
            ),
            group_keys,
        )
        .select(
            "currency_code",
            "side",
            "place",
            "account_number",
            "rows_estimate",
            "currency_rows",
        )
    )


def currency_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of senders for each currency pair."""
    sketches = materialize(
        filter_payments(transactions)
        .groupBy("currency_code")
        .agg(F.theta_sketch_agg("account_number_from", THETA_BITS).alias("senders"))
    )
    currencies = sketches.select(F.col("currency_code").alias("currency_a"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("senders_a", "senders_b", THETA_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("senders_a", "senders_b")
    )
    return (
        cross_join_currencies(currencies, currencies, "currency_b")
        .filter(F.col("currency_a") < F.col("currency_b"))
        .join(sketches.toDF("currency_a", "senders_a"), "currency_a")
        .join(sketches.toDF("currency_b", "senders_b"), "currency_b")
        .select(
            "currency_a",
            "currency_b",
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("both_estimate"),
        )
    )
