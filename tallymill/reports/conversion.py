"""Currency conversion audits and turnover recalculated with alternative exchange rates."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import BASE_CURRENCY, convert_and_round
from tallymill.operators.columns import union_all
from tallymill.operators.groups import cross_join_currencies
from tallymill.operators.metrics import (
    MART_KEY_COLUMNS,
    base_rates,
    daily_turnover,
    local_totals,
    compute_mart_metrics,
)


def conversion_audit(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the local total, exchange rate, and exact and rounded metrics for each mart row.

    The mart defaults missing rates to 1, so ``unconverted`` totals can't be identified from it alone.
    """
    is_unconverted = F.isnull("rate") & (F.col("currency_from") != BASE_CURRENCY)
    return compute_mart_metrics(local_totals(transactions), rates).select(
        *MART_KEY_COLUMNS,
        "amount_local",
        "rate",
        is_unconverted.alias("unconverted"),
        "amount_exact",
        "amount_total",
        "avg_exact",
        "avg_transactions_per_account",
    )


def convert_at_last_known_rate(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert daily turnover at the latest base rate as of that day, with no staleness limit."""
    quote = F.struct(F.col("date_update").alias("rate_date"), "rate").alias("quote")
    quotes = base_rates(rates).select(*MART_KEY_COLUMNS, quote)
    as_of_window = Window.partitionBy("currency_from").orderBy("date_update")
    return (
        union_all([daily_turnover(transactions), quotes])
        .withColumn("quote", F.max("quote").over(as_of_window))
        .where(F.isnotnull("amount_local"))
        .select(*MART_KEY_COLUMNS, "amount_local", "quote.*")
        .withColumn(
            "amount_total", convert_and_round(F.col("amount_local"), F.col("rate"))
        )
    )


def convert_to_all_bases(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert total daily turnover to every base currency in ``rates``."""
    quotes = rates.withColumnsRenamed(
        {"currency_code": "base_code", "currency_code_with": "currency_from"}
    )
    rate = F.col("currency_with_div")
    is_unconverted = rate.isNull() & (F.col("currency_from") != F.col("base_code"))
    return (
        cross_join_currencies(
            daily_turnover(transactions), rates.select("currency_code"), "base_code"
        )
        .join(quotes, [*MART_KEY_COLUMNS, "base_code"], "left")
        .groupBy("date_update", "base_code")
        .agg(
            F.sum(convert_and_round(F.col("amount_local"), rate)).alias("amount_total"),
            F.count_if(is_unconverted).alias("unconverted_currencies"),
            F.sum(is_unconverted.cast("int") * F.col("cnt_transactions")).alias(
                "unconverted_transactions"
            ),
        )
    )


def suspect_rate_exposure(
    transactions: DataFrame, rates: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return daily turnover where ``rate * reverse_rate`` differs from 1 by more than ``tolerance``."""
    reverse_rates = rates.select(
        "date_update",
        F.col("currency_code").alias("currency_code_with"),
        F.col("currency_code_with").alias("currency_code"),
        "currency_with_div",
    )
    suspect_rates = (
        base_rates(rates)
        .join(
            base_rates(reverse_rates).withColumnRenamed("rate", "reverse_rate"),
            MART_KEY_COLUMNS,
        )
        .where(F.col("currency_from") != BASE_CURRENCY)
        .where(F.abs(F.col("rate") * F.col("reverse_rate") - 1) > tolerance)
    )
    return suspect_rates.join(daily_turnover(transactions), MART_KEY_COLUMNS).select(
        *suspect_rates.columns,
        "cnt_transactions",
        "amount_local",
        convert_and_round(F.col("amount_local"), F.col("rate")).alias("amount_total"),
    )


def cross_rate_fill(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert daily turnover using the shortest path through that day's rates, if one exists."""
    is_base = F.col("currency_from") == BASE_CURRENCY
    codes = F.when(is_base, F.array("currency_from")).otherwise(F.col("codes"))
    rate = F.when(is_base, 1.0).otherwise(F.col("rate"))
    return (
        daily_turnover(transactions)
        .join(find_shortest_rate_paths(rates), MART_KEY_COLUMNS, "left")
        .select(
            *MART_KEY_COLUMNS,
            "amount_local",
            (F.array_size(codes) - 1).alias("hops"),
            F.array_join(codes.cast("array<string>"), ">").alias("route"),
            rate.alias("rate"),
            (F.col("amount_local") * rate).alias("amount_converted"),
        )
    )


def find_shortest_rate_paths(
    rates: DataFrame, base_currency: int = BASE_CURRENCY
) -> DataFrame:
    """Return the shortest path from the base (``codes`` and ``rate``) per day and reachable currency.

    Each day has at most one rate per currency pair, so its breadth-first search fits in one task.
    Codes are visited in ascending order, so ties in path length go to the lower currency code.
    """

    def find_daily_paths(pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency = defaultdict(list)
        for src, dst, rate in sorted(
            zip(pdf.currency_code, pdf.currency_code_with, pdf.currency_with_div)
        ):
            adjacency[src].append((dst, float(rate)))
        paths = {base_currency: ([base_currency], 1.0)}
        queue = [base_currency]
        for src in queue:
            codes, path_rate = paths[src]
            for dst, rate in adjacency[src]:
                if dst not in paths:
                    paths[dst] = [*codes, dst], path_rate * rate
                    queue.append(dst)
        return pd.DataFrame(
            (pdf.date_update[0], code, *path) for code, path in paths.items()
        )

    rates_by_day = rates.where(F.col("currency_with_div") > 0).groupBy("date_update")
    return rates_by_day.applyInPandas(
        find_daily_paths,
        "date_update date, currency_from long, codes array<long>, rate double",
    )
