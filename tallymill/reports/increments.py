"""Dry-run reports on the effects of merging an increment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import convert_and_round
from tallymill.operators.columns import union_all
from tallymill.operators.layout import on_days, count_rows_per_day
from tallymill.operators.metrics import MART_KEY_COLUMNS, daily_turnover, with_base_rate
from tallymill.operators.skew import prefilter_by_join_keys
from tallymill.operators.upsert import (
    DuplicateKeyError,
    deduplicate_increment,
    pack_new_values,
    upsert,
)
from tallymill.schemas import RATES, TRANSACTIONS, TableSpec
from tallymill.sources.scratch import materialize


def find_duplicate_keys(
    increment: DataFrame, history: DataFrame, spec: TableSpec, strict: bool = False
) -> DataFrame:
    """Return the increment's duplicate keys, covering both exact duplicates and conflicting rows.

    If ``strict`` is set, raise ``DuplicateKeyError`` on any duplicate key.
    """
    key_columns = list(spec.key)
    differing_columns = [
        F.when(F.min(name) != F.max(name), name) for name in spec.values
    ]
    duplicates = materialize(
        increment.groupBy(*spec.columns)
        .count()
        .groupBy(key_columns)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(F.col("copies") > 1)
    )
    if strict and not duplicates.isEmpty():
        raise DuplicateKeyError(
            f"{spec.name}: the increment repeats {duplicates.count()} keys"
        )
    history_counts = (
        _prefilter_history(history, duplicates, spec).groupBy(key_columns).count()
    )
    return duplicates.join(history_counts, key_columns, "left").select(
        *duplicates.columns, F.zeroifnull("count").alias("history_rows")
    )


def change_log(history: DataFrame, increment: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the old and new values, as strings, of every field that the merge would change."""
    change_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("old_value"),
            F.col(f"new.{name}").cast("string").alias("new_value"),
        )
        for name in spec.values
    ]
    return (
        _prefilter_history(history, increment, spec)
        .distinct()
        .join(
            pack_new_values(deduplicate_increment(increment, spec), spec),
            list(spec.key),
        )
        .filter(F.col("new") != F.struct(*spec.values))
        .select(*spec.key, F.inline(F.array(*change_structs)))
        .filter(F.col("old_value") != F.col("new_value"))
        .distinct()
    )


def restatement_impact(
    transactions: DataFrame,
    transaction_increment: DataFrame,
    rates: DataFrame,
    rate_increment: DataFrame,
) -> DataFrame:
    """Return the daily totals that pending corrections would change.

    ``total_old_rates`` applies only the transaction corrections, so its difference from ``total_before``
    isolates their effect. The remaining difference to ``total_after`` is due to rate corrections.
    Only history rows that may match the increment are upserted. Their old turnover is subtracted
    from the stored daily totals and the upserted turnover is added.
    """
    days = {
        *count_rows_per_day(transaction_increment, TRANSACTIONS),
        *count_rows_per_day(rate_increment, RATES),
    }
    stored = transactions.filter(on_days(TRANSACTIONS, days))
    pre_merge = materialize(
        _prefilter_history(transactions, transaction_increment, TRANSACTIONS)
    )
    post_merge = upsert(pre_merge, transaction_increment, TRANSACTIONS)

    def weight_turnover(
        df: DataFrame, before_weight: int, after_weight: int
    ) -> DataFrame:
        return daily_turnover(df).withColumns(
            {"before": F.lit(before_weight), "after": F.lit(after_weight)}
        )

    def build_agg_exprs(phase: str) -> list[Column]:
        count = F.sum(F.col(phase) * F.col("cnt_transactions"))
        amount = F.when(count > 0, F.sum(F.col(phase) * F.col("amount_local")))
        return [count.alias(f"cnt_{phase}"), amount.alias(f"local_{phase}")]

    totals = (
        union_all(
            [
                weight_turnover(stored, 1, 1),
                weight_turnover(pre_merge, 0, -1),
                weight_turnover(post_merge, 0, 1),
            ]
        )
        .groupBy(MART_KEY_COLUMNS)
        .agg(*build_agg_exprs("before"), *build_agg_exprs("after"))
    )
    totals = with_base_rate(totals, rates).withColumnRenamed("rate", "old_rate")
    totals = with_base_rate(totals, upsert(rates, rate_increment, RATES))
    return totals.select(
        *MART_KEY_COLUMNS,
        convert_and_round(F.col("local_before"), F.col("old_rate")).alias(
            "total_before"
        ),
        convert_and_round(F.col("local_after"), F.col("old_rate")).alias(
            "total_old_rates"
        ),
        convert_and_round(F.col("local_after"), F.col("rate")).alias("total_after"),
        "cnt_before",
        "cnt_after",
    ).filter(
        (F.col("cnt_before") != F.col("cnt_after"))
        | ~F.equal_null("total_before", "total_old_rates")
        | ~F.equal_null("total_old_rates", "total_after")
    )


def _prefilter_history(
    history: DataFrame, increment: DataFrame, spec: TableSpec
) -> DataFrame:
    """Prefilter history by the increment's days and join keys. Some unmatched rows may remain."""
    daily_counts = count_rows_per_day(increment, spec)
    return prefilter_by_join_keys(
        history.filter(on_days(spec, daily_counts)),
        increment,
        spec.key,
        sum(daily_counts.values()),
    )
