"""Update the mart incrementally as transactions arrive.

Each mart row is tracked as running totals in local currency, which are converted and rounded in full
on every change. Unless ``rates`` is provided, a job uses the store's rates at the time of the update.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.metrics import (
    MART_KEY_COLUMNS,
    currency_daily_totals,
    eligible_transactions,
    compute_mart_metrics,
)
from tallymill.schemas import MART, RATES, TRANSACTIONS, Field, TableSpec, bigints
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import BatchLog, Store
from tallymill.streaming.feed import start_latest_records_stream
from tallymill.streaming.memory import read_prior_candidates, upsert_rows
from tallymill.streaming.runner import (
    LARGE_STATE_SETTINGS,
    LandingSource,
    generation_scoped_key,
    start,
)

FEED_STREAM = "feed_to_mart"

_SENDER_DAY_KEY = [*MART_KEY_COLUMNS, "account_number_from"]
_METRIC_COLUMNS = ("amount_sum", "cnt_transactions", "senders")

SENDER_CHANGES = TableSpec(
    name="sender_changes",
    fields=(
        Field("date_update", "date"),
        *bigints("currency_from", "account_number_from", *_METRIC_COLUMNS),
    ),
    time_column="date_update",
    day_column="date_update",
)

CURRENCY_CHANGES = TableSpec(
    name="currency_changes",
    fields=(Field("date_update", "date"), *bigints("currency_from", *_METRIC_COLUMNS)),
    time_column="date_update",
    day_column="date_update",
    small_days=True,
)


def start_mart_updates(
    store: Store, landing: LandingSource, rates: DataFrame | None = None
) -> StreamingQuery:
    """Aggregate typed transactions into the mart as they arrive, without deduplicating them.

    State holds each mart row's running totals and its distinct senders.
    """

    def upsert_batch(totals_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        upsert_rows(
            store.table(MART),
            _build_mart_rows(store, totals_df, rates, scratch),
            scratch,
        )

    eligible_df = eligible_transactions(landing.parquet(store.spark, TRANSACTIONS))
    eligible_df = eligible_df.withColumn(
        "era", generation_scoped_key(store, F.col("date_update"))
    )
    keys = ["era", *MART_KEY_COLUMNS]
    zero = F.lit(0)
    one = F.lit(1)
    payments_df = eligible_df.select(*keys, "amount", one, zero).toDF(
        *keys, *_METRIC_COLUMNS
    )
    new_senders_df = (
        eligible_df.select(*keys, "account_number_from")
        .dropDuplicates()
        .select(*keys, zero, zero, one)
    )
    return start(
        store,
        "mart_updates",
        landing,
        _sum_changes(payments_df.union(new_senders_df), keys),
        upsert_batch,
        LARGE_STATE_SETTINGS,
    )


def start_feed_to_mart(
    store: Store, landing: LandingSource, rates: DataFrame | None = None
) -> StreamingQuery:
    """Maintain the mart from the raw feed, counting only the latest record per key by arrival order.

    A correction retracts the previous record's contribution. The stream overwrites whole mart
    partitions, so a currency's row is deleted when it has no payments left for that day.
    """
    sender_log, currency_log = (
        store.memory(spec.named(f"{FEED_STREAM}_{spec.name}"))
        for spec in (SENDER_CHANGES, CURRENCY_CHANGES)
    )

    def update_mart(latest_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        values_by_sign = F.create_map(
            F.lit(1), F.struct(*TRANSACTIONS.values), F.lit(-1), "replaced"
        )
        versions_df = latest_df.select(
            "transaction_dt", F.explode(values_by_sign).alias("sign", "values")
        )
        changes_df = (
            eligible_transactions(versions_df.select("*", "values.*"))
            .groupBy(_SENDER_DAY_KEY)
            .agg(
                F.sum(F.col("sign") * F.col("amount")).alias("amount_sum"),
                F.sum("sign").alias("cnt_transactions"),
            )
        )
        days = _log_changes(sender_log, changes_df, batch_id, scratch)
        currency_log.append(
            _sum_changes(sender_log.read_batch(batch_id, days), MART_KEY_COLUMNS),
            batch_id,
        )
        store.table(MART).replace_days(
            _build_mart_rows(store, currency_log.read(days), rates, scratch), days
        )

    return start_latest_records_stream(store, FEED_STREAM, landing, update_mart)


def _log_changes(
    log: BatchLog, changes_df: DataFrame, batch_id: int, scratch: Scratch
) -> list[date]:
    """Log deltas to daily sender totals. ``senders`` is 1 for an added sender, -1 for a removed one, else 0."""
    prior_count = F.lit(0)
    if batch_id > 0:
        changes_df = scratch.save(changes_df)
        prior_by_sender = read_prior_candidates(
            log, changes_df, _SENDER_DAY_KEY, batch_id
        ).groupBy(_SENDER_DAY_KEY)
        changes_df = changes_df.join(
            prior_by_sender.agg(F.sum("cnt_transactions").alias("before")),
            _SENDER_DAY_KEY,
            "left",
        )
        prior_count = F.zeroifnull("before")
    sender_delta = F.signum(prior_count + F.col("cnt_transactions")) - F.signum(
        prior_count
    )
    return log.append(
        changes_df.withColumn("senders", sender_delta.cast("bigint")), batch_id
    )


def _sum_changes(changes_df: DataFrame, keys: list[str]) -> DataFrame:
    return changes_df.groupBy(keys).agg(
        *(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS)
    )


def _build_mart_rows(
    store: Store, metrics_df: DataFrame, rates: DataFrame | None, scratch: Scratch
) -> DataFrame:
    if rates is None:
        rates_table = store.table(RATES)
        rates = rates_table.consistently(lambda: scratch.save(rates_table.read()))
    totals_df = currency_daily_totals(metrics_df, senders=F.sum("senders"))
    return compute_mart_metrics(
        totals_df.filter(F.col("cnt_transactions") > 0), rates
    ).select(*MART.columns)
