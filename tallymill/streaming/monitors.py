"""Streaming feed quality and transaction status metrics. State grows with elapsed time, not data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.fields import FIELD_ERRORS
from tallymill.functions.times import hour_start
from tallymill.operators.metrics import BLOCKED, DONE
from tallymill.operators.validation import validate_records, is_valid
from tallymill.reports.feed import is_late
from tallymill.schemas import FEED, TRANSACTIONS, Field, TableSpec, bigints
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store
from tallymill.streaming.memory import upsert_rows
from tallymill.streaming.runner import SMALL_STATE_SETTINGS, LandingSource, start

FEED_HOURS = TableSpec(
    name="feed_hours",
    fields=(
        Field("hour_start", "timestamp_ntz"),
        *bigints(
            "record_count",
            "valid_count",
            *(f"{error}_count" for error in FIELD_ERRORS),
            "late_count",
        ),
    ),
    time_column="hour_start",
    day_column="received_date",
    key=("hour_start",),
    small_days=True,
)

STATUS_WINDOWS = TableSpec(
    name="status_windows",
    fields=(
        Field("window_start", "timestamp_ntz"),
        *bigints("currency_code", "row_count", "done_rows", "blocked_rows"),
        Field("blocked_share", "double"),
    ),
    time_column="window_start",
    day_column="window_date",
    key=("window_start", "currency_code"),
    small_days=True,
)


def start_feed_monitor(store: Store, landing: LandingSource) -> StreamingQuery:
    """Count valid, invalid and late feed records per arrival hour."""
    hourly_counts_df = (
        validate_records(landing.parquet(store.spark, FEED), TRANSACTIONS)
        .groupBy(hour_start(F.col("received_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_valid()).alias("valid_count"),
            *(
                F.count_if(F.col("reason") == error).alias(f"{error}_count")
                for error in FIELD_ERRORS
            ),
            F.count_if(is_valid() & is_late()).alias("late_count"),
        )
    )
    return _start_monitor_stream(store, FEED_HOURS, landing, hourly_counts_df)


def start_status_windows(store: Store, landing: LandingSource) -> StreamingQuery:
    """Count completed and blocked rows per currency in one-hour windows that slide every 15 minutes."""
    sliding_window = F.window("transaction_dt", "1 hour", "15 minutes")
    window_counts_df = (
        landing.parquet(store.spark, TRANSACTIONS)
        .groupBy(sliding_window["start"].alias("window_start"), "currency_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("status") == DONE).alias("done_rows"),
            F.count_if(F.col("status") == BLOCKED).alias("blocked_rows"),
        )
        .withColumn(
            "blocked_share",
            F.try_divide("blocked_rows", F.col("done_rows") + F.col("blocked_rows")),
        )
    )
    return _start_monitor_stream(store, STATUS_WINDOWS, landing, window_counts_df)


def _start_monitor_stream(
    store: Store, spec: TableSpec, landing: LandingSource, metrics_df: DataFrame
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        upsert_rows(store.table(spec), batch_df, scratch)

    return start(
        store, spec.name, landing, metrics_df, upsert_batch, SMALL_STATE_SETTINGS
    )
