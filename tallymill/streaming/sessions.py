"""Incremental sessionization of each sender's payments, which may arrive out of order.

Spark's ``session_window`` doesn't support update mode, and it sorts all of a sender's rows in one task.
Instead, payments are pre-aggregated into time buckets as wide as the session gap. A bucket never contains
two sessions, so sessions are sequences of buckets, and even the busiest sender has only 48 buckets a day.

Each recipient is logged once per session, with the timestamp of one payment to it. That row belongs to
whichever session contains the timestamp, so it stays valid when sessions grow or merge, and a micro-batch
appends only new recipients.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import MINUTE_MS, millis_between, time_bucket_index
from tallymill.operators.layout import count_rows_per_day
from tallymill.operators.metrics import filter_payments
from tallymill.schedule import days_between
from tallymill.schemas import TRANSACTIONS, Field, TableSpec, bigints
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store
from tallymill.streaming.runner import LandingSource, start

GAP_MS = 30 * MINUTE_MS

_SENDER = "account_number_from"
_RECIPIENT = "account_number_to"
_SPAN_COLUMNS = [_SENDER, "first_dt", "last_dt", "cnt_transactions"]

# Identifies one version of a session; ``built_by`` is the ID of the micro-batch that wrote it.
_VERSION_FIELDS = (
    Field(_SENDER, "bigint"),
    Field("first_dt", "timestamp_ntz"),
    Field("last_dt", "timestamp_ntz"),
    Field("built_by", "bigint"),
)
_VERSION_KEY = [field.name for field in _VERSION_FIELDS]

SESSIONS = TableSpec(
    name="sender_sessions",
    fields=_VERSION_FIELDS + bigints("cnt_transactions", "cnt_recipients"),
    time_column="last_dt",
    day_column="last_date",
)

SESSION_RECIPIENTS = TableSpec(
    name="session_recipients",
    fields=(*bigints(_SENDER, _RECIPIENT), Field("paid_dt", "timestamp_ntz")),
    time_column="paid_dt",
    day_column="paid_date",
)


def start_sessions(store: Store, landing: LandingSource) -> StreamingQuery:
    """Incrementally update ``SESSIONS``, rebuilding only the sessions adjacent to a new payment."""
    recipient_log = store.log(SESSION_RECIPIENTS)
    session_table = store.table(SESSIONS)

    def update_sessions(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        partial_df = scratch.save(_build_partial_sessions(batch_df))
        earliest_day = min(count_rows_per_day(partial_df, SESSIONS), default=date.max)
        session_table.recover()
        recent_df = session_table.read(
            day for day in session_table.days() if earliest_day - day <= timedelta(1)
        )
        already_applied = not recent_df.filter(F.col("built_by") == batch_id).isEmpty()
        if already_applied:
            return

        adjacent_df = scratch.save(_find_adjacent_sessions(recent_df, partial_df))
        old_days = count_rows_per_day(adjacent_df, SESSIONS)
        start_day = (
            adjacent_df.agg(F.min("first_dt").cast("date")).first()[0]
            if old_days
            else None
        )
        logged_df = recipient_log.read_before(
            batch_id, days_between(start_day, max(old_days)) if start_day else []
        )
        spans_df = scratch.save(
            _merge_spans(
                adjacent_df.select(_SPAN_COLUMNS).union(
                    partial_df.select(_SPAN_COLUMNS)
                )
            )
        )
        recipients_df = scratch.save(
            _get_session_recipients(spans_df, partial_df, logged_df)
        )
        recipient_log.append(recipients_df.filter("is_new"), batch_id)

        counts_df = recipients_df.groupBy(_SPAN_COLUMNS).agg(
            F.count("*").alias("cnt_recipients")
        )
        rebuilt_df = counts_df.withColumn("built_by", F.lit(batch_id))
        affected_days = {*old_days, *count_rows_per_day(spans_df, SESSIONS)}
        unchanged_df = session_table.read(affected_days).join(
            adjacent_df, _VERSION_KEY, "left_anti"
        )
        session_table.replace_days(unchanged_df.unionByName(rebuilt_df), affected_days)

    payments_df = filter_payments(landing.parquet(store.spark, TRANSACTIONS))
    return start(
        store,
        SESSIONS.name,
        landing,
        payments_df.select(_SENDER, _RECIPIENT, "transaction_dt"),
        update_sessions,
    )


def current_sessions(store: Store) -> DataFrame:
    """Return each session's sender, start and end times, payment count and distinct recipient count."""
    return store.table(SESSIONS).read().drop("built_by")


def _time_bucket(time_column: str) -> Column:
    return time_bucket_index(F.col(time_column), GAP_MS)


def _build_partial_sessions(payments_df: DataFrame) -> DataFrame:
    """Aggregate payments by sender, recipient and time bucket."""
    return (
        payments_df.groupBy(
            _SENDER, _RECIPIENT, _time_bucket("transaction_dt").alias("slot")
        )
        .agg(
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            F.count("*").alias("cnt_transactions"),
        )
        .drop("slot")
    )


def _find_adjacent_sessions(sessions_df: DataFrame, partial_df: DataFrame) -> DataFrame:
    """Return the existing sessions that a partial session in ``partial_df`` could extend."""
    keys_df = partial_df.select(
        _SENDER, _time_bucket("first_dt").alias("slot")
    ).distinct()
    nearby_bucket = F.explode(
        F.sequence(_time_bucket("first_dt") - 1, _time_bucket("last_dt") + 1)
    )
    return (
        sessions_df.withColumn("slot", nearby_bucket)
        .join(keys_df, keys_df.columns, "left_semi")
        .drop("slot")
        .distinct()
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge time spans into complete sessions. No input span may contain a session gap."""
    sender_window = Window.partitionBy(_SENDER).orderBy("slot")
    previous_end = F.max("last_dt").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregations = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip([F.min, F.max, F.sum], _SPAN_COLUMNS[1:])
    ]
    return (
        spans_df.groupBy(_SENDER, _time_bucket("first_dt").alias("slot"))
        .agg(*aggregations)
        .withColumn(
            "after_gap", millis_between(previous_end, F.col("first_dt")) > GAP_MS
        )
        .withColumn("session", F.count_if("after_gap").over(sender_window))
        .groupBy(_SENDER, "session")
        .agg(*aggregations)
        .drop("session")
    )


def _get_session_recipients(
    spans_df: DataFrame, partial_df: DataFrame, logged_df: DataFrame
) -> DataFrame:
    """Return each session's distinct recipients, with ``is_new`` set for those not yet logged for it."""
    payments_df = logged_df.withColumn("is_new", F.lit(False)).union(
        partial_df.select(_SENDER, _RECIPIENT, "first_dt", F.lit(True))
    )
    buckets_df = spans_df.withColumn(
        "slot", F.explode(F.sequence(_time_bucket("first_dt"), _time_bucket("last_dt")))
    )
    return (
        payments_df.withColumn("slot", _time_bucket("paid_dt"))
        .join(buckets_df, [_SENDER, "slot"])
        .groupBy(*_SPAN_COLUMNS, _RECIPIENT)
        .agg(F.min("paid_dt").alias("paid_dt"), F.every("is_new").alias("is_new"))
    )
