"""Match queued operations to their outcomes, allowing for events that arrive out of order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import (
    HOUR_MS,
    millis_between,
    add_millis,
    time_bucket_index,
)
from tallymill.operators.layout import count_rows_per_day, unshuffled
from tallymill.operators.metrics import FINAL_STATUSES, QUEUED
from tallymill.operators.skew import prefilter_by_join_keys
from tallymill.schemas import TRANSACTIONS, Field, TableSpec
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import LARGE_STATE_SETTINGS, LandingSource, start

DEADLINE_MS = HOUR_MS

_OPERATION_FIELD = Field("operation_id", "string")
_WAIT_FIELDS = (
    _OPERATION_FIELD,
    Field("queued_dt", "timestamp_ntz"),
    Field("outcome_dt", "timestamp_ntz"),
)

STATUS_MARKS = TableSpec(
    name="status_marks",
    fields=(
        _OPERATION_FIELD,
        Field("transaction_dt", "timestamp_ntz"),
        Field("status", "string"),
    ),
    time_column="transaction_dt",
    day_column="transaction_date",
)

SETTLEMENTS = TableSpec(
    name="settlements",
    fields=(*_WAIT_FIELDS, Field("outcome", "string"), Field("wait_ms", "bigint")),
    time_column="queued_dt",
    day_column="queued_date",
)

# Queued operations with no on-time outcome yet, whether or not their deadline has passed.
UNSETTLED = TableSpec(
    "unsettled", _WAIT_FIELDS, time_column="queued_dt", day_column="queued_date"
)

CLOCK = TableSpec(
    "settlement_clock",
    (Field("clock", "timestamp_ntz"),),
    time_column="clock",
    day_column="clock_date",
)


def start_settlement_match(store: Store, landing: LandingSource) -> StreamingQuery:
    """Append a row to ``SETTLEMENTS`` whenever a queued event and an on-time outcome have both arrived."""
    event_log = store.log(STATUS_MARKS)

    def match_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        batch_days = event_log.append(batch_df, batch_id)
        nearby_days = [
            day
            for day in event_log.days()
            if any(abs(day - batch_day) <= timedelta(1) for batch_day in batch_days)
        ]
        new_df = event_log.read_batch(batch_id, batch_days)
        logged_df = event_log.read_before(batch_id, nearby_days)
        if batch_id > 0 and batch_days:
            logged_df = scratch.save(_find_related_events(logged_df, new_df))
        matched_df = _join_queued_to_outcomes(
            new_df, new_df.unionByName(logged_df)
        ).unionByName(_join_queued_to_outcomes(logged_df, new_df))
        store.log(SETTLEMENTS).append(matched_df, batch_id)

    events_df = landing.parquet(store.spark, TRANSACTIONS).filter(
        F.col("status").isin(QUEUED, *FINAL_STATUSES)
    )
    deduplicated_df = events_df.select(STATUS_MARKS.columns).dropDuplicates()
    return start(
        store,
        "settlement_match",
        landing,
        deduplicated_df,
        match_batch,
        LARGE_STATE_SETTINGS,
    )


def _find_related_events(logged_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Prefilter logged events to the operations in ``new_df``. The time bounds let Spark skip most files."""
    event_time = F.col("transaction_dt")
    bounds = (
        add_millis(F.min(event_time), -DEADLINE_MS),
        add_millis(F.max(event_time), DEADLINE_MS),
    )
    *time_range, row_count = new_df.agg(
        *(bound.cast("string") for bound in bounds), F.count("*")
    ).first()
    in_range = event_time.between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in time_range)
    )
    return prefilter_by_join_keys(
        logged_df.filter(in_range), new_df, ["operation_id"], row_count
    )


def _join_queued_to_outcomes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join queued events in ``left_df`` to on-time outcomes in ``right_df``, in the same or next time bucket."""
    event_time = F.col("transaction_dt")
    bucket = time_bucket_index(event_time, DEADLINE_MS)
    queued_df = left_df.filter(F.col("status") == QUEUED).select(
        "operation_id",
        event_time.alias("queued_dt"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    outcomes_df = right_df.filter(F.col("status") != QUEUED).select(
        "operation_id",
        event_time.alias("outcome_dt"),
        F.col("status").alias("outcome"),
        bucket.alias("slot"),
    )
    return (
        queued_df.join(outcomes_df, ["operation_id", "slot"])
        .withColumn("wait_ms", millis_between(F.col("queued_dt"), F.col("outcome_dt")))
        .filter(F.col("wait_ms").between(0, DEADLINE_MS))
    )


def start_stuck_watch(store: Store, landing: LandingSource) -> StreamingQuery:
    """Incrementally update the tables that ``stuck_operations`` reads.

    An operation's events can fall on any date, so its earliest timestamps are kept in state keyed by its ID.
    """

    def update_tables(updates_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        updates_df = scratch.save(updates_df)
        _update_unsettled(
            store.table(UNSETTLED), updates_df.dropna(subset="queued_dt").drop("clock")
        )
        clock_table = store.table(CLOCK)
        event_times_df = clock_table.read_for_update().unionByName(
            updates_df.select("clock")
        )
        clock_table.replace_all(
            event_times_df.agg(F.max("clock").alias("clock")).dropna(), unshuffled
        )

    event_time = F.col("transaction_dt")
    status = F.col("status")
    operations_df = (
        landing.parquet(store.spark, TRANSACTIONS)
        .groupBy("operation_id")
        .agg(
            F.min(F.when(status == QUEUED, event_time)).alias("queued_dt"),
            F.min(F.when(status.isin(*FINAL_STATUSES), event_time)).alias("outcome_dt"),
            F.max(event_time).alias("clock"),
        )
    )
    return start(
        store,
        "stuck_watch",
        landing,
        operations_df,
        update_tables,
        LARGE_STATE_SETTINGS,
    )


def _update_unsettled(table: Table, updates_df: DataFrame) -> None:
    """Upsert unsettled operations and delete settled ones. Late data can only move one to an earlier partition."""
    is_on_time = millis_between(F.col("queued_dt"), F.col("outcome_dt")) <= DEADLINE_MS
    unsettled_df = updates_df.filter(~is_on_time.eqNullSafe(True))
    earliest_day = min(count_rows_per_day(updates_df, UNSETTLED), default=date.max)
    table.recover()
    existing_df = table.read(day for day in table.days() if day >= earliest_day)
    affected_days = count_rows_per_day(
        unsettled_df.unionByName(
            existing_df.join(updates_df, "operation_id", "left_semi")
        ),
        UNSETTLED,
    )
    unchanged_df = table.read(affected_days).join(
        updates_df, "operation_id", "left_anti"
    )
    table.replace_days(unchanged_df.unionByName(unsettled_df), affected_days)


def stuck_operations(store: Store) -> DataFrame:
    """Return operations that had no outcome by their deadline, as of the latest event time seen."""
    deadline = add_millis(F.col("queued_dt"), DEADLINE_MS)
    return (
        store.table(UNSETTLED)
        .read()
        .withColumn("clock", store.table(CLOCK).read().scalar())
        .filter(deadline < F.col("clock"))
        .withColumn(
            "overdue_ms", millis_between(deadline, F.coalesce("outcome_dt", "clock"))
        )
        .drop("clock")
    )
