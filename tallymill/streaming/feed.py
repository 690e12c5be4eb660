"""Stream the raw feed into history using deduplication and last-write-wins upserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.columns import union_all
from tallymill.operators.validation import (
    validate_records,
    is_valid,
    split_valid_and_rejected,
    valid_records,
)
from tallymill.plans.merge import merge_into
from tallymill.reports.feed import ARRIVAL_ORDER, delivery_struct
from tallymill.schemas import (
    FEED,
    FEED_ACCEPTED,
    FEED_QUARANTINE,
    TRANSACTIONS,
    TableSpec,
)
from tallymill.session import run_concurrently
from tallymill.sources.scratch import Scratch, with_unsorted_partition_writes
from tallymill.sources.store import Store
from tallymill.streaming.memory import read_prior_candidates
from tallymill.streaming.runner import (
    LARGE_STATE_SETTINGS,
    BatchStep,
    LandingSource,
    generation_scoped_key,
    start,
)

DISTINCT_ROWS = TRANSACTIONS.named("distinct_transactions")

_KEY = list(TRANSACTIONS.key)


def start_deduplication(store: Store, landing: LandingSource) -> StreamingQuery:
    """Deduplicate and append the feed's typed rows, regardless of how far apart duplicates arrive."""

    def append_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        store.log(DISTINCT_ROWS).append(batch_df, batch_id)

    valid_df = valid_records(landing.parquet(store.spark, FEED), TRANSACTIONS).select(
        DISTINCT_ROWS.columns
    )
    return start(
        store,
        "deduplication",
        landing,
        valid_df.dropDuplicates(),
        append_batch,
        LARGE_STATE_SETTINGS,
    )


def start_history_upsert(store: Store, landing: LandingSource) -> StreamingQuery:
    """Upsert valid feed records into transaction history, keeping the latest per key by arrival order.

    State holds the latest record for each key. Rejected records pass through it keyed by record ID.
    """
    stream_name = "history_upsert"

    def upsert_batch(updates_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        records_df = scratch.save_divided(
            with_unsorted_partition_writes(updates_df.select("last.*")), "reason"
        )
        valid_df, rejected_df = split_valid_and_rejected(records_df, TRANSACTIONS)
        steps = [
            partial(merge_into, store, TRANSACTIONS, valid_df),
            partial(
                store.log(get_rejects_spec(stream_name)).append, rejected_df, batch_id
            ),
        ]
        run_concurrently(store.spark, steps)

    validated_df = validate_records(landing.parquet(store.spark, FEED), TRANSACTIONS)
    state_key = F.when(is_valid(), F.concat_ws(" ", *_KEY)).otherwise(
        F.col("record_id").cast("string")
    )
    record = F.struct(*ARRIVAL_ORDER, *validated_df.drop(*ARRIVAL_ORDER).columns)
    latest_df = validated_df.groupBy(
        generation_scoped_key(store, state_key).alias("key")
    ).agg(F.max(record).alias("last"))
    return start(
        store, stream_name, landing, latest_df, upsert_batch, LARGE_STATE_SETTINGS
    )


def start_latest_records_stream(
    store: Store, stream_name: str, landing: LandingSource, step: BatchStep
) -> StreamingQuery:
    """Start a stream that stores rejected records and passes each micro-batch's latest records to ``step``.

    A valid record is passed only if it is the latest so far for its key by arrival order, regardless of
    processing order. Its ``replaced`` struct holds the values of the record it supersedes, if any.
    """
    state_log = store.memory(FEED_ACCEPTED.named(f"{stream_name}_winners"))
    rejects_log = store.log(get_rejects_spec(stream_name))

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        valid_df, rejected_df = split_valid_and_rejected(
            scratch.save(validate_records(batch_df, TRANSACTIONS)), TRANSACTIONS
        )
        latest_df = scratch.save(
            _get_latest_records(
                valid_df, read_prior_candidates(state_log, valid_df, _KEY, batch_id)
            )
        )
        steps = [
            partial(step, latest_df, batch_id, scratch),
            partial(state_log.append, latest_df, batch_id),
            partial(rejects_log.append, rejected_df, batch_id),
        ]
        run_concurrently(store.spark, steps)

    return start(
        store, stream_name, landing, landing.parquet(store.spark, FEED), process_batch
    )


def get_rejects_spec(stream_name: str) -> TableSpec:
    return FEED_QUARANTINE.named(f"{stream_name}_rejects")


def _get_latest_records(new_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    version_dfs = [
        df.select(*_KEY, delivery_struct().alias(alias))
        for alias, df in [("new", new_df), ("old", prior_df)]
    ]
    return (
        union_all(version_dfs)
        .groupBy(_KEY)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .filter(F.coalesce(F.col("new") > F.col("old"), F.isnull("old")))
        .select(
            *_KEY,
            *(f"new.{name}" for name in ARRIVAL_ORDER),
            "new.values.*",
            F.col("old.values").alias("replaced"),
        )
    )
