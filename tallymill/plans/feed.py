"""Batch jobs for the raw feed: validation and quarantine, daily loads and reject replay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.operators.upsert import CHANGES, WITHHELD
from tallymill.operators.validation import (
    validate_records,
    filter_by_days,
    split_valid_and_rejected,
    valid_records,
)
from tallymill.plans.mart import record_stale_days
from tallymill.plans.merge import MergePlan, load_increment
from tallymill.plans.tables import bulk_load
from tallymill.schemas import FEED_ACCEPTED, FEED_QUARANTINE, TRANSACTIONS
from tallymill.sources.scratch import Scratch, materialize
from tallymill.sources.store import Store

REJECTED = "rejected"


def split_feed(store: Store, feed: DataFrame) -> None:
    """Overwrite the accepted table with the feed's valid records and the quarantine with its rejects."""
    with Scratch(store.spark) as scratch:
        validated_df = scratch.save(validate_records(feed, TRANSACTIONS))
        valid_df, rejected_df = split_valid_and_rejected(validated_df, TRANSACTIONS)
        bulk_load(store, {FEED_ACCEPTED: valid_df, FEED_QUARANTINE: rejected_df})


def load_feed_day(store: Store, feed: DataFrame, day: date) -> DataFrame:
    """Overwrite the transaction increment with one day's valid records and return the stored rows."""
    valid_df = valid_records(filter_by_days(feed, TRANSACTIONS, [day]), TRANSACTIONS)
    return load_increment(store, TRANSACTIONS, valid_df)


def replay_rejects(store: Store) -> DataFrame:
    """Trim and revalidate quarantined records, then merge those that are now valid.

    Returns each record's ``outcome``: 'rejected' or the merge action for its key. Merged records are
    removed from quarantine only after history is written. Changed days are marked as stale.
    """
    key = list(TRANSACTIONS.key)
    quarantine = store.table(FEED_QUARANTINE)
    quarantined_df = quarantine.read_for_update()
    trimmed_df = quarantined_df.select(
        "record_id", *(F.trim(name).alias(name) for name in TRANSACTIONS.columns)
    )
    with Scratch(store.spark) as scratch:
        validated_df = scratch.save(validate_records(trimmed_df, TRANSACTIONS))
        valid_df, rejected_df = split_valid_and_rejected(validated_df, TRANSACTIONS)
        plan = MergePlan(store, TRANSACTIONS, valid_df, scratch)
        merge_outcomes = valid_df.join(plan.keys, key).select(
            "record_id", F.col("action").alias("outcome"), *key
        )
        outcomes = materialize(
            union_all(
                [
                    merge_outcomes,
                    rejected_df.select("record_id", F.lit(REJECTED).alias("outcome")),
                ]
            )
        )
        record_stale_days(
            store, [(day, TRANSACTIONS.name) for day in plan.summary.days(*CHANGES)]
        )
        plan.write()
    unresolved_df = outcomes.filter(F.col("outcome").isin(REJECTED, WITHHELD))
    if plan.summary.key_count() > plan.summary.key_count(WITHHELD):
        quarantine.replace_all(
            quarantined_df.join(unresolved_df, "record_id", "left_semi")
        )
    return outcomes
