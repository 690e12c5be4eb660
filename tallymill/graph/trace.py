"""Trace funds from blocked senders using temporal reachability in the payment graph."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.metrics import BLOCKED, filter_payments, transaction_day
from tallymill.sources.scratch import Scratch, materialize

_PAYMENT_BATCH_SIZE = 4096
_UNREACHED_TIME = np.iinfo(np.int64).max


def trace_funds(transactions: DataFrame, start_day: date) -> DataFrame:
    """Return the accounts reachable from senders blocked on ``start_day``, with earliest arrival times.

    A payment extends the trace only if its sender was reached strictly earlier. The search iterates over
    the payments until no arrival time improves. Each iteration advances every path by at least one hop,
    and as far as it continues within a partition.
    """
    origins = (
        transactions.filter(
            (F.col("status") == BLOCKED) & (transaction_day() == start_day)
        )
        .filter(F.col("account_number_from") > 0)
        .groupBy(F.col("account_number_from").alias("account_number"))
        .agg(F.min("transaction_dt").alias("reached_dt"))
        .withColumns({"is_origin": F.lit(True), "improved": F.lit(True)})
    )
    transfers = (
        filter_payments(transactions)
        .filter((F.col("amount") > 0) & (transaction_day() >= start_day))
        .select("account_number_from", "account_number_to", "transaction_dt")
        .toDF("sender", "recipient", "paid_dt")
    )
    with Scratch(transactions.sparkSession) as scratch:
        reached, transfers = scratch.save(origins), scratch.save(transfers)
        while not reached.filter("improved").isEmpty():
            reached = scratch.save(
                _merge_earliest_arrivals(
                    reached, _propagate_arrivals(reached, transfers)
                )
            )
        return materialize(reached.drop("improved"))


def _arrival_times_for_role(reached: DataFrame, role: str) -> DataFrame:
    return reached.select("account_number", "reached_dt").toDF(role, f"{role}_dt")


def _propagate_arrivals(reached: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find each account's earliest candidate arrival per partition, with payments partitioned by day.

    Spark splits oversized days across tasks. Payments to accounts that were already reached by the
    payment time are filtered out.
    """

    def trace_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield _earliest_arrivals(pa.concat_batches(batches).sort_by("paid_dt"))

    paid_dt = F.col("paid_dt")
    return (
        transfers.join(
            _arrival_times_for_role(reached, "recipient"), "recipient", "left"
        )
        .filter(F.isnull("recipient_dt") | (paid_dt < F.col("recipient_dt")))
        .join(_arrival_times_for_role(reached, "sender"), "sender", "left")
        .withColumns(
            {
                "carries": (F.col("sender_dt") < paid_dt).eqNullSafe(True),
                "day": paid_dt.cast("date"),
            }
        )
        .hint("rebalance", "day")
        .select("sender", "recipient", paid_dt, "carries")
        .mapInArrow(trace_partition, "recipient bigint, paid_dt timestamp_ntz")
    )


def _earliest_arrivals(sorted_payments: pa.RecordBatch) -> pa.RecordBatch:
    """Compute earliest arrival times by relaxing each chunk of time-ordered edges to a fixed point."""
    accounts, endpoints = np.unique(
        np.concatenate([sorted_payments["sender"], sorted_payments["recipient"]]),
        return_inverse=True,
    )
    columns = (
        *np.split(endpoints, 2),
        np.asarray(sorted_payments["paid_dt"].cast(pa.int64())),
        np.asarray(sorted_payments["carries"]),
    )
    arrival = np.full(len(accounts), _UNREACHED_TIME)
    for start in range(0, len(sorted_payments), _PAYMENT_BATCH_SIZE):
        sender, recipient, time, sender_reached = (
            column[start : start + _PAYMENT_BATCH_SIZE] for column in columns
        )
        while (
            improved := (sender_reached | (arrival[sender] < time))
            & (time < arrival[recipient])
        ).any():
            np.minimum.at(arrival, recipient[improved], time[improved])
    is_reached = arrival < _UNREACHED_TIME
    return pa.record_batch(
        {
            "recipient": accounts[is_reached],
            "paid_dt": pa.array(arrival[is_reached], pa.timestamp("us")),
        }
    )


def _merge_earliest_arrivals(reached: DataFrame, candidates: DataFrame) -> DataFrame:
    candidates = candidates.withColumnRenamed("recipient", "account_number")
    earliest = F.least(F.min("reached_dt"), F.min("paid_dt"))
    return (
        reached.unionByName(candidates, allowMissingColumns=True)
        .groupBy("account_number")
        .agg(
            earliest.alias("reached_dt"),
            (F.count_if("is_origin") > 0).alias("is_origin"),
            (~earliest.eqNullSafe(F.min("reached_dt"))).alias("improved"),
        )
    )
