"""Operation-level reports: latest status, status transitions and double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import HOUR_MS, millis_to_date, to_millis
from tallymill.operators.groups import top_n_per_group
from tallymill.operators.metrics import (
    BLOCKED,
    MART_KEY_COLUMNS,
    DONE,
    FINAL_STATUSES,
    QUEUED,
    eligible_transactions,
    filter_payments,
    transaction_day,
)
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.skew import find_hot_keys, sample_for_hot_keys
from tallymill.operators.timeline import Timeline
from tallymill.schemas import OPERATION_COLUMNS, TRANSACTIONS
from tallymill.sources.scratch import materialize


def latest_status(transactions: DataFrame) -> DataFrame:
    """Return the latest row per operation, breaking ties by status, then the other columns, ascending."""
    age = -to_millis(F.col("transaction_dt"))
    return (
        transactions.withColumn(
            "row", F.struct(age.alias("age"), "status", *OPERATION_COLUMNS)
        )
        .groupBy("operation_id")
        .agg(
            F.min("row").alias("row"),
            F.max("transaction_dt").alias("transaction_dt"),
            F.min("transaction_dt").alias("first_dt"),
            F.count("*").alias("history_rows"),
        )
        .select("*", "row.*")
        .select(*TRANSACTIONS.columns, "first_dt", "history_rows")
    )


def find_double_counted(transactions: DataFrame) -> DataFrame:
    """Find operations the mart counts more than once, with the excess amount in their first currency.

    Only IDs are shuffled to detect duplicates; details are computed for the duplicated operations only.
    """
    payments = filter_payments(transactions).select(
        "operation_id", "transaction_dt", "currency_code", "amount"
    )
    duplicate_ids = payments.groupBy("operation_id").count().filter(F.col("count") > 1)
    duplicates = materialize(
        payments.join(materialize(duplicate_ids), "operation_id", "left_semi")
    )
    time_stats = duplicates.groupBy("operation_id").agg(
        F.count("*").alias("done_rows"),
        F.count_distinct("transaction_dt").alias("distinct_times"),
        F.count_distinct(transaction_day()).alias("distinct_days"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )
    excess = (
        duplicates.groupBy("operation_id", "currency_code")
        .agg(
            F.min(F.struct("transaction_dt", "currency_code", "amount")).alias("first"),
            F.sum("amount").alias("total"),
        )
        .groupBy("operation_id")
        .agg(F.min("first").alias("first"), F.min_by("total", "first").alias("total"))
        .select(
            "operation_id",
            "first.currency_code",
            (F.col("total") - F.col("first.amount")).alias("excess_amount"),
        )
    )
    return time_stats.join(excess, "operation_id")


def lifecycle_audit(transactions: DataFrame) -> DataFrame:
    """Count operations with an incomplete or inconsistent history, per start date.

    A spike in any count suggests a missing file or a partially applied correction.
    """
    status = F.col("status")
    fingerprint = F.xxhash64(*OPERATION_COLUMNS)
    checks = {
        "never_queued": F.every(status != QUEUED),
        "never_finished": F.every(~status.isin(*FINAL_STATUSES)),
        "done_and_blocked": F.bool_or(status == DONE) & F.bool_or(status == BLOCKED),
        "rows_disagree": F.min(fingerprint) != F.max(fingerprint),
    }
    return (
        transactions.groupBy("operation_id")
        .agg(
            F.min("transaction_dt").alias("transaction_dt"),
            *(c.alias(name) for name, c in checks.items()),
        )
        .groupBy(transaction_day().alias("start_date"))
        .agg(
            F.count("*").alias("operations"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Compute transition counts and duration quantiles per day and status pair.

    Statuses with the same timestamp are sequenced in descending order, which puts
    'processing' before 'done'.
    """
    event_time = F.col("transaction_dt")
    status_events = transactions.select(
        "operation_id", (-to_millis(event_time)).alias("age"), "status"
    )
    hot_keys = find_hot_keys(sample_for_hot_keys(transactions), ["operation_id"])
    reverse_timeline = Timeline(["operation_id"], ["age", "status"])
    transitions = reverse_timeline.run(
        _compute_transitions, status_events, hot_keys, [F.floor(F.col("age") / HOUR_MS)]
    )
    return exact_quantiles(
        transitions,
        ["transaction_date", "from_status", "to_status"],
        "duration",
        {"median_ms": 50, "p95_ms": 95, "max_ms": 100},
    ).withColumnRenamed("row_count", "moves")


def _compute_transitions(marks: DataFrame, reverse_timeline: Timeline) -> DataFrame:
    status_event = F.struct("age", "status")
    return (
        reverse_timeline.with_next(
            reverse_timeline.thin_copies(marks), "before", status_event
        )
        .filter(F.col("before") != status_event)
        .select(
            millis_to_date(-F.col("age")).alias("transaction_date"),
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
            (F.col("before.age") - F.col("age")).alias("duration"),
        )
    )


def audit_sample(
    transactions: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of the operations in each mart row for manual review.

    The IDs with the smallest hashes are selected, so row order and duplicates don't affect the sample.
    """
    strata = (
        eligible_transactions(transactions)
        .select(*MART_KEY_COLUMNS, "operation_id")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *strata.columns)
    sampled = top_n_per_group(
        strata, MART_KEY_COLUMNS, [sample_hash, "operation_id"], sample_size, "draw_no"
    )
    sampled = top_n_per_group(
        sampled, MART_KEY_COLUMNS, ["operation_id"], sample_size, "draw_no"
    )
    stratum_sizes = strata.groupBy(MART_KEY_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, MART_KEY_COLUMNS).select(
        *MART_KEY_COLUMNS, "draw_no", "operation_id", "stratum_size"
    )
