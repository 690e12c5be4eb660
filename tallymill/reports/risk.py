"""Risk reports: suspected duplicate payments, sender velocity and amount outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    millis_to_date,
    floor_div,
    from_millis,
    to_millis,
)
from tallymill.operators.metrics import filter_payments
from tallymill.operators.quantiles import exact_quantiles, quantile_position
from tallymill.operators.skew import find_hot_keys, sample_for_hot_keys
from tallymill.operators.timeline import Timeline
from tallymill.sources.scratch import materialize

_DUPLICATE_PAYMENT_KEY = [
    "account_number_from",
    "account_number_to",
    "currency_code",
    "amount",
]
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def suspected_double_payments(
    transactions: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find payments made at most ``window_ms`` after a matching payment from another operation.

    Avoids a self-join: an operation enters the window with a payment and expires ``window_ms`` after
    its last one, so the active count is a running total. Hot keys from retry storms are split into slices.
    """
    ms = F.col("ms")
    operation_id = F.col("operation_id")
    is_payment = F.col("is_payment")
    payments = filter_payments(transactions).select(
        operation_id,
        to_millis(F.col("transaction_dt")).alias("ms"),
        *_DUPLICATE_PAYMENT_KEY,
    )

    def count_active_operations(events: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.with_total_before(events, "in_view", F.col("change")).filter(
            is_payment
        )
        df = timeline.with_previous(df, "previous", F.struct(operation_id, ms))
        df = df.withColumn(
            "other_ms",
            F.when(
                F.col("previous.operation_id") != operation_id, F.col("previous.ms")
            ),
        )
        return timeline.with_greatest_before(df, "earlier_ms", F.col("other_ms"))

    timeline = Timeline(_DUPLICATE_PAYMENT_KEY, ["ms", "is_payment", "operation_id"])
    slices = [
        floor_div(ms, MINUTE_MS),
        F.struct(ms, is_payment, F.substring(operation_id, 1, 2).alias("id_prefix")),
    ]
    hot_keys = find_hot_keys(sample_for_hot_keys(payments), _DUPLICATE_PAYMENT_KEY)
    return (
        timeline.run(
            count_active_operations,
            _build_window_events(payments.distinct(), window_ms),
            hot_keys,
            slices,
        )
        .select(
            operation_id,
            from_millis(ms).alias("transaction_dt"),
            *_DUPLICATE_PAYMENT_KEY,
            (F.col("in_view") + F.col("change") - 1).alias("earlier_operations"),
            (ms - F.greatest("other_ms", "earlier_ms")).alias("gap_ms"),
        )
        .filter(F.col("earlier_operations") > 0)
    )


def _build_window_events(payments: DataFrame, window_ms: int) -> DataFrame:
    """Expand each payment into a payment event and its operation's window entry and expiry events.

    If the operation is still active from an earlier payment, entry is deferred until that one expires.
    """
    ms, previous_expiry = F.col("ms"), F.col("lapse")

    def make_event(time: Column, delta: Column, is_payment: bool = False) -> Column:
        return F.struct(
            time.alias("ms"),
            F.lit(is_payment).alias("is_payment"),
            delta.cast("int").alias("change"),
        )

    operation_window = Window.partitionBy(
        *_DUPLICATE_PAYMENT_KEY, "operation_id", "slot"
    ).orderBy(ms)
    is_active = (previous_expiry > ms).eqNullSafe(True)
    events = [
        make_event(ms, ~is_active, True),
        make_event(previous_expiry, is_active),
        make_event(ms + window_ms + 1, F.lit(-1)),
    ]
    return (
        _assign_time_buckets(payments, 10 * window_ms, window_ms)
        .withColumn("lapse", F.lag(ms).over(operation_window) + window_ms + 1)
        .filter("at_home")
        .select("operation_id", *_DUPLICATE_PAYMENT_KEY, F.inline(F.array(*events)))
        .filter(F.col("is_payment") | (F.col("change") != 0))
    )


def sender_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the peak rolling one-hour payment count per sender and day, and when it was first reached.

    The rolling count is the difference of two running totals, because Spark recomputes a sliding
    frame for every row.
    """
    counts_per_ms = (
        filter_payments(transactions)
        .groupBy("account_number_from", to_millis(F.col("transaction_dt")).alias("ms"))
        .count()
    )
    sender_window = Window.partitionBy("account_number_from", "slot").orderBy("ms")

    def count_payments_until(offset_ms: int) -> Column:
        return F.zeroifnull(
            F.sum("count").over(
                sender_window.rangeBetween(_UNBOUNDED_PRECEDING, offset_ms)
            )
        )

    peak_sort_key = F.col("in_hour") * DAY_MS - F.col("ms")
    return (
        _assign_time_buckets(counts_per_ms, HOUR_MS, HOUR_MS)
        .withColumn("in_hour", count_payments_until(0) - count_payments_until(-HOUR_MS))
        .filter("at_home")
        .groupBy(
            "account_number_from", millis_to_date(F.col("ms")).alias("transaction_date")
        )
        .agg(
            F.sum("count").alias("cnt_transactions"),
            F.max("in_hour").alias("peak_hour_count"),
            from_millis(F.max_by("ms", peak_sort_key)).alias("peak_dt"),
        )
    )


def _assign_time_buckets(df: DataFrame, bucket_ms: int, lookback_ms: int) -> DataFrame:
    """Assign rows to time buckets by ``ms`` to spread a hot account's windows across many tasks.

    Rows within the next bucket's lookback range are replicated into it, with ``at_home`` set to false.
    """
    primary_bucket = floor_div(F.col("ms"), bucket_ms)
    buckets = F.sequence(
        primary_bucket, floor_div(F.col("ms") + lookback_ms, bucket_ms)
    )
    return df.withColumn("slot", F.explode(buckets)).withColumn(
        "at_home", F.col("slot") == primary_bucket
    )


def amount_outliers(
    transactions: DataFrame, factor: int = 50, min_rows: int = 10
) -> DataFrame:
    """Find payments over ``factor`` times the exact median for their sender and currency, by absolute amount."""
    group_keys = ["account_number_from", "currency_code"]
    columns = ["operation_id", "transaction_dt", *group_keys, "amount"]
    payments = filter_payments(transactions).select(
        *columns, F.abs(F.col("amount").cast("decimal(20)")).alias("size")
    )

    amount_window = Window.partitionBy(group_keys).orderBy("size")
    unbounded_window = amount_window.rowsBetween(
        _UNBOUNDED_PRECEDING, Window.unboundedFollowing
    )

    def with_window_median(df: DataFrame) -> DataFrame:
        is_median = F.col("position") == quantile_position(F.col("row_count"), 50)
        return (
            df.withColumns(
                {
                    "position": F.row_number().over(amount_window),
                    "row_count": F.count("*").over(unbounded_window),
                }
            )
            .withColumn(
                "usual", F.max(F.when(is_median, F.col("size"))).over(unbounded_window)
            )
            .drop("position")
        )

    hot_keys = find_hot_keys(sample_for_hot_keys(payments), group_keys)
    if hot_keys is None:
        payments_with_median = with_window_median(payments)
    else:
        non_skewed, skewed = hot_keys.split(payments)
        hot_key_medians = materialize(
            exact_quantiles(skewed, group_keys, "size", {"usual": 50})
        )
        payments_with_median = with_window_median(non_skewed).unionByName(
            payments.join(hot_key_medians, group_keys)
        )

    median = F.col("usual")
    return payments_with_median.filter(
        (F.col("row_count") >= min_rows)
        & (median > 0)
        & (F.col("size") > median * factor)
    ).select(
        *columns,
        median.cast("bigint").alias("usual_amount"),
        F.col("row_count").alias("sender_rows"),
    )
