"""Reports on data quality, late arrivals and corrections in the raw transaction feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import FIELD_ERRORS
from tallymill.functions.money import convert_and_round
from tallymill.functions.times import HOUR_MS, time_bucket_index
from tallymill.operators.columns import as_map
from tallymill.operators.metrics import (
    MART_KEY_COLUMNS,
    eligible_transactions,
    with_base_rate,
    transaction_day,
)
from tallymill.operators.skew import find_hot_keys, sample_for_hot_keys
from tallymill.operators.timeline import Timeline
from tallymill.operators.validation import field_error, cast_fields, valid_records
from tallymill.schedule import IMPORT_DELAY
from tallymill.schemas import TRANSACTIONS

ARRIVAL_ORDER = ("received_at", "record_id")


def is_late() -> Column:
    """Return whether a typed record arrived after the scheduled import for its transaction date."""
    return F.col("received_at") > transaction_day().cast("timestamp_ntz") + F.lit(
        IMPORT_DELAY
    )


def delivery_struct() -> Column:
    """Build a struct of arrival order followed by values, so ``max`` selects the latest delivery."""
    return F.struct(*ARRIVAL_ORDER, F.struct(*TRANSACTIONS.values).alias("values"))


def quality_profile(feed: DataFrame) -> DataFrame:
    """Profile each column per arrival date: errors by type, distinct typed values and max byte length."""
    field_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("value"),
            field_error(field).alias("fault"),
            F.zeroifnull(F.octet_length(f"raw.{field.name}"))
            .cast("bigint")
            .alias("bytes"),
        )
        for field in TRANSACTIONS.fields
    ]
    error_counts = [
        F.sum(F.when(F.col("fault") == error, F.col("records")).otherwise(0)).alias(
            f"{error}_count"
        )
        for error in FIELD_ERRORS
    ]
    return (
        cast_fields(feed, TRANSACTIONS)
        .select(
            F.col("received_at").cast("date").alias("received_date"),
            F.inline(F.array(*field_structs)),
        )
        .groupBy("received_date", "column_name", "value", "fault")
        .agg(F.count("*").alias("records"), F.max("bytes").alias("bytes"))
        .groupBy("received_date", "column_name")
        .agg(
            F.sum("records").alias("record_count"),
            *error_counts,
            F.count("value").alias("distinct_values"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def _aggregate_deliveries_by_key(feed: DataFrame) -> DataFrame:
    """Aggregate valid records by key, keeping the most recent on-time and late values."""
    on_time_values = F.when(~F.col("late"), F.struct(*TRANSACTIONS.values))
    return (
        valid_records(feed, TRANSACTIONS)
        .withColumn("late", is_late())
        .groupBy(*TRANSACTIONS.key)
        .agg(
            F.count("*").alias("records"),
            F.count_if("late").alias("late_records"),
            F.max(F.when(~F.col("late"), delivery_struct()))["values"].alias(
                "last_timely"
            ),
            F.max(F.when(F.col("late"), delivery_struct()))["values"].alias(
                "last_late"
            ),
            F.max("received_at").alias("received_at"),
            (F.min(on_time_values) == F.max(on_time_values)).alias("timely_agree"),
        )
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Count valid late-arriving records per day and flag the days that a rerun would change."""
    on_time_values = F.col("last_timely")
    late_values = F.col("last_late")
    return (
        _aggregate_deliveries_by_key(feed)
        .groupBy(transaction_day().alias("transaction_date"))
        .agg(
            F.sum("records").alias("valid_records"),
            F.sum("late_records").alias("late_records"),
            F.count_if(on_time_values.isNull()).alias("missed_keys"),
            F.count_if(on_time_values != late_values).alias("corrected_keys"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("needs_rerun", F.col("missed_keys") + F.col("corrected_keys") > 0)
    )


def mart_revisions(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each mart row as of its scheduled import with its final metrics after all deliveries.

    This indicates how reliable a newly published day is. The import withholds keys whose on-time
    records conflict, while the final metrics use the latest delivery for each key.
    """
    imported_values = F.when(F.col("timely_agree"), F.col("last_timely"))
    views = {
        "at_import": imported_values,
        "final": F.coalesce("last_late", "last_timely"),
    }
    transactions_by_view = (
        _aggregate_deliveries_by_key(feed)
        .select("transaction_dt", F.explode(as_map(views)).alias("view", "values"))
        .select("transaction_dt", "view", "values.*")
    )
    amounts = {view: F.when(F.col("view") == view, F.col("amount")) for view in views}
    daily_totals = (
        eligible_transactions(transactions_by_view)
        .groupBy(MART_KEY_COLUMNS)
        .agg(
            *(F.count(amount).alias(f"cnt_{view}") for view, amount in amounts.items()),
            *(
                F.zeroifnull(F.sum(amount)).alias(view)
                for view, amount in amounts.items()
            ),
        )
    )
    converted_totals = {
        f"total_{view}": convert_and_round(F.col(view), F.col("rate")) for view in views
    }
    return (
        with_base_rate(daily_totals, rates)
        .withColumns(converted_totals)
        .drop("rate", *views)
    )


def transaction_versions(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each transaction, with validity intervals in arrival time.

    An unchanged redelivery does not create a new version, but reverting to earlier values does.
    """
    hot_keys = find_hot_keys(
        valid_records(sample_for_hot_keys(feed), TRANSACTIONS), TRANSACTIONS.key
    )
    received_at = F.col("received_at")
    slice_exprs = [
        time_bucket_index(received_at, HOUR_MS),
        received_at,
        F.shiftright("record_id", 16),
    ]
    timeline = Timeline(TRANSACTIONS.key, ARRIVAL_ORDER)
    return timeline.run(
        _build_versions, valid_records(feed, TRANSACTIONS), hot_keys, slice_exprs
    )


def _build_versions(records: DataFrame, timeline: Timeline) -> DataFrame:
    values = F.struct(*TRANSACTIONS.values)
    with_previous = timeline.with_previous(records, "replaced", values)
    versions = with_previous.filter(~values.eqNullSafe(F.col("replaced"))).drop(
        "replaced"
    )
    versions = timeline.with_number(versions, "version_no")
    versions = timeline.with_next(versions, "valid_to", F.col("received_at"))
    return versions.select(
        *TRANSACTIONS.columns,
        "version_no",
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )
