"""Queries that read, cast and validate a dataset's raw input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import validation
from tallymill.operators.columns import union_all
from tallymill.plans.feed import split_feed
from tallymill.plans.staging import quarantine_source, import_strictly
from tallymill.queries.setup import (
    FIRST_DAY,
    LAST_DAY,
    RUN_DAY,
    create_temp_store,
    create_store_and_delivery,
    transaction_files,
)
from tallymill.queries.sql_parts import (
    BATCH_RECORDS,
    FEED_RECORDS,
    RATE_RECORDS,
    TRANSACTION_COLUMNS,
    is_missing_sql,
)
from tallymill.reports.deliveries import column_bindings
from tallymill.schedule import days_between
from tallymill.schemas import FEED_ACCEPTED, FEED_QUARANTINE, TRANSACTIONS
from tallymill.session import run_concurrently
from tallymill.sources.dataset import Dataset


def csv_typed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid records from all batch files, cast to the schema and tagged with their source file."""
    raw_df = transaction_files(Dataset(spark, sf_dir)).records()
    return validation.valid_records(raw_df, TRANSACTIONS).select(
        "source_file", *TRANSACTIONS.columns
    )


CSV_TYPED_SCAN_SQL = f"""
WITH {BATCH_RECORDS}
SELECT source_file, {TRANSACTION_COLUMNS} FROM batch_records WHERE reason IS NULL"""


def csv_batch_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all batch files into one typed DataFrame, with invalid fields set to null."""
    raw_df = transaction_files(Dataset(spark, sf_dir)).records()
    typed_df = validation.cast_fields(raw_df, TRANSACTIONS)
    return typed_df.select("batch_no", *TRANSACTIONS.columns, "ragged")


CSV_BATCH_UNION_SQL = f"""
WITH {BATCH_RECORDS}
SELECT batch_no, {TRANSACTION_COLUMNS}, ragged FROM batch_records"""


def bind_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source-to-target column mapping for each batch file."""
    return column_bindings(transaction_files(Dataset(spark, sf_dir))).drop(
        "source_file"
    )


BIND_COLUMNS_SQL = f"WITH {BATCH_RECORDS}" + " UNION ALL".join(
    f"""
    SELECT batch_no, '{column}' AS target_column, names[{position}] AS header_name,
           list_position(fields, header_name) AS source_position,
           (SELECT count(*) FROM batch_records r
            WHERE r.batch_no = h.batch_no AND NOT {is_missing_sql(f"raw_{column}")}) AS present_values
    FROM batch_records_headers h"""
    for position, column in enumerate(TRANSACTIONS.columns, 1)
)


def null_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace missing-value markers in the raw feed with null."""
    return validation.null_normalize(Dataset(spark, sf_dir).feed, TRANSACTIONS)


NULL_NORMALIZE_SQL = f"""
SELECT record_id, received_at,
       {", ".join(f"if({is_missing_sql(name)}, NULL, {name}) AS {name}" for name in TRANSACTIONS.columns)}
FROM transaction_feed"""


def day_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the raw feed to records dated on the run day, including invalid ones."""
    return validation.filter_by_days(
        Dataset(spark, sf_dir).feed, TRANSACTIONS, [RUN_DAY]
    )


DAY_SLICE_SQL = f"""
WITH {FEED_RECORDS}
FROM transaction_feed SEMI JOIN (FROM feed_records WHERE day = '{RUN_DAY}') USING (record_id)"""


def reject_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantine tables, and return the union of the stored rows."""
    store = create_temp_store(spark)
    split_feed(store, Dataset(spark, sf_dir).feed)
    rejected_df = store.table(FEED_QUARANTINE).read().drop(*TRANSACTIONS.columns)
    return union_all([store.table(FEED_ACCEPTED).read(), rejected_df]).select(
        "record_id",
        F.isnull("reason").alias("accepted"),
        "bad_column",
        "reason",
        *TRANSACTIONS.columns,
    )


REJECT_SPLIT_SQL = f"""
WITH {FEED_RECORDS}
SELECT record_id, reason IS NULL AS accepted, bad_column, reason,
       {", ".join(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in TRANSACTIONS.columns)}
FROM feed_records"""


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the rejected records from both sources across all scheduled days."""
    store, delivery = create_store_and_delivery(Dataset(spark, sf_dir))
    days = days_between(FIRST_DAY, LAST_DAY)
    run_concurrently(
        spark,
        [partial(quarantine_source, store, files, days) for files in delivery.sources],
    )
    return union_all(store.rejects(files.spec).read() for files in delivery.sources)


QUARANTINE_REJECTS_SQL = f"""
WITH {BATCH_RECORDS}, {RATE_RECORDS}
SELECT source_file, raw_line AS raw_record, reason, bad_column,
       coalesce(day, DATE '{FIRST_DAY}') AS load_date
FROM (FROM batch_records UNION ALL BY NAME FROM rate_records)
WHERE reason IS NOT NULL AND load_date BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"""


def strict_import_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempt a strict import of the run day, and return the validation result for each file."""
    store, delivery = create_store_and_delivery(Dataset(spark, sf_dir))
    results_df, _ = import_strictly(store, delivery, [RUN_DAY])
    return results_df


STRICT_IMPORT_GATE_SQL = f"""
WITH {BATCH_RECORDS}, {RATE_RECORDS},
files AS (
    SELECT source_file, 'transactions' AS source_name FROM batch_records_headers
    UNION ALL SELECT source_file, 'currencies' FROM rate_records_headers),
records AS (
    SELECT source_file, day, [fault_account_number_from, fault_account_number_to,
                              fault_currency_code, fault_amount] AS faults FROM batch_records
    UNION ALL
    SELECT source_file, day, [fault_currency_code, fault_currency_code_with, fault_currency_with_div]
    FROM rate_records)
SELECT *, undated_records + bad_number_records = 0 AS file_passes,
       bool_and(file_passes) OVER (PARTITION BY source_name) AS source_passes
FROM (SELECT source_file, source_name, count(faults) AS records_read,
             count(faults) - count(day) AS undated_records,
             count(day) FILTER (list_contains(faults, 'malformed')) AS bad_number_records
      FROM files LEFT JOIN records USING (source_file) GROUP BY ALL)"""
