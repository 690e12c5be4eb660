"""Queries that run the daily jobs against a new store using a dataset's files and tables."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import daily, staging
from tallymill.plans.mart import refresh_mart
from tallymill.queries.setup import (
    FIRST_DAY,
    LAST_DAY,
    RUN_DAY,
    rate_files,
    create_store_and_delivery,
    store_with,
    transaction_files,
)
from tallymill.queries.sql_parts import (
    BATCH_RECORDS,
    MART_METRICS,
    RATE_RECORDS,
    mart_metrics_cte,
    merge_cte,
)
from tallymill.schemas import CORE_TABLES, MART, RATES, TRANSACTIONS
from tallymill.session import create_local_df, run_concurrently
from tallymill.sources.dataset import Dataset
from tallymill.sources.store import Store

_OF_RUN_DAY = f"reason IS NULL AND day = '{RUN_DAY}'"
_OF_SCHEDULE = f"reason IS NULL AND day BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"

_DAY_OF_TRANSACTIONS = f"""{BATCH_RECORDS},
{merge_cte("transactions", "transaction_history", f"batch_records WHERE {_OF_RUN_DAY}", TRANSACTIONS)}"""

_DAY_OF_RATES = f"""{RATE_RECORDS},
{merge_cte("currencies", "rate_history", f"rate_records WHERE {_OF_RUN_DAY}", RATES)}"""

_WHOLE_SCHEDULE = f"""{BATCH_RECORDS}, {RATE_RECORDS},
{merge_cte("transactions", "(FROM batch_records LIMIT 0)", f"batch_records WHERE {_OF_SCHEDULE}", TRANSACTIONS)},
{merge_cte("currencies", "(FROM rate_records LIMIT 0)", f"rate_records WHERE {_OF_SCHEDULE}", RATES)},
{mart_metrics_cte("figures", "transactions", "currencies")}"""

_MART_AFTER_RUN_DAY = merge_cte(
    "mart", "mart_history", f"figures WHERE date_update = '{RUN_DAY}'", MART
)


def import_rates_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the run day's records from the rate file, and return the stored rate history."""
    data = Dataset(spark, sf_dir)
    store, files = run_concurrently(
        spark, [partial(store_with, data, RATES), partial(rate_files, data)]
    )
    staging.import_source(store, files, [RUN_DAY])
    return store.table(RATES).read()


IMPORT_RATES_DAY_SQL = f"WITH {_DAY_OF_RATES} SELECT * EXCLUDE (action) FROM currencies"


def import_transactions_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the run day's records from all batch files, and return the stored transaction history."""
    data = Dataset(spark, sf_dir)
    store, files = run_concurrently(
        spark,
        [partial(store_with, data, TRANSACTIONS), partial(transaction_files, data)],
    )
    staging.import_source(store, files, [RUN_DAY])
    return store.table(TRANSACTIONS).read()


IMPORT_TRANSACTIONS_DAY_SQL = (
    f"WITH {_DAY_OF_TRANSACTIONS} SELECT * EXCLUDE (action) FROM transactions"
)


def staging_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the run day from both sources twice, and return load statistics per run and source."""
    store, delivery = create_store_and_delivery(
        Dataset(spark, sf_dir), TRANSACTIONS, RATES
    )
    specs = [files.spec for files in delivery.sources]
    rows = []
    for run_no in (1, 2):
        reports = staging.import_to_staging(store, delivery, [RUN_DAY])
        history_counts = run_concurrently(
            spark, [store.table(spec).read().count for spec in specs]
        )
        reject_counts = run_concurrently(
            spark, [store.rejects(spec).read().count for spec in specs]
        )
        rows += [
            (run_no, *astuple(report), *counts)
            for report, *counts in zip(reports, history_counts, reject_counts)
        ]
    return create_local_df(
        spark,
        rows,
        "run_no int, source_name string, records_read bigint, other_day bigint, loaded bigint,"
        " rejected bigint, keys_withheld bigint, keys_inserted bigint, keys_updated bigint,"
        " keys_unchanged bigint, history_rows bigint, stored_rejects bigint",
    )


STAGING_IMPORT_SQL = f"""
WITH {_DAY_OF_TRANSACTIONS}, {_DAY_OF_RATES},
{merge_cte("transactions_again", "transactions", f"batch_records WHERE {_OF_RUN_DAY}", TRANSACTIONS)},
{merge_cte("currencies_again", "currencies", f"rate_records WHERE {_OF_RUN_DAY}", RATES)}
""" + " UNION ALL".join(
    f"""
    SELECT {run_no} AS run_no, '{source}' AS source_name, *, rejected AS stored_rejects
    FROM (SELECT count(*) AS records_read, count(*) FILTER (day <> '{RUN_DAY}') AS other_day,
                 count(*) FILTER ({_OF_RUN_DAY}) AS loaded,
                 records_read - other_day - loaded AS rejected FROM {records_cte}),
         (SELECT count(*) FILTER (action = 'withheld') AS keys_withheld,
                 count(*) FILTER (action = 'insert') AS keys_inserted,
                 count(*) FILTER (action = 'update') AS keys_updated,
                 count(*) FILTER (action = 'unchanged') AS keys_unchanged FROM {source}{suffix}_keys),
         (SELECT count(*) AS history_rows FROM {source}{suffix})"""
    for run_no, suffix in [(1, ""), (2, "_again")]
    for source, records_cte in [
        ("transactions", "batch_records"),
        ("currencies", "rate_records"),
    ]
)


def mart_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the run day from stored history, and return the stored mart."""
    store = store_with(Dataset(spark, sf_dir), *CORE_TABLES)
    refresh_mart(store, [RUN_DAY])
    return store.table(MART).read()


MART_REFRESH_SQL = (
    f"WITH {MART_METRICS}, {_MART_AFTER_RUN_DAY} SELECT * EXCLUDE (action) FROM mart"
)


def daily_files_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline end to end for the run day, and return the stored mart."""
    store, delivery = create_store_and_delivery(Dataset(spark, sf_dir), *CORE_TABLES)
    daily.run_day(store, delivery, RUN_DAY)
    return store.table(MART).read()


DAILY_FILES_TO_MART_SQL = f"""
WITH {_DAY_OF_TRANSACTIONS}, {_DAY_OF_RATES}, {mart_metrics_cte("figures", "transactions", "currencies")},
{_MART_AFTER_RUN_DAY}
SELECT * EXCLUDE (action) FROM mart"""


def backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all scheduled days into an empty store, and return the stored mart."""
    store, delivery = create_store_and_delivery(Dataset(spark, sf_dir))
    daily.backfill(store, delivery, FIRST_DAY, LAST_DAY)
    return store.table(MART).read()


BACKFILL_SQL = f"WITH {_WHOLE_SCHEDULE} SELECT {', '.join(MART.columns)} FROM figures"


def catch_up_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an interruption partway through the run day, resume, and return each day's load status."""
    store, delivery = create_store_and_delivery(Dataset(spark, sf_dir))
    daily.catch_up(store, delivery, FIRST_DAY, RUN_DAY - timedelta(1))
    staging.import_source(
        store, delivery.transactions, [RUN_DAY], undated_day=FIRST_DAY
    )

    reopened_store = Store(spark, store.root)
    daily.catch_up(reopened_store, delivery, FIRST_DAY, LAST_DAY)
    return daily.load_status(reopened_store, FIRST_DAY, LAST_DAY)


CATCH_UP_AFTER_STOP_SQL = f"""
WITH {_WHOLE_SCHEDULE}
SELECT d::DATE AS load_date, if(d < '{RUN_DAY}', 1, 2) AS finished_by,
       (SELECT count(*) FROM transactions WHERE transaction_dt::DATE = d) AS transaction_rows,
       (SELECT count(*) FROM currencies WHERE date_update = d) AS rate_rows,
       (SELECT count(*) FROM figures WHERE date_update = d) AS mart_rows,
       (SELECT coalesce(sum(cnt_transactions), 0)::BIGINT FROM figures WHERE date_update = d)
           AS mart_transactions,
       (SELECT count(reason) FROM (FROM batch_records UNION ALL BY NAME FROM rate_records)
        WHERE coalesce(day, DATE '{FIRST_DAY}') = d) AS reject_rows
FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) days(d)"""
