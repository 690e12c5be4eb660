"""Queries that upsert a dataset's increments into its history tables or preview the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.metrics import global_metrics
from tallymill.operators.validation import validate_records, split_valid_and_rejected
from tallymill.plans.feed import replay_rejects
from tallymill.plans.mart import apply_corrections
from tallymill.plans.merge import MergePlan
from tallymill.plans.tables import bulk_load
from tallymill.queries.setup import create_temp_store, store_with, transaction_files
from tallymill.queries.sql_parts import (
    BATCH_RECORDS,
    FEED_RECORDS,
    MART_METRICS,
    TRANSACTION_VALUES,
    validation_cte,
    differing_columns_sql,
    mart_metrics_cte,
    merge_cte,
)
from tallymill.reports import increments
from tallymill.reports.deliveries import reconcile
from tallymill.schemas import (
    CORE_TABLES,
    FEED_QUARANTINE,
    MART,
    RATES,
    TRANSACTIONS,
    TableSpec,
)
from tallymill.sources.dataset import Dataset
from tallymill.sources.scratch import Scratch, materialize

_MERGED_TRANSACTIONS = merge_cte(
    "transactions", "transaction_history", "transaction_increment", TRANSACTIONS
)
_MERGED_RATES = merge_cte("currencies", "rate_history", "rate_increment", RATES)


def _merge_and_label(
    history_df: DataFrame, increment_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert into a new store seeded with ``history_df``, and return the stored rows with their merge action."""
    spark = history_df.sparkSession
    plan = MergePlan(
        bulk_load(create_temp_store(spark), {spec: history_df}),
        spec,
        increment_df,
        Scratch(spark),
    )
    plan.write()
    return plan.labelled(history_df)


def upsert_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the rate increment into stored rate history, labelling each row with its merge action."""
    data = Dataset(spark, sf_dir)
    return _merge_and_label(data.rates, data.read("rate_increment"), RATES)


UPSERT_CURRENCIES_SQL = f"WITH {_MERGED_RATES} FROM currencies"


def upsert_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the transaction increment into stored history, labelling each row with its merge action."""
    data = Dataset(spark, sf_dir)
    return _merge_and_label(
        data.transactions, data.read("transaction_increment"), TRANSACTIONS
    )


UPSERT_TRANSACTIONS_SQL = f"WITH {_MERGED_TRANSACTIONS} FROM transactions"


def upsert_global_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute metrics for all days and upsert them into the stored mart, showing which rows were stale."""
    data = Dataset(spark, sf_dir)
    metrics_df = materialize(global_metrics(data.transactions, data.rates))
    return _merge_and_label(data.read("mart_history"), metrics_df, MART)


UPSERT_GLOBAL_METRICS_SQL = f"WITH {MART_METRICS}, {merge_cte('mart', 'mart_history', 'figures', MART)} FROM mart"


def late_correction_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge both increments, refresh the affected days, and return the stored mart."""
    data = Dataset(spark, sf_dir)
    store = store_with(data, *CORE_TABLES)
    apply_corrections(
        store, data.read("transaction_increment"), data.read("rate_increment")
    )
    refreshed_keys_df = (
        store.increment(MART).read().select(*MART.key, F.lit(True).alias("refreshed"))
    )
    return (
        store.table(MART)
        .read()
        .join(refreshed_keys_df, list(MART.key), "left")
        .fillna(False)
    )


LATE_CORRECTION_REFRESH_SQL = f"""
WITH {_MERGED_TRANSACTIONS}, {_MERGED_RATES}, {mart_metrics_cte("figures", "transactions", "currencies")},
affected AS (
    SELECT transaction_dt::DATE FROM transactions WHERE action IN ('insert', 'update')
    UNION SELECT date_update FROM currencies WHERE action IN ('insert', 'update') AND currency_code = 420),
{merge_cte("mart", "mart_history", "figures WHERE date_update IN (FROM affected)", MART)}
SELECT * EXCLUDE (action), action <> 'retained' AS refreshed FROM mart"""


def reject_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the feed's rejects, replay them into stored history, and return their outcomes."""
    data = Dataset(spark, sf_dir)
    _, rejected_df = split_valid_and_rejected(
        validate_records(data.feed, TRANSACTIONS), TRANSACTIONS
    )
    seed_data = {TRANSACTIONS: data.transactions, FEED_QUARANTINE: rejected_df}
    return replay_rejects(bulk_load(create_temp_store(spark), seed_data))


REJECT_REPLAY_SQL = f"""
WITH {FEED_RECORDS},
trimmed AS (SELECT record_id, trim(COLUMNS('^raw_'), ' ') FROM feed_records WHERE reason IS NOT NULL),
{validation_cte("retried", "trimmed", TRANSACTIONS)},
{merge_cte("replayed", "transaction_history", "retried WHERE reason IS NULL", TRANSACTIONS)}
SELECT record_id, coalesce(action, 'rejected') AS outcome, k.operation_id, k.transaction_dt
FROM retried r LEFT JOIN replayed_keys k
  ON reason IS NULL AND r.operation_id = k.operation_id AND r.transaction_dt = k.transaction_dt"""


def restatement_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview how the pending increments would change daily turnover, without merging them."""
    data = Dataset(spark, sf_dir)
    return increments.restatement_impact(
        data.transactions,
        data.read("transaction_increment"),
        data.rates,
        data.read("rate_increment"),
    )


RESTATEMENT_IMPACT_SQL = f"""
WITH {_MERGED_TRANSACTIONS}, {_MERGED_RATES}, {mart_metrics_cte("earlier")},
{mart_metrics_cte("halfway", "transactions")}, {mart_metrics_cte("later", "transactions", "currencies")}
SELECT date_update, currency_from, earlier.amount_total AS total_before,
       halfway.amount_total AS total_old_rates, later.amount_total AS total_after,
       coalesce(earlier.cnt_transactions, 0) AS cnt_before,
       coalesce(later.cnt_transactions, 0) AS cnt_after
FROM earlier FULL JOIN (halfway JOIN later USING (date_update, currency_from))
     USING (date_update, currency_from)
WHERE cnt_before <> cnt_after OR total_before IS DISTINCT FROM total_old_rates
   OR total_old_rates IS DISTINCT FROM total_after"""


def increment_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys with exact duplicates or conflicting versions in the transaction increment."""
    data = Dataset(spark, sf_dir)
    return increments.find_duplicate_keys(
        data.read("transaction_increment"), data.transactions, TRANSACTIONS
    )


INCREMENT_KEY_AUDIT_SQL = f"""
SELECT operation_id, transaction_dt, count(*) AS copies,
       count(DISTINCT ({TRANSACTION_VALUES})) AS versions,
       {differing_columns_sql(TRANSACTIONS.values)} AS differing_columns,
       (SELECT count(*) FROM transaction_history h
        WHERE h.operation_id = i.operation_id AND h.transaction_dt = i.transaction_dt) AS history_rows
FROM transaction_increment i GROUP BY operation_id, transaction_dt HAVING copies > 1"""


def upsert_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the old and new value of each field that the transaction increment changes."""
    data = Dataset(spark, sf_dir)
    return increments.change_log(
        data.transactions, data.read("transaction_increment"), TRANSACTIONS
    )


UPSERT_CHANGE_LOG_SQL = f"WITH {_MERGED_TRANSACTIONS}" + " UNION".join(f"""
    SELECT operation_id, transaction_dt, '{name}' AS column_name,
           h.{name}::VARCHAR AS old_value, i.{name}::VARCHAR AS new_value
    FROM transaction_history h JOIN transactions_versions i USING (operation_id, transaction_dt)
    WHERE versions = 1 AND h.{name} <> i.{name}""" for name in TRANSACTIONS.values)


def file_history_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the source files against stored history for each day."""
    data = Dataset(spark, sf_dir)
    return reconcile(transaction_files(data), data.transactions)


FILE_HISTORY_RECONCILIATION_SQL = f"""
WITH {BATCH_RECORDS},
{merge_cte("compared", "transaction_history", "batch_records WHERE reason IS NULL", TRANSACTIONS)}
SELECT transaction_dt::DATE AS transaction_date,
       count(*) FILTER (action = 'withheld') AS keys_conflicting,
       count(*) FILTER (action = 'insert') AS keys_files_only,
       count(*) FILTER (action IS NULL) AS keys_history_only,
       count(*) FILTER (action = 'update') AS keys_differing,
       count(*) FILTER (action = 'unchanged') AS keys_equal,
       keys_files_only + keys_differing > 0 AS needs_reload
FROM compared_keys
FULL JOIN (SELECT DISTINCT operation_id, transaction_dt FROM transaction_history)
     USING (operation_id, transaction_dt)
GROUP BY transaction_date"""
