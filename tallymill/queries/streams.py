"""Streaming queries, each run against a new store until the dataset's export is fully consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.queries.setup import (
    create_temp_store,
    store_with,
    create_transaction_folder,
)
from tallymill.queries.sql_parts import (
    BATCH_RECORDS,
    FEED_RECORDS,
    MART_METRICS,
    PAYMENTS,
    TRANSACTION_COLUMNS,
    VALID_FEED,
    mart_metrics_cte,
    merge_cte,
)
from tallymill.schemas import MART, TRANSACTIONS
from tallymill.sources.csv_files import CsvFiles
from tallymill.sources.dataset import Dataset
from tallymill.streaming import feed, files, mart, monitors, sessions, settlement
from tallymill.streaming.runner import LandingSource

_WINNERS = f"""{VALID_FEED},
winners AS (
    FROM valid_feed QUALIFY row_number() OVER (PARTITION BY operation_id, transaction_dt
                                               ORDER BY received_at DESC, record_id DESC) = 1)"""


def _history_source(spark: SparkSession, sf_dir: str) -> LandingSource:
    return LandingSource(Dataset(spark, sf_dir).stream_path("transaction_history"))


def _feed_source(spark: SparkSession, sf_dir: str) -> LandingSource:
    return LandingSource(Dataset(spark, sf_dir).stream_path("transaction_feed"))


def stream_file_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the batch files as a stream and return the stored totals per file and day."""
    store = create_temp_store(spark)
    folder = create_transaction_folder(Dataset(spark, sf_dir))
    column_names = CsvFiles.open(spark, folder, TRANSACTIONS).column_names
    files.start_file_import(
        store, LandingSource(folder), column_names
    ).awaitTermination()
    return files.landed_totals(store)


STREAM_FILE_IMPORT_SQL = f"""
WITH {BATCH_RECORDS}
SELECT batch_no, day AS transaction_date, count(*) - count(reason) AS accepted,
       count(reason) AS rejected, sum(if(reason IS NULL, amount, 0))::BIGINT AS amount_sum
FROM batch_records GROUP BY ALL"""


def stream_upsert_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed stream into the history table and return the updated table."""
    store = store_with(Dataset(spark, sf_dir), TRANSACTIONS)
    feed.start_history_upsert(store, _feed_source(spark, sf_dir)).awaitTermination()
    return store.table(TRANSACTIONS).read()


STREAM_UPSERT_HISTORY_SQL = f"""
WITH {_WINNERS}, {merge_cte("transactions", "transaction_history", "winners", TRANSACTIONS)}
SELECT * EXCLUDE (action) FROM transactions"""


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed stream and return the emitted rows."""
    store = create_temp_store(spark)
    feed.start_deduplication(store, _feed_source(spark, sf_dir)).awaitTermination()
    return store.log(feed.DISTINCT_ROWS).read()


STREAM_DEDUPLICATE_SQL = (
    f"WITH {VALID_FEED} SELECT DISTINCT {TRANSACTION_COLUMNS} FROM valid_feed"
)


def stream_global_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the mart by streaming the transaction history."""
    store = create_temp_store(spark)
    rates = Dataset(spark, sf_dir).rates
    mart.start_mart_updates(
        store, _history_source(spark, sf_dir), rates
    ).awaitTermination()
    return store.table(MART).read()


STREAM_GLOBAL_METRICS_SQL = (
    f"WITH {MART_METRICS} SELECT {', '.join(MART.columns)} FROM figures"
)


def stream_feed_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the mart by streaming directly from the raw feed."""
    store = create_temp_store(spark)
    rates = Dataset(spark, sf_dir).rates
    mart.start_feed_to_mart(
        store, _feed_source(spark, sf_dir), rates
    ).awaitTermination()
    return store.table(MART).read()


STREAM_FEED_TO_MART_SQL = f"""
WITH {_WINNERS}, {mart_metrics_cte("figures", "winners")}
SELECT {", ".join(MART.columns)} FROM figures"""


def stream_feed_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the feed stream and return the stored hourly data quality metrics."""
    store = create_temp_store(spark)
    monitors.start_feed_monitor(store, _feed_source(spark, sf_dir)).awaitTermination()
    return store.table(monitors.FEED_HOURS).read()


STREAM_FEED_MONITOR_SQL = f"""
WITH {FEED_RECORDS}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS record_count,
       count(*) FILTER (reason IS NULL) AS valid_count,
       count(*) FILTER (reason = 'missing') AS missing_count,
       count(*) FILTER (reason = 'malformed') AS malformed_count,
       count(*) FILTER (reason = 'oversize') AS oversize_count,
       count(*) FILTER (reason IS NULL AND received_at > day + INTERVAL '36 hours 5 minutes')
           AS late_count
FROM feed_records GROUP BY ALL"""


def stream_status_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate streamed statuses over one-hour sliding windows and return the stored windows."""
    store = create_temp_store(spark)
    monitors.start_status_windows(
        store, _history_source(spark, sf_dir)
    ).awaitTermination()
    return store.table(monitors.STATUS_WINDOWS).read()


STREAM_STATUS_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, transaction_dt) - to_minutes(15 * back) AS window_start,
       currency_code, count(*) AS row_count, count(*) FILTER (status = 'done') AS done_rows,
       count(*) FILTER (status = 'blocked') AS blocked_rows,
       blocked_rows / nullif(done_rows + blocked_rows, 0) AS blocked_share
FROM transaction_history, range(4) quarters(back) GROUP BY window_start, currency_code"""


def stream_settlement_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match queued operations to their outcomes in a stream and return the stored matches."""
    store = create_temp_store(spark)
    settlement.start_settlement_match(
        store, _history_source(spark, sf_dir)
    ).awaitTermination()
    return store.log(settlement.SETTLEMENTS).read()


STREAM_SETTLEMENT_MATCH_SQL = """
SELECT DISTINCT operation_id, q.transaction_dt AS queued_dt, o.transaction_dt AS outcome_dt,
       o.status AS outcome, epoch_ms(outcome_dt) - epoch_ms(queued_dt) AS wait_ms
FROM transaction_history q JOIN transaction_history o USING (operation_id)
WHERE q.status = 'queued' AND o.status IN ('done', 'blocked') AND wait_ms BETWEEN 0 AND 3600000"""


def stream_stuck_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect streamed operations with no outcome by their deadline and return the final list."""
    store = create_temp_store(spark)
    settlement.start_stuck_watch(
        store, _history_source(spark, sf_dir)
    ).awaitTermination()
    return settlement.stuck_operations(store)


STREAM_STUCK_OPERATIONS_SQL = """
WITH waits AS (
    SELECT operation_id, min(transaction_dt) FILTER (status = 'queued') AS queued_dt,
           min(transaction_dt) FILTER (status IN ('done', 'blocked')) AS outcome_dt,
           queued_dt + INTERVAL 1 HOUR AS deadline, max(max(transaction_dt)) OVER () AS clock
    FROM transaction_history GROUP BY operation_id)
SELECT operation_id, queued_dt, outcome_dt,
       epoch_ms(coalesce(outcome_dt, clock)) - epoch_ms(deadline) AS overdue_ms
FROM waits WHERE deadline < clock AND (outcome_dt IS NULL OR outcome_dt > deadline)"""


def stream_sender_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the payment stream by sender and return the stored sessions."""
    store = create_temp_store(spark)
    sessions.start_sessions(store, _history_source(spark, sf_dir)).awaitTermination()
    return sessions.current_sessions(store)


STREAM_SENDER_SESSIONS_SQL = f"""
WITH {PAYMENTS},
paused AS (
    SELECT *, transaction_dt - lag(transaction_dt)
              OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS pause
    FROM payments),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS session_no
    FROM paused)
SELECT account_number_from, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       count(*) AS cnt_transactions, count(DISTINCT account_number_to) AS cnt_recipients
FROM numbered GROUP BY account_number_from, session_no"""
