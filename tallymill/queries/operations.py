"""Reports on a dataset's operations and its transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.queries.sql_parts import (
    FEED_RECORDS,
    PAYMENTS,
    TRANSACTION_COLUMNS,
    TRANSACTION_VALUES,
    VALID_FEED,
    mart_metrics_cte,
)
from tallymill.reports import feed, operations
from tallymill.schemas import OPERATION_COLUMNS, TRANSACTIONS
from tallymill.sources.dataset import Dataset


def operation_latest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each operation."""
    return operations.latest_status(Dataset(spark, sf_dir).transactions)


OPERATION_LATEST_STATUS_SQL = f"""
SELECT *, min(transaction_dt) OVER operation AS first_dt, count(*) OVER operation AS history_rows
FROM transaction_history WINDOW operation AS (PARTITION BY operation_id)
QUALIFY row_number() OVER (operation ORDER BY transaction_dt DESC, status, {TRANSACTION_VALUES}) = 1"""


def double_counted_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find operations that the mart counts more than once."""
    return operations.find_double_counted(Dataset(spark, sf_dir).transactions)


DOUBLE_COUNTED_OPERATIONS_SQL = f"""
WITH {PAYMENTS},
ordered AS (
    SELECT *, row_number() OVER operation AS place, first(currency_code) OVER operation AS first_code
    FROM payments
    WINDOW operation AS (PARTITION BY operation_id ORDER BY transaction_dt, currency_code, amount))
SELECT operation_id, count(*) AS done_rows, count(DISTINCT transaction_dt) AS distinct_times,
       count(DISTINCT date_update) AS distinct_days, min(transaction_dt) AS first_dt,
       max(transaction_dt) AS last_dt, first_code AS currency_code,
       sum(if(place > 1 AND currency_from = first_code, amount, 0))::BIGINT AS excess_amount
FROM ordered GROUP BY operation_id, first_code HAVING done_rows > 1"""


def operation_lifecycle_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count operations per start date that were never queued, never finished or have conflicting records."""
    return operations.lifecycle_audit(Dataset(spark, sf_dir).transactions)


OPERATION_LIFECYCLE_AUDIT_SQL = f"""
WITH operations AS (
    SELECT min(transaction_dt)::DATE AS start_date, list(status) AS statuses,
           count(DISTINCT ({", ".join(OPERATION_COLUMNS)})) AS versions
    FROM transaction_history GROUP BY operation_id)
SELECT start_date, count(*) AS operations, count(*) FILTER ('queued' NOT IN statuses) AS never_queued,
       count(*) FILTER (NOT list_has_any(statuses, ['done', 'blocked'])) AS never_finished,
       count(*) FILTER (list_has_all(statuses, ['done', 'blocked'])) AS done_and_blocked,
       count(*) FILTER (versions > 1) AS rows_disagree
FROM operations GROUP BY start_date"""


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily counts and duration statistics for each status transition."""
    return operations.status_transitions(Dataset(spark, sf_dir).transactions)


STATUS_TRANSITIONS_SQL = """
WITH steps AS (
    SELECT transaction_dt::DATE AS transaction_date, lag(status) OVER operation AS from_status,
           status AS to_status, epoch_ms(transaction_dt) - lag(epoch_ms(transaction_dt)) OVER operation AS ms
    FROM (SELECT DISTINCT operation_id, transaction_dt, status FROM transaction_history)
    WINDOW operation AS (PARTITION BY operation_id ORDER BY transaction_dt, status DESC))
SELECT transaction_date, from_status, to_status, count(*) AS moves,
       list_sort(list(ms))[(moves + 1) // 2] AS median_ms,
       list_sort(list(ms))[(95 * moves + 99) // 100] AS p95_ms, max(ms) AS max_ms
FROM steps WHERE from_status IS NOT NULL GROUP BY transaction_date, from_status, to_status"""


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty operations per mart row."""
    return operations.audit_sample(Dataset(spark, sf_dir).transactions)


def feed_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw column's validation errors, cardinality and maximum length by arrival date."""
    return feed.quality_profile(Dataset(spark, sf_dir).feed)


FEED_QUALITY_PROFILE_SQL = f"WITH {FEED_RECORDS}" + " UNION ALL".join(f"""
    SELECT received_at::DATE AS received_date, '{name}' AS column_name, count(*) AS record_count,
           count(*) FILTER (fault_{name} = 'missing') AS missing_count,
           count(*) FILTER (fault_{name} = 'malformed') AS malformed_count,
           count(*) FILTER (fault_{name} = 'oversize') AS oversize_count,
           count(DISTINCT {name}) AS distinct_values, coalesce(max(strlen(raw_{name})), 0) AS max_bytes
    FROM feed_records GROUP BY ALL""" for name in TRANSACTIONS.columns)


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records that arrived after their day's import, and flag the days that need a rerun."""
    return feed.late_arrivals(Dataset(spark, sf_dir).feed)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {VALID_FEED},
by_key AS (
    SELECT day, count(*) AS records, count(*) FILTER (late) AS lates, max(received_at) AS received,
           last(({TRANSACTION_VALUES}) ORDER BY received_at, record_id) FILTER (late)
           <> last(({TRANSACTION_VALUES}) ORDER BY received_at, record_id) FILTER (NOT late) AS corrected
    FROM valid_feed GROUP BY day, operation_id, transaction_dt)
SELECT day AS transaction_date, sum(records)::BIGINT AS valid_records,
       sum(lates)::BIGINT AS late_records, count(*) FILTER (lates = records) AS missed_keys,
       count(*) FILTER (corrected) AS corrected_keys, max(received) AS last_received_at,
       missed_keys + corrected_keys > 0 AS needs_rerun
FROM by_key GROUP BY day"""


def mart_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the feed's mart metrics as first published with their final values."""
    data = Dataset(spark, sf_dir)
    return feed.mart_revisions(data.feed, data.rates)


MART_REVISIONS_SQL = f"""
WITH {VALID_FEED},
imported AS (
    FROM (SELECT DISTINCT {TRANSACTION_COLUMNS} FROM valid_feed WHERE NOT late)
    QUALIFY count(*) OVER (PARTITION BY operation_id, transaction_dt) = 1),
last_of_all AS (
    SELECT DISTINCT ON (operation_id, transaction_dt) * FROM valid_feed
    ORDER BY received_at DESC, record_id DESC),
{mart_metrics_cte("published", "imported")}, {mart_metrics_cte("revised", "last_of_all")}
SELECT date_update, currency_from,
       coalesce(p.cnt_transactions, 0) AS cnt_at_import, coalesce(r.cnt_transactions, 0) AS cnt_final,
       coalesce(p.amount_total, 0) AS total_at_import, coalesce(r.amount_total, 0) AS total_final
FROM published p FULL JOIN revised r USING (date_update, currency_from)"""


def transaction_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each transaction in the feed with its validity interval (SCD Type 2)."""
    return feed.transaction_versions(Dataset(spark, sf_dir).feed)


TRANSACTION_VERSIONS_SQL = f"""
WITH {VALID_FEED},
versions AS (
    FROM valid_feed
    QUALIFY ({TRANSACTION_VALUES}) IS DISTINCT FROM lag(({TRANSACTION_VALUES}))
            OVER (PARTITION BY operation_id, transaction_dt ORDER BY received_at, record_id))
SELECT {TRANSACTION_COLUMNS}, (row_number() OVER arrival)::INT AS version_no,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM versions
WINDOW arrival AS (PARTITION BY operation_id, transaction_dt ORDER BY received_at, record_id)"""
