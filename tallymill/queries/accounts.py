"""Sender, account and payment graph reports over a dataset's transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.graph import components, rank, trace
from tallymill.queries.setup import FIRST_DAY, LAST_DAY, RUN_DAY
from tallymill.queries.sql_parts import PAYMENTS
from tallymill.reports import risk, senders
from tallymill.sources.dataset import Dataset


def top_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten senders by turnover for each day and currency."""
    return senders.top_senders(Dataset(spark, sf_dir).transactions)


TOP_SENDERS_SQL = f"""
WITH {PAYMENTS}
SELECT date_update, currency_from,
       row_number() OVER (mart_row ORDER BY sum(amount) DESC, account_number_from)::INT AS sender_rank,
       account_number_from, sum(amount)::BIGINT AS amount_sum, count(*) AS cnt_transactions,
       (sum(sum(amount)) OVER mart_row)::BIGINT AS currency_amount_sum
FROM payments GROUP BY date_update, currency_from, account_number_from
WINDOW mart_row AS (PARTITION BY date_update, currency_from) QUALIFY sender_rank <= 10"""


def rolling_active_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active senders and first-time senders per currency."""
    return senders.rolling_active_senders(
        Dataset(spark, sf_dir).transactions, FIRST_DAY, LAST_DAY
    )


ROLLING_ACTIVE_SENDERS_SQL = f"""
WITH {PAYMENTS},
aged AS (
    SELECT d::DATE AS date_update, currency_from, account_number_from AS sender,
           d::DATE - p.date_update AS age, max(age) OVER (PARTITION BY d, currency_from, sender) AS oldest
    FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) days(d), payments p)
SELECT date_update, currency_from, count(DISTINCT sender) FILTER (age = 0) AS senders_1d,
       count(DISTINCT sender) FILTER (age BETWEEN 0 AND 6) AS senders_7d,
       count(DISTINCT sender) FILTER (age BETWEEN 0 AND 27) AS senders_28d,
       count(DISTINCT sender) FILTER (oldest = 0) AS new_senders
FROM aged GROUP BY ALL"""


def sender_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sender retention by weekly cohort."""
    return senders.sender_retention(Dataset(spark, sf_dir).transactions)


SENDER_RETENTION_SQL = f"""
WITH {PAYMENTS},
active AS (
    SELECT *, min(week) OVER (PARTITION BY account_number_from) AS cohort_week
    FROM (SELECT DISTINCT account_number_from, date_trunc('week', date_update)::DATE AS week
          FROM payments))
SELECT cohort_week, since::INT AS weeks_since, count(*) FILTER (week = cohort_week) AS cohort_size,
       count(*) FILTER (week - cohort_week = 7 * since) AS active_senders,
       active_senders / cohort_size AS retention
FROM active, generate_series(0, ((SELECT max(week) FROM active) - cohort_week) // 7) weeks(since)
GROUP BY cohort_week, since"""


def account_net_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's inflow, outflow and running net position."""
    return senders.account_net_flow(Dataset(spark, sf_dir).transactions)


ACCOUNT_NET_FLOW_SQL = f"""
WITH {PAYMENTS},
sides AS (
    SELECT account_number_to AS account_number, currency_code, date_update, amount AS got, 0 AS paid
    FROM payments
    UNION ALL SELECT account_number_from, currency_code, date_update, 0, amount FROM payments)
SELECT account_number, currency_code, date_update AS transaction_date,
       sum(got)::BIGINT AS amount_in, sum(paid)::BIGINT AS amount_out,
       (sum(sum(got) - sum(paid)) OVER (PARTITION BY account_number, currency_code
                                        ORDER BY date_update))::BIGINT AS net_to_date
FROM sides GROUP BY account_number, currency_code, date_update"""


def suspected_double_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments repeated within a minute under a different operation ID."""
    return risk.suspected_double_payments(Dataset(spark, sf_dir).transactions)


SUSPECTED_DOUBLE_PAYMENTS_SQL = f"""
WITH {PAYMENTS},
paid AS (
    SELECT DISTINCT operation_id, transaction_dt, account_number_from, account_number_to,
                    currency_code, amount FROM payments)
SELECT p.*, count(DISTINCT e.operation_id) AS earlier_operations,
       min(epoch_ms(p.transaction_dt) - epoch_ms(e.transaction_dt)) AS gap_ms
FROM paid p JOIN paid e USING (account_number_from, account_number_to, currency_code, amount)
WHERE e.operation_id <> p.operation_id AND e.transaction_dt >= p.transaction_dt - INTERVAL 60 SECOND
  AND (e.transaction_dt, e.operation_id) < (p.transaction_dt, p.operation_id)
GROUP BY ALL"""


def sender_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sender's daily peak payment count over a rolling one-hour window."""
    return risk.sender_velocity(Dataset(spark, sf_dir).transactions)


SENDER_VELOCITY_SQL = f"""
WITH {PAYMENTS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY account_number_from ORDER BY epoch_ms(transaction_dt)
                             RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS in_hour
    FROM payments)
SELECT account_number_from, date_update AS transaction_date, count(*) AS cnt_transactions,
       max(in_hour) AS peak_hour_count,
       first(transaction_dt ORDER BY in_hour DESC, transaction_dt) AS peak_dt
FROM counted GROUP BY ALL"""


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments far above the sender's median absolute amount in that currency."""
    return risk.amount_outliers(Dataset(spark, sf_dir).transactions)


AMOUNT_OUTLIERS_SQL = f"""
WITH {PAYMENTS},
usual AS (
    SELECT account_number_from, currency_code, count(*) AS sender_rows,
           list_sort(list(abs(amount::HUGEINT)))[(sender_rows + 1) // 2] AS size
    FROM payments GROUP BY account_number_from, currency_code)
SELECT operation_id, transaction_dt, account_number_from, currency_code, amount,
       size::BIGINT AS usual_amount, sender_rows
FROM payments JOIN usual USING (account_number_from, currency_code)
WHERE sender_rows >= 10 AND size > 0 AND abs(amount::HUGEINT) > 50 * size"""


def account_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of accounts in the payment graph."""
    return components.account_components(Dataset(spark, sf_dir).transactions)


def account_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return rank.account_pagerank(Dataset(spark, sf_dir).transactions)


def funds_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the accounts that funds could have reached from senders blocked on the run day."""
    return trace.trace_funds(Dataset(spark, sf_dir).transactions, RUN_DAY)
