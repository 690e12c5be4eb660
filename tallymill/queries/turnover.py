"""Turnover and currency conversion reports over a dataset's transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.queries.setup import FIRST_DAY, LAST_DAY
from tallymill.queries.sql_parts import (
    BASE_RATES,
    MART_METRICS,
    IS_PAYMENT,
    PAYMENTS,
    mart_metrics_cte,
)
from tallymill.reports import conversion, turnover
from tallymill.sources.dataset import Dataset


def eligibility_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored rows that each eligibility filter excludes from the mart."""
    return turnover.eligibility_funnel(Dataset(spark, sf_dir).transactions)


ELIGIBILITY_FUNNEL_SQL = f"""
SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from, count(*) AS stored_rows,
       count(*) FILTER (status <> 'done') AS not_done,
       count(*) FILTER (status = 'done' AND account_number_from <= 0) AS technical_sender,
       count(*) FILTER (status = 'done' AND account_number_from > 0 AND account_number_to <= 0)
           AS technical_recipient,
       count(*) FILTER ({IS_PAYMENT}) AS eligible_rows,
       count(*) FILTER (status <> 'done' AND translate(trim(status, ' '), 'DONE', 'done') = 'done')
           AS misspelt_done
FROM transaction_history GROUP BY ALL"""


def period_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate mart metrics by day, week and month, per currency and overall."""
    dataset = Dataset(spark, sf_dir)
    return turnover.period_metrics(dataset.transactions, dataset.rates)


PERIOD_METRICS_SQL = f"WITH {PAYMENTS}, {MART_METRICS}" + " UNION ALL".join(
    f"""
    SELECT '{grain}' AS grain, t.*, cnt_senders, cnt_transactions / cnt_senders AS avg_per_sender
    FROM (SELECT date_trunc('{grain}', date_update)::DATE AS period_start, currency_from,
                 sum(amount_total)::BIGINT AS amount_total,
                 sum(cnt_transactions)::BIGINT AS cnt_transactions
          FROM figures GROUP BY period_start, ROLLUP (currency_from)) t
    JOIN (SELECT date_trunc('{grain}', date_update)::DATE AS period_start, currency_from,
                 count(DISTINCT account_number_from) AS cnt_senders
          FROM payments GROUP BY period_start, ROLLUP (currency_from)) s
      ON t.period_start = s.period_start AND t.currency_from IS NOT DISTINCT FROM s.currency_from"""
    for grain in ["day", "week", "month"]
)


def turnover_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a gap-filled daily turnover series per currency for the scheduled date range."""
    dataset = Dataset(spark, sf_dir)
    return turnover.turnover_trend(
        dataset.transactions, dataset.rates, FIRST_DAY, LAST_DAY
    )


TURNOVER_TREND_SQL = f"""
WITH {MART_METRICS},
aged AS (
    SELECT d::DATE AS date_update, currency_from, amount_total AS total, d::DATE - f.date_update AS age
    FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) days(d), figures f)
SELECT date_update, currency_from, sum(if(age = 0, total, 0))::BIGINT AS amount_total,
       amount_total - sum(if(age = 1, total, 0))::BIGINT AS day_change,
       sum(if(age BETWEEN 0 AND 6, total, 0))::BIGINT AS total_7d,
       sum(if(age >= 0, total, 0))::BIGINT AS total_to_date
FROM aged GROUP BY date_update, currency_from"""


def country_type_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return converted turnover and sender counts by country and transaction type, with subtotals."""
    dataset = Dataset(spark, sf_dir)
    return turnover.country_type_breakdown(dataset.transactions, dataset.rates)


COUNTRY_TYPE_BREAKDOWN_SQL = f"""
WITH {PAYMENTS}, {BASE_RATES}
SELECT ['country_type', 'country', 'type', 'all'][grouping(country, transaction_type) + 1] AS breakdown,
       country, transaction_type,
       sum(amount::DECIMAL(30, 0) * coalesce(rate, 1.000))::DECIMAL(38, 3) AS amount_converted,
       count(*) AS cnt_transactions, count(DISTINCT account_number_from) AS cnt_senders
FROM payments LEFT JOIN base_rates USING (date_update, currency_from)
GROUP BY CUBE (country, transaction_type) HAVING count(*) > 0"""


def reversal_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each mart total comes from payments that were later reversed."""
    dataset = Dataset(spark, sf_dir)
    return turnover.reversal_exposure(dataset.transactions, dataset.rates)


REVERSAL_EXPOSURE_SQL = f"""
WITH {MART_METRICS},
unreversed AS (
    FROM transaction_history t ANTI JOIN transaction_history r
      ON r.status = 'reversed' AND r.operation_id = t.operation_id AND r.transaction_dt >= t.transaction_dt),
{mart_metrics_cte("standing", "unreversed")}
SELECT date_update, currency_from, f.cnt_transactions,
       f.cnt_transactions - coalesce(s.cnt_transactions, 0) AS cnt_reversed,
       f.amount_total, coalesce(s.amount_total, 0) AS amount_standing
FROM figures f LEFT JOIN standing s USING (date_update, currency_from)"""


def conversion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the local total, exchange rate, and exact and rounded metrics for each mart row."""
    dataset = Dataset(spark, sf_dir)
    return conversion.conversion_audit(dataset.transactions, dataset.rates)


CONVERSION_AUDIT_SQL = f"""
WITH {MART_METRICS}
SELECT date_update, currency_from, amount_local, rate,
       rate IS NULL AND currency_from <> 420 AS unconverted,
       amount_exact, amount_total, avg_exact, avg_transactions_per_account
FROM figures"""


def metrics_last_known_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert daily turnover, falling back to the last known rate when a day's rate is missing."""
    dataset = Dataset(spark, sf_dir)
    return conversion.convert_at_last_known_rate(dataset.transactions, dataset.rates)


METRICS_LAST_KNOWN_RATE_SQL = f"""
WITH {MART_METRICS}, {BASE_RATES}
SELECT f.date_update, f.currency_from, amount_local, r.date_update AS rate_date, r.rate,
       round(amount_local::DECIMAL(30, 0) * coalesce(r.rate, 1.000))::BIGINT AS amount_total
FROM figures f ASOF LEFT JOIN base_rates r
  ON f.currency_from = r.currency_from AND f.date_update >= r.date_update"""


def metrics_every_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert total daily turnover to every base currency in the rate history."""
    dataset = Dataset(spark, sf_dir)
    return conversion.convert_to_all_bases(dataset.transactions, dataset.rates)


METRICS_EVERY_BASE_SQL = f"""
WITH {MART_METRICS},
converted AS (
    SELECT f.date_update, base_code, cnt_transactions,
           round(amount_local::DECIMAL(30, 0) * coalesce(currency_with_div, 1.000)) AS total,
           currency_with_div IS NULL AND currency_from <> base_code AS unconverted
    FROM figures f CROSS JOIN (SELECT DISTINCT currency_code AS base_code FROM rate_history)
    LEFT JOIN rate_history r ON r.date_update = f.date_update
         AND r.currency_code = base_code AND r.currency_code_with = currency_from)
SELECT date_update, base_code, sum(total)::BIGINT AS amount_total,
       count(*) FILTER (unconverted) AS unconverted_currencies,
       sum(if(unconverted, cnt_transactions, 0))::BIGINT AS unconverted_transactions
FROM converted GROUP BY ALL"""


def suspect_rate_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily turnover converted at a rate that is inconsistent with its reverse quote."""
    dataset = Dataset(spark, sf_dir)
    return conversion.suspect_rate_exposure(dataset.transactions, dataset.rates)


SUSPECT_RATE_EXPOSURE_SQL = f"""
WITH {MART_METRICS}
SELECT f.date_update, currency_from, rate, currency_with_div AS reverse_rate, cnt_transactions,
       amount_local, amount_total
FROM figures f JOIN rate_history r
  ON r.date_update = f.date_update AND r.currency_code = currency_from AND r.currency_code_with = 420
WHERE currency_from <> 420 AND rate * reverse_rate NOT BETWEEN 0.9 AND 1.1"""


def cross_rate_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert daily turnover using the shortest path through that day's exchange rates."""
    dataset = Dataset(spark, sf_dir)
    return conversion.cross_rate_fill(dataset.transactions, dataset.rates)


CROSS_RATE_FILL_SQL = f"""
WITH RECURSIVE {MART_METRICS},
chains(day, code, codes, rate) USING KEY (day, code) AS (
    SELECT DISTINCT date_update, 420::BIGINT, [420::BIGINT], 1::DOUBLE FROM figures
    UNION ALL
    (SELECT DISTINCT ON (c.day, currency_code_with)
            c.day, currency_code_with, list_append(c.codes, currency_code_with) AS longer,
            c.rate * currency_with_div
     FROM chains c
     JOIN rate_history ON date_update = c.day AND currency_code = c.code AND currency_with_div > 0
     ANTI JOIN recurring.chains known ON known.day = c.day AND known.code = currency_code_with
     ORDER BY longer))
SELECT date_update, currency_from, amount_local, (len(codes) - 1)::INT AS hops,
       array_to_string(codes, '>') AS route, c.rate, amount_local * c.rate AS amount_converted
FROM figures LEFT JOIN chains c ON day = date_update AND code = currency_from"""
