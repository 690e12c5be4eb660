"""Queries that create, reset, overwrite and cluster stored tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.layout import clustered
from tallymill.plans import tables
from tallymill.plans.feed import load_feed_day
from tallymill.queries.setup import RUN_DAY, create_temp_store, store_with
from tallymill.queries.sql_parts import VALID_FEED
from tallymill.reports.storage import layout_audit, stored_columns
from tallymill.schemas import CORE_TABLES, TRANSACTIONS
from tallymill.session import create_local_df, run_concurrently
from tallymill.sources.dataset import Dataset

# Covers the previous day, the run day, a rerun of the run day, and a day with no records.
_LOAD_DAYS = (RUN_DAY - timedelta(1), RUN_DAY, RUN_DAY, date(2022, 12, 31))


def init_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset a populated store and return column metadata with table row counts before and after."""
    store = store_with(Dataset(spark, sf_dir), *CORE_TABLES)
    counts_before = run_concurrently(
        spark, [table.read().count for table in tables.init_tables(store)]
    )
    reset_tables = tables.init_tables(store, reset=True)
    schemas = run_concurrently(
        spark, [partial(stored_columns, table) for table in reset_tables]
    )
    counts_after = run_concurrently(
        spark, [table.read().count for table in reset_tables]
    )
    return create_local_df(
        spark,
        [
            (*column, rows_before, rows_after)
            for columns, rows_before, rows_after in zip(
                schemas, counts_before, counts_after, strict=True
            )
            for column in columns
        ],
        "table_name string, column_name string, column_position int, data_type string,"
        " in_merge_key boolean, rows_before bigint, rows_after bigint",
    )


INIT_TABLES_SQL = " UNION ALL".join(
    f"""
    SELECT '{spec.name}' || suffix AS table_name, name AS column_name, cid + 1 AS column_position,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(type) END AS data_type,
           name IN {spec.key} AS in_merge_key,
           if(suffix = '', (SELECT count(*) FROM {source_table}), 0) AS rows_before, 0::BIGINT AS rows_after
    FROM pragma_table_info('{source_table}'), (VALUES (''), ('_inc')) suffixes(suffix)"""
    for spec, source_table in zip(
        CORE_TABLES, ["transaction_history", "rate_history", "mart_history"]
    )
)


def load_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the same increment table from the feed four times and return statistics for each load."""
    store = create_temp_store(spark)
    feed = Dataset(spark, sf_dir).feed
    agg_exprs = [
        F.count("*"),
        F.count_distinct(*TRANSACTIONS.key),
        F.sum("amount"),
        F.min("transaction_dt"),
        F.max("transaction_dt"),
    ]
    return create_local_df(
        spark,
        [
            (load_no, day, *load_feed_day(store, feed, day).agg(*agg_exprs).first())
            for load_no, day in enumerate(_LOAD_DAYS, 1)
        ],
        "load_no int, load_date date, row_count bigint, key_count bigint, amount_sum bigint,"
        " first_dt timestamp_ntz, last_dt timestamp_ntz",
    )


LOAD_INCREMENT_SQL = f"""
WITH {VALID_FEED}
SELECT load_no, load_date, count(day) AS row_count,
       count(DISTINCT operation_id || transaction_dt) AS key_count, sum(amount)::BIGINT AS amount_sum,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM (VALUES {", ".join(f"({n}, DATE '{day}')" for n, day in enumerate(_LOAD_DAYS, 1))})
     loads(load_no, load_date)
LEFT JOIN valid_feed ON day = load_date GROUP BY ALL"""


def clustered_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transaction history with a clustered layout and audit each day's output files."""
    table = create_temp_store(spark).table(TRANSACTIONS)
    table.replace_all(Dataset(spark, sf_dir).transactions, clustered)
    return layout_audit(table)
