"""Serving-layer queries: catalog registration, concurrent reads, compaction and CSV exports."""

from __future__ import annotations

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.operators.layout import unshuffled
from tallymill.operators.metrics import transaction_day
from tallymill.plans.export import export_histories
from tallymill.plans.mart import refresh_mart
from tallymill.plans.merge import load_increment, merge_into
from tallymill.plans.tables import compact
from tallymill.queries.setup import create_temp_store, store_with
from tallymill.queries.sql_parts import mart_metrics_cte, merge_cte
from tallymill.reports.storage import layout_audit, replaced_files
from tallymill.schemas import (
    CORE_TABLES,
    MART,
    MEASURES,
    RATES,
    TRANSACTIONS,
    TableSpec,
)
from tallymill.session import create_local_df, run_concurrently
from tallymill.sources.dataset import Dataset
from tallymill.sources.scratch import Scratch, materialize
from tallymill.sources.sql_names import register_tables
from tallymill.sources.store import Store, UnfinishedWriteError
from tallymill.sources.text_records import read_records

_MERGED_TRANSACTIONS = merge_cte(
    "transactions", "transaction_history", "transaction_increment", TRANSACTIONS
)


def catalog_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query each catalog table's daily totals with Spark SQL, before and after loading both increments."""
    data = Dataset(spark, sf_dir)
    run_id = uuid.uuid4().hex
    store = store_with(data, *CORE_TABLES)
    table_names = register_tables(store, f"staging_{run_id}", f"dwh_{run_id}")
    totals_sql = " UNION ALL ".join(
        f"""SELECT :phase AS phase, '{spec.name}' AS table_name, {spec.day_column} AS table_date,
                   count(*) AS row_count, sum(CAST({MEASURES[spec.name]} AS DECIMAL(28, 3))) AS value_sum
            FROM {table_names[spec.name]} GROUP BY {spec.day_column}"""
        for spec in CORE_TABLES
    )
    before_df = materialize(spark.sql(totals_sql, {"phase": "before"}))

    def upsert(spec: TableSpec, export_name: str) -> None:
        merge_into(store, spec, load_increment(store, spec, data.read(export_name)))

    run_concurrently(
        spark,
        [
            partial(upsert, TRANSACTIONS, "transaction_increment"),
            partial(upsert, RATES, "rate_increment"),
        ],
    )
    refresh_mart(store, store.table(TRANSACTIONS).days())
    return before_df.union(spark.sql(totals_sql, {"phase": "after"}))


CATALOG_TABLES_SQL = f"""
WITH {_MERGED_TRANSACTIONS}, {merge_cte("currencies", "rate_history", "rate_increment", RATES)},
{mart_metrics_cte("figures", "transactions", "currencies")}, {merge_cte("global_metrics", "mart_history", "figures", MART)}
""" + " UNION ALL".join(
    f"""
    SELECT '{phase}' AS phase, '{spec.name}' AS table_name, {spec.time_column}::DATE AS table_date,
           count(*) AS row_count, sum({MEASURES[spec.name]})::DECIMAL(38, 3) AS value_sum
    FROM {table} GROUP BY ALL"""
    for spec, export_name in zip(
        CORE_TABLES, ["transaction_history", "rate_history", "mart_history"]
    )
    for phase, table in [("before", export_name), ("after", spec.name)]
)


def read_during_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Poll stored history during a merge, and report daily totals before and after, plus read consistency."""
    data = Dataset(spark, sf_dir)
    store = store_with(data, TRANSACTIONS)
    table = Store(spark, store.root).table(TRANSACTIONS)

    def read_daily_totals() -> dict | None:
        def collect_totals() -> list:
            return (
                table.read()
                .groupBy(transaction_day())
                .agg(F.count("*"), F.sum("amount"))
                .collect()
            )

        try:
            return {
                day: tuple(totals)
                for day, *totals in table.consistently(collect_totals)
            }
        except UnfinishedWriteError:
            return None

    reads = [read_daily_totals()]
    run_merge = partial(
        merge_into, store, TRANSACTIONS, data.read("transaction_increment")
    )
    with ThreadPoolExecutor(1) as pool:
        merge_future = pool.submit(inheritable_thread_target(spark)(run_merge))
        while len(reads) < 2 or not merge_future.done():
            reads.append(read_daily_totals())
    merge_future.result()
    reads.append(read_daily_totals())

    before, after = reads[0], reads[-1]
    outcomes = Counter(
        "failed" if read is None else "whole" if read in (before, after) else "mixed"
        for read in reads
    )
    return create_local_df(
        spark,
        [
            (
                day,
                *before.get(day, (0, 0)),
                *after[day],
                len(reads),
                outcomes["failed"],
                outcomes["mixed"],
            )
            for day in after
        ],
        "transaction_date date, rows_before bigint, amount_before bigint, rows_after bigint, amount_after bigint,"
        " read_count bigint, failed_reads bigint, mixed_reads bigint",
    )


def compact_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write history as hourly files, compact them, expire the replaced files, and audit each daily partition."""

    def partition_by_hour(df: DataFrame, spec: TableSpec) -> DataFrame:
        return unshuffled(
            df.repartitionById(
                24 * buckets_per_hour, bucket_id * 24 + F.hour(spec.time_column)
            ),
            spec,
        )

    day_column = TRANSACTIONS.day_column
    table = create_temp_store(spark).table(TRANSACTIONS)
    buckets_per_hour = max(1, spark.sparkContext.defaultParallelism // 24)
    bucket_id = F.pmod(F.hash(*TRANSACTIONS.key), F.lit(buckets_per_hour))
    table.replace_all(Dataset(spark, sf_dir).transactions, partition_by_hour)
    file_counts_before = [(day, table.day_size(day).files) for day in table.days()]

    compact(table)
    table.expire(keep=timedelta(0))
    key_counts_df = (
        table.read_with_origin()
        .groupBy(day_column)
        .agg(F.count_distinct(*TRANSACTIONS.key).alias("key_count"))
    )
    return (
        layout_audit(table)
        .join(key_counts_df, day_column)
        .join(
            create_local_df(
                spark, file_counts_before, f"{day_column} date, files_before bigint"
            ),
            day_column,
        )
        .join(replaced_files(table), day_column, "left")
        .select(
            day_column,
            "row_count",
            "key_count",
            "amount_sum",
            "files_before",
            F.col("file_count").alias("files_after"),
            "unsorted_files",
            "split_keys",
            F.zeroifnull("replaced_files").alias("leftover_files"),
        )
    )


def warehouse_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the full transaction and rate histories to CSV, and return the records from the written files."""
    destination = Scratch(spark).new_path()
    exports = export_histories(
        store_with(Dataset(spark, sf_dir), TRANSACTIONS, RATES), destination
    )
    records_df = union_all(
        read_records(
            spark,
            [export.folder for export in exports if export.multiline == multiline],
            multiline,
        )
        for multiline in (False, True)
    )
    # Each path ends in <table>/export_date=<day>/<file>.
    partition_path = F.substring_index(F.substring_index("uri", "/", -3), "/", 2)
    return records_df.select(
        F.substring_index(partition_path, "/", 1).alias("table_name"),
        F.substring_index(partition_path, "=", -1).cast("date").alias("export_date"),
        F.col("raw_record").alias("csv_record"),
    )


_CSV_FIELDS = ", ".join(
    (
        rf"""if(regexp_matches({field.name}, '[,"\r\n]'), '"' || replace({field.name}, '"', '""') || '"', {field.name})"""
        if field.type == "string"
        else field.name
    )
    for field in TRANSACTIONS.fields[:-1]
)

WAREHOUSE_EXPORT_SQL = f"""
SELECT 'transactions' AS table_name, transaction_dt::DATE AS export_date,
       concat_ws(',', {_CSV_FIELDS}, strftime(transaction_dt, '%Y-%m-%d %H:%M:%S.%g')) AS csv_record
FROM transaction_history
UNION ALL SELECT 'currencies', date_update, concat_ws(',', {", ".join(RATES.columns)}) FROM rate_history"""
