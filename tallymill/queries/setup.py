"""Shared query setup: run dates, temporary stores and source files."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tallymill.plans.staging import Delivery
from tallymill.plans.tables import bulk_load
from tallymill.schemas import MART, RATES, TRANSACTIONS, TableSpec
from tallymill.session import run_concurrently
from tallymill.sources.csv_files import CsvFiles
from tallymill.sources.dataset import Dataset
from tallymill.sources.line_archive import restore_rate_file, restore_transaction_files
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store

FIRST_DAY = date(2022, 10, 1)
LAST_DAY = date(2022, 11, 1)
RUN_DAY = date(2022, 10, 15)

_EXPORT_NAME_BY_SPEC = {
    TRANSACTIONS: "transaction_history",
    RATES: "rate_history",
    MART: "mart_history",
}


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store. Like the restored files, it is deleted when the application exits."""
    return Store(spark, Scratch(spark).new_path())


def store_with(data: Dataset, *specs: TableSpec) -> Store:
    """Create a temporary store with the given tables seeded from the dataset's exports."""
    return bulk_load(
        create_temp_store(data.spark),
        {spec: data.read(_EXPORT_NAME_BY_SPEC[spec]) for spec in specs},
    )


def create_transaction_folder(data: Dataset) -> str:
    """Write the dataset's transaction batches to a new folder as CSV files, and return its path."""
    return restore_transaction_files(
        data.read("transaction_lines"), Scratch(data.spark).new_path()
    )


def transaction_files(data: Dataset) -> CsvFiles:
    return CsvFiles.open(data.spark, create_transaction_folder(data), TRANSACTIONS)


def rate_files(data: Dataset) -> CsvFiles:
    folder = restore_rate_file(data.read("rate_lines"), Scratch(data.spark).new_path())
    return CsvFiles.open(data.spark, folder, RATES)


def create_store_and_delivery(
    data: Dataset, *specs: TableSpec
) -> tuple[Store, Delivery]:
    """Create a store seeded with the given tables, and a ``Delivery`` of the transaction and rate CSV files."""
    tasks = [
        partial(store_with, data, *specs),
        partial(transaction_files, data),
        partial(rate_files, data),
    ]
    store, transactions, rates = run_concurrently(data.spark, tasks)
    return store, Delivery(transactions, rates)
