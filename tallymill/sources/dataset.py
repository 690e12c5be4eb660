"""Read a dataset: a directory of Parquet exports, each a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.schemas import FEED, MART, RATES, TRANSACTIONS

EXPORTS = {
    "transaction_history": TRANSACTIONS.ddl,
    "transaction_increment": TRANSACTIONS.ddl,
    "transaction_lines": "batch_no bigint, line_no bigint, raw_line string",
    "transaction_feed": FEED.ddl,
    "rate_history": RATES.ddl,
    "rate_increment": RATES.ddl,
    "rate_lines": "line_no bigint, raw_line string",
    "mart_history": MART.ddl,
    "recent_transactions": TRANSACTIONS.ddl,
    "payment_disputes": "dispute_id bigint, operation_id string, reported_at timestamp_ntz, reason string",
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXPORTS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream_path(self, name: str) -> str:
        """Return the export's path as a glob, the only form in which a streaming source accepts a single file."""
        return f"{self.folder}/{{{name}.parquet}}"

    @property
    def transactions(self) -> DataFrame:
        return self.read("transaction_history")

    @property
    def rates(self) -> DataFrame:
        return self.read("rate_history")

    @property
    def feed(self) -> DataFrame:
        return self.read("transaction_feed")
