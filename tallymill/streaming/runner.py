"""Helpers for reading file streams and processing each micro-batch with ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallymill.schemas import TableSpec
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store

BatchStep = Callable[[DataFrame, int, Scratch], None]

# Use few partitions for state that grows only with elapsed time: each one writes a file per batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Keep state that grows with data volume off-heap, in RocksDB.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class LandingSource:
    """A landing directory or glob pattern, with its trigger interval and batch size limits.

    Without an ``interval``, such as "1 minute", the stream processes the available files and stops.
    """

    path: str
    interval: str | None = None
    bytes_per_batch: int = 256 * 2**30
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # Files moved in late keep their modification time, and by default Spark skips those over a week old.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch)

    def parquet(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return self.reader(spark).schema(spec.ddl).parquet(self.path)


def generation_scoped_key(store: Store, key: Column) -> Column:
    """Prefix ``key`` with the store generation, so a reset invalidates state about history or the mart."""
    return F.concat(F.lit(f"{store.generation()}/"), key.cast("string"))


def start(
    store: Store,
    name: str,
    landing: LandingSource,
    stream_df: DataFrame,
    process_batch: BatchStep,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing new or updated rows to ``process_batch``.

    The callback also receives the batch ID and a scratch directory that exists until it returns.
    ``settings`` apply only to this stream.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(store.spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.stream_checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(run_batch)
    )
    with _start_lock, _override_settings(store.spark, settings or {}):
        return writer.start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can then be restored."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
