"""Import delivered CSV files into history: validate, quarantine rejects and merge valid records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import compute_once, union_all
from tallymill.operators.layout import balanced, unshuffled
from tallymill.operators.upsert import INSERT, UNCHANGED, UPDATE, WITHHELD
from tallymill.operators.validation import validate_records, is_valid, record_day
from tallymill.plans.merge import IncrementStats, merge_into
from tallymill.reports.deliveries import count_fatal_errors
from tallymill.schemas import MISSING_MARKERS, RATES, TRANSACTIONS, TableSpec
from tallymill.session import run_concurrently
from tallymill.sources.csv_files import CsvFiles, Locations
from tallymill.sources.scratch import (
    Scratch,
    with_unsorted_partition_writes,
    materialize,
)
from tallymill.sources.store import Store


@dataclass(frozen=True)
class Delivery:
    """The transaction and rate input files. Any file may contain records for any day."""

    transactions: CsvFiles
    rates: CsvFiles

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        transactions: Locations,
        rates: Locations,
        missing_markers: Sequence[str] = MISSING_MARKERS,
        multiline: bool = False,
    ) -> Delivery:
        """Open both sources. With ``multiline``, quoted fields may contain line breaks.

        A source without even a header raises an error, since its days would otherwise appear to
        have loaded successfully with no activity.
        """

        def open_source(locations: Locations, spec: TableSpec) -> CsvFiles:
            spec = replace(spec, missing_markers=tuple(missing_markers))
            return CsvFiles.open(spark, locations, spec, multiline=multiline)

        steps = [
            partial(open_source, transactions, TRANSACTIONS),
            partial(open_source, rates, RATES),
        ]
        delivery = cls(*run_concurrently(spark, steps))
        for files in delivery.sources:
            if not files.file_count:
                raise FileNotFoundError(
                    f"{files.spec.name}: no file was delivered, or only empty ones"
                )
        return delivery

    @property
    def sources(self) -> tuple[CsvFiles, CsvFiles]:
        return self.transactions, self.rates


@dataclass(frozen=True)
class ImportReport:
    """Import metrics for one source: record counts by outcome and loaded key counts by merge action."""

    source_name: str
    records_read: int
    other_day: int
    loaded: int
    rejected: int
    keys_withheld: int
    keys_inserted: int
    keys_updated: int
    keys_unchanged: int


def import_source(
    store: Store, files: CsvFiles, days: Sequence[date], undated_day: date | None = None
) -> ImportReport:
    """Load the records for ``days`` into history, overwriting the increment and those days' rejects.

    Records with an unparseable date are rejected under ``undated_day``, which defaults to the earliest
    day. If it is not in ``days``, they are skipped and left to the load that covers that day.
    """
    spec = files.spec
    layout = unshuffled if len(days) == 1 else balanced
    with Scratch(store.spark) as scratch:
        records, metrics = _filter_and_count_records(
            files, days, undated_day or min(days), scratch, wanted=F.lit(True)
        )
        increment = records.filter(is_valid())
        rejected_df = records.filter(~is_valid())
        steps = [
            partial(
                merge_into,
                store,
                spec,
                increment,
                days,
                IncrementStats(metrics["valid_days"], metrics["valid"]),
            ),
            partial(store.increment(spec).replace_all, increment, layout),
            partial(store.rejects(spec).replace_days, rejected_df, days, layout),
        ]
        merge_summary, *_ = run_concurrently(store.spark, steps)
    return ImportReport(
        source_name=spec.name,
        records_read=metrics["records"],
        other_day=metrics["records"] - metrics["in_load"],
        loaded=metrics["valid"],
        rejected=metrics["in_load"] - metrics["valid"],
        keys_withheld=merge_summary.key_count(WITHHELD),
        keys_inserted=merge_summary.key_count(INSERT),
        keys_updated=merge_summary.key_count(UPDATE),
        keys_unchanged=merge_summary.key_count(UNCHANGED),
    )


def import_to_staging(
    store: Store,
    delivery: Delivery,
    days: Sequence[date],
    undated_day: date | None = None,
) -> list[ImportReport]:
    """Import both sources concurrently, raising if either import fails."""
    steps = [
        partial(import_source, store, files, days, undated_day)
        for files in delivery.sources
    ]
    return run_concurrently(store.spark, steps)


def import_strictly(
    store: Store, delivery: Delivery, days: Sequence[date]
) -> tuple[DataFrame, list[ImportReport]]:
    """Validate every file first, then import only the sources with no unparseable dates or numbers.

    Returns the per-file validation results and the reports for the imported sources.
    """
    validation_results = materialize(
        union_all(count_fatal_errors(files) for files in delivery.sources)
    )
    failed_df = (
        validation_results.filter(~F.col("source_passes"))
        .select("source_name")
        .distinct()
    )
    failed_source_names = {row.source_name for row in failed_df.collect()}
    valid_sources = [
        files
        for files in delivery.sources
        if files.spec.name not in failed_source_names
    ]
    steps = [partial(import_source, store, files, days) for files in valid_sources]
    return validation_results, run_concurrently(store.spark, steps)


def quarantine_source(store: Store, files: CsvFiles, days: Sequence[date]) -> None:
    """Write the rejects that an import of ``days`` would produce, without loading any valid records."""
    with Scratch(store.spark) as scratch:
        rejected_df, _ = _filter_and_count_records(
            files, days, min(days), scratch, wanted=~is_valid()
        )
        store.rejects(files.spec).replace_days(rejected_df, days)


def _filter_and_count_records(
    files: CsvFiles,
    days: Sequence[date],
    undated_day: date,
    scratch: Scratch,
    wanted: Column,
) -> tuple[DataFrame, dict]:
    """Return the validated records for ``days`` that match ``wanted``, with metrics from the same pass.

    Only the time column is parsed for records outside ``days``, and only rejects keep their raw text.
    Metrics are observed in the write stage, where Spark counts each record once even if tasks are
    retried. Valid records and rejects are saved in separate partitions so each can be scanned alone.
    """
    read_observation = Observation()
    load_observation = Observation()
    records = with_unsorted_partition_writes(files.records()).observe(
        read_observation, F.count("*").alias("records")
    )
    records = compute_once(
        records, {"load_date": F.coalesce(record_day(files.spec), F.lit(undated_day))}
    )
    validated_df = validate_records(
        records.filter(F.col("load_date").isin(list(map(str, days)))), files.spec
    ).observe(
        load_observation,
        F.count("*").alias("in_load"),
        F.count_if(is_valid()).alias("valid"),
        F.collect_set(F.when(is_valid(), F.col("load_date").cast("string"))).alias(
            "valid_days"
        ),
    )
    rejected_text = F.when(~is_valid(), F.col("raw_record"))
    saved_df = scratch.save_divided(
        validated_df.filter(wanted).withColumn("raw_record", rejected_text).drop("raw"),
        "reason",
    )
    metrics = read_observation.get | load_observation.get
    return saved_df, metrics | {
        "valid_days": list(map(date.fromisoformat, metrics["valid_days"]))
    }
