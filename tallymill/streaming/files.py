"""Validate and ingest CSV batch files as they arrive in the landing directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.columns import union_all
from tallymill.operators.layout import with_day
from tallymill.operators.validation import validate_records, is_valid
from tallymill.schemas import TRANSACTIONS, Field, TableSpec
from tallymill.session import run_concurrently
from tallymill.sources.csv_files import CsvFiles
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store
from tallymill.streaming.runner import LandingSource, start

_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
_SOURCE_FIELDS = (Field("source_file", "string"), Field("batch_no", "bigint"))

LANDED_ROWS = replace(
    TRANSACTIONS, name="landed_rows", fields=_SOURCE_FIELDS + TRANSACTIONS.fields
)

LANDED_REJECTS = TableSpec(
    name="landed_rejects",
    fields=(
        *_SOURCE_FIELDS,
        *(Field(name, "string") for name in ["raw_record", "reason", "bad_column"]),
        Field("transaction_date", "date"),
    ),
    time_column="transaction_date",
    day_column="transaction_date",
)


def start_file_import(
    store: Store,
    landing: LandingSource,
    column_names: Sequence[str] = tuple(TRANSACTIONS.columns),
) -> StreamingQuery:
    """Ingest each record of each landed file exactly once, as a typed row or a rejected record.

    ``column_names`` are the header names of the transaction columns, in table order.
    """

    def import_files(paths_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in paths_df.collect()
        ]
        if not escaped_paths:
            return
        files = CsvFiles.open(
            store.spark, escaped_paths, TRANSACTIONS, column_names, scratch=scratch
        )
        validated_df = validate_records(files.records(), TRANSACTIONS).drop("raw")
        rejected_text = F.when(~is_valid(), F.col("raw_record"))
        records_df = with_day(
            scratch.save(validated_df.withColumn("raw_record", rejected_text)),
            TRANSACTIONS,
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    store.log(LANDED_ROWS).append,
                    records_df.filter(is_valid()),
                    batch_id,
                ),
                partial(
                    store.log(LANDED_REJECTS).append,
                    records_df.filter(~is_valid()),
                    batch_id,
                ),
            ],
        )

    # The stream only lists files: the content column is pruned from its plan, so none are opened.
    listing_df = (
        landing.reader(store.spark)
        .schema(_FILE_DDL)
        .format("binaryFile")
        .load(landing.path)
    )
    return start(store, "file_import", landing, listing_df.select("path"), import_files)


def landed_totals(store: Store) -> DataFrame:
    """Summarize accepted and rejected records per batch file and date. Undated rejects have a null date."""
    accepted_df = with_day(store.log(LANDED_ROWS).read(), TRANSACTIONS)
    return (
        union_all([accepted_df, store.log(LANDED_REJECTS).read()])
        .groupBy("batch_no", "transaction_date")
        .agg(
            F.count_if(is_valid()).alias("accepted"),
            F.count_if(~is_valid()).alias("rejected"),
            F.zeroifnull(F.sum("amount")).alias("amount_sum"),
        )
    )
