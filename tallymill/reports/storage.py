"""Storage reports: a table's physical schema and file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.session import create_local_df
from tallymill.sources.store import Table

_BLOCK_BITS = 20


def stored_columns(table: Table) -> list[tuple[str, str, int, str, bool]]:
    """Return the table name, column name, position, type and merge key flag for each stored column."""
    spec = table.spec
    stored_dtypes = table.spark.read.parquet(table.path).dtypes
    return [
        (spec.name, name, position, data_type, name in spec.key)
        for position, (name, data_type) in enumerate(stored_dtypes, 1)
        if name != spec.day_column or name in spec.columns
    ]


def replaced_files(table: Table) -> DataFrame:
    """Count the replaced data files that are still retained, per date partition."""
    day_column = table.spec.day_column
    if not table.trail.names():
        return create_local_df(
            table.spark, [], f"{day_column} date, replaced_files bigint"
        )
    files = table.spark.read.load(
        f"{table.trail}/*", "binaryFile", recursiveFileLookup=True
    )
    partition_date = F.regexp_extract(
        "path", f"/old/{day_column}=([^/]+)/", 1
    ).try_cast("date")
    return (
        files.groupBy(partition_date.alias(day_column))
        .agg(F.count("*").alias("replaced_files"))
        .dropna()
    )


def layout_audit(table: Table) -> DataFrame:
    """Report totals, unsorted files and keys spanning files for each partition of a transaction table.

    Adjacent rows' timestamps are compared in blocks, so a very large file is checked by many tasks.
    """
    day_column = table.spec.day_column
    event_time = F.col("transaction_dt")
    position = F.col("position")
    df = table.read_with_origin()
    totals = df.groupBy(day_column).agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount_sum"),
        F.min(event_time).alias("first_dt"),
        F.max(event_time).alias("last_dt"),
        F.count_distinct("file").alias("file_count"),
    )
    blocks = F.sequence(
        F.shiftright(position, _BLOCK_BITS), F.shiftright(position + 1, _BLOCK_BITS)
    )
    block_window = Window.partitionBy(day_column, "file", "block").orderBy(position)
    unsorted_file_counts = (
        df.withColumn("block", F.explode(blocks))
        .withColumn("steps_back", event_time < F.lag(event_time).over(block_window))
        .filter("steps_back")
        .groupBy(day_column)
        .agg(F.count_distinct("file").alias("unsorted_files"))
    )
    split_key_counts = (
        df.groupBy(day_column, *table.spec.key)
        .agg((F.min("file") != F.max("file")).alias("split"))
        .groupBy(day_column)
        .agg(F.count_if("split").alias("split_keys"))
    )
    return (
        totals.join(unsorted_file_counts, day_column, "left")
        .join(split_key_counts, day_column)
        .fillna(0)
    )
