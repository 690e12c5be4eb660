"""Restore source CSV files from an archive table that holds one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import floor_div
from tallymill.sources.csv_files import PIECES_OF

LINES_PER_PART = 1_000_000


def restore_transaction_files(lines_df: DataFrame, output_dir: str) -> str:
    """Write ``(batch_no, line_no, raw_line)`` rows as ``transactions_batch_<batch_no>.csv``."""
    file_name = F.concat(
        F.lit("transactions_batch_"), F.col("batch_no").cast("string"), F.lit(".csv")
    )
    return restore_files(lines_df, file_name, output_dir)


def restore_rate_file(lines_df: DataFrame, output_dir: str) -> str:
    """Write ``(line_no, raw_line)`` rows as ``currencies_history.csv``."""
    return restore_files(lines_df, F.lit("currencies_history.csv"), output_dir)


def restore_files(
    lines_df: DataFrame,
    file_name: Column,
    output_dir: str,
    lines_per_piece: int = LINES_PER_PART,
) -> str:
    """Write the lines unchanged to a new ``output_dir`` and return its path.

    Large files are split into part files that each start with the header, so no single task has to
    write an entire file. ``CsvFiles`` reads the parts back under the original file name.
    """
    parts_df = lines_df.select(
        file_name.alias(PIECES_OF),
        floor_div(F.col("line_no"), lines_per_piece).alias("piece"),
        "line_no",
        "raw_line",
    )
    headers_df = (
        parts_df.groupBy(PIECES_OF, "piece")
        .agg(F.min(F.struct("line_no", "raw_line")).alias("opening"))
        .withColumn("header", F.min("opening").over(Window.partitionBy(PIECES_OF)))
        .filter(F.col("opening") != F.col("header"))
        .select(PIECES_OF, "piece", "header.*")
    )
    (
        parts_df.unionByName(headers_df)
        .repartition(PIECES_OF, "piece")
        .sortWithinPartitions(PIECES_OF, "piece", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(PIECES_OF, "piece")
        .text(output_dir)
    )
    return output_dir
