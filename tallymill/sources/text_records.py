"""Split CSV files into raw text records, using any number of tasks per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.session import clone_session

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_records(
    spark: SparkSession, paths: list[str], multiline: bool = False
) -> DataFrame:
    """Read each ``raw_record`` with its file's ``uri`` and an ``opens_file`` flag marking the first record.

    Records end at a line feed. One trailing carriage return is stripped; any others are preserved.
    With ``multiline``, line feeds inside quotes (after an odd number in the record) are also preserved.
    """
    lines_df = _read_numbered_lines(spark, paths).withColumn(
        "opens_file", (F.col("split") == 0) & (F.col("number") == 0)
    )
    records_df = _join_quoted_lines(lines_df) if multiline else lines_df
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records_df.select("uri", stripped_text.alias("raw_record"), "opens_file")


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line's ``text``, the file offset of its input ``split``, and its ``number`` in that split.

    The scan is planned in a session that assigns one task per split, so the row index within a
    partition is also the line number within the split.
    """
    empty_df = spark.sql(
        "SELECT string(NULL) AS uri, 0L AS split, 0L AS number, string(NULL) AS text WHERE false"
    )
    if not paths:
        return empty_df
    one_split_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    text_df = clone_session(spark, one_split_per_task).read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        _row_index_in_partition().alias("number"),
        F.col("value").alias("text"),
    )
    # A union inherits the session of its left operand, which binds the result to the caller's session.
    return empty_df.union(lines_df)


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records without shuffling single-line records.

    Lines with an odd number of quotes alternately open and close a file's multiline records. The count
    of such lines before a line therefore identifies which record, if any, it belongs to. Each task counts
    within its split, and a broadcast table with at most one row per split adds the ``earlier`` splits' total.
    """
    split_key = ["uri", "split"]
    has_odd_quotes = (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    ) % 2 == 1
    odd_df = lines_df.filter(has_odd_quotes).withColumn(
        "odd_in_split", _row_index_in_partition()
    )
    even_df = lines_df.filter(~has_odd_quotes).withColumn(
        "odd_in_split", F.col("number") - _row_index_in_partition()
    )
    splits_df = F.broadcast(
        lines_df.groupBy(split_key)
        .agg(F.count_if(has_odd_quotes).alias("odd"))
        .withColumn(
            "earlier",
            F.sum("odd").over(Window.partitionBy("uri").orderBy("split"))
            - F.col("odd"),
        )
        .filter(F.col("earlier") + F.col("odd") > 0)
        .drop("odd")
    )
    prior_odd_count = F.zeroifnull("earlier") + F.col("odd_in_split")
    in_quotes = prior_odd_count % 2 == 1

    single_line_df = (
        even_df.join(splits_df, split_key, "left")
        .filter(~in_quotes)
        .select("uri", "text", "opens_file")
    )
    fragments_df = odd_df.join(splits_df, split_key).union(
        even_df.join(splits_df, split_key).filter(in_quotes)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "text")))
    multiline_df = fragments_df.groupBy(
        "uri", F.shiftright(prior_odd_count, 1).alias("record")
    ).agg(
        F.array_join(sorted_lines["text"], "\n").alias("text"),
        F.bool_or("opens_file").alias("opens_file"),
    )
    return single_line_df.union(multiline_df.drop("record"))
