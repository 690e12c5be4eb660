"""Helpers for building document keys and selecting corpus rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null ``key`` column that also distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("variant")
    ).alias("key")


def select_documents_by_key(
    documents: DataFrame, selected_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return one unchanged row of ``documents`` for each row of ``selected_keys``, joining on ``key``.

    Documents with the same key are deduplicated to the row whose non-text columns sort first. Columns
    are handled by position, so they may have any names. The texts are shuffled at most once.
    """
    aliases = [f"c{position}" for position in range(len(documents.columns))]
    # If the key types differ, even in nullability, the join adds a cast that causes a second shuffle.
    key = (document_key() if key is None else key).cast(
        selected_keys.schema["key"].dataType
    )
    keyed_docs = documents.select("*", key).toDF(*aliases, "key")
    if _has_duplicate_ids(documents):
        sort_cols = [
            alias for alias, name in zip(aliases, documents.columns) if name != "text"
        ]
        dedup_window = Window.partitionBy("key").orderBy(
            F.to_json(F.struct(*sort_cols))
        )
        keyed_docs = keyed_docs.withColumn(
            "repeat", F.row_number().over(dedup_window)
        ).filter(F.col("repeat") == 1)
    return (
        keyed_docs.join(selected_keys.select("key"), "key")
        .select(*aliases)
        .toDF(*documents.columns)
    )


def _has_duplicate_ids(documents: DataFrame) -> bool:
    """Check for duplicate ids. This reads no text and avoids sorting all texts when ids are unique."""
    return not documents.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty()
