"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (the
``name`` column). Adjacent ids are then paired and the pairs assigned ids in the same way, until each
document has a single id. Ids come from comparing the actual values, so unlike hashes they cannot collide.

The text is shuffled once. Each subsequent level shuffles half as many integers as the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import document_key, select_documents_by_key, text_or_empty
from tallymill.operators.columns import union_all
from tallymill.sources.scratch import Scratch, materialize

# Values are sorted in 2**_BUCKET_BITS independent buckets; an id packs the bucket and the rank within it.
_BUCKET_BITS = 20
# A value is hot if it exceeds this fraction of the sample, so there are fewer than 10,000 hot values.
_HOT_VALUE_FRACTION = 1e-4
_SAMPLING_INTERVAL = 16


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def duplicate_groups(documents: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group documents by normalized text and report, for each input row, which row of its group is kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalized text;
    informational only) and the row's ``key``. The smallest ``doc_id`` is kept, with nulls ordered last.
    Null and empty texts form one group. Rows with the same id and text all count towards
    ``group_size`` and have the same ``kept`` flag. Texts are compared in full regardless of length,
    and empty input gives empty output.
    """
    with Scratch(documents.sparkSession) as scratch:
        sample = documents.sample(fraction=1 / _SAMPLING_INTERVAL, seed=0)
        blocks = _assign_value_ids(
            _split_into_blocks(documents, block_bytes),
            _split_into_blocks(sample, block_bytes),
            scratch,
        )
        first_blocks = blocks.filter(F.col("position") == 0).select(
            "key", "text_sha256"
        )
        members = scratch.save(
            first_blocks.join(
                scratch.save(_reduce_to_content_ids(blocks, scratch)), "key"
            )
        )

        sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
        groups = members.groupBy("level", "name").agg(
            F.min(sort_key)["key"].alias("keeper"), F.count("*").alias("group_size")
        )
        # Materializing the groups lets Spark split a skewed group in the join.
        return materialize(
            members.join(scratch.save(groups), ["level", "name"]).select(
                "key.doc_id",
                F.col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (F.col("key") == F.col("keeper")).alias("kept"),
                "text_sha256",
                "key",
            )
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return exactly one unchanged row for each group found by ``duplicate_groups``."""
    return select_documents_by_key(
        documents, duplicate_groups(documents).filter("kept").select("key").distinct()
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's ``value``, ``position`` and the text's ``last`` position. Empty texts get one block."""
    normalized = documents.select(
        document_key(),
        normalize_whitespace(text_or_empty()).cast("binary").alias("content"),
    )
    last_pos = F.greatest(
        F.ceil(F.length("content") / block_bytes).cast("int") - 1, F.lit(0)
    )
    exploded = normalized.select(
        "content",
        F.posexplode(F.array_repeat("key", last_pos + 1)).alias("position", "key"),
    )
    return exploded.select(
        "key",
        "position",
        last_pos.alias("last"),
        F.substring("content", F.col("position") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
        F.when(F.col("position") == 0, F.sha2("content", 256)).alias("text_sha256"),
    )


def _reduce_to_content_ids(block_ids: DataFrame, scratch: Scratch) -> DataFrame:
    """Reduce the block ids of each ``key`` to a single id (``name``) and the ``level`` that produced it."""
    levels = [block_ids]
    is_sampled = F.pmod(F.xxhash64("key"), F.lit(_SAMPLING_INTERVAL)) == 0
    for _ in range((block_ids.agg(F.max("last")).first()[0] or 0).bit_length()):
        pending = levels[-1].filter(F.col("last") > 0)
        levels.append(
            _assign_value_ids(
                _pair_adjacent_ids(pending),
                _pair_adjacent_ids(pending.filter(is_sampled)),
                scratch,
            )
        )
    return union_all(
        level_ids.filter(F.col("last") == 0).select(
            "key", F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    ).distinct()


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one ``value``. An unpaired last id is padded with 0, never a valid id."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    parent_positions = (
        F.shiftright(column, 1).alias(column) for column in ("position", "last")
    )
    return block_ids.groupBy("key", *parent_positions).agg(
        F.array(left, F.coalesce(right, F.lit(0))).alias("value")
    )


def _assign_value_ids(df: DataFrame, sample: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize ``df`` with each distinct ``value`` replaced by a unique id in the ``name`` column.

    Hot values would skew their buckets, so they are ranked separately and given negative ids through a
    broadcast join, and their rows are salted across all buckets. The sample only affects load balancing.
    """
    counts = sample.groupBy("value").count()
    total = counts.agg(F.sum("count")).scalar()
    hot_df = counts.filter(
        F.col("count") > F.greatest(total * _HOT_VALUE_FRACTION, F.lit(2))
    )
    hot_df = scratch.save(
        hot_df.select("value", -F.row_number().over(Window.orderBy("value"))).toDF(
            "value", "hot"
        )
    )

    is_cold = F.col("hot").isNull()
    bucket_hash = F.when(is_cold, F.xxhash64("value")).otherwise(
        F.xxhash64("key", "position", F.spark_partition_id())
    )
    rank = F.dense_rank().over(Window.partitionBy("lane").orderBy("value")).cast("long")
    return scratch.save(
        df.join(F.broadcast(hot_df), "value", "left")
        .withColumn("lane", F.pmod(bucket_hash, F.lit(1 << _BUCKET_BITS)))
        .withColumn("value", F.when(is_cold, F.col("value")))
        .withColumn(
            "name", F.coalesce("hot", F.shiftleft(rank, _BUCKET_BITS) + F.col("lane"))
        )
        .drop("value", "hot", "lane")
    )
