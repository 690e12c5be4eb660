"""Mix data sources to target weights, in blocks with a fixed word count.

1. Each source's documents are concatenated in a seeded order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's slots are numbered across all shards and mapped to its blocks by a pseudorandom
   permutation that changes every epoch, so no block is repeated before all have been used.
4. The slots are joined to the blocks by index.

Sampling alone would let totals deviate from the targets, so samples beyond a source's quota are
discarded, the last shard fills any shortfall, and a source's last slot is truncated to the exact quota.

Only DataFrame functions are used. Texts are read once to count words and are not shuffled. No step
collects a whole source in one partition; unpartitioned windows run over one row per source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    WORD_PATTERN,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from tallymill.sources.scratch import Scratch, materialize

_DOCUMENTS_PER_BUCKET = 64
_MAX_BUCKETS = 1 << 16
_SAMPLING_BUCKETS = 1 << 12
_SHUFFLE_ROUNDS = 96

WeightFunction = Callable[[Column], Column]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted sources get weight 0."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles ``weights`` over the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in weights]), source_index % len(weights)
        )

    return get_weight


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word spans to output slots.

    ``sources`` has each source's ``number``, ``source_size`` and ``target``. ``sizes`` has one row per
    input row. ``spans`` has one row per slot and document: ``shard``, the source's ``number``, its
    ``slot`` and ``epoch``, the ``offset`` in the block, and the document's ``key``, ``size``,
    ``first_word`` and number of ``words``.
    """

    documents: DataFrame
    sources: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its sampled word count (``taken``)."""
        sampled_words = self.spans.groupBy("key").agg(F.sum("words").alias("taken"))
        return (
            _join_sources(self.sizes, self.sources)
            .join(materialize(sampled_words), "key", "left")
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
            .fillna({"taken": 0})
        )

    def blocks(self) -> DataFrame:
        """Build the output blocks: ``shard``, ``position`` in it, ``source``, ``epoch``, ``doc_ids`` and ``words``.

        Partial blocks occur only at the end of an epoch or of a source's quota.
        """
        slot_cols = ["shard", "number", "slot", "epoch"]
        doc_spans = self.spans.groupBy("key").agg(
            F.collect_list(F.struct(*slot_cols, "offset", "first_word", "words")).alias(
                "uses"
            )
        )
        texts = self.documents.select(
            _source_document_key(), text_or_empty().alias("text")
        ).dropDuplicates(["key"])

        def slice_spans(words: Column) -> Column:
            return F.transform(
                "uses",
                lambda s: s.withField(
                    "words", F.slice(words, s.first_word + 1, s.words)
                ),
            )

        # The one-element array makes Spark split each text once rather than once per span.
        word_spans = F.transform(
            F.array(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)), slice_spans
        )[0]
        interleave_window = Window.partitionBy("shard").orderBy(
            F.xxhash64("number", "slot"), "number", "slot"
        )
        return (
            texts.join(doc_spans, "key")
            .select("key.doc_id", F.inline(word_spans))
            .groupBy(*slot_cols)
            .agg(
                F.array_sort(
                    F.collect_list(F.struct("offset", "doc_id", "words"))
                ).alias("pieces")
            )
            .join(self.sources.select("number", "source"), "number")
            .select(
                "shard",
                (F.row_number().over(interleave_window) - 1).alias("position"),
                "source",
                "epoch",
                F.col("pieces.doc_id").alias("doc_ids"),
                F.flatten("pieces.words").alias("words"),
            )
        )

    def whole_documents(self) -> DataFrame:
        """Return the mix as unchanged input rows, one for each time a document's middle word is sampled."""
        middle_offset = F.shiftright("size", 1) - F.col("first_word")
        selected_spans = self.spans.filter(
            (middle_offset >= 0) & (middle_offset < F.col("words"))
        )
        return select_documents_by_key(
            self.documents, selected_spans, _source_document_key()
        )


def mix_sources(
    documents: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using ``doc_id``, ``text`` and ``source``.

    Targets are proportional to the weights but capped at ``max_epochs`` times a source's size; the
    excess is redistributed to the other sources by weight. Each source contributes its target, rounded
    to the nearest word. The result is deterministic for the same rows and seed.

    A null source is treated as a separate source. Null and blank texts have no words and are never
    sampled. A long document spans several blocks. Rows with the same id, text and source count as one
    document, and each reports that document's statistics. Empty input gives an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        documents.select(_source_document_key(), "source", word_count.alias("size"))
    )
    with Scratch(documents.sparkSession) as scratch:
        deduped_sizes = scratch.save(sizes.distinct())
        sources = materialize(
            _add_quotas(
                _compute_targets(deduped_sizes, weights, share, max_epochs), block_words
            )
        )
        block_spans = _pack_blocks(
            _join_sources(deduped_sizes, sources), block_words, seed, scratch
        )
        slots = _assign_blocks_to_slots(
            _assign_slots_to_shards(sources, shard_blocks, seed).join(
                sources, "number"
            ),
            block_words,
            seed,
        )
        spans = (
            slots.join(block_spans, ["number", "block"])
            .withColumn(
                "words", F.least("words", F.col("slot_words") - F.col("offset"))
            )
            .filter(F.col("words") > 0)
            .drop("block", "slot_words")
        )
        return MixPlan(documents, sources, sizes, materialize(spans))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size without a lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_document_key() -> Column:
    return document_key("source")


def _int_div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "name")
    return df.join(renamed_sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _compute_targets(
    sizes: DataFrame, weights: WeightFunction, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate level that
    assumes all earlier sources are capped, and the actual level is the maximum of these.
    """
    cap = F.col("source_size") * max_epochs
    cap_window = Window.orderBy(
        F.try_divide(cap, F.col("weight")).asc_nulls_last(), "number"
    )
    global_window = Window.partitionBy()
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(share) - capped_words,
        uncapped_weight,
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn(
            "number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
        )
        .withColumn("weight", F.greatest(weights(F.col("source")), F.lit(0.0)))
        .withColumn("level", F.when(F.col("weight") > 0, level).otherwise(0.0))
        .withColumn(
            "target",
            F.least(
                cap.cast("double"), F.col("weight") * F.max("level").over(global_window)
            ),
        )
        .drop("level")
    )


def _add_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, its number of ``blocks``, and the ``slots`` needed to hold the quota."""
    epoch_words = F.greatest("source_size", F.lit(1))
    partial_epoch_slots = _int_div(
        F.col("quota") % epoch_words + block_words - 1, block_words
    )
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", _int_div(F.col("source_size") + block_words - 1, block_words)
        )
        .withColumn(
            "slots",
            _int_div("quota", epoch_words) * F.col("blocks") + partial_epoch_slots,
        )
    )


def _pack_blocks(
    sizes: DataFrame, block_words: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Pack each source's documents into blocks, returning one span per document and ``block``.

    Each source is hashed into buckets. Offsets use a two-level prefix sum: within buckets, then across them.
    """
    n_buckets = F.least(
        _int_div("documents", _DOCUMENTS_PER_BUCKET) + 1, F.lit(_MAX_BUCKETS)
    )
    doc_hash = F.xxhash64(F.lit(seed), "key")
    bucketed = scratch.save(
        sizes.filter(F.col("size") > 0).select(
            "key", "number", "size", F.pmod(doc_hash, n_buckets).alias("bucket")
        )
    )
    bucket_totals = bucketed.groupBy("number", "bucket").agg(
        F.sum("size").alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy("number").orderBy("bucket")
    ) - F.col("total")
    running_total = F.sum("size").over(
        Window.partitionBy("number", "bucket").orderBy(doc_hash, "key")
    )

    start = F.col("end") - F.col("size")
    end = F.col("end")
    block_start = F.col("block") * block_words
    return (
        bucketed.join(
            bucket_totals.withColumn("base", bucket_offset), ["number", "bucket"]
        )
        .withColumn("end", F.col("base") + running_total)
        .withColumn(
            "block",
            F.explode(
                F.sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
            ),
        )
        .select(
            "number",
            "block",
            "key",
            "size",
            (F.greatest(start, block_start) - block_start).alias("offset"),
            (F.greatest(start, block_start) - start).alias("first_word"),
            (
                F.least(end, block_start + block_words) - F.greatest(start, block_start)
            ).alias("words"),
        )
    )


def _assign_slots_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign every ``slot`` of every source to a ``shard``.

    Each source owns an index range sized by its slot count, and each shard position samples an index
    (``ticket``) with replacement. Ranges are bucketed by ``cell`` so the range lookup is an equi-join.
    """
    spark = sources.sparkSession
    slot_counts = sources.filter(F.col("slots") > 0).select("number", "slots")
    total_slots = slot_counts.agg(F.sum("slots")).first()[0] or 1
    bucket_size = math.ceil(total_slots / _SAMPLING_BUCKETS)
    range_start = F.col("last") - F.col("slots") + 1
    range_end = F.col("last")
    source_ranges = slot_counts.withColumn(
        "last", F.sum("slots").over(Window.orderBy("number")) - 1
    ).withColumn(
        "cell",
        F.explode(
            F.sequence(
                _int_div(range_start, bucket_size), _int_div(range_end, bucket_size)
            )
        ),
    )
    samples = (
        spark.range(total_slots)
        .withColumn("ticket", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(total_slots)))
        .withColumn("cell", _int_div("ticket", bucket_size))
        .join(source_ranges, "cell")
        .filter(F.col("ticket").between(range_start, range_end))
        .select(
            "number",
            "slots",
            _int_div("id", shard_blocks).alias("shard"),
            F.lit(1).alias("count"),
        )
    )

    last_shard = (total_slots - 1) // shard_blocks
    source_window = Window.partitionBy("number").orderBy("shard")
    cumulative_slots = F.least(F.sum("count").over(source_window), "slots")
    return (
        samples.union(
            slot_counts.select("number", "slots", F.lit(last_shard), F.lit(0))
        )
        .groupBy("number", "slots", "shard")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "end",
            F.when(F.col("shard") == last_shard, F.col("slots")).otherwise(
                cumulative_slots
            ),
        )
        .withColumn("start", F.lag("end", default=0).over(source_window))
        .filter(F.col("start") < F.col("end"))
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "number"
        )
        .select(
            "shard",
            "number",
            F.explode(F.sequence("start", F.col("end") - 1)).alias("slot"),
        )
    )


def _assign_blocks_to_slots(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a ``block`` and a maximum word count. A partial block stays last in each epoch."""
    epoch = _int_div("slot", F.col("blocks"))
    index = F.col("slot") % F.col("blocks")
    full_blocks = _int_div("source_size", block_words)
    permuted_index = permute_index(
        index, full_blocks, F.xxhash64(F.lit(seed), "source", epoch)
    )
    word_offset = epoch * F.col("source_size") + index * block_words
    return slots.select(
        "shard",
        "number",
        "slot",
        epoch.alias("epoch"),
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        F.least(F.lit(block_words), F.col("quota") - word_offset).alias("slot_words"),
    )
