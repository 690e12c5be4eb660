"""Tests for source mixing: targets, quotas, block packing and permutations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.mixing import fixed_weights, mix_sources, permute_index
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in weights
            if s not in capped and weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: weight * scale for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def check_standard_mix(actual, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in set(rows):
        sizes[source] += len((text or "").encode().split())
    for row in set(actual):
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    assert len(actual) == len(rows) and all(row.taken <= 3 * row.size for row in actual)
    assert {row.source: row.source_size for row in actual} == sizes
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_source_mix_meets_target_word_counts(spark, corpus_dir, corpus_rows):
    check_standard_mix(queries.source_mix(spark, corpus_dir).collect(), corpus_rows)


def test_mix_handles_edge_case_rows_and_capped_sources(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, None, None, "c"),
        (8, "x " * 2_000, None, "Z"),
        (9, "x " * 5_000, None, "é"),
    ]
    check_standard_mix(
        queries.build_standard_mix(documents(spark, rows)).taken().collect(), rows
    )


def test_permute_index_is_bijective_and_varies_by_key(spark):
    indices_df = spark.range(1, 60).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    actual = indices_df.select(
        "size",
        "col",
        *(permute_index(F.col("col"), F.col("size"), F.lit(k)) for k in (1, 2)),
    ).collect()
    assert sorted((size, permuted) for size, _, permuted, _ in actual) == sorted(
        row[:2] for row in actual
    )
    assert sum(len(set(row[1:])) == 3 for row in actual) > 0.8 * len(actual)


def test_blocks_are_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            " ".join(f"{n}:{pos}" for pos in range(rng.randrange(40))),
            None,
            "aaabc"[n % 5],
        )
        for n in range(500)
    ]

    def collect_blocks(df):
        weights = fixed_weights({"a": 1, "b": 1})
        return sorted(
            mix_sources(df, weights, block_words=16, shard_blocks=100)
            .blocks()
            .collect()
        )

    blocks = collect_blocks(documents(spark, rows))
    assert blocks == collect_blocks(documents(spark, rows[::-1]).repartition(3))
    assert sum(len(block.words) != 16 for block in blocks) <= 4
    assert (
        max(
            to_multiset(
                (block.epoch, word) for block in blocks for word in block.words
            ).values()
        )
        == 1
    )
    for block in blocks:
        positions = [tuple(map(int, word.split(":"))) for word in block.words]
        assert list(dict.fromkeys(doc_id for doc_id, _ in positions)) == block.doc_ids
        assert all(
            pos == (prev_pos + 1 if doc == prev_doc else 0)
            for (prev_doc, prev_pos), (doc, pos) in zip(positions, positions[1:])
        )

    counts = Counter((block.shard, block.source) for block in blocks)
    source_b_counts = [counts[shard, "b"] for shard in range(5)]
    assert {source for _, source in counts} == {"a", "b"} and 30 < min(
        source_b_counts
    ) < max(source_b_counts) < 70
