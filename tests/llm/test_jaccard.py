"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import queries, tiles
from tallymill.llm.jaccard import JaccardJoin
from tallymill.llm.rtree import CountRTree, Points, meets_jaccard_threshold
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(rows, width, threshold_pct):
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text, *_ in rows
        if doc_id is not None and (shingle_set := shingles(text, width))
    ]
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap):
                yield min(a, b), max(a, b), overlap / (
                    len(set_a) + len(set_b) - overlap
                )


def classes(rows, width, threshold_pct):
    components = {row[0]: {row[0]} for row in rows}
    for a, b, _ in brute_force_similar_pairs(rows, width, threshold_pct):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles(text, width)), min(components[doc_id]))
        for doc_id, text, *_ in rows
    ]


@pytest.fixture(scope="module")
def families():
    """Generate near-duplicate clusters, one of them large, by chaining edits so many pairs are near the threshold."""
    rng, texts = random.Random(7), []
    for cluster_size in (150, 30, 8, 2, 1, 1):
        cluster = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(25, 45))]]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(5)] = [
                f"W{rng.randrange(60)}" for _ in range(rng.randrange(5))
            ]
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_rtree_returns_exactly_the_pairs_passing_the_overlap_bound():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, (700, 6))
    points = Points(rng.integers(0, 3, 700), counts.sum(axis=1), counts)
    rows = np.arange(700)
    actual = [
        pair
        for a, b in CountRTree(points, rows).search(rows, 80, np.less)
        for pair in zip(a, b)
    ]
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    is_candidate = meets_jaccard_threshold(
        bounds, points.sizes[:, None], points.sizes, 80
    ) & (points.tiles[:, None] == points.tiles)
    assert sorted(actual) == list(zip(*np.triu(is_candidate, 1).nonzero())) != []


def test_classes_match_reference_when_cells_are_split_into_blocks(spark, families):
    actual_df = JaccardJoin(2, 80, block_weight=6_000).classes(
        documents(spark, families)
    )
    expected = classes(families, 2, 80)
    assert (
        to_multiset(actual_df.drop("key")) == to_multiset(expected)
        and 10 < len({row[2] for row in expected}) < 100
    )


def test_large_cluster_scales_linearly_when_non_members_have_the_smallest_ids(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(words[:40])), (1, " ".join(words[20:]))]
    rows += [(doc_id, " ".join([*words, f"end{doc_id}"])) for doc_id in range(2, 300)]
    assignment_counts = []
    original_survivors = tiles.survivors

    def survivors_spy(assignments_df, threshold_pct):
        assignment_counts.append(assignments_df.count())
        return original_survivors(assignments_df, threshold_pct)

    monkeypatch.setattr(tiles, "survivors", survivors_spy)
    actual_df = JaccardJoin(2, 80, block_weight=6_000).classes(documents(spark, rows))
    assert to_multiset(actual_df.drop("key")) == to_multiset(classes(rows, 2, 80))
    assert sum(assignment_counts) < 4 * len(rows)


def test_edges_and_membership_cover_all_similar_pairs(spark, families):
    edges_df, members_df = JaccardJoin(2, 80, block_weight=6_000).pairs(
        documents(spark, families)
    )
    expected = list(brute_force_similar_pairs(families, 2, 80))
    canonical_ids = {doc_id: doc_id for doc_id, _ in families} | {
        b: a for a, b, similarity in expected[::-1] if similarity == 1
    }
    assert dict(members_df.collect()) == canonical_ids
    assert to_multiset(edges_df) == to_multiset(
        edge
        for edge in expected
        if canonical_ids[edge[0]] == edge[0] and canonical_ids[edge[1]] == edge[1]
    )


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    base_text = "a b c d e f g h i j k l"
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"{LONG_TEXT} end"),
        (8, "ONE\ttwo  Three "),
        (9, "É x"),
        (10, "é x"),
        (11, "é X"),
    ]
    rows += [(20, base_text), (21, base_text[:-2]), (22, base_text[:-4])]
    expected = classes(rows, 3, 90)
    assert {
        (21, 9, 20),
        (22, 8, 22),
        (11, 1, 10),
        (8, 1, 1),
        (3, 0, 3),
        (None, 1, None),
    } <= set(expected)
    assert to_multiset(
        JaccardJoin(3, 90).classes(documents(spark, rows)).drop("key")
    ) == to_multiset(expected)


def test_corpus_classes_match_reference(spark, corpus_dir, corpus_rows):
    assert to_multiset(queries.similar_documents(spark, corpus_dir)) == to_multiset(
        classes(corpus_rows, 3, 90)
    )
