"""Tests for winnowing: agreement with a brute-force reference and match detection guarantees."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.__main__ import main
from tallymill.llm.winnowing import (
    Winnowing,
    digest,
    fingerprint_similarity,
    rolling_hashes,
    shared_positions,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def reference_fingerprints(text, ngram_size, window_size):
    indexed_chars = [
        (i, c.lower() if c.isascii() else c)
        for i, c in enumerate(text)
        if c not in " \t\n\x0b\x0c\r"
    ]
    normalized, ngram_size = "".join(char for _, char in indexed_chars), min(
        ngram_size, len(indexed_chars)
    )
    ngrams = (
        [
            normalized[i : i + ngram_size]
            for i in range(len(indexed_chars) - ngram_size + 1)
        ]
        if indexed_chars
        else []
    )
    hashes = {
        ngram: int(
            rolling_hashes(np.array(list(map(ord, ngram)), np.uint32), ngram_size)[0]
        )
        for ngram in set(ngrams)
    }
    window_size = min(window_size, len(ngrams))
    windows = (
        [
            range(start, start + window_size)
            for start in range(len(ngrams) - window_size + 1)
        ]
        if indexed_chars
        else []
    )
    selected = {
        min(window, key=lambda i: (hashes[ngrams[i]], -i)) for window in windows
    }
    return [(hashes[ngrams[i]], indexed_chars[i][0]) for i in sorted(selected)]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 9, 300, 200_000])
def test_selects_rightmost_minimum_hash_per_window(length):
    text = "".join(random.Random(length).choices("aaAb😀É \n", k=length))
    assert list(
        zip(*(array.tolist() for array in Winnowing(3, 5).marks(text)))
    ) == reference_fingerprints(text, 3, 5)


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng, winnowing = random.Random(3), Winnowing()
    passage = "".join(rng.choices("abcdef", k=winnowing.gram + winnowing.window - 1))
    rows = [
        (start, "".join(rng.choices("uvw", k=start)) + passage + "x" * 99)
        for start in range(200)
    ]
    rows.append((-1, "x" * 99 + passage[: winnowing.gram - 1]))
    positions_col = shared_positions(
        winnowing.fingerprint(F.col("text")),
        winnowing.fingerprint(F.lit(f"yz {passage.upper()} z")),
    )
    for start, positions in (
        documents(spark, rows).select("doc_id", positions_col).collect()
    ):
        assert bool(positions) == (start >= 0)
        assert all(
            start <= position < start + winnowing.window for position in positions
        )


def test_digest_and_similarity_handle_edge_case_rows(spark):
    text_fp, empty_fp = (
        Winnowing().fingerprint(text) for text in (F.col("text"), F.lit(""))
    )
    columns = [
        digest(text_fp),
        fingerprint_similarity(text_fp, text_fp),
        fingerprint_similarity(text_fp, empty_fp),
    ]
    actual = documents(spark, EDGE_CASE_ROWS).select("text", *columns).collect()
    assert len({row[1] for row in actual}) == len(
        {(row[1] or "").strip() for row in EDGE_CASE_ROWS}
    )
    assert all(
        self_score == 1 and empty_score == (not (text or "").strip())
        for text, _, self_score, empty_score in actual
    )
    assert documents(spark, []).select(*columns).collect() == []


def test_cli_writes_fingerprints_for_every_document(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    main(["fingerprints", "--dataset", str(tmp_path), "--output", f"{tmp_path}/out"])
    actual = spark.read.parquet(f"{tmp_path}/out").collect()
    expected = [
        (doc_id, tuple(reference_fingerprints(text or "", 25, 26)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, tuple(zip(row.hashes, row.positions))) for row in actual
    ) == Counter(expected)
