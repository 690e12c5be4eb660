"""Test block-based exact deduplication against a reference that groups by the full text."""

import hashlib
import re
from collections import defaultdict
from itertools import product

import duckdb

from tallymill.llm import queries
from tallymill.llm.exact_dedup import duplicate_groups
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (
                i,
                canonical_id,
                len(ids),
                i == canonical_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for i in ids
        )


def test_groups_short_texts_and_hot_key_with_small_blocks(spark):
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("aé \n", repeat=length)
    ]
    rows = list(
        enumerate(
            [*texts, *["aaaaaaaa"] * 700, "a\xa0a", "a\x1ca", "a\x0b\x0c\r\ta", "a\0"]
        )
    )
    assert to_multiset(
        duplicate_groups(documents(spark, rows), block_bytes=3).drop("key")
    ) == to_multiset(reference_exact_dedup(rows))


def test_handles_edge_cases_and_long_texts_with_different_suffixes(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, LONG_TEXT + "!"),
        (8, LONG_TEXT.replace(" ", "\n ")),
        (None, "only without an id"),
    ]
    assert to_multiset(
        duplicate_groups(documents(spark, rows), block_bytes=65_536).drop("key")
    ) == to_multiset(reference_exact_dedup(rows))


def test_corpus_duplicates_match_duckdb(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    actual = queries.exact_duplicates(spark, corpus_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
