"""Test selecting documents from a corpus by key."""

import pytest
from pyspark.sql import functions as F

from tallymill.llm.documents import document_key, select_documents_by_key
from tallymill.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support import to_multiset

UNIQUE_ROWS = [
    (1, "one", "en", "a"),
    (2, None, None, None),
    (3, "left out", "en", "a"),
    (None, "no id", "en", "a"),
]
ROWS_WITH_DUPLICATES = [
    *UNIQUE_ROWS,
    UNIQUE_ROWS[0],
    (1, "one", "fr", "a"),
    UNIQUE_ROWS[3],
]


@pytest.mark.parametrize(
    "rows", [UNIQUE_ROWS, ROWS_WITH_DUPLICATES], ids=["unique", "repeated"]
)
def test_returns_one_row_per_key_occurrence_and_shuffles_texts_once(
    spark, no_broadcasts, capsys, rows
):
    keys_df = documents(spark, UNIQUE_ROWS).select(document_key())
    selected_keys_df = keys_df.filter(~F.col("key.doc_id").eqNullSafe(3)).union(
        keys_df.filter("key.doc_id = 2")
    )
    actual_df = select_documents_by_key(
        materialize(documents(spark, rows)), materialize(selected_keys_df)
    )

    actual_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert to_multiset(
        actual_df.select("doc_id", "text", "lang", "source")
    ) == to_multiset(UNIQUE_ROWS[i] for i in (0, 1, 1, 3))
