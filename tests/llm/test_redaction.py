"""Tests for PII redaction. All addresses and numbers are synthetic."""

from tallymill.llm.pii import detect_pii
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import to_multiset

CASES = {
    "a@example.org": "<EMAIL>",
    "\ufeff😀 é a@example.org\ufeff中 at 192.0.2.1.": "\ufeff😀 é <EMAIL>\ufeff中 at <IP>.",
    "one in another: root@192.0.2.1, 192.0.2.2": "one in another: <EMAIL>, <IP>",
    "partly 4111 1111 1111 1111@example.org shared": "partly <CARD> shared",
    "no card 4111 1111 1111 1112, no ip 192.0.2.256": "no card 4111 1111 1111 1112, no ip 192.0.2.256",
    LONG_TEXT + " é a@example.org" * 5_000: LONG_TEXT + " é <EMAIL>" * 5_000,
}


def test_replaces_pii_spans_with_tags_and_preserves_other_data(spark):
    def make_corpus_df(texts):
        texts = list(texts)
        return documents(
            spark,
            [*EDGE_CASE_ROWS, *enumerate(texts, 10), (10, texts[0]), (None, texts[1])],
        )

    redacted_df = detect_pii(make_corpus_df(CASES)).redacted()
    expected_df = make_corpus_df(CASES.values())
    assert redacted_df.columns == expected_df.columns and to_multiset(
        redacted_df
    ) == to_multiset(expected_df)


def test_redaction_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).redacted().isEmpty()
