"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tallymill.llm import queries
from tallymill.llm.pii import detect_pii
from tallymill.llm.weak_labels import VotePattern, estimate_accuracies, train_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def digits(span):
    return [int(char) for char in span if char.isdigit()]


def is_card(span):
    luhn_terms = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(digits(span)[::-1])
    )
    return 13 <= len(digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def detect_spans(spark, rows):
    return detect_pii(documents(spark, rows)).per_document().collect()


def test_base_spans_match_reference_regexes_including_long_inputs(spark):
    fragments = [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+49 (30) 1234567",
        "10.0.0.255",
        "0001.2.3.4",
        "a.b@c.de",
    ]
    fragments += [
        "256",
        "1",
        ".",
        ".",
        "@",
        "+",
        "-",
        " ",
        " ",
        "_",
        "x",
        "😀",
        "\x01",
        "\n",
        "٣",
    ]
    rng = random.Random(6)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(9))))
        for n in range(10, 2_000)
    ]
    expected = [(row[0], reference_spans(row[1])) for row in rows]
    rows += [(-1, "a" * 300_000 + " @ " + "1" * 300_000), (-2, "a@b" + ".c" * 100_000)]
    expected += [(-1, ()), (-2, (("email", 0, 200_003),))]
    actual = (
        (i, tuple((s.kind, s.start, s.end) for s in spans if s.is_base))
        for i, spans in detect_spans(spark, rows)
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_labelers_detect_additional_pii_types_without_false_positives(spark):
    cases = {
        "We met Dr. Vexley Quorn there.": [("name", "Vexley Quorn")],
        "It was sent by Maria Schmidt today.": [("name", "Maria Schmidt")],
        "Licensed under the Apache License, not the General Public one.": [],
        "Les Rech is no known name.": [],
        "The tenant lives at 12 Cedar Street now.": [("address", "12 Cedar Street")],
        "SSN 123-45-6789, but order 000-12-3456.": [("national_id", "123-45-6789")],
        "Born on 1980-02-03; long after that came the release 2020-01-01.": [
            ("birth_date", "1980-02-03")
        ],
        "Call 212-555-0100 or +1 (212) 555-0101.": [
            ("phone", "+1 (212) 555-0101"),
            ("local_phone", "212-555-0100"),
        ],
        "Pay GB82 WEST 1234 5698 7654 32, not GB00 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "password=0123456789abcdef01 and commit 0123456789abcdef01234567": [
            ("credential", "0123456789abcdef01")
        ],
    }
    texts = list(cases)
    actual = detect_spans(spark, enumerate(texts))
    assert {
        texts[n]: [(s.kind, texts[n][s.start : s.end]) for s in spans]
        for n, spans in actual
    } == cases


def test_empty_input_returns_no_spans(spark):
    assert detect_spans(spark, []) == []


def test_weak_supervision_recovers_accuracies_and_learns_feature_weights():
    rng, true_accuracies, patterns = random.Random(8), [0.95, 0.8, 0.6, 0.9], Counter()
    for _ in range(20_000):
        label = rng.choice([1, -1])
        votes = tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in true_accuracies
        )
        patterns[votes, (label,)] += 1
    patterns = [VotePattern(*pattern, count) for pattern, count in patterns.items()]
    accuracies = estimate_accuracies(patterns, len(true_accuracies))
    weights = train_classifier(patterns, accuracies)
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)
    assert (
        weights[len(true_accuracies), 1]
        > 0.5
        > -0.5
        > weights[len(true_accuracies), -1]
    )


def test_corpus_spans_match_reference(spark, corpus_dir, corpus_rows):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    for doc_id, text, *_ in corpus_rows:
        spans, row = reference_spans(text), rows_by_id[doc_id]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert (row.spans != serialized) == bool(
            re.search("token = |password=|AKIA[A-Z0-9]{16}", text, re.IGNORECASE)
        )
