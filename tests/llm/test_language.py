"""Test rank-order n-gram language identification against a Python reference and on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm.__main__ import main
from tallymill.llm.language import LanguageProfiles, train_language_profiles
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts.update(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def test_predicts_language_with_smallest_out_of_place_distance_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "Der Hund, die Katze!", "de", None),
        (8, "12 ?", "xx", None),
        (9, "zzz", None, None),
    ]
    profiles = {
        lang: build_ngram_profile([row[1] for row in rows if row[2] == lang], 40)
        for lang in ("de", "en")
    }

    def reference_identify(text):
        doc_profile = build_ngram_profile([text or ""], 10)
        if not doc_profile:
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 40
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, pytest.approx(1 - distance / (40 * len(doc_profile)))

    df = documents(spark, rows)
    actual = df.select(
        train_language_profiles(df, size=40).identify(F.col("text"), top=10)
    ).collect()
    assert [tuple(prediction) for (prediction,) in actual] == [
        reference_identify(row[1]) for row in rows
    ]


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    same_text_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    empty_df = documents(spark, [])
    tied_prediction, untrained_prediction = (
        train_language_profiles(df).identify(F.col("text"))
        for df in (same_text_df, empty_df)
    )
    assert same_text_df.select(tied_prediction, untrained_prediction).first() == (
        ("a", 1.0),
        ("und", 0.0),
    )
    assert empty_df.select(tied_prediction).collect() == []


@pytest.mark.parametrize("examples", [EDGE_CASE_ROWS, []], ids=["taught", "untaught"])
def test_save_and_load_preserves_predictions(spark, tmp_path, examples):
    trained = train_language_profiles(documents(spark, examples), size=40)
    trained.save(spark, f"{tmp_path}/profiles")
    loaded = LanguageProfiles.load(spark, f"{tmp_path}/profiles")
    predictions_df = documents(spark, EDGE_CASE_ROWS).select(
        trained.identify(F.col("text")), loaded.identify(F.col("text"))
    )
    assert loaded.languages == trained.languages and all(
        expected == actual for expected, actual in predictions_df.collect()
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir, corpus_rows, tmp_path):
    labels = {doc_id: lang for doc_id, _, lang, _ in corpus_rows}
    main(["languages", "--dataset", corpus_dir, "--output", f"{tmp_path}/out"])
    predictions = spark.read.parquet(f"{tmp_path}/out").collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert 0.2 < len(is_correct) / len(predictions) < 0.3 and sum(
        is_correct
    ) >= 0.98 * len(is_correct)
