"""Tests for the quality classifier: FTRL updates, edge cases and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.quality import Ftrl, HashedNgrams, QualityModel, train_quality_model
from tallymill.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int").withColumn(
        "text", F.lit("extra")
    )


def test_ftrl_update_matches_manual_calculation():
    # The gradients are -0.5 and -0.05; the second is within the L1 threshold, so its weight stays zero.
    vector = np.array([0, 2]), np.array([1.0, 0.1])
    weights = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1).fit([vector], [1], size=3)
    assert weights.tolist() == pytest.approx([(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0])


def test_features_are_unigrams_and_bigrams_within_each_document():
    first, _, padded, empty = HashedNgrams().vectors(
        pa.array(["a b!!", "x", " a\nb !! ", ""])
    )
    assert len(first[0]) == 3 + 2 + 1 and first[0].tolist() == padded[0].tolist()
    assert empty[1].tolist() == [1]


def test_scores_match_reference_and_training_is_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [
        (n, f"buy{n} now !!" if n % 2 else f"the tale of {n}") for n in range(10, 110)
    ]
    labels_df = make_labels_df(
        spark,
        [
            (1, 1),
            (1, 0),
            (2, 0),
            (3, None),
            (None, 0),
            *((n, 1 - n % 2) for n in range(10, 100)),
        ],
    )
    model = train_quality_model(documents(spark, rows), labels_df, shard_rows=30)
    retrained = train_quality_model(
        documents(spark, rows[::-1]).repartition(3), labels_df, shard_rows=30
    )
    assert np.array_equal(model.weights, retrained.weights)

    scores = [
        score
        for (score,) in documents(spark, rows)
        .select(model.score(F.col("text")))
        .collect()
    ]
    vectors = model.features.vectors(pa.array([row[1] or "" for row in rows]))
    assert scores == pytest.approx(
        [
            1 / (1 + math.exp(-model.weights[indices] @ values))
            for indices, values in vectors
        ]
    )
    assert [score > 0.5 for score in scores[-10:]] == [True, False] * 5


def test_scores_are_one_half_without_training_data(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert set(
        documents(spark, EDGE_CASE_ROWS).select(model.score(F.col("text"))).collect()
    ) == {(0.5,)}


@pytest.mark.parametrize(
    "marks", [[(1, 1), (5, 0), (6, 1)], []], ids=["taught", "untaught"]
)
def test_model_save_load_round_trip(spark, tmp_path, marks):
    model = train_quality_model(
        documents(spark, EDGE_CASE_ROWS),
        make_labels_df(spark, marks),
        HashedNgrams(bits=12, longest=3),
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded.features == model.features and np.array_equal(
        loaded.weights, model.weights
    )
    assert loaded.weights.any() == bool(marks)


def test_held_out_recall_meets_per_class_thresholds(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_dir / "sf0.1/labels.parquet").to_pylist()
    }
    predictions = (
        queries.quality_scores(spark, str(data_dir / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    for label, min_recall in [(0, 0.95), (1, 0.995)]:
        correct = [
            row.predicted == label
            for row in predictions
            if true_labels.get(row.doc_id) == label
        ]
        assert len(correct) > 50 and sum(correct) >= min_recall * len(correct)
