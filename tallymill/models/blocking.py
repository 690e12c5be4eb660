"""Predict the probability that a new operation will be blocked.

A logistic regression models the operation's features. Each sender then gets a log-odds correction
estimated from its historical residuals. The corrections are stored as a table, because there are
too many senders for a coefficient vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.features import (
    FEATURES,
    fit_and_save,
    operation_start_struct,
    with_features,
)
from tallymill.operators.metrics import BLOCKED, FINAL_STATUSES
from tallymill.sources.scratch import Scratch

# Shrinks each sender's correction towards zero: the inverse variance of its normal prior.
SENDER_PRIOR_PRECISION = 1.0


def label_operations(transactions: DataFrame, cutoff: date = date.max) -> DataFrame:
    """Return the first row and a ``was_blocked`` flag for each operation with a final status.

    ``label`` is the outcome known before the ``cutoff`` date: 1, 0, or null if it was still pending.
    """
    is_blocked = F.when(
        F.col("status").isin(*FINAL_STATUSES), F.col("status") == BLOCKED
    )
    return (
        transactions.groupBy("operation_id")
        .agg(
            F.min(operation_start_struct()).alias("start"),
            F.max(is_blocked).alias("was_blocked"),
            F.max(F.when(F.col("transaction_dt") < cutoff, is_blocked))
            .cast("double")
            .alias("label"),
        )
        .dropna(subset="was_blocked")
        .select("operation_id", "was_blocked", "label", "start.*")
    )


@dataclass(frozen=True)
class BlockingModel:
    regression: PipelineModel
    sender_corrections: DataFrame

    @classmethod
    def train(cls, operations: DataFrame, path: str) -> BlockingModel:
        """Train on materialized ``label_operations`` output and save the model to a new path."""
        examples = with_features(operations.dropna(subset="label"))
        weighted_examples = examples.groupBy(*FEATURES, "label").agg(
            F.count("*").alias("weight")
        )
        classifier = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=20, tol=1e-4
        )
        with Scratch(operations.sparkSession) as scratch:
            regression = fit_and_save(
                scratch.save(weighted_examples),
                classifier,
                [0.0, 1.0],
                f"{path}/regression",
            )

        probability = _sigmoid(_log_odds())
        residual_sum = F.sum(F.col("label") - probability)
        posterior_precision = (
            F.sum(probability * (1 - probability)) + SENDER_PRIOR_PRECISION
        )
        by_sender = regression.transform(examples).groupBy("account_number_from")
        by_sender.agg(
            (residual_sum / posterior_precision).alias("correction")
        ).write.parquet(f"{path}/senders")
        return cls(regression, operations.sparkSession.read.parquet(f"{path}/senders"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockingModel:
        return cls(
            PipelineModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/senders"),
        )

    def score(self, operations: DataFrame) -> DataFrame:
        """Add ``blocked_probability`` to operations, each represented by its first row."""
        probability = _sigmoid(_log_odds() + F.zeroifnull("correction"))
        return (
            self.regression.transform(with_features(operations))
            .join(self.sender_corrections, "account_number_from", "left")
            .select(*operations.columns, probability.alias("blocked_probability"))
        )


def _log_odds() -> Column:
    return vector_to_array(F.col("rawPrediction"))[1]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
