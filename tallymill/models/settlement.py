"""Predict the settlement time of a queued operation with a ridge regression on log duration."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import HOUR_MS, MINUTE_MS, millis_between
from tallymill.models.features import (
    FEATURES,
    fit_and_save,
    operation_start_struct,
    with_features,
)
from tallymill.operators.metrics import DONE, QUEUED
from tallymill.sources.scratch import Scratch


def settled_operations(transactions: DataFrame) -> DataFrame:
    """Return the first queued row, ``done_dt`` and ``actual_ms`` of each operation completed after queuing."""
    status = F.col("status")
    return (
        transactions.filter(status.isin(QUEUED, DONE))
        .groupBy("operation_id")
        .agg(
            F.min(F.when(status == QUEUED, operation_start_struct())).alias("start"),
            F.min(F.when(status == DONE, F.col("transaction_dt"))).alias("done_dt"),
        )
        .select("operation_id", "start.*", "done_dt")
        .withColumn(
            "actual_ms", millis_between(F.col("transaction_dt"), F.col("done_dt"))
        )
        .filter(F.col("actual_ms") > 0)
    )


@dataclass(frozen=True)
class SettlementModel:
    regression: PipelineModel

    @classmethod
    def train(cls, operations: DataFrame, path: str) -> SettlementModel:
        """Train on ``settled_operations`` output in a single pass and save the model to a new path."""
        by_features = with_features(operations).groupBy(FEATURES)
        weighted_examples = by_features.agg(
            F.avg(F.log("actual_ms")).alias("label"), F.count("*").alias("weight")
        )
        ridge = LinearRegression(solver="normal", regParam=0.01)
        prior_labels = [math.log(MINUTE_MS), math.log(HOUR_MS)]
        with Scratch(operations.sparkSession) as scratch:
            return cls(
                fit_and_save(scratch.save(weighted_examples), ridge, prior_labels, path)
            )

    @classmethod
    def load(cls, path: str) -> SettlementModel:
        return cls(PipelineModel.load(path))

    def predict(self, queued_operations: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` to queued operations."""
        predictions = self.regression.transform(with_features(queued_operations))
        return predictions.select(
            *queued_operations.columns, F.exp("prediction").alias("predicted_ms")
        )
