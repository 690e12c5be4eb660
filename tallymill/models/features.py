"""Features available at the start of an operation, and the shared training pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.operators.metrics import transaction_day
from tallymill.schemas import OPERATION_COLUMNS
from tallymill.session import create_local_df

_CATEGORICAL_FEATURES = [
    "transaction_type",
    "country",
    "currency_code",
    "time_of_day",
    "weekend",
    "technical",
]
_NUMERIC_FEATURES = ["size", "size_squared"]
FEATURES = _CATEGORICAL_FEATURES + _NUMERIC_FEATURES

# Categories are hashed into this many buckets, so unseen values need no vocabulary.
_NUM_HASHED_FEATURES = 1024
_PRIOR_WEIGHT = 0.01


def operation_start_struct() -> Column:
    """Build a struct of the row without its status, timestamp first, so ``min`` picks an operation's first row."""
    return F.struct("transaction_dt", *OPERATION_COLUMNS)


def with_features(operations: DataFrame) -> DataFrame:
    """Add the ``FEATURES``. All are low-cardinality, so similar operations aggregate into one weighted example."""
    log_amount = F.rint(2 * F.log1p(F.abs(F.col("amount").cast("double")))) / 2
    technical_party = F.when(F.col("account_number_from") <= 0, "sender").when(
        F.col("account_number_to") <= 0, "recipient"
    )
    return operations.withColumns(
        {
            "time_of_day": F.floor(F.hour("transaction_dt") / 3),
            "weekend": F.weekday(transaction_day()) >= 5,
            "technical": technical_party,
            "size": log_amount,
            "size_squared": log_amount * log_amount,
        }
    )


def fit_and_save(
    examples: DataFrame, estimator: Estimator, prior_labels: Sequence[float], path: str
) -> PipelineModel:
    """Fit on rows of ``FEATURES``, ``label`` and ``weight``, save the model and return the reloaded copy.

    Each prior label is added as a low-weight pseudo-observation with null features. These are negligible
    next to real data, but yield a usable model when the training set is empty or missing a class.
    """
    priors = [(label, _PRIOR_WEIGHT) for label in prior_labels]
    examples = union_all(
        [
            examples,
            create_local_df(
                examples.sparkSession, priors, "label double, weight double"
            ),
        ]
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    Pipeline(stages=[hasher, estimator.setWeightCol("weight")]).fit(examples).save(path)
    return PipelineModel.load(path)
