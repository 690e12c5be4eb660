"""K-means segmentation of senders by payment count, recipient count and mean amount."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import convert_amount
from tallymill.operators.metrics import eligible_transactions, with_base_rate
from tallymill.session import create_local_df

_PROFILE_FEATURES = ("cnt_transactions", "cnt_recipients", "mean_amount")
_MODEL_SCHEMA = (
    "means array<double>, spreads array<double>, centres array<array<double>>"
)


def sender_profiles(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each sender's payment count, distinct recipient count and mean absolute converted amount."""
    abs_amount = F.abs(convert_amount(F.col("amount"), F.col("rate")))
    return (
        with_base_rate(eligible_transactions(transactions), rates)
        .groupBy("account_number_from", "account_number_to")
        .agg(F.count("*").alias("payments"), F.sum(abs_amount).alias("size"))
        .groupBy("account_number_from")
        .agg(
            F.sum("payments").alias("cnt_transactions"),
            F.count("*").alias("cnt_recipients"),
            (F.sum("size").cast("double") / F.sum("payments")).alias("mean_amount"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log features and cluster centres, used to assign senders to segments."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def train(
        cls, profiles: DataFrame, path: str, num_segments: int = 5, seed: int = 0
    ) -> SegmentModel:
        """Train on materialized ``sender_profiles`` output and save the model to a new path."""
        log_features = [F.log1p(name) for name in _PROFILE_FEATURES]
        means, stddevs = profiles.agg(
            F.array(*(F.zeroifnull(F.avg(value)) for value in log_features)),
            F.array(*(F.zeroifnull(F.stddev_pop(value)) for value in log_features)),
        ).first()
        model = cls(means, stddevs, centres=[[0.0] * len(_PROFILE_FEATURES)])
        if any(stddevs):
            feature_vectors = profiles.select(
                array_to_vector(F.array(*model._point())).alias("features")
            )
            kmeans_model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(
                feature_vectors
            )
            model = replace(
                model,
                centres=sorted(
                    centre.tolist() for centre in kmeans_model.clusterCenters()
                ),
            )
        create_local_df(
            profiles.sparkSession, [astuple(model)], _MODEL_SCHEMA
        ).write.parquet(path)
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add each profile's nearest ``segment``. Segments are numbered by increasing payment frequency."""
        features = self._point()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return profiles.withColumn("segment", nearest_index.cast("int"))

    def _point(self) -> list[Column]:
        return [
            (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                _PROFILE_FEATURES, self.means, self.spreads, strict=True
            )
        ]
