"""Deterministic range partitioning, with boundaries that depend only on the data.

Spark's built-in range partitioner draws a new random sample on every run. Here rows are sampled by
key hash, so reruns produce the same ranges regardless of how the input is partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 100
MIN_RANGE_ROWS = 500


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an integer key, defined by inclusive lower bounds. Nulls go in the first range."""

    starts: tuple[int, ...]

    @classmethod
    def balanced(
        cls, df: DataFrame, key: str, weight: Column, num_ranges: int | None = None
    ) -> KeyRanges:
        """Compute at most ``num_ranges`` ranges of roughly equal total ``weight``. Weights must be positive.

        The default is one range per shuffle partition, or fewer for a small table. About
        ``SAMPLES_PER_RANGE`` keys per range are collected to the driver, regardless of table size.
        """
        min_key, total_weight, row_count = df.agg(
            F.min(key), F.sum(weight), F.count("*")
        ).first()
        if min_key is None:
            return cls((0,))
        if num_ranges is None:
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_ranges = min(shuffle_partitions, math.ceil(row_count / MIN_RANGE_ROWS))
        sampled = F.pmod(F.xxhash64(key), F.lit(total_weight)) < weight.cast("long") * (
            num_ranges * SAMPLES_PER_RANGE
        )
        sample_keys = sorted(
            df.filter(sampled)
            .select(key)
            .dropna()
            .distinct()
            .toArrow()[key]
            .to_pylist()
        )
        boundaries = (
            sample_keys[len(sample_keys) * i // num_ranges]
            for i in range(1, num_ranges)
            if sample_keys
        )
        return cls(tuple(sorted({min_key, *boundaries})))

    def __len__(self) -> int:
        return len(self.starts)

    def start_of(self, index: Column) -> Column:
        """Return the lower bound of the range at ``index``, or null if the index is out of bounds."""
        return F.get(
            F.split(F.lit(",".join(map(str, self.starts))), ",").cast("array<bigint>"),
            index,
        )

    def number_of(self, key: Column) -> Column:
        """Return the zero-based index of the range containing ``key``, using binary search."""
        steps = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(len(self).bit_length())))
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda low, step: F.when(
                self.start_of(low + step) <= key, low + step
            ).otherwise(low),
        )

    def sort(self, df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
        """Sort into one partition per range, adding the range index as the ``shard`` column."""
        sharded = df.withColumn("shard", self.number_of(F.col(key)))
        return sharded.repartitionById(len(self), "shard").sortWithinPartitions(
            key, *tiebreakers
        )
