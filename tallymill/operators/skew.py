"""Size-based join and data skew optimisations. They affect a job's execution plan, never its results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.scratch import materialize

# This many transaction-sized rows take about 100 MB on each executor, as do four times as many
# 64-bit hashes.
MAX_BROADCAST_ROWS = 500_000
_HASHES_PER_ROW = 4

# With this many keys per 64-bit word, the Bloom filter's false positive rate is about one in six.
_KEYS_PER_WORD = 16
_BITS_PER_KEY = 3

# A key is hot if it has at least this many rows.
HOT_KEY_ROWS = 50_000
SAMPLE_FRACTION = 0.002


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise leave ``rows`` to a shuffle join."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def prefilter_by_join_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], other_count: int
) -> DataFrame:
    """Return a superset of the ``rows`` whose join key appears in ``others``, without shuffling ``rows``.

    If ``others`` is small, its key hashes are broadcast, giving few false positives. Otherwise a Bloom
    filter within the same size limit is used. If that filter would be saturated, all rows are returned.
    """
    max_words = MAX_BROADCAST_ROWS * _HASHES_PER_ROW
    key_hash = F.xxhash64(*keys)
    if other_count <= max_words:
        return rows.join(
            F.broadcast(others.select(key_hash.alias("_hash"))),
            key_hash == F.col("_hash"),
            "left_semi",
        )
    if other_count > max_words * _KEYS_PER_WORD:
        return rows
    word_index = F.pmod(key_hash, F.lit(max_words))
    mask = _bloom_filter_mask(key_hash)
    bloom_filter = others.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_filter_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask for a hash, taking each bit position from a group of six of its leading bits."""
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` at the fraction ``find_hot_keys`` expects. Call this before any expensive step."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=0)


@dataclass(frozen=True)
class HotKeys:
    """A materialized table with the hashes of the ``count`` hot values of ``keys``."""

    keys: Sequence[str]
    hashes: DataFrame
    count: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys, in that order."""
        hashes = broadcast_if_small(self.hashes, self.count)
        join_condition = F.xxhash64(*self.keys) == F.col("_hash")
        return rows.join(hashes, join_condition, "left_anti"), rows.join(
            hashes, join_condition, "left_semi"
        )


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return all hot keys in ``sample_for_hot_keys`` output, with no limit, or None if there are none.

    Callers compute exact results for both hot and regular keys, so a misclassified key only costs time.
    """
    counts = sample.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    hashes = materialize(
        counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION).select("_hash")
    )
    hot_key_count = hashes.count()
    return HotKeys(keys, hashes, hot_key_count) if hot_key_count else None
