"""Hashed word shingle sets for documents, and compact profiles of those sets for similarity joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallymill.llm.arrays import (
    to_list_array,
    ngram_hashes,
    tally,
    iter_text_slices,
    word_hashes,
)
from tallymill.llm.rtree import count_vector

_NUM_COUNTERS = 1 << 20
_NUM_STRIPES = 256


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    return [
        tally(ngram_hashes(words, max(1, min(width, len(words)))))[0]
        for words in word_hashes(pc.ascii_lower(texts))
    ]


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` with the ``shingles`` computed from its ``text``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches):
            sets = to_list_array(shingle_sets(chunk["text"], width), np.int64)
            yield pa.record_batch({"node": chunk["node"], "shingles": sets})

    return df.mapInArrow(shingle_partition, "node bigint, shingles array<bigint>")


def profiles(df: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each ``key`` with the ``size``, 128-bit ``set_hash``, ``point`` and ``prefix`` of its shingle set.

    ``point`` is the packed count vector. ``prefix`` holds just enough of the rarest shingles in ``text``
    that two sets with at least ``percent`` similarity must share a prefix shingle (prefix filtering).
    """
    frequency_ranks = _estimate_frequency_ranks(df, width)

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        max_missing = len(shingles) * (100 - percent) // 100
        return shingles[
            np.argsort(frequency_ranks[_counter_index(shingles)], kind="stable")[
                : max_missing + 1
            ]
        ]

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches):
            sets = shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "set_hash": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "point": pa.array(
                        (pack_counts(count_vector(shingles)) for shingles in sets),
                        pa.binary(),
                    ),
                    "prefix": to_list_array(list(map(select_prefix, sets)), np.int64),
                }
            )

    key_type = df.schema["key"].dataType.simpleString()
    return df.mapInArrow(
        build_profiles,
        f"key {key_type}, size bigint, set_hash binary, point binary, prefix array<bigint>",
    )


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest unsigned integer type that fits them all."""
    return counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<")).tobytes()


def unpack_counts(packed: bytes, length: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // length}")


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> 24) & (_NUM_COUNTERS - 1)).astype(np.intp)


def _estimate_frequency_ranks(df: DataFrame, width: int) -> np.ndarray:
    """Count shingles in a fixed number of hash buckets and return each bucket's 16-bit frequency rank.

    The join is exact under any global shingle order; this one puts frequent shingles last.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for chunk in iter_text_slices(batches):
            np.add.at(
                counts,
                _counter_index(np.concatenate(shingle_sets(chunk["text"], width))),
                1,
            )
        if counts.any():
            stripes = list(map(pack_counts, counts.reshape(_NUM_STRIPES, -1)))
            yield pa.record_batch({"stripe": np.arange(_NUM_STRIPES), "hits": stripes})

    def merge_counts(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_NUM_COUNTERS // _NUM_STRIPES, np.uint64)
        for packed in (
            packed for batch in batches for packed in batch["hits"].to_pylist()
        ):
            total += unpack_counts(packed, len(total))
        yield pa.record_batch(
            {"stripe": [group_key[0].as_py()], "hits": to_list_array([total], np.int64)}
        )

    stripes = (
        df.select("text")
        .mapInArrow(count_shingles, "stripe bigint, hits binary")
        .groupBy("stripe")
        .applyInArrow(merge_counts, "stripe bigint, hits array<bigint>")
        .toArrow()
    )
    if not len(stripes):
        return np.zeros(_NUM_COUNTERS, np.uint16)
    counts = stripes.sort_by("stripe")["hits"].combine_chunks().flatten().to_numpy()
    return (
        np.searchsorted(np.sort(counts), counts) * (1 << 16) // _NUM_COUNTERS
    ).astype(np.uint16)
