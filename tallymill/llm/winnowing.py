"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Whitespace is removed and ASCII letters are lowercased. Each n-gram of ``gram`` characters gets a rolling
hash, and the minimum of every ``window`` consecutive hashes is selected with its position (the rightmost
on ties). Two texts that share a normalized substring of ``gram + window - 1`` characters therefore share
a selected hash, and substrings shorter than ``gram`` are not matched.

Rows are processed independently, with no shuffle: duplicate rows get identical fingerprints, and empty
input gives empty output. A text shorter than a window counts as one window, and one shorter than ``gram``
as one n-gram. A null, empty or blank text has an empty fingerprint. Long texts are processed in
segments, without truncation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.arrays import GOLDEN_RATIO_64, to_list_array, run_starts

# Pack a 48-bit hash and its position in the segment into one integer, so a single minimum selects both.
_POSITION_BITS = 16
_SEGMENT_SIZE = 1 << _POSITION_BITS
_MAX_POSITION = np.uint64(_SEGMENT_SIZE - 1)
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class Winnowing:
    gram: int = 25
    window: int = 26

    def __post_init__(self):
        if self.gram < 1 or not 1 <= self.window <= _SEGMENT_SIZE // 2:
            raise ValueError(
                f"gram must be positive and window between 1 and {_SEGMENT_SIZE // 2}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a struct of the selected ``hashes`` and their ``positions``, as code point offsets in the text."""

        def winnow(texts: pa.Array) -> pa.Array:
            fingerprints = [self.marks(text.as_py()) for text in texts]
            hashes = to_list_array([hashes for hashes, _ in fingerprints], np.int64)
            positions = to_list_array(
                [positions for _, positions in fingerprints], np.int32
            )
            return pa.StructArray.from_arrays(
                [hashes, positions], ["hashes", "positions"]
            )

        return F.arrow_udf(winnow, "hashes array<bigint>, positions array<int>")(
            F.coalesce(text, F.lit(""))
        )

    def marks(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their positions for a single text."""
        code_points = np.frombuffer(
            text.encode().lower().decode().encode("utf-32-le"), "<u4"
        )
        positions = np.flatnonzero(
            (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
        )
        if not len(positions):
            return positions, positions
        code_points = code_points[positions]
        ngram_size = min(self.gram, len(positions))
        num_ngrams = len(code_points) - ngram_size + 1
        window = min(self.window, num_ngrams)

        hashes, indices = [], []
        for start in range(0, num_ngrams - window + 1, _SEGMENT_SIZE - window + 1):
            segment_hashes = rolling_hashes(
                code_points[start : start + _SEGMENT_SIZE + ngram_size - 1], ngram_size
            )
            selected = _rightmost_minima(segment_hashes, window)
            hashes.append(segment_hashes[selected])
            indices.append(selected + start)
        hashes = np.concatenate(hashes)
        indices = np.concatenate(indices)
        first_occurrences = run_starts(indices)
        return hashes[first_occurrences], positions[indices[first_occurrences]]


def rolling_hashes(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 48-bit Karp-Rabin hash of each n-gram of code points, in constant time per n-gram.

    Each hash is a difference of prefix sums ``ngram_size`` apart. Dividing by the power of the base
    at the n-gram's start makes the hash independent of its position.
    """
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        code_points * np.full(len(code_points), GOLDEN_RATIO_64).cumprod(),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    hashes *= np.full(len(hashes), _HASH_BASE_INVERSE).cumprod()
    hashes ^= hashes >> 32
    return (hashes * GOLDEN_RATIO_64) >> _POSITION_BITS


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima, doubling the covered span on each pass."""
    minima = (hashes << _POSITION_BITS) | (
        _MAX_POSITION - np.arange(len(hashes), dtype=np.uint64)
    )
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (_MAX_POSITION - (minima[run_starts(minima)] & _MAX_POSITION)).astype(
        np.intp
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    overlap = F.size(F.array_intersect(left.hashes, right.hashes))
    return F.coalesce(
        F.try_divide(overlap, F.size(F.array_union(left.hashes, right.hashes))),
        F.lit(1.0),
    )


def shared_positions(left: Column, right: Column) -> Column:
    """Return the text positions of the hashes in ``left`` that also appear in ``right``."""

    def find_shared(
        left_hashes: pa.Array, left_positions: pa.Array, right_hashes: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (left_hashes, left_positions, right_hashes)
            )
        )
        return to_list_array(
            [positions[np.isin(lhs, rhs)] for lhs, positions, rhs in rows], np.int32
        )

    return F.arrow_udf(find_shared, "array<int>")(
        left.hashes, left.positions, right.hashes
    )


def digest(fingerprint: Column) -> Column:
    """Return the SHA-256 hex digest of a fingerprint's hash sequence."""
    return F.sha2(F.array_join(fingerprint.hashes.cast("array<string>"), ","), 256)
