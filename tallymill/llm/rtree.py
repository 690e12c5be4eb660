"""An R-tree over count vectors, for one task's partition of a set similarity join.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017). Tokens are hashed into groups, and each set is represented by its counts per group.
The overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner bounds that sum for all points in it. The tree is bulk-loaded in order of tile and set size.

With a fixed number of groups, any two large sets of equal size would have similar vectors. Large sets
therefore use finer groups, which roll up to the tree's groups and give a second bound on the overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

TOKEN_GROUPS = 128

_TOKENS_PER_GROUP = 12
_FANOUT = 8
_PAIR_BATCH_SIZE = 4096

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def group_count(size: int) -> int:
    """Return the number of token groups for a set of this size, always a power of two."""
    return max(TOKEN_GROUPS, 1 << (size // _TOKENS_PER_GROUP).bit_length())


def count_vector(token_hashes: np.ndarray) -> np.ndarray:
    """Count a set's 64-bit token hashes per group."""
    num_groups = group_count(len(token_hashes))
    return np.bincount(
        (token_hashes >> (65 - num_groups.bit_length())).astype(np.intp),
        minlength=num_groups,
    )


def coarsen_counts(counts: np.ndarray, num_groups: int) -> np.ndarray:
    """Reduce a count vector to ``num_groups`` groups by summing adjacent groups."""
    if len(counts) == num_groups:
        return counts
    sums = counts.reshape(num_groups, -1).sum(axis=1)
    return sums.astype(np.min_scalar_type(sums.max()))


def meets_jaccard_threshold(overlap, left_size, right_size, percent: int):
    """Check whether ``100 * overlap >= percent * union``. Accepts scalars, arrays or columns."""
    return overlap * (100 + percent) >= (left_size + right_size) * percent


class Points(NamedTuple):
    """Sets represented as count vectors. Only sets in the same tile are compared."""

    tiles: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


class _BoundingBoxes(NamedTuple):
    first_tile: np.ndarray
    last_tile: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    upper_corner: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.first_tile), _FANOUT)
        reducers = (np.minimum, np.maximum, np.minimum, np.maximum, np.maximum)
        return _BoundingBoxes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountRTree:
    def __init__(self, points: Points, row_indices: np.ndarray):
        """Build the tree over the rows of ``points`` selected by ``row_indices``."""
        self._points = points
        self._rows = row_indices[
            np.lexsort((points.sizes[row_indices], points.tiles[row_indices]))
        ]
        tiles, sizes, counts = (values[self._rows] for values in points)
        self._levels = [_BoundingBoxes(tiles, tiles, sizes, sizes, counts)]
        while len(self._levels[-1].first_tile) > _FANOUT:
            self._levels.append(self._levels[-1].parents())

    def search(
        self, probes: np.ndarray, percent: int, predicate: PairPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (probe row, indexed row) pairs in batches of bounded size.

        ``predicate`` is evaluated just before each yield, so the caller can prune pairs based on earlier batches.
        """
        tiles, sizes, counts = self._points

        def descend(
            level: int, probes: np.ndarray, parents: np.ndarray
        ) -> Iterator[tuple]:
            boxes = self._levels[level]
            for start in range(0, len(probes), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                probe = np.repeat(probes[batch], _FANOUT)
                box = (parents[batch, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                probe, box = _filter_pairs(box < len(boxes.first_tile), probe, box)

                size, tile = sizes[probe], tiles[probe]
                in_tile = (boxes.first_tile[box] <= tile) & (
                    tile <= boxes.last_tile[box]
                )
                not_too_large = boxes.least_size[box] * percent <= size * 100
                not_too_small = size * percent <= boxes.most_size[box] * 100
                probe, box = _filter_pairs(
                    in_tile & not_too_large & not_too_small, probe, box
                )
                if level == 0:
                    probe, box = _filter_pairs(
                        predicate(probe, self._rows[box]), probe, box
                    )

                max_overlap = np.minimum(counts[probe], boxes.upper_corner[box]).sum(
                    axis=1, dtype=np.int64
                )
                probe, box = _filter_pairs(
                    meets_jaccard_threshold(
                        max_overlap, sizes[probe], boxes.least_size[box], percent
                    ),
                    probe,
                    box,
                )
                if level:
                    yield from descend(level - 1, probe, box)
                elif len(probe):
                    yield probe, self._rows[box]

        return descend(len(self._levels) - 1, probes, np.zeros_like(probes))


def _filter_pairs(
    mask: np.ndarray, probe: np.ndarray, box: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return probe[mask], box[mask]
