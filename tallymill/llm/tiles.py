"""R-tree search within the tiles of a similarity join.

A tile *assignment* places a ``node``, with its shingle set's ``size`` and ``point``, in a ``tile``, where it
``probes`` the tree, is ``indexed`` in it, or both. Verification also needs the node's ``shingles``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.graph.components import union_edges
from tallymill.llm.arrays import run_starts, slices_by_size
from tallymill.llm.rtree import (
    TOKEN_GROUPS,
    CountRTree,
    PairPredicate,
    Points,
    coarsen_counts,
    group_count,
    meets_jaccard_threshold,
)
from tallymill.llm.shingles import unpack_counts


def survivors(assignments: DataFrame, percent: int) -> DataFrame:
    """Keep the assignments in candidate pairs that pass the overlap bound, regrouped into new tiles.

    Each connected component of candidate pairs becomes a tile whose id is derived from its members,
    so two long near-duplicates that share many tiles are verified only once.
    """

    def prune_and_retile(tiles: _TileBatch) -> Iterator[pa.RecordBatch]:
        roots = np.arange(len(tiles.nodes))
        for a, b in tiles.candidates(percent, lambda a, b: roots[a] != roots[b]):
            union_edges(roots, a, b)
        tile_ids = np.zeros(len(roots), np.int64)
        np.add.at(tile_ids, roots, tiles.seats["lot"].to_numpy())
        retiled = tiles.seats.drop_columns(["tile", "lot"]).append_column(
            "tile", pa.array(tile_ids[roots])
        )
        yield retiled.select(columns).filter(np.bincount(roots)[roots] > 1)

    columns = assignments.columns
    return _map_tiles(
        assignments.withColumn("lot", F.xxhash64("node", "probes", "indexed")),
        prune_and_retile,
        assignments.schema,
    ).distinct()


def spanning_edges(assignments: DataFrame, percent: int) -> DataFrame:
    """Link each ``node`` to ``other``, the smallest node of its connected component within a batch of tiles."""

    def find_edges(tiles: _TileBatch) -> Iterator[pa.RecordBatch]:
        nodes, node_index = np.unique(tiles.nodes, return_inverse=True)
        roots = np.arange(len(nodes))
        for a, b, _ in tiles.verified(
            percent, lambda a, b: roots[node_index[a]] != roots[node_index[b]]
        ):
            union_edges(roots, node_index[a], node_index[b])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
        )

    return _map_tiles(assignments, find_edges, "node bigint, other bigint")


def all_similarity_edges(assignments: DataFrame, percent: int) -> DataFrame:
    """Return every similar pair in each tile as ``node``, ``other`` and ``similarity``, with ``node < other``."""

    def find_edges(tiles: _TileBatch) -> Iterator[pa.RecordBatch]:
        for a, b, similarity in tiles.verified(
            percent, lambda a, b: tiles.nodes[a] != tiles.nodes[b]
        ):
            node, other = np.sort([tiles.nodes[a], tiles.nodes[b]], axis=0)
            yield pa.record_batch(
                {"node": node, "other": other, "similarity": similarity}
            )

    return _map_tiles(
        assignments, find_edges, "node bigint, other bigint, similarity double"
    )


class _TileBatch:
    """A batch of complete tiles in one task: their assignments (``seats``) and an R-tree over their points."""

    def __init__(self, assignments: pa.RecordBatch):
        self.seats = assignments
        tiles, self.nodes, self._sizes, self._probes, self._indexed = (
            assignments[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "node", "size", "probes", "indexed")
        )
        self._groups = np.array(list(map(group_count, self._sizes.tolist())))
        self._vectors = list(
            map(unpack_counts, assignments["point"].to_pylist(), self._groups)
        )
        self._finer = {}
        counts = np.array(
            [coarsen_counts(vector, TOKEN_GROUPS) for vector in self._vectors]
        )
        self._tree = CountRTree(
            Points(tiles, self._sizes, counts), np.flatnonzero(self._indexed)
        )

    def candidates(
        self, percent: int, wanted: PairPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct row pairs that satisfy ``wanted`` and pass the overlap bound."""

        def should_compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (~self._indexed[a] | (a < b)) & wanted(a, b)

        for a, b in self._tree.search(
            np.flatnonzero(self._probes), percent, should_compare
        ):
            is_candidate, min_groups = np.ones(len(a), bool), np.minimum(
                self._groups[a], self._groups[b]
            )
            for num_groups in np.unique(min_groups[min_groups > TOKEN_GROUPS]):
                pairs = np.flatnonzero(min_groups == num_groups)
                for chunk in (
                    pairs[pair_slice]
                    for pair_slice in slices_by_size(min_groups[pairs])
                ):
                    minima = np.minimum(
                        self._counts(a[chunk], num_groups),
                        self._counts(b[chunk], num_groups),
                    )
                    bound = minima.sum(axis=1, dtype=np.int64)
                    is_candidate[chunk] = meets_jaccard_threshold(
                        bound, self._sizes[a[chunk]], self._sizes[b[chunk]], percent
                    )
            yield a[is_candidate], b[is_candidate]

    def verified(
        self, percent: int, wanted: PairPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that meet the threshold, with their exact Jaccard similarity."""
        encoded = self.seats["shingles"].flatten().dictionary_encode()
        sets = pa.ListArray.from_arrays(
            np.cumsum([0, *self._sizes], dtype=np.int32), encoded.indices
        )
        in_probe = np.zeros(len(encoded.dictionary), bool)
        for a, b in self.candidates(percent, wanted):
            overlap = np.zeros(len(a), np.int64)
            for start, end in pairwise([*run_starts(a), len(a)]):
                probe_set = sets[a[start]].values.to_numpy()
                candidate_sets = sets.take(b[start:end])
                in_probe[probe_set] = True
                is_shared = in_probe[candidate_sets.values.to_numpy()]
                overlap[start:end] = np.add.reduceat(
                    is_shared, candidate_sets.offsets.to_numpy()[:-1], dtype=np.int64
                )
                in_probe[probe_set] = False
            is_similar = meets_jaccard_threshold(
                overlap, self._sizes[a], self._sizes[b], percent
            )
            yield a[is_similar], b[is_similar], (
                overlap / (self._sizes[a] + self._sizes[b] - overlap)
            )[is_similar]

    def _counts(self, rows: np.ndarray, num_groups: int) -> np.ndarray:
        """Return the rows' count vectors coarsened to ``num_groups``. Each must have at least that many groups."""
        if num_groups not in self._finer:
            eligible = np.flatnonzero(self._groups >= num_groups)
            self._finer[num_groups] = eligible, np.array(
                [coarsen_counts(self._vectors[row], num_groups) for row in eligible]
            )
        eligible, counts = self._finer[num_groups]
        return counts[np.searchsorted(eligible, rows)]


def _map_tiles(
    assignments: DataFrame,
    search: Callable[[_TileBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``search`` to batches of assignments, rebatched so that no tile is split across batches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            if last_tile_start := int(run_starts(buffer["tile"].to_numpy())[-1]):
                yield from search(_TileBatch(buffer[:last_tile_start]))
                buffer = buffer[last_tile_start:]
        if buffer is not None:
            yield from search(_TileBatch(buffer))

    return (
        assignments.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_partition, schema)
    )
