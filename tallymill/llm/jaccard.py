"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are collapsed into one *node*, identified by its smallest ``doc_id``. Nodes are
searched with count-vector R-trees (see ``rtree``). One tree cannot span a cluster, so the work is partitioned:

1. Prefix filtering: similar sets share one of their rarest shingles. Nodes that share such a shingle go to
   the *cell* keyed by their smallest node id, so every similar pair shares at least one cell.
2. An oversized cell is split into blocks, and each *tile* pairs two blocks. Any other cell is one tile.
3. Tasks index the count vectors of their tiles and prune nodes using the overlap bound.
4. Shingles are computed only for the remaining nodes, and pairs that pass the bound are verified.

Candidate pairs are never shuffled and no task holds more than two blocks of a cell. When only connected
components are needed, pairs already known to be connected are not verified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.components import connected_components
from tallymill.llm import shingles, tiles
from tallymill.llm.documents import document_key, select_documents_by_key, text_or_empty
from tallymill.llm.rtree import meets_jaccard_threshold
from tallymill.operators.skew import broadcast_if_small
from tallymill.sources.scratch import Scratch, materialize

# Per-node overhead added to the shingle count, which limits a block of tiny sets to a few thousand nodes.
_NODE_WEIGHT = 500
# Nodes in an oversized cell are compared with its smallest node and this many sampled pivots.
_SAMPLED_HEADS = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Null or blank texts have empty shingle sets and never match, nor do rows with a null ``doc_id``.
    Duplicate rows give duplicate results. Different texts with the same ``doc_id`` are compared
    separately, but may share a component through that id. Texts are compared in full regardless of
    length, and empty input gives empty output. A block holds about ``block_weight`` shingles.
    """

    width: int = 5
    percent: int = 80
    block_weight: int = 1_000_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``key`` for each input row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
        """
        with Scratch(documents.sparkSession) as scratch:
            run = _JaccardJoinRun(self, documents, scratch)
            components = connected_components(run.links(every_pair=False))
            return materialize(
                run.members.join(scratch.save(components), "node", "left").select(
                    "key.doc_id",
                    F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "node").alias("component_id"),
                    "key",
                )
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct shingle sets, and the document-to-node mapping.

        The edges have ``node``, ``other`` and ``similarity``, with ``node < other``. The mapping has
        ``doc_id`` and ``node``; documents with the same node also match each other.
        """
        with Scratch(documents.sparkSession) as scratch:
            run = _JaccardJoinRun(self, documents, scratch)
            edges = run.links(every_pair=True).distinct()
            return materialize(edges), materialize(
                run.members.select("key.doc_id", "node")
            )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Return the unchanged row with the smallest ``doc_id`` in each component. Rows with a null id are kept."""
        representatives = self.classes(documents).filter(
            F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        return select_documents_by_key(
            documents, representatives.select("key").distinct()
        )


class _JaccardJoinRun:
    """Runs the stages of a single join and holds their shared intermediate DataFrames."""

    def __init__(self, config: JaccardJoin, documents: DataFrame, scratch: Scratch):
        self._join, self._save = config, scratch.save
        self._texts = documents.select(document_key(), text_or_empty().alias("text"))
        profiles = scratch.save(
            shingles.profiles(self._texts, config.width, config.percent)
        )
        doc_id = F.col("key.doc_id").cast("long")
        is_eligible = doc_id.isNotNull() & (F.col("size") > 0)
        profile_aggs = (
            F.first(column).alias(column) for column in ("size", "point", "prefix")
        )
        nodes = (
            profiles.filter(is_eligible)
            .groupBy("set_hash")
            .agg(F.min("key").alias("key"), *profile_aggs)
        )
        self._nodes = scratch.save(nodes.withColumn("node", doc_id))
        self.members = profiles.join(
            self._nodes.select("set_hash", "node"), "set_hash", "left"
        ).select(
            "key",
            "size",
            F.when(is_eligible, F.col("node")).otherwise(doc_id).alias("node"),
        )

    def links(self, every_pair: bool) -> DataFrame:
        """Return all similarity edges if ``every_pair``, otherwise enough edges to give the same components."""
        percent, cells = self._join.percent, self._cells()
        cell_weights = cells.groupBy("cell").agg(F.sum("weight").alias("weight"))
        oversized_cells = self._save(
            cell_weights.filter(F.col("weight") > self._join.block_weight).select(
                "cell"
            )
        )
        tile_df = cells.join(oversized_cells, "cell", "left_anti").select(
            F.col("cell").alias("tile"),
            "node",
            F.lit(True).alias("probes"),
            F.lit(True).alias("indexed"),
        )
        oversized_df = cells.join(oversized_cells, "cell", "left_semi").withColumn(
            "chief", F.lit(None).cast("long")
        )
        if not oversized_cells.isEmpty():
            oversized_df = self._save(
                oversized_df if every_pair else self._settle(oversized_df.drop("chief"))
            )
            tile_df = tile_df.union(self._tiles(oversized_df))

        tile_df = self._save(
            tiles.survivors(
                tile_df.join(self._nodes.select("node", "size", "point"), "node"),
                percent,
            )
        )
        tile_df = tile_df.join(self._sets_of(tile_df), ["node", "size"])
        if every_pair:
            return tiles.all_similarity_edges(tile_df, percent)
        return tiles.spanning_edges(tile_df, percent).union(
            oversized_df.select("node", "chief").dropna()
        )

    def _cells(self) -> DataFrame:
        """Assign each ``node`` to its cells. Materialized join inputs let Spark split a skewed shingle key."""
        weight = (F.col("size") + _NODE_WEIGHT).alias("weight")
        postings = self._nodes.select(
            "node", weight, F.explode("prefix").alias("shingle")
        )
        shingle_cells = postings.groupBy("shingle").agg(
            F.min("node").alias("cell"), F.count("*").alias("nodes")
        )
        shingle_cells = self._save(
            shingle_cells.filter(F.col("nodes") > 1).drop("nodes")
        )
        return self._save(
            postings.join(shingle_cells, "shingle")
            .select("cell", "node", "weight")
            .distinct()
        )

    def _sets_of(self, df: DataFrame) -> DataFrame:
        """Recompute ``shingles`` and ``size`` from the text of each node in ``df``."""
        node_keys = self._save(
            self._nodes.join(df, "node", "left_semi").select("key", "node")
        )
        texts = self._texts.join(
            broadcast_if_small(node_keys, node_keys.count()), "key"
        ).select("node", "text")
        shingle_sets = shingles.with_shingles(texts, self._join.width)
        return self._save(
            shingle_sets.withColumn("size", F.size("shingles").cast("long"))
        )

    def _settle(self, cell_nodes: DataFrame) -> DataFrame:
        """Assign a root (``chief``) to a cell's nodes that are known to be connected, to skip comparing them.

        The root is the pivot whose matches have the largest total weight. Any pivot that shares a match with
        it has its own matches merged in. This keeps the work linear for a huge group of near-duplicates.
        """
        matches = self._following(cell_nodes)
        weights = matches.groupBy("cell", "head").agg(F.sum("weight").alias("weight"))
        roots = self._save(
            weights.groupBy("cell").agg(
                F.max(F.struct("weight", "head"))["head"].alias("head")
            )
        )
        root_matches = matches.join(roots, ["cell", "head"]).select(
            "cell", "node", F.col("head").alias("chief")
        )
        pivots = self._save(
            matches.join(root_matches, ["cell", "node"])
            .select("cell", "head", "chief")
            .distinct()
        )
        connected_nodes = (
            matches.join(pivots, ["cell", "head"])
            .select("cell", "node", "chief")
            .distinct()
        )
        return cell_nodes.join(connected_nodes, ["cell", "node"], "left")

    def _following(self, cell_nodes: DataFrame) -> DataFrame:
        """Match each ``node`` to every pivot (``head``) in its cell that meets the similarity threshold.

        The smallest node is often the original, and sampled pivots mostly come from the cell's largest group.
        """
        shingle_sets = self._sets_of(cell_nodes)
        sampled_pivots = (
            F.min_by("node", F.xxhash64(F.lit(seed), "node"))
            for seed in range(_SAMPLED_HEADS)
        )
        pivots = (
            cell_nodes.groupBy("cell")
            .agg(
                F.array_distinct(F.array(F.min("node"), *sampled_pivots)).alias("nodes")
            )
            .select("cell", F.explode("nodes").alias("node"))
            .join(shingle_sets, "node")
            .select("cell", "node", "shingles", "size")
            .toDF("cell", "head", "head_shingles", "head_size")
        )
        overlap = F.size(F.array_intersect("shingles", "head_shingles")).cast("long")
        is_similar = meets_jaccard_threshold(
            overlap, F.col("size"), F.col("head_size"), self._join.percent
        )
        candidate_pairs = cell_nodes.join(shingle_sets, "node").join(
            self._save(pivots), "cell"
        )
        return self._save(
            candidate_pairs.filter(is_similar).select("cell", "head", "node", "weight")
        )

    def _tiles(self, cell_nodes: DataFrame) -> DataFrame:
        """Assign each node of an oversized cell to its block's tiles. Open blocks (null ``chief``) come first."""
        has_root = F.col("chief").isNotNull()
        n_open = F.col("open")
        n_closed = F.col("closed")
        block_counts = cell_nodes.groupBy("cell").agg(
            *(
                F.ceil(
                    F.sum(F.col("weight") * condition.cast("int"))
                    / self._join.block_weight
                ).alias(name)
                for name, condition in {"open": ~has_root, "closed": has_root}.items()
            )
        )
        node_hash = F.xxhash64("node")
        block = F.when(has_root, n_open + F.pmod(node_hash, n_closed)).otherwise(
            F.pmod(node_hash, n_open)
        )
        n_tiles = F.when(has_root, n_open).otherwise(n_open + n_closed)
        return (
            cell_nodes.join(self._save(block_counts.filter(n_open > 0)), "cell")
            .withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
            .select(
                F.xxhash64(
                    "cell", F.least("block", "partner"), F.greatest("block", "partner")
                ).alias("tile"),
                "node",
                (F.col("block") <= F.col("partner")).alias("probes"),
                (F.col("block") >= F.col("partner")).alias("indexed"),
            )
        )
