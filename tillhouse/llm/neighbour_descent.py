"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li).

Every distinct vector keeps a list of its nearest neighbours found so far. Each iteration compares the neighbours and
reverse neighbours of every vector with each other. It also compares the members of new random-projection leaves, which
seed the graph and help escape local optima. A list's capacity doubles when it fills up with links. Iteration stops when
almost no new links are found and a brute-force audit shows the target recall.

For vectors whose lists are still full of links at maximum capacity, links are counted exactly in bounded tiles. The
same applies to large cliques of near-duplicates, whose vectors keep no lists and are never compared with each other.
Every link between two vectors in these dense regions is counted, whether or not the lists put them in the same cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_RATIO_64, mix64
from tillhouse.llm.clusters import count_cross_cluster_links
from tillhouse.llm.linking import (
    BLOCK_SIZE,
    SMALL_GROUP_BLOCKS,
    reassign_blocks_by_core,
    find_components,
    count_links,
    build_tiles,
    separate_cores,
    assign_blocks_by_aggregate,
    with_roots,
)
from tillhouse.llm.tasks import attach, bounded_batches, share, group_aligned_batches
from tillhouse.operators.joins import join_semi, skew_join, union_by_name
from tillhouse.storage.workspace import materialize, materialize_with_metric

_LOG = logging.getLogger(__name__)
_BELOW_ANY_COSINE, _ABOVE_ANY_COSINE = -2.0, 2.0


@dataclass(frozen=True)
class NeighbourDescent:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are not compared. Each row counts separately, regardless of its ``vec_id``.
    """

    threshold: float = 0.98
    neighbours: int = 8
    joined_neighbours: int = 4
    largest_list: int = 64
    trees_per_pass: int = 6
    leaf_size: int = 32
    recall: float = 0.999
    audited_vectors: int = 1000
    most_passes: int = 20
    block_members: int = BLOCK_SIZE

    def link(self, embeddings: DataFrame) -> DataFrame:
        """Add ``n_links``, ``component_id`` (minimum id in the connected component), ``kept`` and ``audited_recall``.

        Null ids are ignored when choosing the component id. The recall is the same in all rows: the sum of
        ``n_links`` over the audit sample, divided by the brute-force count for that sample. A warning is logged if it
        is below the target.
        """
        vectors = self._distinct_vectors(embeddings)
        probes = vectors.orderBy("address").limit(self.audited_vectors).toArrow()
        get_sample = share(embeddings.sparkSession, partial(_AuditSample, probes))
        is_probe = F.expr(
            f"node IN ({', '.join(map(str, probes['node'].to_pylist())) or 'NULL'})"
        )
        ground_truth = self._true_links(vectors, get_sample)
        clique_links = self._floods(vectors, get_sample)
        clique_nodes = clique_links.select("node").distinct()
        graph = self._descend(vectors, clique_nodes, get_sample, ground_truth, is_probe)

        edges = graph.select("node", F.explode("links").alias("other"))
        saturated = (
            graph.where(F.size("links") == self.largest_list)
            .select("node")
            .union(clique_nodes)
        )
        incoming_edges = join_semi(edges, saturated.toDF("other"), ["other"])
        dense = materialize(
            join_semi(vectors, union_by_name(saturated, incoming_edges), ["node"]),
            "dense",
        )
        clusters = find_components(
            union_by_name(edges.toDF("node", "root"), clique_links)
        )
        clustered = with_roots(dense, clusters).withColumnRenamed("root", "group")
        # Saturated neighbour lists may miss some or all of the links between two dense clusters.
        bridges, n_bridges = materialize_with_metric(
            self._count_between(clustered), "bridges", F.count("*")
        )
        roots = (
            find_components(clusters.union(bridges.select("cluster", "facing")))
            if n_bridges
            else clusters
        )
        members = with_roots(
            vectors.select("node", "address", "vec_id", "copies"), roots
        )

        sparse_edges = edges.join(dense, "node", "left_anti")
        symmetric_edges = sparse_edges.union(
            sparse_edges.select("other", "node")
        ).distinct()
        weighted = skew_join(
            symmetric_edges,
            vectors.select("node", "copies").toDF("other", "n_links"),
            ["other"],
        )
        dense_links = union_by_name(self._count_exactly(clustered), bridges)
        duplicate_links = vectors.select("node", (F.col("copies") - 1).alias("n_links"))
        counts = (
            union_by_name(duplicate_links, weighted, dense_links)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        counts, observed = materialize_with_metric(
            counts, "counts", F.sum(F.when(is_probe, F.col("n_links")))
        )
        expected = (
            union_by_name(duplicate_links.where(is_probe), ground_truth)
            .agg(F.sum("n_links"))
            .first()[0]
        )
        recall = observed / expected if expected else 1.0
        if recall < self.recall:
            _LOG.warning("The audited recall is only %.4f", recall)

        components = skew_join(
            members,
            members.groupBy("root").agg(F.min("vec_id").alias("component_id")),
            ["root"],
        )
        results = components.join(counts, "node").select(
            "address", "n_links", "component_id"
        )
        linked = attach(embeddings, _vector_hash(), results, "address").withColumns(
            {
                "n_links": F.zeroifnull("n_links"),
                "component_id": F.coalesce("component_id", "vec_id"),
            }
        )
        return linked.withColumns(
            {
                "kept": F.equal_null("vec_id", "component_id"),
                "audited_recall": F.lit(recall),
            }
        )

    def _distinct_vectors(self, embeddings: DataFrame) -> DataFrame:
        """Deduplicate valid vectors. ``space`` groups comparable ones; ``levels`` is the depth for ``leaf_size``."""
        is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        valid = embeddings.where(
            F.isnotnull("label")
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        space = F.xxhash64("label", F.size("embedding")).alias("space")
        levels = F.greatest(
            F.ceil(F.log2(F.count("*") / self.leaf_size)), F.lit(0)
        ).alias("levels")
        distinct = valid.groupBy(_vector_hash().alias("address"), space, "embedding")
        distinct = distinct.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        with_levels = skew_join(distinct, valid.groupBy(space).agg(levels), ["space"])
        return materialize(
            with_levels.withColumn("node", F.monotonically_increasing_id()), "vectors"
        )

    def _floods(
        self, vectors: DataFrame, get_sample: Callable[[], _AuditSample]
    ) -> DataFrame:
        """Find near-duplicate cliques (cores) in oversized leaves, returning ``node`` and ``root`` per membership."""
        oversized = self._blocked(self._leaves(vectors, get_sample, 0)).where(
            F.col("blocks") > SMALL_GROUP_BLOCKS
        )
        members = skew_join(
            oversized, vectors.select("node", "copies", "embedding"), ["node"]
        )
        _, core_links = separate_cores(members, "embedding", self._are_central)
        return core_links.where(F.col("n_links") >= self.largest_list).select(
            "node", "root"
        )

    def _true_links(
        self, vectors: DataFrame, get_sample: Callable[[], _AuditSample]
    ) -> DataFrame:
        """Count each audited vector's distinct matches (``partners``) and their rows (``n_links``) by brute force."""
        by_block = vectors.mapInArrow(
            partial(self._audit, get_sample),
            "node bigint, partners bigint, n_links bigint",
        )
        sums = (F.sum(name).alias(name) for name in ("partners", "n_links"))
        return materialize(by_block.groupBy("node").agg(*sums), "audit")

    def _descend(
        self,
        vectors: DataFrame,
        clique_nodes: DataFrame,
        get_sample: Callable[[], _AuditSample],
        ground_truth: DataFrame,
        is_probe: Column,
    ) -> DataFrame:
        """Run NN-descent. Recall counts only links that fit in neighbour lists, so large cliques cannot mask misses."""
        non_clique_truth = ground_truth.join(clique_nodes, "node", "left_anti")
        expected = non_clique_truth.agg(
            F.sum(F.least("partners", F.lit(self.largest_list)))
        ).first()[0]
        metrics = F.struct(
            *(
                F.zeroifnull(F.sum(F.when(cond, F.size("links"))))
                for cond in (F.lit(True), is_probe)
            )
        )

        empty_list = F.array().cast("array<struct<cosine: double, other: bigint>>")
        graph = vectors.select(
            "node", empty_list.alias("nearest"), F.lit(_BELOW_ANY_COSINE).alias("floor")
        ).limit(0)
        prev_n_links = None
        for iteration in range(1, self.most_passes + 1):
            refined = self._refine(
                vectors,
                clique_nodes,
                graph,
                self._leaves(vectors, get_sample, iteration),
            )
            graph, (n_links, observed) = materialize_with_metric(
                refined, "neighbours", metrics
            )
            recall = observed / expected if expected else 1.0
            if (
                prev_n_links is not None
                and prev_n_links >= self.recall * n_links
                and recall >= self.recall
            ):
                break
            prev_n_links = n_links
        if recall < self.recall:
            _LOG.warning(
                "The recall of the audited lists is only %.4f after %d passes",
                recall,
                self.most_passes,
            )
        return graph

    def _refine(
        self,
        vectors: DataFrame,
        clique_nodes: DataFrame,
        graph: DataFrame,
        leaves: DataFrame,
    ) -> DataFrame:
        """Run one iteration. Candidates must exceed the ``floor`` cosine; ``links`` are those meeting the threshold."""
        edges = graph.select(
            "node",
            F.explode(F.slice("nearest.other", 1, self.joined_neighbours)).alias(
                "group"
            ),
        )
        blocked = self._blocked(
            leaves.union(edges.union(edges.select("group", "node")).distinct())
        )
        if not clique_nodes.isEmpty():
            blocked = reassign_blocks_by_core(
                skew_join(
                    blocked,
                    clique_nodes.withColumn("core", F.lit(True)),
                    ["node"],
                    "left",
                ).fillna(False)
            )
        cutoffs = graph.select("node", "floor").union(
            clique_nodes.withColumn("floor", F.lit(_ABOVE_ANY_COSINE))
        )
        nodes = (
            vectors.select("node", "embedding")
            .join(cutoffs, "node", "left")
            .fillna(_BELOW_ANY_COSINE, "floor")
        )
        members = skew_join(blocked, nodes, ["node"])
        candidates = build_tiles(members).mapInArrow(
            self._local_joins, "node bigint, cosine double, other bigint"
        )

        rank = F.expr(
            "dense_rank() OVER (PARTITION BY node ORDER BY cosine DESC, other DESC)"
        )
        ranked = candidates.union(graph.select("node", F.inline("nearest"))).withColumn(
            "place", rank
        )
        nearest = F.sort_array(
            F.collect_set(F.struct("cosine", "other")), asc=False
        ).alias("nearest")
        neighbour_lists = (
            ranked.where(F.col("place") <= self.largest_list)
            .groupBy("node")
            .agg(nearest)
        )
        links = F.array_distinct(
            F.filter("nearest", lambda entry: entry["cosine"] >= self.threshold)[
                "other"
            ]
        )
        doublings = F.greatest(
            F.ceil(F.log2((F.size("links") + 1) / self.neighbours)), F.lit(0)
        )
        capacity = F.least(
            self.neighbours * F.pow(2, doublings), F.lit(self.largest_list)
        ).cast("int")
        return neighbour_lists.withColumn("links", links).withColumns(
            {
                "nearest": F.slice("nearest", 1, capacity),
                "floor": F.get("nearest", capacity - 1)["cosine"],
            }
        )

    def _leaves(
        self, vectors: DataFrame, get_sample: Callable[[], _AuditSample], seed: int
    ) -> DataFrame:
        """Assign each vector to a leaf in each new tree, splitting on random hyperplanes through the data centroid."""

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, units in _group_by_dimension(
                bounded_batches(batches, "embedding", 2**18)
            ):
                levels = batch["levels"].to_numpy()
                centred = units - get_sample().centre(units.shape[1])
                level_mask = np.arange(levels.max()) < levels[:, None]
                for tree in range(
                    seed * self.trees_per_pass, (seed + 1) * self.trees_per_pass
                ):
                    planes = np.random.default_rng(tree).normal(
                        size=(levels.max(), units.shape[1])
                    )
                    sign_bits = ((centred @ planes.T > 0) & level_mask) @ (
                        1 << np.arange(levels.max())
                    )
                    leaves = (
                        mix64((batch["space"].to_numpy() + tree).view(np.uint64))
                        + sign_bits.view(np.uint64) * GOLDEN_RATIO_64
                    )
                    yield pa.record_batch(
                        {"node": batch["node"], "group": leaves.view(np.int64)}
                    )

        return vectors.select("node", "space", "levels", "embedding").mapInArrow(
            assign, "node bigint, group bigint"
        )

    def _local_joins(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate neighbours for each member of a tile. Tiles of the same shape are processed together."""
        for batch, tiles in group_aligned_batches(
            batches, ["tile"], "embedding", 2**18
        ):
            nodes = batch["node"].to_numpy()
            cutoffs = batch["floor"].to_numpy()
            shapes = np.column_stack(
                [
                    np.diff(tiles),
                    batch["embedding"].value_lengths().to_numpy()[tiles[:-1]],
                ]
            )
            for size, dim in np.unique(shapes[shapes[:, 0] > 1], axis=0):
                rows = tiles[:-1][
                    (shapes == (size, dim)).all(axis=1), None
                ] + np.arange(size)
                units = _unit_vectors(batch["embedding"].take(rows.ravel())).reshape(
                    -1, size, dim
                )
                cosines = units @ units.transpose(0, 2, 1)
                cosines[:, np.arange(size), np.arange(size)] = _BELOW_ANY_COSINE
                order = np.argsort(-cosines, axis=2)[:, :, : self.largest_list]
                top_cosines = np.take_along_axis(cosines, order, axis=2)
                is_candidate = (top_cosines >= self.threshold) | (
                    np.arange(order.shape[2]) < self.neighbours
                )
                tile, member, rank = np.nonzero(
                    is_candidate & (top_cosines > cutoffs[rows][:, :, None])
                )
                other = order[tile, member, rank]
                # Matrix multiplication rounds differently per tile. Recompute so a pair always gets the same cosine.
                cosine = (units[tile, member] * units[tile, other]).sum(axis=1)
                pairs = {
                    "node": nodes[rows[tile, member]],
                    "cosine": cosine,
                    "other": nodes[rows[tile, other]],
                }
                yield pa.record_batch(pairs)

    def _audit(
        self, get_sample: Callable[[], _AuditSample], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ground-truth link counts for the sampled vectors, one batch at a time."""
        for batch, units in _group_by_dimension(
            bounded_batches(batches, "embedding", 2**17)
        ):
            if units.shape[1] in get_sample().by_length:
                probes, probe_units = get_sample().by_length[units.shape[1]]
                same_space = np.equal.outer(probes["space"], batch["space"])
                not_self = np.not_equal.outer(probes["node"], batch["node"])
                linked = (
                    (probe_units @ units.T >= self.threshold) & same_space & not_self
                )
                n_links = np.einsum("ij,j->i", linked, batch["copies"].to_numpy())
                counts = {
                    "node": probes["node"],
                    "partners": linked.sum(axis=1),
                    "n_links": n_links,
                }
                yield pa.record_batch(counts).filter(n_links > 0)

    def _count_between(self, members: DataFrame) -> DataFrame:
        def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, units in _group_by_dimension(
                bounded_batches(batches, "embedding", 2**18)
            ):
                yield batch.drop_columns("embedding").append_column(
                    "unit", pa.array(list(units))
                )

        members = members.selectExpr(
            "space", "group AS cluster", "node", "copies", "embedding"
        )
        schema = "space bigint, cluster bigint, node bigint, copies bigint, unit array<double>"
        return count_cross_cluster_links(
            members.mapInArrow(normalise, schema), self.threshold, self.block_members
        )

    def _count_exactly(self, members: DataFrame) -> DataFrame:
        def are_linked(column: pa.Array) -> np.ndarray:
            units = _unit_vectors(column)
            return units @ units.T >= self.threshold

        blocked = self._blocked(members.select("group", "node", "copies", "embedding"))
        blocked, core_links = separate_cores(blocked, "embedding", self._are_central)
        return count_links(blocked, "embedding", are_linked).union(core_links)

    def _are_central(self, sample: pa.Array, column: pa.Array) -> np.ndarray:
        """Flag vectors within half the threshold angle of the sample's mean direction, so any two are linked."""
        direction = _unit_vectors(sample).sum(axis=0)
        return _unit_vectors(column) @ direction > np.sqrt(
            (1 + self.threshold) / 2
        ) * np.linalg.norm(direction)

    def _blocked(self, members: DataFrame) -> DataFrame:
        return assign_blocks_by_aggregate(members, F.count("*") / self.block_members)


class _AuditSample:
    """Vectors sampled for the recall audit, grouped by dimension."""

    def __init__(self, probes: pa.Table):
        groups = _group_by_dimension(probes.combine_chunks().to_batches())
        self.by_length = {units.shape[1]: (rows, units) for rows, units in groups}

    def centre(self, dim: int) -> np.ndarray | float:
        return self.by_length[dim][1].mean(axis=0) if dim in self.by_length else 0.0


def _vector_hash() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            yield rows, _unit_vectors(rows["embedding"])


def _unit_vectors(column: pa.ListArray) -> np.ndarray:
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
