"""Pairwise comparison within groups of any size using bounded tiles, and connected components over the links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import union_components
from tillhouse.llm.tasks import bounded_batches, group_aligned_batches
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.sharding import gather
from tillhouse.storage.workspace import materialize, materialize_with_metric

BLOCK_SIZE = 768
# Core detection is not worth the cost for groups with at most this many blocks.
SMALL_GROUP_BLOCKS = 2

_SAMPLE_SIZE = 3
_LINK_SCHEMA = "node bigint, root bigint, n_links bigint"


def assign_blocks_by_aggregate(members: DataFrame, n_blocks_agg: Column) -> DataFrame:
    """Apply :func:`assign_blocks`, computing each group's block count with the aggregate ``n_blocks_agg``."""
    large_groups = (
        members.groupBy("group").agg(n_blocks_agg.alias("blocks")).where("blocks > 1")
    )
    return assign_blocks(
        skew_join(members, large_groups, ["group"], "left"),
        F.coalesce("blocks", F.lit(1)),
    )


def assign_blocks(members: DataFrame, n_blocks: Column) -> DataFrame:
    """Hash each ``node`` to a ``block`` of its ``group``, and add the number of ``blocks`` to compare it against."""
    return members.withColumns(
        {
            "block": F.pmod(F.xxhash64("node"), F.ceil(n_blocks)),
            "blocks": F.ceil(n_blocks),
        }
    )


def separate_cores(
    members: DataFrame,
    content_col: str,
    core_predicate: Callable[[pa.Array, pa.Array], np.ndarray],
) -> tuple[DataFrame, DataFrame]:
    """Return the members, reblocked to skip comparisons within each large group's core, and the links within cores.

    ``core_predicate`` tests members against a small sample of their group, and must accept only members guaranteed
    to form a clique. Core members are compared only with non-core members, so a large cluster of near-duplicates has
    linear cost. The links use the output format of :func:`count_links`.
    """

    def flag_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, content_col):
            for group in batch["group"].unique():
                rows = batch.filter(pc.equal(batch["group"], group))
                is_core = core_predicate(rows["sample"][0].values, rows[content_col])
                yield rows.drop_columns("sample").append_column("core", is_core)

    is_large = F.col("blocks") > SMALL_GROUP_BLOCKS
    members, n_large_group_rows = materialize_with_metric(
        members, "members", F.count_if(is_large)
    )
    if not n_large_group_rows:
        return members, members.sparkSession.createDataFrame([], _LINK_SCHEMA).limit(0)
    sampled = top_n_per_key(
        members.where(is_large), ["group"], [F.xxhash64("node")], _SAMPLE_SIZE
    )
    samples = sampled.groupBy("group").agg(
        F.sort_array(F.collect_list(content_col)).alias("sample")
    )
    schema = members.withColumn("core", F.lit(True)).schema
    flagged = materialize(
        skew_join(members.where(is_large), samples, ["group"]).mapInArrow(
            flag_cores, schema
        ),
        "cores",
    )
    cores = flagged.where("core")
    totals = cores.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_links")
    )
    links = skew_join(cores, totals, ["group"]).selectExpr(
        "node", "root", "n_links - copies AS n_links"
    )
    return members.where(~is_large).union(reassign_blocks_by_core(flagged)), links


def reassign_blocks_by_core(members: DataFrame) -> DataFrame:
    """Reassign blocks so that ``core`` members are compared with the rest of their group but not with each other."""
    is_core = F.col("core")
    n_outer_blocks = F.col("outer")
    groups = members.groupBy("group").agg(
        F.ceil(F.max("blocks") * F.count_if(~is_core) / F.count("*")).alias("outer")
    )
    block = F.when(is_core, n_outer_blocks + F.col("block")).otherwise(
        F.pmod(F.xxhash64("node"), n_outer_blocks)
    )
    n_blocks = F.when(is_core, n_outer_blocks).otherwise(
        n_outer_blocks + F.col("blocks")
    )
    joined = skew_join(members, groups.where(n_outer_blocks > 0), ["group"])
    return joined.withColumns({"block": block, "blocks": n_blocks}).drop(
        "core", "outer"
    )


def build_tiles(members: DataFrame) -> DataFrame:
    """Co-locate each pair of blocks to be compared as one ``tile`` of consecutive rows.

    ``side`` is 0 when a block is paired with itself, and -1 or 1 when it is paired with another block.
    """
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    tiles = replicated.withColumns(
        {
            "tile": tile,
            "side": F.signum(F.col("block") - F.col("other")).cast("tinyint"),
        }
    )
    return gather(
        tiles.drop("group", "block", "blocks", "other"), "tile"
    ).sortWithinPartitions("tile", "node")


def count_links(
    members: DataFrame, content_col: str, are_linked: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Compare each pair within a group once, returning one row per linked member and tile rather than per pair.

    ``n_links`` sums the ``copies`` of the node's neighbours in the tile, and ``root`` is the minimum node of its
    connected component in the tile.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in group_aligned_batches(batches, ["tile"], content_col):
            nodes, copies, sides = (
                batch[name].to_numpy() for name in ("node", "copies", "side")
            )
            roots = np.empty_like(nodes)
            n_links = np.empty_like(copies)
            for start, end in pairwise(tiles.tolist()):
                linked = are_linked(batch[content_col][start:end]) & (
                    np.add.outer(sides[start:end], sides[start:end]) == 0
                )
                left, right = np.nonzero(np.triu(linked, 1))
                weights, size = copies[start:end], end - start
                n_links[start:end] = np.bincount(
                    left, weights[right], size
                ) + np.bincount(right, weights[left], size)
                roots[start:end] = nodes[
                    start + union_components(np.arange(size), left, right)
                ]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "n_links": n_links}
            ).filter(n_links > 0)

    tiles = build_tiles(
        members.select("group", "block", "blocks", "node", "copies", content_col)
    )
    return tiles.mapInArrow(compare_tiles, _LINK_SCHEMA)


def find_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the graph with edges between ``node`` and ``root``.

    Each node is returned with its component's minimum node as ``root``; the roots themselves are omitted.
    Every iteration takes each node's minimum neighbour as its parent, shortcuts the node to its grandparent, and moves
    its other edges to the parent. Dense duplicate clusters converge in a few iterations, and any graph in a
    polylogarithmic number (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components").
    """
    links = links.select("node", "root", F.lit(True).alias("moved"))
    while True:
        endpoints = F.greatest("node", "root").alias("node"), F.least(
            "node", "root"
        ).alias("root")
        distinct = (
            links.where("node <> root")
            .groupBy(*endpoints)
            .agg(F.bool_or("moved").alias("moved"))
        )
        links, n_changed = materialize_with_metric(
            distinct, "links", F.count_if("moved")
        )
        if not n_changed:
            return links.drop("moved")
        parents = links.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = skew_join(
            skew_join(links, parents, ["node"]),
            parents.toDF("root", "onward"),
            ["root"],
            "left",
        )
        is_parent_link = F.col("root") == F.col("parent")
        links = with_parents.select(
            F.when(is_parent_link, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("onward", "root").alias("root"),
            (~is_parent_link | F.col("onward").isNotNull()).alias("moved"),
        )


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root`` from :func:`find_components`, defaulting to the node itself."""
    return skew_join(nodes, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
