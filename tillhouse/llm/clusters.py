"""Exact counts of similarity links between vector clusters.

Each cluster is bounded by a spherical cap, defined by a centroid and an angular radius. By the triangle inequality,
two clusters can be linked only if their caps are within the threshold angle of each other, and only through members
within that angle of the other cap. All such candidates are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.linking import build_tiles, assign_blocks_by_aggregate
from tillhouse.llm.tasks import group_aligned_batches
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sharding import gather
from tillhouse.storage.workspace import materialize, materialize_with_metric

# Widen caps by this angle, well above the rounding error of arccos, so floating-point error cannot drop a link.
_TOLERANCE = 1e-5
_LINK_SCHEMA = "node bigint, cluster bigint, facing bigint, n_links bigint"
_TILE_KEYS = ["lower", "upper", "lower_block", "upper_block"]


def count_cross_cluster_links(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Count links between different clusters in the same ``space``, with one row per ``node`` and tile with links.

    Each member has a ``cluster``, a ``unit`` vector and a ``copies`` count. ``n_links`` is the sum of ``copies`` over
    the node's neighbours in the other (``facing``) cluster.
    """
    empty_df = members.sparkSession.createDataFrame([], _LINK_SCHEMA).limit(0)
    members, has_multiple_clusters = materialize_with_metric(
        members, "clusters", F.min("cluster") < F.max("cluster")
    )
    if not has_multiple_clusters:
        return empty_df
    max_angle = float(np.arccos(np.clip(threshold, -1, 1)))
    caps = _compute_spherical_caps(members)
    caps_by_space = caps.selectExpr(
        "space AS group", "cluster AS node", "centre", "radius"
    )
    tiles = build_tiles(
        assign_blocks_by_aggregate(caps_by_space, F.count("*") / block_size)
    )
    pairs = tiles.mapInArrow(
        partial(_find_nearby_caps, max_angle), "cluster bigint, facing bigint"
    )
    pairs, n_pairs = materialize_with_metric(pairs, "close-caps", F.count("*"))
    if not n_pairs:
        return empty_df

    nearby_caps = skew_join(
        pairs, caps.selectExpr("cluster AS facing", "centre", "radius"), ["facing"]
    )
    candidates = skew_join(members, nearby_caps, ["cluster"]).where(
        _angle_to_centroid() <= F.col("radius") + max_angle
    )
    candidates = materialize(
        candidates.select("cluster", "facing", "node", "copies", "unit"), "near-caps"
    )
    return _build_cross_cluster_tiles(candidates, block_size).mapInArrow(
        partial(_count_tile_links, threshold), _LINK_SCHEMA
    )


def _compute_spherical_caps(members: DataFrame) -> DataFrame:
    """Compute each cluster's centroid and angular radius.

    If the member vectors cancel out, the centroid is zero. It is orthogonal to every vector, so its cap covers them all.
    """
    components = members.select("cluster", F.posexplode("unit").alias("axis", "value"))
    means = components.groupBy("cluster", "axis").agg(F.avg("value").alias("value"))
    mean_vector = F.sort_array(F.collect_list(F.struct("axis", "value")))[
        "value"
    ].alias("mean")
    means = means.groupBy("cluster").agg(
        mean_vector, F.sqrt(F.sum(F.pow("value", 2))).alias("norm")
    )
    centroid = F.transform(
        "mean",
        lambda x: F.when(F.col("norm") > _TOLERANCE, x / F.col("norm")).otherwise(0.0),
    )
    centroids = materialize(
        means.select("cluster", centroid.alias("centre")), "centres"
    )
    radius = (F.max(_angle_to_centroid()) + _TOLERANCE).alias("radius")
    radii = (
        skew_join(members, centroids, ["cluster"])
        .groupBy("space", "cluster")
        .agg(radius)
    )
    return materialize(radii.join(centroids, "cluster"), "caps")


def _angle_to_centroid() -> Column:
    products = F.zip_with("unit", "centre", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _find_nearby_caps(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs of caps separated by at most ``reach`` radians, in both directions."""
    for tile, centroids in _iter_tiles(batches, ["tile"], "centre"):
        clusters, radii, sides = (
            tile[name].to_numpy() for name in ("node", "radius", "side")
        )
        is_nearby = (
            np.arccos(np.clip(centroids @ centroids.T, -1, 1))
            <= np.add.outer(radii, radii) + reach
        )
        left, right = np.nonzero(
            np.triu(is_nearby & (np.add.outer(sides, sides) == 0), 1)
        )
        yield pa.record_batch(
            {
                "cluster": clusters[np.r_[left, right]],
                "facing": clusters[np.r_[right, left]],
            }
        )


def _build_cross_cluster_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Co-locate each block of a cluster's candidates with each block from the ``facing`` cluster."""
    block_counts = candidates.groupBy("cluster", "facing").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_counts = block_counts.join(
        block_counts.toDF("facing", "cluster", "facing_blocks"), ["cluster", "facing"]
    )
    blocks = skew_join(candidates, block_counts, ["cluster", "facing"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    blocks = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("facing_blocks") - 1))
    )
    is_lower = F.col("cluster") < F.col("facing")
    col_pairs = [
        ("cluster", "facing"),
        ("facing", "cluster"),
        ("block", "other"),
        ("other", "block"),
    ]
    key_cols = [
        F.when(is_lower, blocks[if_lower]).otherwise(blocks[if_upper]).alias(name)
        for name, (if_lower, if_upper) in zip(_TILE_KEYS, col_pairs)
    ]
    return gather(
        blocks.select(*key_cols, *candidates.columns), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)


def _count_tile_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, vectors in _iter_tiles(batches, _TILE_KEYS, "unit"):
        is_lower = tile["cluster"].to_numpy() < tile["facing"].to_numpy()
        copies = tile["copies"].to_numpy()
        adjacency = vectors[is_lower] @ vectors[~is_lower].T >= threshold
        n_links = np.empty_like(copies)
        n_links[is_lower], n_links[~is_lower] = (
            adjacency @ copies[~is_lower],
            copies[is_lower] @ adjacency,
        )
        yield tile.select(["node", "cluster", "facing"]).append_column(
            "n_links", pa.array(n_links)
        ).filter(n_links > 0)


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], keys: list[str], vector_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile's rows along with their vectors as a matrix."""
    for batch, offsets in group_aligned_batches(batches, keys, vector_col, 2**18):
        for start, end in pairwise(offsets.tolist()):
            yield batch[start:end], batch[vector_col][
                start:end
            ].flatten().to_numpy().reshape(end - start, -1)
