"""Graph algorithms that take a logarithmic number of iterations, each materialized in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import default_if_null
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.storage.workspace import materialize_with_metric

_JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's root by following ``node`` -> ``parent`` edges. Each node must have at most one parent.

    Returns ``node``, ``root``, ``depth`` (the number of edges followed) and ``weight`` (the sum of the edges' optional
    ``weight`` column). The last three are null for a node whose path leads into a cycle.

    Uses pointer jumping, so the distance covered multiplies with each iteration. While any unresolved path leads to a
    root, an iteration resolves at least one; if it resolves none, only cycles remain.
    """
    weight = F.col("weight") if "weight" in edges.columns else F.lit(0)
    initial_paths = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        weight.alias("weight"),
        F.lit(True).alias("open"),
    )
    paths, unresolved_count = materialize_with_metric(
        initial_paths, "chains", F.count_if("open")
    )
    resolved: list[DataFrame] = []
    previous_count = None
    while unresolved_count not in (0, previous_count):
        all_paths = union_by_name(paths, *resolved)
        unresolved = paths.where("open")
        resolved.append(paths.where("NOT open"))
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, all_paths)
        previous_count = unresolved_count
        paths, unresolved_count = materialize_with_metric(
            unresolved, "chains", F.count_if("open")
        )
    result_cols = (
        F.when(~F.col("open"), F.col(name)).alias(name)
        for name in ("root", "depth", "weight")
    )
    return union_by_name(paths, *resolved).select("node", *result_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given undirected edges (``a``, ``b``).

    Nodes that are their own root are omitted. Each iteration links every node to its smallest neighbour and contracts
    the resulting trees to their roots, which at least halves the node count every two iterations.
    """
    components = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(
        0
    )
    while True:
        normalized = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges, edge_count = materialize_with_metric(
            normalized.where("a <> b").distinct(), "edges", F.count("*")
        )
        if edge_count == 0:
            return components
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = resolve_roots(parents).select("node", "root")
        components = _map_to_roots(components, "root", roots).unionByName(roots)
        edges = _map_to_roots(_map_to_roots(edges, "a", roots), "b", roots)


def _jump_pointers(unresolved: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_hops = all_paths.select(
        F.col("node").alias("root"),
        F.struct("root", "depth", "weight", "open").alias("next"),
    )
    return skew_join(unresolved, next_hops, ["root"], "left").select(
        "node",
        F.coalesce("next.root", "root").alias("root"),
        (F.col("depth") + default_if_null("next.depth")).alias("depth"),
        (F.col("weight") + default_if_null("next.weight")).alias("weight"),
        default_if_null("next.open", False).alias("open"),
    )


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
