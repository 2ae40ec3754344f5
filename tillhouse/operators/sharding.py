"""Split oversized groups into shards, for writers that handle one shard at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.operators.joins import skew_join
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.storage.workspace import materialize_with_metric


def compute_shard_counts(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    *aggregations: Column,
    fewest_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the shard count (``shards``) and any extra aggregations per key, along with the total row count.

    If ``fewest_rows`` is set, shards can shrink to that size to balance rows across shuffle partitions. The result
    is materialized so that its size is known when it is joined.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("rows"), *aggregations)
    sizes, total_rows = materialize_with_metric(
        sizes, "shards", total("rows", "bigint")
    )
    rows_per_shard = min(
        max_rows,
        max(fewest_rows or max_rows, total_rows // get_shuffle_partitions(rows)),
    )
    return (
        sizes.withColumn("shards", F.ceil(F.col("rows") / rows_per_shard)).drop("rows"),
        total_rows,
    )


def assign_shards(
    rows: DataFrame, shard_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Derive ``shard`` from the input partition ID, which spreads duplicate rows too and is stable on task retry."""
    with_counts = skew_join(
        rows.withColumn("shard", F.spark_partition_id()),
        shard_counts,
        keys,
        "left",
        salted=True,
    )
    return with_counts.withColumn("shard", F.col("shard") % F.col("shards")).drop(
        "shards"
    )


def gather(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, since writing many small files in one task is slow."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)
