"""An exact set-overlap join using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import default_if_null
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sharding import gather
from tillhouse.storage.workspace import materialize, materialize_with_metric

_TILE_KEY = ["set", "block_a", "block_b"]


def find_frequent_pairs(memberships: DataFrame, block_members: int = 1000) -> DataFrame:
    """Find member pairs ``a < b`` that co-occur in at least two sets, given (``member``, ``set``) rows.

    ``together`` counts the shared sets, ``sets_a`` and ``sets_b`` each member's sets, and ``all_sets`` all input sets.

    Generating all pairs in a set is quadratic in its size. However, two members that share two sets also share one
    that is neither member's largest, so each member's largest set is excluded from candidate generation. A very large
    set therefore contributes only members that also appear in a larger one. One lookup per candidate then adds the
    excluded set back to the count. Large sets that remain are split into blocks, with each block pair joined separately.
    """
    memberships = memberships.distinct()
    set_sizes = memberships.groupBy("set").agg(
        F.count("*").alias("size"), F.min("member").alias("first_member")
    )
    is_first_member = (F.col("member") == F.col("first_member")).alias("opens_set")
    sized = skew_join(memberships, set_sizes, ["set"]).select(
        "member", "set", "size", is_first_member
    )
    sized, set_count = materialize_with_metric(
        sized, "memberships", F.count_if("opens_set")
    )
    largest = F.max(F.struct("size", "set")).alias("largest")
    members = materialize(
        sized.groupBy("member")
        .agg(largest, F.count("*").alias("sets"))
        .where("sets > 1"),
        "members",
    )
    eligible = skew_join(sized.where("size > 1"), members, ["member"], salted=True)
    prefixes = eligible.where("set <> largest.set")

    def assign_blocks(side: str, other_side: str) -> DataFrame:
        num_blocks = F.ceil(F.col("size") / block_members)
        block = F.pmod(F.xxhash64("member"), num_blocks)
        other = F.explode(F.sequence(F.lit(0), num_blocks - 1))
        return prefixes.select("set", "member", block, other).toDF(
            "set", side, f"block_{side}", f"block_{other_side}"
        )

    candidates = (
        # This join has a high fan-out, so fix the partition count: AQE would coalesce partitions based on input size.
        gather(assign_blocks("a", "b"), *_TILE_KEY)
        .join(gather(assign_blocks("b", "a"), *_TILE_KEY).hint("merge"), _TILE_KEY)
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("found"))
    )
    for side in ("a", "b"):
        candidates = skew_join(
            candidates, members.toDF(side, f"largest_{side}", f"sets_{side}"), [side]
        )
    # Only the smaller of the two excluded sets can contain both members.
    probes = candidates.withColumns(
        {
            "set": F.least("largest_a", "largest_b")["set"],
            "member": F.when(
                F.col("largest_a") < F.col("largest_b"), F.col("b")
            ).otherwise(F.col("a")),
        }
    )
    verified = skew_join(
        probes, sized.withColumn("restored", F.lit(1)), ["member", "set"], "left"
    )
    overlap_count = (F.col("found") + default_if_null("restored")).alias("together")
    pairs = verified.select(
        "a", "b", overlap_count, "sets_a", "sets_b", F.lit(set_count).alias("all_sets")
    )
    return pairs.where("together >= 2")
