"""Hot key salting for skewed joins.

Adaptive query execution detects skew by compressed size. Duplicate rows compress so well that a partition with a
third of all rows can look small, so joins on raw rows detect hot keys by row count instead.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_ROWS = 10_000
# A hot key is split until about this many of its salt buckets fit in an average shuffle partition.
_SPLITS_PER_PARTITION = 8
_SMALL_TABLE_BYTES = 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the file-based size estimate is at most 1 MiB, making ``df`` safe to broadcast.

    Spark's estimate ignores the rows that ``explode`` adds, so a plan containing one never counts as small.
    """
    return (
        _estimate_size_bytes(df) <= _SMALL_TABLE_BYTES
        and "Generate " not in _get_optimized_plan(df).toString()
    )


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Return both sides with a salt column appended as an extra join key, or None if no key needs salting.

    A hot key's fact rows are salted by input partition ID, which is stable on task retry, and its lookup rows are
    replicated for each salt. Sampling only selects the keys to salt, so it never affects the join result. Only keys
    read directly from a scan are sampled, since others would have to be computed twice.
    """
    threshold = facts.sparkSession._jconf.autoBroadcastJoinThreshold()
    if facts.isStreaming or any(
        _estimate_size_bytes(side) <= threshold for side in (facts, lookup)
    ):
        return None
    key_types = [facts.schema[key].dataType for key in keys]
    # Strings that are equal under a collation can hash differently.
    if not _is_scan(facts.select(*keys)) or any(
        "collate" in data_type.simpleString() for data_type in key_types
    ):
        return None
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(data_type) for key, data_type in zip(keys, key_types))
    )
    hot_keys = _find_hot_keys(facts, key_hash)
    if not hot_keys:
        return None
    num_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()),
        F.lit(1),
    )
    salt_col = f"_salt_{uuid.uuid4().hex}"
    return (
        facts.withColumn(salt_col, F.spark_partition_id() % num_salts),
        lookup.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> dict[int, list[int]]:
    """Return the hashes of keys with more rows than fit in one split, grouped by salt count (a power of two).

    There cannot be more such keys than splits, so the collected list is bounded without missing any.
    """
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(facts)
    sampled = (
        facts.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    frequent = sampled.where(F.col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
    counts = dict(frequent.orderBy(F.desc("count")).take(num_splits + 1))
    total_rows = counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key, row_count in counts.items():
        if row_count * num_splits > total_rows:
            hot_keys[
                2 ** math.ceil(math.log2(row_count * num_splits / total_rows))
            ].append(key)
    return hot_keys


def _is_scan(df: DataFrame) -> bool:
    return not re.search(
        r"^[ :+-]*(Join|Aggregate|Window|\w*Python|MapIn)",
        _get_optimized_plan(df).toString(),
        re.MULTILINE,
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
