"""Skew-tolerant joins. Spark broadcasts a side that is below the broadcast threshold, and shuffles otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import is_broadcastable, salt_hot_keys

_NGRAM_LENGTH = 6


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    salted: bool = False,
    splittable: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that splits hot keys in ``left`` across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the most common case, where ``right`` was just grouped
    by the keys. ``splittable`` adds a constant join key to force dedicated shuffles. Disable it when ``left`` has only
    a few rows per key, to reuse the existing partitioning of ``right``.

    Pass ``salted`` when ``left`` is unaggregated and may be mostly duplicates. Unless one side is small, its keys are
    sampled eagerly and the hot keys are salted. Broadcast and salted joins do not need the constant key.
    """
    if salted and is_broadcastable(right):
        return _equi_join(left, F.broadcast(right), keys, how, null_safe)
    if salted and (salted_dfs := salt_hot_keys(left, right, keys)):
        salt_col = salted_dfs[0].columns[-1]
        return _equi_join(*salted_dfs, [*keys, salt_col], how, null_safe).drop(salt_col)
    return _equi_join(left, right, keys, how, null_safe, own_shuffles=splittable)


def join_semi(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], **options: bool
) -> DataFrame:
    """Keep rows whose key exists in ``others`` (left semi join). Options are passed to :func:`skew_join`."""
    return skew_join(
        rows, others.select(*keys).distinct(), keys, "left_semi", **options
    )


def join_anti(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], **options: bool
) -> DataFrame:
    """Keep rows whose key is not in ``others`` (left anti join). Options are passed to :func:`skew_join`."""
    return skew_join(
        rows, others.select(*keys).distinct(), keys, "left_anti", **options
    )


def join_on_key_spine(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a full outer join from a left join and an anti join, so that skewed keys can be split."""
    return union_by_name(
        skew_join(left, right, keys, "left", salted=True), join_anti(right, left, keys)
    )


def join_contains(
    left: DataFrame,
    right: DataFrame,
    substr_col: str,
    text_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to every right row whose ``text_col`` contains its ``substr_col`` as a literal substring.

    The right side is indexed by character n-grams. Each left row finds candidates with an equi-join on its prefix,
    followed by a full substring check, so this is a hash join rather than a nested loop join.
    """
    starts = F.sequence(F.lit(1), F.length(text_col) + 1)
    lengths = F.sequence(F.lit(0), F.lit(_NGRAM_LENGTH))
    ngrams = F.transform(
        starts,
        lambda start: F.transform(
            lengths, lambda length: F.substr(text_col, start, length)
        ),
    )
    indexed = right.withColumn(
        "_fragment", F.explode(F.array_distinct(F.flatten(ngrams)))
    )
    condition = (
        F.substring(substr_col, 1, _NGRAM_LENGTH) == F.col("_fragment")
    ) & F.contains(text_col, substr_col)
    return left.join(
        F.broadcast(indexed) if is_broadcastable(right) else indexed, condition, how
    ).drop("_fragment")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union puts the inputs' totals side by side like a full outer join, but with a single shuffle and
    map-side partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present on either side."""
    return left.select(*keys).union(right.select(*keys)).distinct()


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    *,
    own_shuffles: bool = False,
) -> DataFrame:
    aliases = {key: f"_entry_{key}" for key in keys}
    join_on = [
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    if own_shuffles:
        join_on.append(F.equal_null(F.hash(keys[0]) % 1, F.hash(aliases[keys[0]]) % 1))
    return left.join(right.withColumnsRenamed(aliases), join_on, how).drop(
        *aliases.values()
    )
