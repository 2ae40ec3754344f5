"""Top-N selection and deduplication per key, as-of joins, and global ranking."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.operators.joins import union_by_name
from tillhouse.storage.workspace import materialize


def cumulative_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys`` that spans the first row to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def deduplicate_by_priority(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. ``order_by`` must break ties on every column used downstream."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tiebreakers: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the latest row per key. Null timestamps sort last, and ties go to the smallest ``tiebreakers``."""
    return deduplicate_by_priority(
        df, keys, [F.desc_nulls_last(timestamp_col), *tiebreakers]
    )


def running_best(
    versions: DataFrame,
    keys: Sequence[str],
    valid_from_col: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the top-ranked version so far (struct ``best``) per key and distinct ``valid_from_col`` (``moment``).

    ``order_by`` takes expressions without a sort direction; they rank ascending, nulls first.
    """
    best = F.min(_ranked(versions, keys, order_by)).over(
        cumulative_window(keys, "moment")
    )["version"]
    return _best_per_timestamp(versions, keys, valid_from_col, order_by).select(
        *keys, "moment", best.alias("best")
    )


def join_as_of(
    requests: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Join each distinct request to the top-ranked version of its key with ``valid_from_col <= as_of_col``.

    Version columns are null for unmatched requests, and null keys match each other.

    Uses a union and a window rather than a join, so a request never fans out to all earlier versions. As long as the
    key and ``as_of_col`` determine a request's other columns, a hot key's cost is bounded by its distinct timestamps.
    """
    request_events = requests.distinct().withColumns(
        {"moment": F.col(as_of_col), "_asked": F.lit(True)}
    )
    # The ranking struct doubles a version's row width, so shuffle for the window before building it.
    events = union_by_name(
        _best_per_timestamp(versions, keys, valid_from_col, order_by), request_events
    ).repartition(*keys)
    candidate = F.when(F.isnull("_asked"), _ranked(versions, keys, order_by))
    matched = events.withColumn(
        "_ranked", F.min(candidate).over(cumulative_window(keys, "moment", "_asked"))
    )
    return matched.where("_asked").select(*requests.columns, "_ranked.version.*")


def rank_globally(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: ColumnOrName
) -> DataFrame:
    """Add ``place``, ``running_total`` and ``grand_total`` over the whole table, without a single-partition sort.

    The table is range-partitioned, and each partition is ranked independently, then offset by the totals of the
    preceding partitions. ``order_by`` must not leave ties, and ``amount`` must not be null.
    """
    # Range bounds are sampled, so materialize the result to give both consumers the same partitioning.
    partitioned = df.withColumn("_amount", as_column(amount)).repartitionByRange(
        *order_by
    )
    ranges = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = ranges.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.sum("_amount").alias("_sum")
    )
    # Safe to collect: one row per range, so at most one per shuffle partition.
    sorted_totals = totals.toArrow().sort_by("_range")
    *row_offsets, _ = accumulate(sorted_totals["_rows"].to_pylist(), initial=0)
    *sum_offsets, grand_total = accumulate(sorted_totals["_sum"].to_pylist(), initial=0)
    offsets = pa.table(
        [sorted_totals["_range"], row_offsets, sum_offsets], schema=sorted_totals.schema
    )

    partition_window = cumulative_window(["_range"], *order_by)
    return ranges.join(df.sparkSession.createDataFrame(offsets), "_range").select(
        *df.columns,
        (F.col("_rows") + F.count("*").over(partition_window)).alias("place"),
        (F.col("_sum") + F.sum("_amount").over(partition_window)).alias(
            "running_total"
        ),
        F.lit(grand_total).cast(totals.schema["_sum"].dataType).alias("grand_total"),
    )


def _best_per_timestamp(
    versions: DataFrame,
    keys: Sequence[str],
    valid_from_col: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the top-ranked version per key and ``moment``. Non-key columns break ties, as in :func:`_ranked`."""
    tiebreakers = [column for column in versions.columns if column not in keys]
    return deduplicate_by_priority(
        versions.withColumn("moment", F.col(valid_from_col)),
        [*keys, "moment"],
        [*order_by, *tiebreakers],
    )


def _ranked(
    versions: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    """Build a struct of the sort keys followed by the version, so that ``min`` selects the top-ranked version."""
    sort_keys = [
        as_column(value).alias(f"rank_{index}") for index, value in enumerate(order_by)
    ]
    return F.struct(
        *sort_keys,
        F.struct(*(column for column in versions.columns if column not in keys)).alias(
            "version"
        ),
    )
