"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. Reverse cumulative sums over the histogram then give the total token count, any quantile,
and the tokens remaining after truncation to any context limit, without rescanning the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import cumulative_window
from tillhouse.storage.workspace import materialize_with_metric

# Cumulative sums are partitioned by length band. A text has under 2**31 tokens, so there are at most 2**21 bands.
_BAND_BITS = 10


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. Nulls are treated as 0, and duplicate rows are counted separately.

    ``n_documents`` counts documents of that length. ``documents_at_least`` counts those of that length or longer, and
    ``tokens_at_least`` is their token total. ``truncated_tokens`` is the total after truncating all documents to that
    length, and ``quantile`` is the fraction of documents that do not exceed it. ``total_documents`` and
    ``total_tokens`` are the same in all rows. Other input columns are ignored.
    """
    length = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))
    counts = token_counts.groupBy(length.alias("n_tokens")).agg(
        F.count("*").alias("n_documents")
    )
    document_sum = F.sum("n_documents")
    token_sum = F.sum(F.col("n_documents") * F.col("n_tokens"))
    counts, totals = materialize_with_metric(
        counts, "lengths", F.struct(document_sum, token_sum)
    )
    banded = counts.withColumn("band", F.shiftright("n_tokens", _BAND_BITS))

    bands = banded.groupBy("band").agg(
        document_sum.alias("documents"), token_sum.alias("tokens")
    )
    higher_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bands.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(higher_bands))
            for name in ("documents", "tokens")
        }
    )
    within_band = cumulative_window(["band"], F.desc("n_tokens"))
    cumulative = skew_join(banded, offsets, ["band"]).select(
        "n_tokens",
        "n_documents",
        (F.col("documents") + document_sum.over(within_band)).alias(
            "documents_at_least"
        ),
        (F.col("tokens") + token_sum.over(within_band)).alias("tokens_at_least"),
        F.lit(totals[0]).cast("bigint").alias("total_documents"),
        F.lit(totals[1]).cast("bigint").alias("total_tokens"),
    )
    quantile = (_count_shorter_documents() + F.col("n_documents")) / F.col(
        "total_documents"
    )
    return cumulative.withColumns(
        {
            "truncated_tokens": _truncated_token_total(F.col("n_tokens")),
            "quantile": quantile,
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_tokens`` (tokens kept) and ``documents_cut`` (documents truncated) per ``context_limit``."""
    limit = F.col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    is_truncated = F.col("n_tokens") > limit
    remaining_tokens = F.min(
        F.when(is_truncated, _truncated_token_total(limit)).otherwise(
            F.col("total_tokens")
        )
    )
    truncated_docs = F.max(
        F.when(is_truncated, F.col("documents_at_least")).otherwise(0)
    )
    return exploded.groupBy(limit).agg(
        remaining_tokens.alias("truncated_tokens"),
        truncated_docs.alias("documents_cut"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest observed ``n_tokens`` covering at least that fraction of documents."""
    exact_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    exploded = histogram.withColumn("share", F.explode(exact_probabilities))
    reaches_quantile = _count_shorter_documents() + F.col("n_documents") >= F.col(
        "share"
    ) * F.col("total_documents")
    quantiles = (
        exploded.where(reaches_quantile)
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return quantiles.withColumn("share", F.col("share").cast("double"))


def _count_shorter_documents() -> Column:
    return F.col("total_documents") - F.col("documents_at_least")


def _truncated_token_total(limit: Column) -> Column:
    """Return the token total when each document of the row's length or longer counts as ``limit`` tokens."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )
