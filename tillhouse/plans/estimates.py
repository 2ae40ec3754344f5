"""Approximate aggregations using mergeable sketches, whose size is fixed regardless of a warehouse's row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.dates import week_start
from tillhouse.operators.filters import filter_not_null
from tillhouse.plans.till import (
    INVOICE_KEY,
    filter_complete_lines,
    invoice_totals,
    filter_sales,
    filter_valid_item_lines,
)

# 2^14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in an item's count is below 0.1% of its warehouse's line count.
_MAX_ITEMS_TRACKED = 3_000


def approx_distinct_items(pos_lines: DataFrame) -> DataFrame:
    """Estimate distinct items sold and sale invoices per warehouse and week, per warehouse, per week and overall.

    The lines are scanned once, at the finest grain; coarser levels merge those sketches.
    """
    sketches = (
        filter_valid_item_lines(filter_sales(pos_lines))
        .groupBy("warehouse", week_start("day").alias("week_start"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("item_number"), _HLL_LG_CONFIG_K).alias(
                "items"
            ),
            F.hll_sketch_agg(F.xxhash64(*INVOICE_KEY), _HLL_LG_CONFIG_K).alias(
                "invoices"
            ),
        )
    )
    return sketches.cube("warehouse", "week_start").agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("distinct_items"),
        F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("distinct_invoices"),
    )


def approx_invoice_quantiles(pos_lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale invoice values after discounts, per warehouse and overall."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    invoices = invoice_totals(filter_complete_lines(filter_sales(pos_lines))).where(
        "item_lines > 0"
    )
    estimates = F.percentile_approx(
        F.col("total") - F.col("discount"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return invoices.rollup("warehouse").agg(
        F.count("*").alias("invoices"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def approx_frequent_items(
    movement_lines: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Return the items estimated to account for at least ``min_share`` of a warehouse's movement lines."""
    k = F.lit(int(1 / min_share) + 1)
    top_items = F.call_function(
        "approx_top_k", strip_leading_zeros("matnr"), k, F.lit(_MAX_ITEMS_TRACKED)
    )
    return (
        filter_not_null(movement_lines, "matnr", "werks")
        .groupBy(F.col("werks").alias("warehouse"))
        .agg(top_items.alias("leaders"), F.count("*").alias("warehouse_lines"))
        .select(
            "warehouse",
            F.inline("leaders").alias("item_number", "estimated_lines"),
            "warehouse_lines",
        )
        .where(F.col("estimated_lines") >= F.col("warehouse_lines") * min_share)
    )
