"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import safe_divide
from tillhouse.functions.dates import week_start
from tillhouse.plans.catalogue import with_style
from tillhouse.plans.till import filter_sales, filter_valid_item_lines

# Minimum variation in log price; below this, the fitted slope would be noise.
_MIN_VARIATION = 0.001


def price_elasticity(pos_lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Estimate each style's elasticity as the least-squares slope of log weekly quantity on log selling price.

    Each item has its own intercept (fixed effect), so the slope is the ratio of two sums of within-item moments and
    all styles can be fitted with plain aggregations.
    """
    lines = filter_valid_item_lines(filter_sales(pos_lines)).where(
        (F.col("local_amount") > 0) & (F.col("invoice_quantity") > 0)
    )
    quantity = F.sum("invoice_quantity")
    observations = (
        with_style(lines, item_master)
        .groupBy("style_code", "item_number", week_start("day"))
        .agg(
            F.ln(quantity).alias("y"),
            F.ln(safe_divide(F.sum("local_amount"), quantity)).alias("x"),
        )
    )
    item_stats = observations.groupBy("style_code", "item_number").agg(
        F.count("*").alias("weeks"),
        F.regr_sxx("y", "x").alias("variation"),
        F.regr_sxy("y", "x").alias("covariation"),
    )
    slope = F.when(
        F.sum("variation") >= _MIN_VARIATION,
        safe_divide(F.sum("covariation"), F.sum("variation")),
    )
    return item_stats.groupBy("style_code").agg(
        F.sum("weeks").alias("observations"),
        F.count("*").alias("item_count"),
        F.round(slope, 6).alias("elasticity"),
    )
