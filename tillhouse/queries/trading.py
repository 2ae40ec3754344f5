"""Entry points for sales, margin and footfall analytics, estimates and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import elasticity, forecasts, segments
from tillhouse.operators.filters import history_rows
from tillhouse.periods import Period
from tillhouse.plans import billing, estimates, footfall, trading
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.sources.tables import SourceTables


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, discounts and returns by company, warehouse and week, with subtotals and a grand total."""
    return trading.sales_rollup(SourceTables(spark, data_dir).pos_lines)


def style_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, cost and gross margin per style, excluding cancelled bills."""
    tables = SourceTables(spark, data_dir)
    headers = history_rows(tables.billing_headers)
    lines = history_rows(tables.billing_lines)
    return billing.style_margins(headers, lines, tables.item_master)


def top_styles_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling styles per warehouse and week, with their rank in the previous week."""
    tables = SourceTables(spark, data_dir)
    return trading.rank_top_styles_per_store(tables.pos_lines, tables.item_master)


def abc_item_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by net sales and classify them as A, B or C by cumulative share."""
    return trading.classify_items_abc(SourceTables(spark, data_dir).pos_lines)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned item to the most recent candidate sale within a 30-day lookback window."""
    return trading.match_returns_to_sales(SourceTables(spark, data_dir).pos_lines)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs bought together on at least two invoices, with support, confidence and lift."""
    return trading.find_basket_pairs(SourceTables(spark, data_dir).pos_lines)


def store_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversion rate and revenue per store from footfall and POS invoices."""
    tables = SourceTables(spark, data_dir)
    return footfall.compute_daily_store_conversion(
        tables.footfall, tables.pos_lines, tables.stores
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sold items and invoices per warehouse and week, with subtotals and a grand total."""
    return estimates.approx_distinct_items(SourceTables(spark, data_dir).pos_lines)


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value, per warehouse and overall."""
    return estimates.approx_invoice_quantiles(SourceTables(spark, data_dir).pos_lines)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity of demand per style from weekly quantities and selling prices."""
    tables = SourceTables(spark, data_dir)
    return elasticity.price_elasticity(tables.pos_lines, tables.item_master)


def forecast_footfall(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast last week's daily visitors per store from earlier days, returning forecasts and actuals."""
    tables = SourceTables(spark, data_dir)
    return forecasts.forecast_footfall(
        tables.footfall, tables.stores, Period.last_week(as_of)
    )


def forecast_item_demand(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast last week's demand per item from earlier weeks, returning forecasts and actuals."""
    return forecasts.forecast_item_demand(
        SourceTables(spark, data_dir).pos_lines, Period.last_week(as_of)
    )


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their hour-of-day and day-of-week footfall profiles."""
    tables = SourceTables(spark, data_dir)
    return segments.segment_stores(tables.footfall, tables.stores)
