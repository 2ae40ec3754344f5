"""Footfall metrics from door counters. Timestamps are naive local time, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import safe_divide, total
from tillhouse.functions.dates import format_date, parse_date_key
from tillhouse.operators.filters import filter_date_range, filter_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.periods import Period
from tillhouse.plans.stores import filter_by_active_stores, join_store_contains
from tillhouse.plans.till import filter_complete_lines, invoice_totals, filter_sales

# Readings before this hour are not counted as visitors.
OPENING_HOUR = 8


def filter_trading_hours(
    footfall: DataFrame, opening_hour: int = OPENING_HOUR
) -> DataFrame:
    """Keep readings from the opening hour to the end of the day."""
    return footfall.where(F.hour("traffic_date") >= opening_hour)


def aggregate_daily_visitors(footfall: DataFrame) -> DataFrame:
    """Sum ``visitors`` per ``warehouse`` and ``day`` with readings; the sum is null if every count is null."""
    day = F.col("traffic_date").cast("date").alias("day")
    return footfall.groupBy(F.col("shop_no").alias("warehouse"), day).agg(
        F.sum("in_count").alias("visitors")
    )


def aggregate_daily_store_visitors(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_daily_visitors` to active stores during trading hours, filling null counts with 0."""
    return filter_by_active_stores(
        aggregate_daily_visitors(filter_trading_hours(footfall)).fillna(
            {"visitors": 0}
        ),
        stores,
    )


def build_footfall_report(
    footfall: DataFrame,
    stores: DataFrame,
    as_of: date,
    country: str = "VietNam",
    opening_hour: int = OPENING_HOUR,
) -> DataFrame:
    """Return visitors per store and day during last week's trading hours."""
    readings = filter_trading_hours(
        filter_date_range(footfall, "traffic_date", Period.last_week(as_of)),
        opening_hour,
    )
    return (
        join_store_contains(aggregate_daily_visitors(readings), stores)
        .groupBy(
            format_date("day").alias("date"), F.col("store_name").alias("location_code")
        )
        .agg(F.sum("visitors").alias("incoming"))
        .select(F.lit(country).alias("country"), "*")
    )


def aggregate_hourly_visitors(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Count readings and visitors per store and trading hour. ``footfall`` may be a streaming DataFrame."""
    return (
        join_store_contains(filter_trading_hours(footfall), stores, "shop_no")
        .groupBy(
            F.col("store_name").alias("location_code"),
            F.col("traffic_date").cast("date").alias("traffic_day"),
            F.hour("traffic_date").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("readings"), F.sum("in_count").alias("incoming"))
    )


def compute_daily_store_conversion(
    footfall: DataFrame, pos_lines: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute visitors, invoices, revenue and conversion rate (invoices per visitor) per store warehouse and day."""
    daily_metrics = union_by_name(
        aggregate_daily_store_visitors(footfall, stores),
        filter_by_active_stores(_aggregate_daily_sales(pos_lines), stores),
    )
    return (
        daily_metrics.groupBy("warehouse", F.col("day").alias("trade_date"))
        .agg(
            F.sum("visitors").alias("visitors"),
            total("invoices", "bigint").alias("invoices"),
            total("takings").alias("takings"),
        )
        .withColumn(
            "conversion",
            F.when(F.col("visitors") > 0, safe_divide("invoices", "visitors")),
        )
    )


def find_footfall_outages(footfall: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Find gaps between days with readings, and count the invoices issued during each gap."""
    reading_days = aggregate_daily_visitors(
        filter_not_null(footfall, "shop_no", "traffic_date")
    ).withColumn("heard", F.col("day"))
    daily_metrics = (
        union_by_name(reading_days, _aggregate_daily_sales(pos_lines))
        .groupBy("warehouse", "day")
        .agg(F.max("heard").alias("heard"), F.sum("invoices").alias("invoices"))
    )
    preceding_window = (
        Window.partitionBy("warehouse")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        daily_metrics.withColumn(
            "first_day", F.date_add(F.max("heard").over(preceding_window), 1)
        )
        .groupBy("warehouse", "first_day")
        .agg(
            F.date_sub(F.max("heard"), 1).alias("last_day"),
            total(F.when(F.isnull("heard"), F.col("invoices")), "bigint").alias(
                "invoices"
            ),
        )
    )
    outage_days = (F.datediff("last_day", "first_day") + 1).alias("silent_days")
    return gaps.select(
        "warehouse", "first_day", "last_day", outage_days, "invoices"
    ).where("silent_days > 0")


def _aggregate_daily_sales(pos_lines: DataFrame) -> DataFrame:
    invoices = invoice_totals(filter_complete_lines(filter_sales(pos_lines)))
    return invoices.groupBy(
        "warehouse", parse_date_key("create_date").alias("day")
    ).agg(
        F.count_if(F.col("item_lines") > 0).alias("invoices"),
        F.sum(F.col("total") - F.col("discount")).alias("takings"),
    )
