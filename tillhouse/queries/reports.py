"""Entry points for the weekly reports, the nightly pipelines that publish them, and their intermediate datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import nightly, reports
from tillhouse.operators.filters import history_rows
from tillhouse.periods import Period
from tillhouse.plans import billing, discounts, stock
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake


def weekly_sales_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish last week's sales and returns per transaction and article, with cost, list price and net price."""
    return _publish("weekly_sales", SourceTables(spark, data_dir), as_of, lake_dir)


def stock_on_hand_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish the stock per store and article at the end of last week, with landed cost and current prices."""
    return _publish("stock_on_hand", SourceTables(spark, data_dir), as_of, lake_dir)


def weekly_footfall_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish visitor counts per store and day during last week's trading hours."""
    return _publish("weekly_footfall", SourceTables(spark, data_dir), as_of, lake_dir)


def sales_report_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Backfill the sales report for every completed week, using point-in-time prices and costs."""
    tables = SourceTables(spark, data_dir)
    return reports.backfill_sales(Lake(spark, lake_dir, tables), tables, as_of)


def nightly_sales_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load the staged bills into history, then publish last week's sales with the refreshed costs."""
    tables = SourceTables(spark, data_dir)
    return nightly.nightly_sales(Lake(spark, lake_dir, tables), tables, as_of)


def nightly_stock_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load the staged movements, restate and roll forward the balances, then publish the stock-on-hand report."""
    tables = SourceTables(spark, data_dir)
    return nightly.nightly_stock(Lake(spark, lake_dir, tables), tables, as_of)


def allocate_discounts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute net unit prices exactly as the sales report does, saving unpriceable lines to an exceptions table."""
    pos_lines = SourceTables(spark, data_dir).pos_lines
    Lake(spark, lake_dir).save(
        "exceptions/unpriceable_lines", discounts.unpriceable_lines(pos_lines)
    )
    return discounts.allocate_discounts(pos_lines)


def allocate_discounts_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount allocations and net unit prices that reconcile to each invoice's totals."""
    return discounts.allocate_discounts_corrected(
        SourceTables(spark, data_dir).pos_lines
    )


def billing_costs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return last week's latest billed cost per POS invoice, item and warehouse."""
    tables = SourceTables(spark, data_dir)
    headers = history_rows(tables.billing_headers)
    lines = history_rows(tables.billing_lines)
    return billing.billing_costs(headers, lines, Period.last_week(as_of)).drop(
        "week_start"
    )


def stock_positions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute opening balance plus this month's movements per item and store, with the weighted average cost."""
    tables = SourceTables(spark, data_dir)
    lines = history_rows(tables.movement_lines)
    return stock.compute_stock_positions(
        lines, tables.stock_balances, tables.stores, Period.reporting_month(as_of)
    )


def _publish(
    report_name: str, tables: SourceTables, as_of: date, lake_dir: str | None
) -> DataFrame:
    lake = Lake(tables.spark, lake_dir, tables)
    return reports.publish_report(
        lake, report_name, reports.REPORTS[report_name](lake, tables, as_of)
    )
