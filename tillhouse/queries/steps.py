"""Entry points for individual report transformations, for tracing how a reported value was derived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.numbers import parse_quantity
from tillhouse.operators import filters, projections
from tillhouse.operators.filters import history_rows, staged_rows
from tillhouse.operators.joins import skew_join
from tillhouse.periods import Period
from tillhouse.plans import (
    balances,
    billing,
    catalogue,
    discounts,
    footfall,
    movements,
    prices,
    stock,
    stores,
    till,
)
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.sources.tables import SourceTables


def filter_date_range(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return last week's billing headers, allowing for variations in date formatting."""
    return filters.filter_date_range(
        SourceTables(spark, data_dir).billing_headers, "fkdat", Period.last_week(as_of)
    )


def filter_date_key(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all POS lines recorded last week."""
    return filters.filter_date_key(
        SourceTables(spark, data_dir).pos_lines, "create_date", Period.last_week(as_of)
    )


def filter_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS lines that qualify as item or discount lines."""
    return till.filter_pos_lines(SourceTables(spark, data_dir).pos_lines)


def filter_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the movement history to the movement types included in the stock report."""
    return movements.filter_movements(
        history_rows(SourceTables(spark, data_dir).movement_lines)
    )


def filter_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the product records in the reported business area."""
    return catalogue.filter_product_records(SourceTables(spark, data_dir).item_master)


def filter_trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footfall readings taken at or after opening time."""
    return footfall.filter_trading_hours(SourceTables(spark, data_dir).footfall)


def filter_positive_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances per item, warehouse and period that have a positive quantity."""
    return stock.filter_positive_stock(
        balances.aggregate_balances_by_period(
            SourceTables(spark, data_dir).stock_balances
        ),
        "quantity",
    )


def filter_closed_period(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the staged movements backdated to a closed month, which require a balance restatement."""
    tables = SourceTables(spark, data_dir)
    dated_lines = movements.join_header_dates(
        staged_rows(tables.movement_lines), tables.movement_headers
    )
    return balances.filter_closed_period(dated_lines, as_of)


def project_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project balances to a stock count sheet: warehouse, item, book quantity and an empty ``counted`` column."""
    columns = {
        "warehouse": "bwkey",
        "item_number": strip_leading_zeros("matnr"),
        "book_quantity": parse_quantity("lbkum"),
        "counted": F.lit(""),
    }
    return projections.project_columns(
        SourceTables(spark, data_dir).stock_balances, columns
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join billed costs to their POS invoices, before the sales report deduplicates to the latest cost."""
    tables = SourceTables(spark, data_dir)
    invoices = billing.get_billed_invoices(history_rows(tables.billing_headers))
    return billing.join_invoice_costs(
        invoices, billing.get_billed_costs(history_rows(tables.billing_lines))
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each item location to the item's latest barcode."""
    item_master = SourceTables(spark, data_dir).item_master
    return skew_join(
        catalogue.get_item_locations(item_master),
        catalogue.get_current_barcodes(item_master),
        prices.ITEM_KEY,
        "left",
    )


def join_discount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoice items to discount lines. Multiple discounts fan out, so the sales report can repeat an item."""
    pos_lines = SourceTables(spark, data_dir).pos_lines
    return discounts.join_discount_lines(
        discounts.aggregate_invoice_items(pos_lines), pos_lines
    )


def join_invoice_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoice items to the totals with the same invoice number, including those from other warehouses."""
    pos_lines = SourceTables(spark, data_dir).pos_lines
    return discounts.join_invoice_total(
        discounts.aggregate_invoice_items(pos_lines), pos_lines
    )


def join_store_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each footfall reading to every active store whose code contains the reading's shop number."""
    tables = SourceTables(spark, data_dir)
    return stores.join_store_contains(tables.footfall, tables.stores, "shop_no")


def join_store_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each balance to every active store whose code equals the balance's warehouse code."""
    tables = SourceTables(spark, data_dir)
    return stores.join_store_exact(tables.stock_balances, tables.stores, "bwkey")


def join_normalised_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoice items to their billed costs, normalising the join keys between the POS and ERP systems."""
    tables = SourceTables(spark, data_dir)
    invoices = billing.get_billed_invoices(history_rows(tables.billing_headers))
    costs = billing.get_latest_costs(
        invoices, billing.get_billed_costs(history_rows(tables.billing_lines))
    )
    return billing.join_billed_costs(
        discounts.aggregate_invoice_items(tables.pos_lines), costs
    )


def join_since_period(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join each balance to the movements of every closed month after the balance's period."""
    tables = SourceTables(spark, data_dir)
    return balances.join_movements_since_period(
        tables.stock_balances, history_rows(tables.movement_lines), as_of
    )


def join_on_key_spine(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join opening balances to this month's movements, before the report sums them and filters to positive stock."""
    tables = SourceTables(spark, data_dir)
    lines = history_rows(tables.movement_lines)
    return stock.join_openings_and_movements(
        lines, tables.stock_balances, tables.stores, Period.reporting_month(as_of)
    )


def price_with_fallback(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join each item location to its price, falling back to all of the item's distinct prices in other warehouses."""
    tables = SourceTables(spark, data_dir)
    effective_prices = prices.get_prices_as_of(tables.price_list, as_of)
    return prices.join_prices_with_fallback(
        catalogue.get_item_locations(tables.item_master), effective_prices
    ).distinct()


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item and discount totals per invoice, including invoices with incomplete keys."""
    return till.invoice_totals(filter_pos_lines(spark, data_dir))


def net_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the movement history to net quantity and value per material and warehouse."""
    return movements.net_movements(
        history_rows(SourceTables(spark, data_dir).movement_lines), ["matnr", "werks"]
    )


def opening_plus_movements(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the closing balances that the month-end close would write."""
    return balances.compute_closing_balances(join_since_period(spark, data_dir, as_of))


def last_movement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest movement date per material and warehouse."""
    lines = history_rows(SourceTables(spark, data_dir).movement_lines)
    return lines.groupBy("matnr", "werks").agg(movements.last_movement_date())


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors per door counter and calendar day, including readings outside trading hours."""
    return footfall.aggregate_daily_visitors(SourceTables(spark, data_dir).footfall)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest barcode per item, including items outside the reporting scope."""
    return catalogue.get_current_barcodes(SourceTables(spark, data_dir).item_master)


def best_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority price per item and warehouse, including future-dated versions."""
    return prices.winning_prices(
        prices.get_price_versions(SourceTables(spark, data_dir).price_list)
    )


def rerank_coarser(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each item's highest-priority effective price across all warehouses, with its source warehouse."""
    return prices.get_best_price_per_item(
        prices.get_prices_as_of(SourceTables(spark, data_dir).price_list, as_of)
    )


def union_sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the item lines of sales and returns, negating returned quantities."""
    items = filter_pos_lines(spark, data_dir).where(till.is_item())
    sales = till.filter_sales(items).drop("is_return")
    returns = items.where("is_return").drop("is_return")
    return till.union_sales_returns(sales, returns)
