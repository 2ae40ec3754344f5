"""Entry points for inventory analytics, based on stock balances and movement history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.filters import history_rows
from tillhouse.plans import estimates, ledger, lineage, movements, stock
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.queries.reports import stock_positions
from tillhouse.sources.tables import SourceTables


def daily_stock_ledger(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily inflow, outflow and closing stock per item and warehouse."""
    return ledger.daily_stock_ledger(
        _read_balances(spark, data_dir), _history(spark, data_dir), as_of
    )


def month_end_balances(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute stock per item and warehouse at each month end since its opening balance."""
    return ledger.compute_month_end_balances(
        _read_balances(spark, data_dir), _history(spark, data_dir), as_of
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find periods of zero or negative stock per item and warehouse."""
    return ledger.find_stockout_periods(
        daily_stock_ledger(spark, data_dir, as_of), as_of
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down stock on hand by age, assuming first-in, first-out (FIFO) consumption."""
    return ledger.stock_ageing(
        _read_balances(spark, data_dir), _history(spark, data_dir), as_of
    )


def moving_average_cost(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute closing unit cost and cost of goods issued, revaluing stock daily at moving average cost."""
    return ledger.moving_average_cost(
        _read_balances(spark, data_dir), _history(spark, data_dir), as_of
    )


def weeks_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute weeks of cover at the trailing four-week sales rate, and sell-through, per store and item."""
    tables = SourceTables(spark, data_dir)
    return stock.compute_weeks_of_cover(
        stock_positions(spark, data_dir, as_of), tables.pos_lines, tables.stores, as_of
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock transfers between warehouses, and report mismatches between what was sent and received."""
    return movements.aggregate_transfers(_history(spark, data_dir))


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of scrap and stock count losses per warehouse and month, as a share of cost of goods sold."""
    return movements.stock_shrinkage(_history(spark, data_dir))


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal, including chained reversals, back to the original movement line."""
    return lineage.trace_reversal_chains(_history(spark, data_dir))


def approx_busiest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent items in each warehouse's movements, with approximate line counts."""
    return estimates.approx_frequent_items(_history(spark, data_dir))


def _read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).stock_balances


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_rows(SourceTables(spark, data_dir).movement_lines)
