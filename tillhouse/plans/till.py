"""Classification, filtering and invoice-level aggregation of POS item and discount lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, total
from tillhouse.functions.dates import parse_date_key
from tillhouse.operators.filters import filter_not_null

# POS line type codes.
ITEM_LINE, DISCOUNT_LINE = 31, 35

INVOICE_KEY = ["is_return", "company", "warehouse", "create_date", "invoice_number"]


def is_item() -> Column:
    return F.col("invoice_type") == ITEM_LINE


def is_discount() -> Column:
    return F.col("invoice_type") == DISCOUNT_LINE


def negate_if_return(value: ColumnOrName) -> Column:
    """Negate the value on return lines, which the POS system records as positive numbers."""
    return F.when(F.col("is_return"), -as_column(value)).otherwise(as_column(value))


def filter_sales(pos_lines: DataFrame) -> DataFrame:
    return pos_lines.where(F.col("is_return") == F.lit(False))


def filter_pos_lines(pos_lines: DataFrame) -> DataFrame:
    """Keep item and discount lines that have a non-zero amount and either are returns or have no lot number."""
    has_no_lot = F.isnull("lot_number") | (F.col("lot_number") == "")
    is_eligible = F.col("invoice_type").isin(ITEM_LINE, DISCOUNT_LINE) & (
        F.col("local_amount") != 0
    )
    return pos_lines.where(is_eligible & (F.col("is_return") | has_no_lot))


def filter_complete_lines(pos_lines: DataFrame) -> DataFrame:
    """Keep item and discount lines with a complete invoice key and a valid date, adding the parsed date as ``day``."""
    dated_lines = filter_pos_lines(pos_lines).withColumn(
        "day", parse_date_key("create_date")
    )
    return filter_not_null(dated_lines, *INVOICE_KEY, "day")


def filter_valid_item_lines(pos_lines: DataFrame) -> DataFrame:
    """Keep complete item lines with a non-null ``item_number``."""
    return filter_complete_lines(pos_lines).where(
        is_item() & F.isnotnull("item_number")
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts per invoice, separately for item and discount lines."""
    amount = F.col("local_amount")
    return lines.groupBy(*INVOICE_KEY).agg(
        F.count_if(is_item()).alias("item_lines"),
        F.count_if(is_discount()).alias("discount_lines"),
        total(F.when(is_item(), amount)).alias("total"),
        total(F.when(is_discount(), amount)).alias("discount"),
    )


def union_sales_returns(
    sales: DataFrame, returns: DataFrame, quantity_col: str = "invoice_quantity"
) -> DataFrame:
    """Union and deduplicate sales and returns. Return quantities are negated; prices are unchanged."""
    return sales.unionByName(
        returns.withColumn(quantity_col, -F.col(quantity_col))
    ).distinct()
