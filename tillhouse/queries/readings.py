"""Entry points for profiling raw values: each distinct value, its row count and how the jobs parse or convert it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import codes, columns, dates, money, numbers
from tillhouse.functions.numbers import MinusSignMode
from tillhouse.sources.tables import SourceTables


def strip_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw material number in the movements to its POS item number."""
    counts = _count_by_fields(SourceTables(spark, data_dir).movement_lines, "matnr")
    return counts.withColumn("item_number", codes.strip_leading_zeros("matnr"))


def clean_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair of POS warehouse and item codes with their trimmed values."""
    counts = _count_by_fields(
        SourceTables(spark, data_dir).pos_lines, "warehouse", "item_number"
    )
    return counts.withColumns(
        {
            f"clean_{name}": codes.clean_code(name)
            for name in ("warehouse", "item_number")
        }
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw movement amount under every ``MinusSignMode``."""
    counts = _count_by_fields(SourceTables(spark, data_dir).movement_lines, "dmbtr")
    return counts.withColumns(
        {
            f"minus_{mode.name.lower()}": numbers.parse_amount("dmbtr", mode)
            for mode in MinusSignMode
        }
    )


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw movement quantity under every ``MinusSignMode``."""
    counts = _count_by_fields(SourceTables(spark, data_dir).movement_lines, "menge")
    return counts.withColumns(
        {
            f"minus_{mode.name.lower()}": numbers.parse_quantity("menge", mode)
            for mode in MinusSignMode
        }
    )


def debit_credit_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign for each distinct movement type and debit/credit indicator.

    This exposes outflows that are counted as inflows because of an invalid indicator.
    """
    counts = _count_by_fields(
        SourceTables(spark, data_dir).movement_lines, "bwart", "shkzg"
    )
    return counts.withColumn("sign", numbers.debit_credit_sign("shkzg"))


def default_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct POS line type and quantity with the value used in totals (zero for null)."""
    counts = _count_by_fields(
        SourceTables(spark, data_dir).pos_lines, "invoice_type", "invoice_quantity"
    )
    return counts.withColumn("counts_as", columns.default_if_null("invoice_quantity"))


def parse_dotted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw posting date, returning null for invalid dates."""
    counts = _count_by_fields(SourceTables(spark, data_dir).movement_lines, "hsdat")
    return counts.withColumn("day", dates.parse_dotted_date("hsdat"))


def parse_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct POS date key, returning null for invalid dates."""
    counts = _count_by_fields(SourceTables(spark, data_dir).pos_lines, "create_date")
    return counts.withColumn("day", dates.parse_date_key("create_date"))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct raw billing date to the POS and report date formats."""
    billing_date = dates.parse_dotted_date("fkdat")
    return _count_by_fields(
        SourceTables(spark, data_dir).billing_headers, "fkdat"
    ).withColumns(
        {
            "date_key": dates.to_date_key(billing_date),
            "slashed": dates.format_date(billing_date, dates.SLASH_DATE_FORMAT),
            "iso": dates.format_date(billing_date, dates.ISO_DATE_FORMAT),
        }
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count footfall readings per hour, with the day, weekday, month and year of each hour."""
    parts = (
        SourceTables(spark, data_dir)
        .footfall.select(dates.date_parts("traffic_date").alias("at"))
        .select("at.*")
    )
    return _count_by_fields(parts, *parts.columns)


def next_period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw balance period with the first date from which the month-end close adds movements."""
    counts = _count_by_fields(
        SourceTables(spark, data_dir).stock_balances, "lfgja", "lfmon"
    )
    return counts.withColumn("open_from", dates.next_period_start("lfgja", "lfmon"))


def price_ex_vat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct list price with its amount excluding VAT."""
    prices = _count_by_fields(SourceTables(spark, data_dir).price_list, "sales_price")
    return prices.withColumn("net_price", money.price_ex_vat("sales_price", 2))


def gross_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct campaign and list price with the prices shown in the sales and stock reports."""
    prices = _count_by_fields(
        SourceTables(spark, data_dir).price_list, "sales_campaign", "sales_price"
    )
    for name, scale in (("in_sales_report", 0), ("in_stock_report", 2)):
        prices = prices.withColumn(
            name, money.gross_price("sales_price", "sales_campaign", scale)
        )
    return prices


def unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit cost for each distinct quantity and value in the stock balances."""
    cost = money.unit_cost(
        numbers.parse_amount("salk3"), numbers.parse_quantity("lbkum")
    )
    return _count_by_fields(
        SourceTables(spark, data_dir).stock_balances, "lbkum", "salk3"
    ).withColumn("unit_cost", cost)


def _count_by_fields(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy(*fields).agg(F.count("*").alias("row_count"))
