"""Entry points for product, barcode, material and price master data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import Period
from tillhouse.plans import catalogue, lineage, prices
from tillhouse.plans.loads import build_history_from_extracts
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.schemas import MATERIALS
from tillhouse.sources.tables import SourceTables


def effective_prices(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the effective price per company, item and warehouse.

    A campaign price takes precedence over a newer regular price.
    """
    return prices.get_prices_as_of(SourceTables(spark, data_dir).price_list, as_of)


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest style, colour, size and barcode for each item in reporting scope."""
    return catalogue.get_current_products(SourceTables(spark, data_dir).item_master)


def store_catalogue(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the priced items for each active store as of the previous Sunday."""
    tables = SourceTables(spark, data_dir)
    return catalogue.build_store_catalogue(
        tables.item_master,
        tables.price_list,
        tables.stores,
        Period.last_week(as_of).last,
    )


def single_fallback_prices(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one price per item location, falling back to the item's top-ranked price across warehouses."""
    tables = SourceTables(spark, data_dir)
    as_of_prices = prices.get_prices_as_of(tables.price_list, as_of)
    return prices.join_prices_with_fallback(
        catalogue.get_item_locations(tables.item_master),
        as_of_prices,
        single_fallback=True,
    )


def price_at_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily item sales to the list price effective on the sale date."""
    tables = SourceTables(spark, data_dir)
    return prices.join_price_at_sale_date(tables.pos_lines, tables.price_list)


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert open-ended price versions into contiguous effective price intervals."""
    return prices.price_timeline(SourceTables(spark, data_dir).price_list)


def material_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each material to its origin so that a successor's sales include those of its predecessors."""
    tables = SourceTables(spark, data_dir)
    return lineage.trace_material_succession(
        build_history_from_extracts(tables.extract_lines, MATERIALS), tables.pos_lines
    )


def barcode_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that share barcodes and are therefore ambiguous when scanned."""
    return lineage.group_items_by_shared_barcode(
        SourceTables(spark, data_dir).item_master
    )
