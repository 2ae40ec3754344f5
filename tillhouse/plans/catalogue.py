"""POS master data: products, barcodes and the warehouses that stock them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.codes import clean_code
from tillhouse.operators.filters import filter_in_scope, filter_not_null
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.prices import (
    ITEM_KEY,
    PRICE_COLUMNS,
    STOCKED_ITEM_KEY,
    get_prices_as_of,
)
from tillhouse.plans.stores import join_store_contains

# Only products in this business area are reported.
BUSINESS_AREA = "10"

ARTICLE_COLUMNS = ["style_code", "color", "size", "barcode"]


def filter_product_records(
    item_master: DataFrame, business_area: str = BUSINESS_AREA
) -> DataFrame:
    return filter_in_scope(
        filter_in_scope(item_master, "record_type", "product"),
        "business_area",
        business_area,
    )


def filter_barcode_records(item_master: DataFrame) -> DataFrame:
    return filter_in_scope(item_master, "record_type", "barcode")


def get_item_locations(item_master: DataFrame) -> DataFrame:
    """Return the distinct (company, item, warehouse) keys of location records, excluding keys with a null."""
    locations = filter_in_scope(item_master, "record_type", "location")
    return (
        filter_not_null(locations, *STOCKED_ITEM_KEY)
        .select(*STOCKED_ITEM_KEY)
        .distinct()
    )


def get_current_barcodes(item_master: DataFrame) -> DataFrame:
    latest = latest_per_key(
        filter_barcode_records(item_master), ITEM_KEY, "create_date", ["alias_number"]
    )
    return latest.select(*ITEM_KEY, "alias_number").toDF(*ITEM_KEY, "barcode")


def get_current_styles(
    item_master: DataFrame, business_area: str = BUSINESS_AREA
) -> DataFrame:
    """Return the style, colour and size from each item's latest product record in the business area."""
    style_columns = ["specification1", "dimension_x", "dimension_y"]
    latest = latest_per_key(
        filter_product_records(item_master, business_area),
        ITEM_KEY,
        "create_date",
        style_columns,
    )
    return latest.select(*ITEM_KEY, *style_columns).toDF(
        *ITEM_KEY, "style_code", "color", "size"
    )


def get_current_products(
    item_master: DataFrame, business_area: str = BUSINESS_AREA
) -> DataFrame:
    """Left join :func:`get_current_styles` to each item's latest barcode."""
    return get_current_styles(item_master, business_area).join(
        get_current_barcodes(item_master), ITEM_KEY, "left"
    )


def with_style(df: DataFrame, item_master: DataFrame) -> DataFrame:
    """Add ``style_code`` by company and item, dropping rows that have no style."""
    styles = filter_not_null(get_current_styles(item_master), "style_code").select(
        *ITEM_KEY, "style_code"
    )
    return skew_join(df, styles, ITEM_KEY, salted=True)


def filter_stocked_prices(prices: DataFrame, item_master: DataFrame) -> DataFrame:
    """Keep the effective prices whose warehouse stocks the item."""
    return prices.join(get_item_locations(item_master), STOCKED_ITEM_KEY, "left_semi")


def join_store_articles(
    df: DataFrame,
    item_master: DataFrame,
    stores: DataFrame,
    business_area: str = BUSINESS_AREA,
) -> DataFrame:
    """Inner join rows to in-scope product attributes and to each store of their warehouse, added as ``location``."""
    with_products = skew_join(
        df, get_current_products(item_master, business_area), ITEM_KEY
    )
    with_stores = join_store_contains(with_products, stores).withColumn(
        "location", clean_code("store_name")
    )
    return with_stores.drop("store_code", "store_name")


def build_store_catalogue(
    item_master: DataFrame,
    price_list: DataFrame,
    stores: DataFrame,
    cutoff: date,
    business_area: str = BUSINESS_AREA,
) -> DataFrame:
    """Return each active store's articles with the prices effective at ``cutoff``."""
    stocked_prices = filter_stocked_prices(
        get_prices_as_of(price_list, cutoff), item_master
    )
    articles = join_store_articles(stocked_prices, item_master, stores, business_area)
    return articles.select(
        *STOCKED_ITEM_KEY, "location", *ARTICLE_COLUMNS, *PRICE_COLUMNS
    )
