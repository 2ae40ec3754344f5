"""Effective price lookups.

Prices have a start date but no end date. Among those that have started, the lowest campaign code takes priority
regardless of age, with ties broken by recency.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import greatest_first, total
from tillhouse.functions.dates import parse_date_key
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import (
    join_as_of,
    deduplicate_by_priority,
    running_best,
)
from tillhouse.periods import date_key
from tillhouse.plans.till import filter_sales, filter_valid_item_lines

ITEM_KEY = ["company", "item_number"]
STOCKED_ITEM_KEY = ["company", "item_number", "warehouse"]
PRICE_COLUMNS = ["sales_campaign", "sales_price"]

_RECENCY_COLUMNS = ["valid_from", "create_date", "create_time"]


def price_priority() -> list[Column]:
    """Return sort keys that put the highest-priority price first."""
    return [
        F.col("sales_campaign"),
        *map(greatest_first, _RECENCY_COLUMNS),
        F.col("sales_price"),
    ]


def get_price_versions(price_list: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return price versions with a non-null ``valid_from``, on or before ``cutoff`` if one is given."""
    valid_from_filter = (
        F.isnotnull("valid_from")
        if cutoff is None
        else F.col("valid_from") <= date_key(cutoff)
    )
    versions = price_list.where(valid_from_filter).withColumnRenamed(
        "entitycode1", "warehouse"
    )
    return versions.select(
        *STOCKED_ITEM_KEY, "sales_campaign", *_RECENCY_COLUMNS, "sales_price"
    )


def winning_prices(versions: DataFrame) -> DataFrame:
    """Return the highest-priority price version per company, item and warehouse."""
    return deduplicate_by_priority(versions, STOCKED_ITEM_KEY, price_priority())


def get_prices_as_of(price_list: DataFrame, cutoff: date) -> DataFrame:
    """Return the effective price as of ``cutoff`` per company, item and warehouse."""
    return winning_prices(get_price_versions(price_list, cutoff))


def get_best_price_per_item(prices: DataFrame) -> DataFrame:
    """Return the highest-priority price per company and item across all warehouses."""
    return deduplicate_by_priority(prices, ITEM_KEY, [*price_priority(), "warehouse"])


def lookup_effective_prices(
    lookup_keys: DataFrame, price_list: DataFrame, cutoff_col: str
) -> DataFrame:
    """Look up the effective price for each distinct company, item, warehouse and date key in ``lookup_keys``."""
    versions = filter_not_null(get_price_versions(price_list), *STOCKED_ITEM_KEY)
    return join_as_of(
        lookup_keys,
        versions,
        STOCKED_ITEM_KEY,
        cutoff_col,
        "valid_from",
        price_priority(),
    )


def join_prices_with_fallback(
    items: DataFrame, prices: DataFrame, *, single_fallback: bool = False
) -> DataFrame:
    """Join prices by warehouse, falling back to other warehouses for campaign and price independently.

    An item with no price in its own warehouse yields one row per distinct fallback price, unless ``single_fallback``
    limits it to the highest-priority one. ``price_source`` records where the price came from.
    """
    prices = filter_not_null(prices, *ITEM_KEY)
    fallback_prices = (
        (get_best_price_per_item(prices) if single_fallback else prices)
        .select(*ITEM_KEY, *PRICE_COLUMNS)
        .distinct()
    )
    fallback_prices = fallback_prices.toDF(
        *ITEM_KEY, "other_campaign", "other_price"
    ).withColumn("lacking", F.lit(True))
    # A null-safe join adds no implicit not-null filter to the prices, so both branches reuse the same shuffle.
    priced_items = skew_join(
        items,
        prices.select(*STOCKED_ITEM_KEY, *PRICE_COLUMNS),
        STOCKED_ITEM_KEY,
        "left",
        null_safe=True,
    )
    priced_items = priced_items.withColumn(
        "lacking", F.isnull("sales_campaign") | F.isnull("sales_price")
    )
    price_source = (
        F.when(F.isnotnull("sales_price"), "own")
        .when(F.isnotnull("other_price"), "fallback")
        .otherwise("none")
    )
    return skew_join(
        priced_items, fallback_prices, [*ITEM_KEY, "lacking"], "left"
    ).select(
        *items.columns,
        F.coalesce("sales_campaign", "other_campaign").alias("sales_campaign"),
        F.coalesce("sales_price", "other_price").alias("sales_price"),
        price_source.alias("price_source"),
    )


def join_price_at_sale_date(pos_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Aggregate daily sales per item and warehouse, and join the list price effective on the sale date."""
    daily_sales = (
        filter_valid_item_lines(filter_sales(pos_lines))
        .groupBy(*STOCKED_ITEM_KEY, "create_date")
        .agg(
            total("invoice_quantity").alias("quantity"),
            total("local_amount").alias("amount"),
        )
        .withColumnRenamed("create_date", "sale_key")
    )
    sale_date = parse_date_key("sale_key").alias("sale_date")
    return lookup_effective_prices(daily_sales, price_list, "sale_key").select(
        *STOCKED_ITEM_KEY,
        sale_date,
        "quantity",
        "amount",
        "sales_campaign",
        "valid_from",
        "sales_price",
    )


def price_timeline(price_list: DataFrame) -> DataFrame:
    """Build contiguous ``[from_key, until_key)`` intervals over which the effective price is unchanged."""
    effective_prices = running_best(
        get_price_versions(price_list), STOCKED_ITEM_KEY, "valid_from", price_priority()
    )
    window = Window.partitionBy(*STOCKED_ITEM_KEY).orderBy("moment")
    price = F.struct("best.sales_campaign", "best.sales_price")
    changes = effective_prices.withColumn(
        "changed", ~price.eqNullSafe(F.lag(price).over(window))
    ).where("changed")
    return changes.select(
        *STOCKED_ITEM_KEY,
        F.col("moment").alias("from_key"),
        F.lead("moment").over(window).alias("until_key"),
        "best.sales_campaign",
        "best.sales_price",
    )
