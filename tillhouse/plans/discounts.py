"""Pro rata allocation of invoice discounts to items by amount."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import MONEY_TYPE, default_if_null, safe_divide, total
from tillhouse.functions.money import VAT_FACTOR
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import skew_join
from tillhouse.plans.till import (
    INVOICE_KEY,
    filter_complete_lines,
    filter_pos_lines,
    invoice_totals,
    is_discount,
    is_item,
)
from tillhouse.storage.workspace import materialize

_INVOICE_NUMBER_KEY = [column for column in INVOICE_KEY if column != "warehouse"]
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class AllocationRules:
    """Discount allocation options. The defaults match the existing report; each flag disables one of its quirks.

    ``total_per_warehouse``: keep totals separate for warehouses that use the same invoice number on the same day.
    ``sum_discounts``: sum an invoice's discounts instead of duplicating its items for each discount.
    ``weighted``: compute an item's unit price as amount / quantity instead of summing its lines' unit prices.
    """

    total_per_warehouse: bool = False
    sum_discounts: bool = False
    weighted: bool = False


def aggregate_invoice_items(
    pos_lines: DataFrame, *, weighted: bool = False
) -> DataFrame:
    """Return the ``quantity`` and pre-discount, tax-inclusive ``unit_price`` per invoice and item."""
    return _select_items(_aggregate_lines(pos_lines), weighted)


def join_discount_lines(
    items: DataFrame, pos_lines: DataFrame, *, summed: bool = False
) -> DataFrame:
    """Left join items to each distinct ``discount`` on their invoice, with its count as ``equal_discounts``."""
    return _with_discounts(items, _aggregate_lines(pos_lines), summed)


def join_invoice_total(
    items: DataFrame, pos_lines: DataFrame, *, per_warehouse: bool = False
) -> DataFrame:
    """Join items to each distinct ``invoice_total`` for their invoice number, with its count as ``equal_totals``."""
    return _with_totals(items, _aggregate_lines(pos_lines), per_warehouse)


def allocate_discounts(
    pos_lines: DataFrame,
    rules: AllocationRules = AllocationRules(),
    vat: Decimal = VAT_FACTOR,
) -> DataFrame:
    """Compute quantity and net unit price excluding tax per invoice, item, invoice total and discount.

    By default every item line counts once for each discount line on its invoice and each total for its invoice
    number. To avoid that join fan-out, duplicates are counted and the item's sums are multiplied by the count.
    """
    line_sums = materialize(_aggregate_lines(pos_lines), "line-sums")
    items = _with_discounts(
        _select_items(line_sums, rules.weighted), line_sums, rules.sum_discounts
    )
    items = _with_totals(items, line_sums, rules.total_per_warehouse)
    multiplier = F.col("equal_totals") * default_if_null("equal_discounts", 1)
    paid_ratio = safe_divide(
        F.col("invoice_total") - default_if_null("discount"), "invoice_total"
    )
    net_price = (
        F.col("unit_price")
        * (1 if rules.weighted else multiplier)
        * paid_ratio
        / float(vat)
    )
    return items.select(
        *INVOICE_KEY,
        "item_number",
        "invoice_total",
        "discount",
        (F.col("quantity") * multiplier).cast(MONEY_TYPE).alias("quantity"),
        F.round(net_price, _DECIMAL_PLACES).alias("unit_net_price"),
    )


def unpriceable_lines(pos_lines: DataFrame) -> DataFrame:
    """Return item lines that add nothing to a unit price, with ``problem`` as ``zero_quantity`` or ``zero_total``."""
    lines = _filter_lines_with_invoice_key(pos_lines)
    # Materialize the few zero-total invoices so Spark knows it can broadcast them instead of shuffling every line.
    zero_totals = materialize(
        _compute_invoice_totals(lines).where(F.col("invoice_total") == 0), "zero-totals"
    )
    problem = F.when(F.col("invoice_quantity") == 0, "zero_quantity").when(
        F.isnotnull("invoice_total"), "zero_total"
    )
    joined = skew_join(
        lines.where(is_item()),
        zero_totals,
        INVOICE_KEY,
        "left",
        null_safe=True,
        salted=True,
    )
    return filter_not_null(joined.withColumn("problem", problem), "problem").select(
        *pos_lines.columns, "problem"
    )


def allocate_discounts_corrected(
    pos_lines: DataFrame, vat: Decimal = VAT_FACTOR
) -> DataFrame:
    """Return one row per invoice and item with its ``discount_share``; an invoice's shares sum to its discount."""
    lines = filter_complete_lines(pos_lines)
    items = (
        lines.where(is_item())
        .groupBy(*INVOICE_KEY, "item_number")
        .agg(
            total("invoice_quantity").alias("quantity"),
            total("local_amount").alias("amount"),
        )
    )
    discount_share = F.col("amount").cast("double") * safe_divide("discount", "total")
    net_price = (
        safe_divide("amount", "quantity")
        * safe_divide(F.col("total") - F.col("discount"), "total")
        / float(vat)
    )
    return skew_join(items, invoice_totals(lines), INVOICE_KEY).select(
        *items.columns,
        F.round(discount_share, _DECIMAL_PLACES).alias("discount_share"),
        F.round(net_price, _DECIMAL_PLACES).alias("unit_net_price"),
    )


def _filter_lines_with_invoice_key(pos_lines: DataFrame) -> DataFrame:
    return filter_not_null(filter_pos_lines(pos_lines), *_INVOICE_NUMBER_KEY)


def _aggregate_lines(pos_lines: DataFrame) -> DataFrame:
    """Aggregate all allocation inputs in a single scan, to one row per invoice and item or distinct ``discount``."""
    amount = F.col("local_amount")
    quantity = F.col("invoice_quantity")
    item = F.when(is_item(), F.col("item_number"))
    discount = F.when(is_discount(), amount)
    return (
        _filter_lines_with_invoice_key(pos_lines)
        .groupBy(
            *INVOICE_KEY,
            "invoice_type",
            item.alias("item_number"),
            discount.alias("discount"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum(quantity).alias("quantity"),
            F.sum(amount).alias("local_amount"),
            F.sum(F.try_divide(amount, quantity)).cast("double").alias("unit_prices"),
        )
    )


def _select_items(line_sums: DataFrame, weighted: bool) -> DataFrame:
    price = (
        F.try_divide("local_amount", "quantity").cast("double")
        if weighted
        else F.col("unit_prices")
    )
    quantity = F.col("quantity").cast(MONEY_TYPE)
    return line_sums.where(is_item()).select(
        *INVOICE_KEY, "item_number", quantity, price.alias("unit_price")
    )


def _with_discounts(items: DataFrame, line_sums: DataFrame, summed: bool) -> DataFrame:
    discounts = line_sums.where(is_discount())
    if summed:
        line_count = F.lit(1).cast("bigint").alias("lines")
        discounts = discounts.groupBy(*INVOICE_KEY).agg(
            F.sum("local_amount").alias("discount"), line_count
        )
    discount_counts = discounts.select(
        *INVOICE_KEY, "discount", F.col("lines").alias("equal_discounts")
    )
    return skew_join(items, discount_counts, INVOICE_KEY, "left")


def _with_totals(
    items: DataFrame, line_sums: DataFrame, per_warehouse: bool
) -> DataFrame:
    join_keys = INVOICE_KEY if per_warehouse else _INVOICE_NUMBER_KEY
    totals = _compute_invoice_totals(line_sums).groupBy(*join_keys, "invoice_total")
    return skew_join(items, totals.agg(F.count("*").alias("equal_totals")), join_keys)


def _compute_invoice_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(is_item())
        .groupBy(*INVOICE_KEY)
        .agg(total("local_amount").alias("invoice_total"))
    )
