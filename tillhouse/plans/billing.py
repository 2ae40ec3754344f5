"""Costs and margins derived from ERP billing documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import clean_code, strip_leading_zeros
from tillhouse.functions.columns import safe_divide
from tillhouse.functions.dates import parse_date_key, parse_dotted_date, week_start
from tillhouse.functions.numbers import MinusSignMode, parse_amount, parse_quantity
from tillhouse.operators.filters import filter_date_range, filter_not_null
from tillhouse.operators.joins import join_anti, skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.periods import Period
from tillhouse.plans.catalogue import get_current_styles

INVOICE_ITEM_KEY = ["invoice_ref", "item_number", "warehouse"]


def is_cancelled() -> Column:
    return F.col("fksto").eqNullSafe("X")


def get_billed_invoices(headers: DataFrame) -> DataFrame:
    """Return the POS invoice reference and billing week of each bill."""
    return headers.select(
        week_start(parse_dotted_date("fkdat")).alias("week_start"),
        F.col("vbeln").alias("bill_number"),
        F.col("xblnr").alias("invoice_ref"),
    )


def get_billed_costs(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each line's cost and pricing week. ``unit_cost`` is the line total, not the cost per unit."""
    return lines.select(
        F.col("vbeln").alias("bill_number"),
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("werks").alias("warehouse"),
        parse_dotted_date("prsdt").alias("pricing_date"),
        parse_amount("wavwr", MinusSignMode.LEADING).alias("unit_cost"),
        *passthrough_cols,
    ).withColumn("week_start", week_start("pricing_date"))


def join_invoice_costs(invoices: DataFrame, costs: DataFrame) -> DataFrame:
    """Join each line's cost to every POS invoice its bill references, if billed and priced in the same week."""
    return skew_join(
        costs, invoices.distinct(), ["bill_number", "week_start"], salted=True
    )


def get_latest_costs(
    invoices: DataFrame, costs: DataFrame, leading_tiebreakers: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest :func:`join_invoice_costs` row per week, POS invoice, item and warehouse."""
    invoice_costs = join_invoice_costs(invoices, costs)
    keys = ["week_start", *INVOICE_ITEM_KEY]
    latest = latest_per_key(
        invoice_costs,
        keys,
        "pricing_date",
        [*leading_tiebreakers, "bill_number", "unit_cost"],
    )
    return latest.select(*keys, "bill_number", "pricing_date", "unit_cost")


def billing_costs(headers: DataFrame, lines: DataFrame, period: Period) -> DataFrame:
    """Return :func:`get_latest_costs` for a period of whole weeks."""
    invoices = get_billed_invoices(filter_date_range(headers, "fkdat", period))
    return get_latest_costs(
        invoices, get_billed_costs(filter_date_range(lines, "prsdt", period))
    )


def join_billed_costs(pos_totals: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join POS totals to the cost billed in the same ``week_start``.

    The POS invoice number is cast to string, never the reverse, since a bill's invoice reference is free text.
    POS rows are aggregated per invoice and item, so there are no hot keys, and the ranked costs are not reshuffled.
    """
    week = week_start(parse_date_key("create_date"))
    keyed = pos_totals.withColumns(
        {"invoice_ref": clean_code("invoice_number"), "week_start": week}
    )
    return skew_join(
        keyed, costs, ["week_start", *INVOICE_ITEM_KEY], "left", splittable=False
    ).drop("invoice_ref")


def style_margins(
    headers: DataFrame, lines: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Compute monthly quantity, revenue, cost and margin per style, net of returns and excluding cancelled bills."""
    sign = F.when(F.col("shkzg") == "X", -1).otherwise(1)
    measures = {
        "quantity": parse_quantity("fkimg"),
        "revenue": parse_amount("netwr"),
        "cost": parse_amount("wavwr"),
    }
    active_lines = join_anti(
        lines, headers.where(is_cancelled()), ["vbeln"], salted=True
    )
    dated_lines = filter_not_null(
        active_lines.withColumn("day", parse_dotted_date("prsdt")), "day"
    )
    by_item = dated_lines.groupBy(
        strip_leading_zeros("matnr").alias("item_number"),
        F.trunc("day", "month").alias("month_start"),
    ).agg(*(F.sum(sign * value).alias(name) for name, value in measures.items()))
    styles = (
        get_current_styles(item_master)
        .groupBy("item_number")
        .agg(F.min("style_code").alias("style_code"))
    )
    return (
        by_item.join(styles, "item_number", "left")
        .groupBy("style_code", "month_start")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("margin", F.col("revenue") - F.col("cost"))
        .withColumn("margin_rate", safe_divide("margin", "revenue"))
    )
