"""The weekly sales report: sales and returns per transaction and article, with cost, list price and net price."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import default_if_null
from tillhouse.functions.dates import (
    SLASH_DATE_FORMAT,
    format_date,
    parse_date_key,
    to_date_key,
    week_end,
    week_start,
)
from tillhouse.functions.money import VAT_FACTOR, gross_price
from tillhouse.operators.filters import filter_date_key, filter_not_null
from tillhouse.operators.joins import skew_join
from tillhouse.operators.projections import project_columns
from tillhouse.periods import Period
from tillhouse.plans.billing import billing_costs, join_billed_costs
from tillhouse.plans.catalogue import (
    ARTICLE_COLUMNS,
    BUSINESS_AREA,
    join_store_articles,
    filter_stocked_prices,
)
from tillhouse.plans.discounts import AllocationRules, allocate_discounts
from tillhouse.plans.prices import (
    PRICE_COLUMNS,
    STOCKED_ITEM_KEY,
    get_prices_as_of,
    lookup_effective_prices,
)
from tillhouse.plans.till import negate_if_return, filter_valid_item_lines

_REPORT_DECIMAL_TYPE = "decimal(36,0)"


@dataclass(frozen=True)
class SalesInputs:
    """Input tables for the sales report. The two billing tables contain history rows only."""

    pos_lines: DataFrame
    item_master: DataFrame
    price_list: DataFrame
    stores: DataFrame
    billing_headers: DataFrame
    billing_lines: DataFrame


@dataclass(frozen=True)
class SalesSettings:
    """Country- and brand-specific settings. The defaults produce the standard report."""

    country: str = "Vietnam"
    vat: Decimal = VAT_FACTOR
    business_area: str = BUSINESS_AREA
    allocation: AllocationRules = AllocationRules()


def build_sales_report(
    inputs: SalesInputs, as_of: date, settings: SalesSettings = SalesSettings()
) -> DataFrame:
    """Build last week's report, priced as of its Sunday. Drop lines with no product, location, price or store."""
    week = Period.last_week(as_of)
    net_sales = _compute_net_sales(
        filter_date_key(inputs.pos_lines, "create_date", week), settings
    )
    prices = filter_stocked_prices(
        get_prices_as_of(inputs.price_list, week.last), inputs.item_master
    )
    priced_sales = skew_join(
        net_sales, prices.select(*STOCKED_ITEM_KEY, *PRICE_COLUMNS), STOCKED_ITEM_KEY
    )
    return _build_report(priced_sales, inputs, week, settings).drop("week_start")


def backfill_sales_report(
    inputs: SalesInputs, as_of: date, settings: SalesSettings = SalesSettings()
) -> DataFrame:
    """Backfill the report for all completed weeks in one pass, using point-in-time prices and costs."""
    period = Period.until(Period.last_week(as_of).last)
    lines = filter_date_key(inputs.pos_lines, "create_date", period)
    week_end_key = to_date_key(week_end("day")).alias("sunday")
    prices = lookup_effective_prices(
        filter_valid_item_lines(lines).select(*STOCKED_ITEM_KEY, week_end_key),
        inputs.price_list,
        "sunday",
    )
    prices = filter_stocked_prices(
        prices.where(F.isnotnull("valid_from")), inputs.item_master
    )
    join_keys = [*STOCKED_ITEM_KEY, "sunday"]
    priced_sales = skew_join(
        _compute_net_sales(lines, settings).select("*", week_end_key),
        prices.select(*join_keys, *PRICE_COLUMNS),
        join_keys,
    )
    return _build_report(priced_sales, inputs, period, settings)


def _compute_net_sales(pos_lines: DataFrame, settings: SalesSettings) -> DataFrame:
    discounted_lines = allocate_discounts(pos_lines, settings.allocation, settings.vat)
    # A date key range that crosses a month boundary also includes integers that are not valid dates.
    return filter_not_null(
        discounted_lines.withColumn("day", parse_date_key("create_date")), "day"
    )


def _build_report(
    priced_sales: DataFrame,
    inputs: SalesInputs,
    period: Period,
    settings: SalesSettings,
) -> DataFrame:
    """Build the report, joining descriptions last so only sold items are enriched and earlier shuffles stay narrow."""
    sales_with_costs = join_billed_costs(
        priced_sales,
        billing_costs(inputs.billing_headers, inputs.billing_lines, period),
    )
    enriched_sales = join_store_articles(
        sales_with_costs, inputs.item_master, inputs.stores, settings.business_area
    )
    value_columns = {
        **{column: column for column in ("location", *ARTICLE_COLUMNS)},
        "invoice_quantity": default_if_null(negate_if_return("quantity")).cast(
            _REPORT_DECIMAL_TYPE
        ),
        "unit_cost": "unit_cost",
        "gross_price": gross_price("sales_price", "sales_campaign", 0, settings.vat),
        "net_price": default_if_null("unit_net_price").cast(_REPORT_DECIMAL_TYPE),
    }
    # Constants and date-derived columns do not affect deduplication, so add them after the last shuffle.
    distinct_sales = project_columns(
        enriched_sales, {"day": "day", "tran_no": "invoice_number", **value_columns}
    ).distinct()
    output_columns = {
        "week_start": week_start("day"),
        "country": F.lit(settings.country),
        "date": format_date("day", SLASH_DATE_FORMAT),
        **{column: column for column in value_columns},
        "net_sgd": F.lit(""),
        "tran_no": "tran_no",
        "staff_code": F.lit(""),
    }
    return project_columns(distinct_sales, output_columns)
