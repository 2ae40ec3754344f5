"""Stock on hand: the working balance plus this month's movements up to last Sunday."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import default_if_null, safe_divide, total
from tillhouse.functions.dates import SLASH_DATE_FORMAT, format_date
from tillhouse.functions.money import VAT_FACTOR, gross_price, price_ex_vat, unit_cost
from tillhouse.functions.numbers import MinusSignMode, parse_amount, parse_quantity
from tillhouse.operators.filters import (
    filter_date_key,
    filter_date_range,
    filter_not_null,
)
from tillhouse.operators.joins import join_on_key_spine, skew_join, union_by_name
from tillhouse.operators.projections import project_columns
from tillhouse.periods import Period
from tillhouse.plans.catalogue import BUSINESS_AREA, get_current_products
from tillhouse.plans.movements import filter_movements, net_movements
from tillhouse.plans.prices import get_prices_as_of, join_prices_with_fallback
from tillhouse.plans.stores import (
    get_active_stores,
    filter_by_active_stores,
    join_store_exact,
)
from tillhouse.plans.till import negate_if_return, filter_valid_item_lines

POSITION_KEY = ["item_number", "warehouse"]


@dataclass(frozen=True)
class StockInputs:
    """The tables behind the report. ``movement_lines`` holds history rows only."""

    movement_lines: DataFrame
    stock_balances: DataFrame
    stores: DataFrame
    item_master: DataFrame
    price_list: DataFrame


@dataclass(frozen=True)
class StockSettings:
    """``moved_in`` overrides the days whose movements count; ``exclude_prefix`` leaves out a range of documents."""

    country: str = "Vietnam"
    vat: Decimal = VAT_FACTOR
    business_area: str = BUSINESS_AREA
    single_fallback: bool = False
    exclude_prefix: str | None = None
    moved_in: Period | None = None

    def period(self, as_of: date) -> Period:
        return self.moved_in or Period.reporting_month(as_of)


def join_openings_and_movements(
    lines: DataFrame,
    balances: DataFrame,
    stores: DataFrame,
    period: Period,
    exclude_prefix: str | None = None,
) -> DataFrame:
    """Each opening beside each of the period's moved totals for its item and warehouse; either may be missing.

    Every balance row is an opening, whatever its period. Movements are totalled per raw material number and store,
    so a store that is listed twice doubles them.
    """
    return join_on_key_spine(
        _parse_opening_balances(balances),
        _aggregate_movements(lines, stores, period, exclude_prefix),
        POSITION_KEY,
    )


def compute_stock_positions(
    lines: DataFrame,
    balances: DataFrame,
    stores: DataFrame,
    period: Period,
    exclude_prefix: str | None = None,
) -> DataFrame:
    """The distinct positive positions per item, warehouse and store, with their weighted average cost."""
    openings = _parse_opening_balances(balances).distinct()
    moved = _aggregate_movements(lines, stores, period, exclude_prefix)
    combined = join_on_key_spine(openings, moved, POSITION_KEY).select(
        *POSITION_KEY,
        (default_if_null("opening_quantity") + default_if_null("moved_quantity")).alias(
            "on_hand_qty"
        ),
        (default_if_null("opening_value") + default_if_null("moved_value")).alias(
            "value"
        ),
    )
    positions = join_store_exact(filter_positive_stock(combined), stores)
    cost = unit_cost("value", "on_hand_qty").alias("unit_landed_cost")
    return positions.select(*POSITION_KEY, "store_name", "on_hand_qty", cost).distinct()


def filter_positive_stock(
    positions: DataFrame, quantity: str = "on_hand_qty"
) -> DataFrame:
    return positions.where(F.col(quantity) > 0)


def build_stock_on_hand_report(
    inputs: StockInputs, as_of: date, settings: StockSettings = StockSettings()
) -> DataFrame:
    """Stock per store and article with landed cost and today's prices, once per company that lists the item."""
    positions = compute_stock_positions(
        inputs.movement_lines,
        inputs.stock_balances,
        inputs.stores,
        settings.period(as_of),
        settings.exclude_prefix,
    )
    articles = skew_join(
        positions,
        get_current_products(inputs.item_master, settings.business_area),
        ["item_number"],
    )
    prices = get_prices_as_of(inputs.price_list, as_of)
    layout = {
        "country": F.lit(settings.country),
        "date": format_date(F.lit(as_of), SLASH_DATE_FORMAT),
        "store_name": "store_name",
        "article_no": "style_code",
        "barcode": "barcode",
        "batch": F.lit(""),
        "on_hand_qty": F.col("on_hand_qty").cast("decimal(36,2)"),
        "unit_landed_cost": "unit_landed_cost",
        "unit_gross_price": gross_price(
            "sales_price", "sales_campaign", 2, settings.vat
        ),
        "unit_net_price": price_ex_vat("sales_price", 2, settings.vat),
    }
    priced = join_prices_with_fallback(
        articles, prices, single_fallback=settings.single_fallback
    )
    return project_columns(priced, layout).distinct()


def compute_weeks_of_cover(
    positions: DataFrame,
    pos_lines: DataFrame,
    stores: DataFrame,
    as_of: date,
    weeks: int = 4,
) -> DataFrame:
    """How many weeks each position lasts at the rate of the last full ``weeks``, and its sell-through."""
    sunday = Period.last_week(as_of).last
    recent = filter_date_key(
        pos_lines, "create_date", Period(sunday - timedelta(days=7 * weeks - 1), sunday)
    )
    sales = filter_valid_item_lines(recent).select(
        *POSITION_KEY, negate_if_return("invoice_quantity").alias("sold")
    )
    selling = F.col("sold") > 0
    return (
        union_by_name(
            positions.select(*POSITION_KEY, "on_hand_qty"),
            filter_by_active_stores(sales, stores),
        )
        .groupBy(*POSITION_KEY)
        .agg(
            default_if_null(F.max("on_hand_qty")).alias("on_hand"),
            total("sold").alias("sold"),
        )
        .withColumn(
            "cover_weeks", F.when(selling, weeks * safe_divide("on_hand", "sold"))
        )
        .withColumn(
            "sell_through",
            F.when(selling, safe_divide("sold", F.col("sold") + F.col("on_hand"))),
        )
    )


def _aggregate_movements(
    lines: DataFrame, stores: DataFrame, period: Period, exclude_prefix: str | None
) -> DataFrame:
    counted = filter_date_range(
        filter_movements(lines, exclude_prefix), "hsdat", period
    )
    totals = net_movements(
        filter_not_null(counted, "matnr"),
        ["matnr", "werks"],
        quantity_minus=MinusSignMode.LEADING,
        value_minus=MinusSignMode.IGNORED,
    )
    listings = (
        get_active_stores(stores)
        .groupBy(F.col("store_code").alias("werks"), "store_name")
        .count()
    )
    moved = skew_join(totals, listings, ["werks"]).select(
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("werks").alias("warehouse"),
        (F.col("net_quantity") * F.col("count")).alias("moved_quantity"),
        (F.col("net_value") * F.col("count")).alias("moved_value"),
    )
    # One of the two joins that use these rows implies this filter. With it in both, they share one computation.
    return filter_not_null(moved, *POSITION_KEY)


def _parse_opening_balances(balances: DataFrame) -> DataFrame:
    return filter_not_null(balances, "matnr", "bwkey").select(
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("bwkey").alias("warehouse"),
        parse_quantity("lbkum").alias("opening_quantity"),
        parse_amount("salk3").alias("opening_value"),
    )
