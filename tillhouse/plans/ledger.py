"""Stock ledger: the latest balance of each item and warehouse, rolled forward through subsequent movements.

Lines are aggregated by day or month before sorting, so even the busiest item's window partition has at most one row
per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import (
    INTEGER_DECIMAL_TYPE,
    default_if_null,
    safe_divide,
    total,
)
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import latest_per_key, cumulative_window
from tillhouse.periods import Period
from tillhouse.plans.balances import aggregate_balances_by_period
from tillhouse.plans.movements import posting_date, signed_quantity, signed_value
from tillhouse.plans.stock import POSITION_KEY, filter_positive_stock

# Inclusive upper bounds, in days, of the first two ageing buckets.
_FRESH_DAYS, _SEASON_DAYS = 14, 45


def get_opening_balances(balances: DataFrame) -> DataFrame:
    """Return each position's balance for its latest period, with the period end date as ``opened``."""
    return latest_per_key(
        aggregate_balances_by_period(balances), POSITION_KEY, "period_start", []
    ).select(
        *POSITION_KEY,
        F.last_day("period_start").alias("opened"),
        F.col("quantity").alias("opening_quantity"),
        F.col("value").alias("opening_value"),
    )


def daily_stock_ledger(balances: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Compute inflow, outflow and closing stock for each day with movements before ``as_of``."""
    running_window = cumulative_window(POSITION_KEY, "posting_date")
    return _aggregate_daily_movements(
        get_opening_balances(balances), lines, as_of
    ).select(
        *POSITION_KEY,
        "posting_date",
        "quantity_in",
        "quantity_out",
        (F.col("opening_quantity") + F.sum("net_quantity").over(running_window)).alias(
            "closing_quantity"
        ),
        (F.col("opening_value") + F.sum("net_value").over(running_window)).alias(
            "closing_value"
        ),
    )


def compute_month_end_balances(
    balances: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute month-end stock from each position's opening to last month, including months without movements."""
    last_month = F.lit(Period.last_month(as_of).first)
    first_month = F.trunc("opened", "month")
    month_spine = get_opening_balances(balances).where(first_month <= last_month)
    month_spine = month_spine.withColumn(
        "month",
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
    )
    monthly_movements = (
        _parse_signed_lines(lines)
        .groupBy(*POSITION_KEY, F.trunc("posting_date", "month").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("value").alias("value"),
        )
    )

    def zero_unless_after_opening(measure: str) -> Column:
        return default_if_null(F.when(F.col("month") > F.col("opened"), F.col(measure)))

    running_window = cumulative_window(POSITION_KEY, "month")
    return month_spine.join(monthly_movements, [*POSITION_KEY, "month"], "left").select(
        *POSITION_KEY,
        F.last_day("month").alias("month_end"),
        zero_unless_after_opening("lines").alias("line_count"),
        (
            F.col("opening_quantity")
            + F.sum(zero_unless_after_opening("quantity")).over(running_window)
        ).alias("quantity"),
        (
            F.col("opening_value")
            + F.sum(zero_unless_after_opening("value")).over(running_window)
        ).alias("stock_value"),
    )


def find_stockout_periods(ledger: DataFrame, as_of: date) -> DataFrame:
    """Find out-of-stock periods in a daily ledger. Days with the same next restock date form one period."""
    in_stock = F.col("closing_quantity") > 0
    restock_date = F.min(F.when(in_stock, F.col("posting_date"))).over(
        cumulative_window(POSITION_KEY, F.desc("posting_date"))
    )
    stockouts = (
        ledger.withColumn("restocked_date", restock_date)
        .where(~in_stock)
        .groupBy(*POSITION_KEY, "restocked_date")
        .agg(
            F.min("posting_date").alias("start_date"),
            F.min("closing_quantity").alias("lowest_quantity"),
        )
    )
    stockout_days = F.datediff(
        F.coalesce("restocked_date", F.lit(as_of)), "start_date"
    ).alias("days_out")
    return stockouts.select(
        *POSITION_KEY, "start_date", "restocked_date", stockout_days, "lowest_quantity"
    )


def stock_ageing(balances: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Split stock on hand into ageing buckets. Assumes FIFO, so remaining stock comes from the latest inflows."""
    opening_balances = get_opening_balances(balances)
    age = F.datediff(F.lit(as_of), "posting_date")
    changes = union_by_name(
        _aggregate_daily_movements(opening_balances, lines, as_of).select(
            *POSITION_KEY, "net_quantity", "quantity_in", age.alias("age")
        ),
        opening_balances.select(
            *POSITION_KEY, F.col("opening_quantity").alias("net_quantity")
        ),
    )
    on_hand = F.sum("net_quantity")

    def sum_remaining_inflow(condition: Column) -> Column:
        return F.least(
            on_hand,
            total(F.when(condition, F.col("quantity_in")), INTEGER_DECIMAL_TYPE),
        )

    fresh_quantity = sum_remaining_inflow(F.col("age") <= _FRESH_DAYS)
    season_quantity = sum_remaining_inflow(F.col("age") <= _SEASON_DAYS)
    received_quantity = sum_remaining_inflow(F.isnotnull("age"))
    age_buckets = changes.groupBy(*POSITION_KEY).agg(
        on_hand.alias("on_hand"),
        fresh_quantity.alias("age_to_14"),
        (season_quantity - fresh_quantity).alias("age_15_to_45"),
        (received_quantity - season_quantity).alias("age_over_45"),
        (on_hand - received_quantity).alias("from_opening"),
    )
    return filter_positive_stock(age_buckets, "on_hand")


def moving_average_cost(
    balances: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute each position's closing unit cost and cost of goods issued, averaging in receipts daily.

    Each day's cost depends on the previous day's, so daily totals are folded in date order in a single expression.
    """
    movements = _aggregate_daily_movements(get_opening_balances(balances), lines, as_of)
    closing_quantity = F.col("opening_quantity") + F.sum("net_quantity").over(
        cumulative_window(POSITION_KEY, "posting_date")
    )
    daily_stock = movements.withColumn(
        "held", F.greatest(closing_quantity - F.col("net_quantity"), F.lit(0))
    )
    measures = (
        F.col(name).cast("double").alias(name)
        for name in ("held", "quantity_in", "value_in", "quantity_out")
    )
    positions = daily_stock.groupBy(
        *POSITION_KEY, "opening_quantity", "opening_value"
    ).agg(
        F.sum("net_quantity").alias("net_quantity"),
        F.sort_array(F.collect_list(F.struct("posting_date", *measures))).alias("days"),
    )

    def update_costs(acc: Column, day: Column) -> Column:
        average_cost = F.try_divide(
            day["held"] * acc["unit_cost"] + day["value_in"],
            day["held"] + day["quantity_in"],
        )
        unit_cost = F.when(day["quantity_in"] > 0, average_cost).otherwise(
            acc["unit_cost"]
        )
        return F.struct(
            unit_cost.alias("unit_cost"),
            (acc["issue_cost"] + day["quantity_out"] * unit_cost).alias("issue_cost"),
        )

    opening_cost = F.when(
        F.col("opening_quantity") > 0,
        F.abs(safe_divide("opening_value", "opening_quantity")),
    )
    initial_costs = F.struct(
        opening_cost.otherwise(0.0).alias("unit_cost"), F.lit(0.0).alias("issue_cost")
    )
    return positions.withColumn(
        "costs", F.aggregate("days", initial_costs, update_costs)
    ).select(
        *POSITION_KEY,
        (F.col("opening_quantity") + F.col("net_quantity")).alias("closing_quantity"),
        "costs.*",
    )


def _parse_signed_lines(lines: DataFrame) -> DataFrame:
    return filter_not_null(lines, "matnr", "werks").select(
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("werks").alias("warehouse"),
        posting_date().alias("posting_date"),
        signed_quantity().alias("quantity"),
        signed_value().alias("value"),
    )


def _aggregate_daily_movements(
    opening_balances: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Sum movements per position and day after its opening. A missing opening balance is 0, with no start date."""
    is_inflow = F.col("quantity") > 0
    daily_movements = (
        _parse_signed_lines(lines)
        .groupBy(*POSITION_KEY, "posting_date")
        .agg(
            total(F.when(is_inflow, F.col("quantity")), INTEGER_DECIMAL_TYPE).alias(
                "quantity_in"
            ),
            total(F.when(is_inflow, F.abs("value")), INTEGER_DECIMAL_TYPE).alias(
                "value_in"
            ),
            F.sum("quantity").alias("net_quantity"),
            F.sum("value").alias("net_value"),
        )
    )
    is_after_opening = F.isnull("opened") | (F.col("posting_date") > F.col("opened"))
    return (
        daily_movements.join(opening_balances, POSITION_KEY, "left")
        .where(is_after_opening & (F.col("posting_date") < as_of))
        .withColumns(
            {
                name: default_if_null(name)
                for name in ("opening_quantity", "opening_value")
            }
        )
        .withColumn("quantity_out", F.col("quantity_in") - F.col("net_quantity"))
    )
