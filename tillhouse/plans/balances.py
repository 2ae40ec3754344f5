"""Restate the working month-end stock balances for back-dated movements, and roll them forward.

Balances keep the ERP's all-string schema and are keyed by the raw material number, padding included.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import INTEGER_DECIMAL_TYPE, default_if_null
from tillhouse.functions.dates import next_period_start, period_start
from tillhouse.functions.numbers import (
    MinusSignMode,
    has_non_leading_minus,
    is_malformed_amount,
    is_malformed_quantity,
    parse_amount,
    parse_quantity,
)
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.merge import update_from, upsert
from tillhouse.periods import Period
from tillhouse.plans.movements import (
    has_unparseable_number,
    last_movement_date,
    net_movements,
    posting_date,
)
from tillhouse.plans.stores import join_store_exact
from tillhouse.schemas import MOVEMENT_LINES

BALANCE_KEY = ["matnr", "bwkey"]


@dataclass(frozen=True)
class RestatementRules:
    """Options for applying back-dated movements to a balance. The defaults preserve the existing behaviour.

    ``accumulate``: add the batch's totals to the balance instead of overwriting it.
    ``include_month_end``: include movements posted on the last day of last month.
    ``dedupe``: deduplicate identical lines, consistent with the movement history.
    """

    accumulate: bool = False
    include_month_end: bool = False
    dedupe: bool = False

    def line_fields(self) -> list[str]:
        """Return the dated-line columns that restatement reads. Deduplication requires every column."""
        if self.dedupe:
            return MOVEMENT_LINES.columns
        return [
            "matnr",
            "werks",
            "mblnr",
            "mjahr",
            "zeile",
            "hsdat",
            "xauto",
            "shkzg",
            "menge",
            "dmbtr",
        ]


ACCUMULATING_RULES = RestatementRules(
    accumulate=True, include_month_end=True, dedupe=True
)


def filter_closed_period(
    lines: DataFrame, as_of: date, *, include_month_end: bool = False
) -> DataFrame:
    """Keep manually entered lines posted before last month's final day, or also on it if ``include_month_end``."""
    month_end = Period.last_month(as_of).last
    is_back_dated = (
        posting_date() <= month_end if include_month_end else posting_date() < month_end
    )
    return lines.where(F.isnull("xauto") & is_back_dated)


def restate_balances(
    balances: DataFrame,
    dated_lines: DataFrame,
    as_of: date,
    rules: RestatementRules = RestatementRules(),
) -> DataFrame:
    """Upsert the totals of a batch's back-dated lines into the balances.

    Matched keys have their period set to last month; new keys are inserted with the month of their latest movement.
    When overwriting, each of a key's balance rows gets the totals multiplied by that key's balance row count.
    """
    lines = filter_closed_period(
        dated_lines, as_of, include_month_end=rules.include_month_end
    )
    if rules.dedupe:
        lines = lines.select(*MOVEMENT_LINES.columns).distinct()
    totals = net_movements(
        _with_balance_key_and_date(lines),
        BALANCE_KEY,
        last_movement_date(),
        quantity_minus=(
            MinusSignMode.ANYWHERE
            if rules.accumulate
            else MinusSignMode.LEADING_IGNORED
        ),
    )
    quantity = F.col("net_quantity")
    value = F.col("net_value")
    if rules.accumulate:
        restated = parse_quantity("lbkum") + quantity, parse_amount("salk3") + value
    else:
        totals = totals.join(
            balances.groupBy(*BALANCE_KEY).count(), BALANCE_KEY, "left"
        )
        restated = quantity * default_if_null("count"), value * default_if_null("count")
    return upsert(
        balances,
        totals,
        BALANCE_KEY,
        on_match=_format_balance_fields(
            *restated, F.lit(Period.last_month(as_of).last)
        ),
        on_insert=_format_balance_fields(quantity, value, F.col("last_movement")),
    )


def find_unparseable_in_restatement(
    dated_lines: DataFrame, as_of: date, rules: RestatementRules = RestatementRules()
) -> DataFrame:
    """Return back-dated lines with an unparseable number, which the restatement treats as 0."""
    lines = filter_closed_period(
        dated_lines, as_of, include_month_end=rules.include_month_end
    )
    is_unparseable = (
        has_unparseable_number()
        if rules.accumulate
        else has_unparseable_number() | has_non_leading_minus("menge")
    )
    return lines.where(is_unparseable).select(
        "matnr", "werks", "mblnr", "mjahr", "zeile", "menge", "dmbtr"
    )


def join_movements_since_period(
    balances: DataFrame, lines: DataFrame, as_of: date, *, signed_opening: bool = False
) -> DataFrame:
    """Join the balances of each key and period to each later month's movements, through last month.

    Both sides are aggregated by month before the join, so a hot key has at most one row per month on each side. The
    sign of the opening value is ignored unless ``signed_opening`` is set.
    """
    monthly_totals = net_movements(
        _with_balance_key_and_date(lines), [*BALANCE_KEY, _posting_month()]
    )
    return join_open_months(
        balances, monthly_totals, as_of, signed_opening=signed_opening
    )


def get_open_period(balances: DataFrame, as_of: date) -> Period:
    """Return the period from the day after the oldest balance period ends to the end of last month."""
    earliest = (
        balances.agg(F.min(next_period_start("lfgja", "lfmon")))
        .toDF("day")
        .where(F.col("day") < as_of)
        .first()
    )
    return Period(earliest.day if earliest else as_of, Period.last_month(as_of).last)


def aggregate_monthly_movements(lines: DataFrame) -> DataFrame:
    """Sum net movements per key and month. Lines with an unparseable number are grouped separately by ``suspect``."""
    unparseable_line = F.when(
        has_unparseable_number(), F.struct("mblnr", "mjahr", "zeile", "menge", "dmbtr")
    ).alias("suspect")
    return net_movements(
        _with_balance_key_and_date(lines),
        [*BALANCE_KEY, _posting_month(), unparseable_line],
    )


def join_open_months(
    balances: DataFrame, monthly_totals: DataFrame, as_of: date, *, signed_opening: bool
) -> DataFrame:
    """Join balances to pre-aggregated monthly movements, as in :func:`join_movements_since_period`."""
    opening_value = parse_amount(
        "salk3", MinusSignMode.ANYWHERE if signed_opening else MinusSignMode.IGNORED
    )
    opening_balances = balances.groupBy(
        *BALANCE_KEY, next_period_start("lfgja", "lfmon").alias("open_from")
    ).agg(
        F.count("*").alias("balance_rows"),
        F.max(parse_quantity("lbkum")).alias("opening_quantity"),
        F.max(opening_value).alias("opening_value"),
    )
    is_open_month = F.col("month").between(
        F.col("open_from"), Period.last_month(as_of).last
    )
    return opening_balances.join(monthly_totals, BALANCE_KEY).where(is_open_month)


def compute_closing_balances(open_months: DataFrame) -> DataFrame:
    """Return each key's maximum opening balance plus its movements, and the months they span.

    Takes the output of :func:`join_movements_since_period`. A movement counts once per balance row that predates it.
    """
    balance_rows = F.col("balance_rows")
    return open_months.groupBy(*BALANCE_KEY).agg(
        (F.max("opening_quantity") + F.sum(F.col("net_quantity") * balance_rows)).alias(
            "quantity"
        ),
        (F.max("opening_value") + F.sum(F.col("net_value") * balance_rows)).alias(
            "value"
        ),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def apply_closing_balances(
    balances: DataFrame, closing: DataFrame, as_of: date
) -> DataFrame:
    """Update matching balances from :func:`compute_closing_balances` and set their period to last month."""
    fields = _format_balance_fields(
        F.col("quantity"), F.col("value"), F.lit(Period.last_month(as_of).last)
    )
    return update_from(balances, closing, BALANCE_KEY, fields)


def roll_balances_forward(
    balances: DataFrame, lines: DataFrame, as_of: date, *, signed_opening: bool = False
) -> DataFrame:
    """Roll each balance that has later movements forward to the end of last month. This is idempotent."""
    open_months = join_movements_since_period(
        balances, lines, as_of, signed_opening=signed_opening
    )
    return apply_closing_balances(
        balances, compute_closing_balances(open_months), as_of
    )


def find_unparseable_in_roll_forward(
    balances: DataFrame, monthly_totals: DataFrame, closing: DataFrame
) -> DataFrame:
    """Return balances and :func:`aggregate_monthly_movements` lines whose unparseable numbers count as 0 in ``closing``."""
    bad_lines = monthly_totals.where(F.isnotnull("suspect"))
    exploded_lines = F.inline(
        F.array_repeat("suspect", F.col("line_count").cast("int"))
    )
    bad_balances = balances.where(
        is_malformed_quantity("lbkum") | is_malformed_amount("salk3")
    )
    bad_records = union_by_name(
        bad_balances.withColumn("side", F.lit("balance")),
        bad_lines.select(*BALANCE_KEY, "month", exploded_lines).withColumn(
            "side", F.lit("movement")
        ),
    )
    balance_in_range = next_period_start("lfgja", "lfmon") <= F.col("last_month")
    movement_in_range = F.col("month").between(
        F.col("first_month"), F.col("last_month")
    )
    matched = skew_join(bad_records, closing, BALANCE_KEY).where(
        balance_in_range | movement_in_range
    )
    return matched.select(
        "side",
        *BALANCE_KEY,
        "lbkum",
        "salk3",
        "mblnr",
        "mjahr",
        "zeile",
        "menge",
        "dmbtr",
    )


def aggregate_balances_by_store(balances: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate balance row count, quantity and value per active store and period."""
    per_warehouse = balances.groupBy(
        "bwkey", period_start("lfgja", "lfmon").alias("period_start")
    ).agg(
        F.count("*").alias("balance_rows"),
        F.sum(parse_quantity("lbkum")).alias("quantity"),
        F.sum(parse_amount("salk3")).alias("stock_value"),
    )
    return (
        join_store_exact(per_warehouse, stores, "bwkey")
        .groupBy(F.col("store_name").alias("shop_no"), "period_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("balance_rows", "quantity", "stock_value")
            )
        )
    )


def aggregate_balances_by_period(balances: DataFrame) -> DataFrame:
    """Sum quantity and value per item, warehouse and period, ignoring zero-padding in the material and month."""
    keyed = balances.withColumns(
        {
            "item_number": strip_leading_zeros("matnr"),
            "warehouse": F.col("bwkey"),
            "period_start": period_start("lfgja", "lfmon"),
        }
    )
    return (
        filter_not_null(keyed, *BALANCE_KEY, "period_start")
        .groupBy("item_number", "warehouse", "period_start")
        .agg(
            F.sum(parse_quantity("lbkum")).alias("quantity"),
            F.sum(parse_amount("salk3")).alias("value"),
        )
    )


def _posting_month() -> Column:
    return F.trunc("posting_date", "month").alias("month")


def _with_balance_key_and_date(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"bwkey": F.col("werks"), "posting_date": posting_date()})


def _format_balance_fields(
    quantity: Column, value: Column, period_date: Column
) -> dict[str, Column]:
    """Format a balance's quantity, value, year and month as unpadded integer strings."""
    fields = {
        "lbkum": quantity,
        "salk3": value,
        "lfgja": F.year(period_date),
        "lfmon": F.month(period_date),
    }
    return {
        name: number.cast(INTEGER_DECIMAL_TYPE).cast("string")
        for name, number in fields.items()
    }
