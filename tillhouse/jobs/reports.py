"""Weekly reports built from lake history, each saved as a table and exported as delimited text with a header."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.periods import Period
from tillhouse.plans.footfall import build_footfall_report
from tillhouse.plans.sales import (
    SalesInputs,
    SalesSettings,
    build_sales_report,
    backfill_sales_report,
)
from tillhouse.plans.stock import StockInputs, StockSettings, build_stock_on_hand_report
from tillhouse.schemas import BILLING_HEADERS, BILLING_LINES, MOVEMENT_LINES
from tillhouse.sinks.delimited import export_delimited, export_by_name
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake


def weekly_sales(
    lake: Lake,
    tables: SourceTables,
    as_of: date,
    settings: SalesSettings = SalesSettings(),
) -> DataFrame:
    """Build last week's sales report, reading only the months of billing history that overlap that week."""
    return build_sales_report(
        _load_sales_inputs(lake, tables, Period.last_week(as_of).months()),
        as_of,
        settings,
    )


def stock_on_hand(
    lake: Lake,
    tables: SourceTables,
    as_of: date,
    settings: StockSettings = StockSettings(),
) -> DataFrame:
    """Report stock on hand at the end of last week, reading only the reporting month of movement history."""
    lines_df = lake.history(MOVEMENT_LINES).read(settings.period(as_of).months())
    inputs = StockInputs(
        lines_df,
        lake.balances().read(),
        tables.stores,
        tables.item_master,
        tables.price_list,
    )
    return build_stock_on_hand_report(inputs, as_of, settings)


def weekly_footfall(lake: Lake, tables: SourceTables, as_of: date) -> DataFrame:
    """Build last week's footfall report. Does not read from the lake."""
    return build_footfall_report(tables.footfall, tables.stores, as_of)


REPORTS = {
    "weekly_sales": weekly_sales,
    "stock_on_hand": stock_on_hand,
    "weekly_footfall": weekly_footfall,
}


def publish_report(lake: Lake, name: str, report_df: DataFrame) -> DataFrame:
    """Materialize a report to ``reports/<name>``, export it to ``exports/<name>`` and return the saved table."""
    saved_df = lake.save(f"reports/{name}", report_df)
    export_delimited(saved_df, lake.path(f"exports/{name}"), header=True)
    return saved_df


def backfill_sales(
    lake: Lake,
    tables: SourceTables,
    as_of: date,
    settings: SalesSettings = SalesSettings(),
) -> DataFrame:
    """Rebuild the sales report for every completed week and write one export per week."""
    saved_df = lake.save(
        "reports/sales_by_week",
        backfill_sales_report(_load_sales_inputs(lake, tables), as_of, settings),
    )
    export_by_name(
        saved_df,
        lake.path("exports/sales_by_week"),
        "sales_",
        "week_start",
        header=True,
    )
    return saved_df


def _load_sales_inputs(
    lake: Lake, tables: SourceTables, months: list[str] | None = None
) -> SalesInputs:
    billing_dfs = (
        lake.history(entity).read(months) for entity in (BILLING_HEADERS, BILLING_LINES)
    )
    return SalesInputs(
        tables.pos_lines,
        tables.item_master,
        tables.price_list,
        tables.stores,
        *billing_dfs,
    )
