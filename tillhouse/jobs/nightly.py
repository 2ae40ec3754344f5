"""Nightly stock and sales pipelines. A failed step stops its pipeline, and rerunning the pipeline resumes it.

Steps never need to be skipped manually: tables track progress with watermarks, so completed steps are no-ops.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.jobs.balances import restate_balances, roll_balances_forward
from tillhouse.jobs.loads import drain_staging, purge_consumed_staging, merge_movements
from tillhouse.jobs.reports import publish_report, stock_on_hand, weekly_sales
from tillhouse.jobs.run_log import JobRun
from tillhouse.schemas import (
    BILLING_HEADERS,
    BILLING_LINES,
    MOVEMENT_HEADERS,
    MOVEMENT_LINES,
)
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake


def nightly_stock(lake: Lake, tables: SourceTables, as_of: date) -> DataFrame:
    """Load movements, restate and roll forward the balances, then publish and return the stock report."""
    run = JobRun(lake, "nightly_stock")
    run.step(10, "load movement headers", lambda: drain_staging(lake, MOVEMENT_HEADERS))
    run.step(20, "load movement lines", lambda: merge_movements(lake))
    run.step(30, "restate balances", lambda: restate_balances(lake, as_of))
    run.step(
        40,
        "empty line staging",
        lambda: purge_consumed_staging(lake, MOVEMENT_LINES, lake.balances()),
    )
    run.step(50, "roll balances forward", lambda: roll_balances_forward(lake, as_of))
    return run.step(
        60,
        "report",
        lambda: publish_report(
            lake, "stock_on_hand", stock_on_hand(lake, tables, as_of)
        ),
    )


def nightly_sales(lake: Lake, tables: SourceTables, as_of: date) -> DataFrame:
    """Load staged billing documents, then publish and return last week's sales report with updated costs."""
    run = JobRun(lake, "nightly_sales")
    run.step(10, "load billing headers", lambda: drain_staging(lake, BILLING_HEADERS))
    run.step(20, "load billing lines", lambda: drain_staging(lake, BILLING_LINES))
    return run.step(
        30,
        "report",
        lambda: publish_report(lake, "weekly_sales", weekly_sales(lake, tables, as_of)),
    )
