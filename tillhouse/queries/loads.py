"""Entry points for merging staged source rows into history and maintaining stock balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import balances, loads
from tillhouse.operators.filters import history_rows, staged_rows
from tillhouse.plans import movements
from tillhouse.plans.balances import ACCUMULATING_RULES
from tillhouse.plans.loads import IDEMPOTENT_MOVEMENT_RULE
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.schemas import (
    BILLING_HEADERS,
    BILLING_LINES,
    MOVEMENT_HEADERS,
    MOVEMENT_LINES,
    Entity,
)
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake, month_label


def load_movement_headers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load staged movement headers, replacing rows by document and dates, and return the updated history."""
    return _load_staged_to_history(_lake(spark, data_dir, lake_dir), MOVEMENT_HEADERS)


def load_movements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load staged movement lines with their header dates and return the updated history.

    Existing rows are replaced by item, warehouse and document.
    """
    return _load_staged_to_history(_lake(spark, data_dir, lake_dir), MOVEMENT_LINES)


def load_billing_headers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load staged billing headers, overwriting their full billing date range, and return the updated history."""
    return _load_staged_to_history(_lake(spark, data_dir, lake_dir), BILLING_HEADERS)


def load_billing_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load staged billing lines, overwriting their full pricing date range, and return the updated history."""
    return _load_staged_to_history(_lake(spark, data_dir, lake_dir), BILLING_LINES)


def load_movements_replay_safe(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run an idempotent variant of :func:`load_movements`.

    Lines from other years are preserved when a document number is reused.
    """
    lake = _lake(spark, data_dir, lake_dir)
    loads.merge_movements(lake, IDEMPOTENT_MOVEMENT_RULE)
    loads.purge_consumed_staging(lake, MOVEMENT_LINES)
    return lake.history(MOVEMENT_LINES).read().drop("delivery")


def clean_staged_movements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply staged header dates to the staged lines, then drop undated and auto-generated lines."""
    lake = _lake(spark, data_dir, lake_dir)
    loads.clean_staged_movements(lake)
    return lake.staging(MOVEMENT_LINES).read().drop("delivery", "file_path")


def superseded_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the history lines a load would delete and whether each would be reinserted."""
    lines = SourceTables(spark, data_dir).movement_lines
    return movements.superseded_movements(history_rows(lines), staged_rows(lines))


def type_movement_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse dates and signed numbers in the movement history and save it partitioned by posting month."""
    typed = movements.parse_movements(
        history_rows(SourceTables(spark, data_dir).movement_lines)
    )
    return Lake(spark, lake_dir).save(
        "typed_movements", typed, month_label(F.col("posting_date"))
    )


def restate_balances(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert the totals of backdated staged movements into the stock balances, overwriting existing values."""
    lake = _lake(spark, data_dir, lake_dir)
    balances.restate_balances(lake, as_of)
    return lake.balances().read()


def restate_balances_accumulating(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Add deduplicated, backdated staged movements to the stock balances, including those on the month's last day."""
    lake = _lake(spark, data_dir, lake_dir)
    balances.restate_balances(lake, as_of, ACCUMULATING_RULES)
    return lake.balances().read()


def roll_balances_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the month-end close, rolling the stock balances forward to the end of the previous month."""
    lake = _lake(spark, data_dir, lake_dir)
    balances.roll_balances_forward(lake, as_of)
    return lake.balances().read()


def _lake(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    return Lake(spark, lake_dir, starting_from=SourceTables(spark, data_dir))


def _load_staged_to_history(lake: Lake, entity: Entity) -> DataFrame:
    loads.drain_staging(lake, entity)
    return lake.history(entity).read().drop("delivery")
