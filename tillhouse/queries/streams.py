"""Streaming entry points. Each call processes all available data; reuse ``lake_dir`` to resume from the last run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.intake import summarize_staging
from tillhouse.operators.filters import staged_rows
from tillhouse.plans.prices import get_price_versions
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.schemas import BILLING_HEADERS, MOVEMENT_LINES
from tillhouse.sources.landing import restore_landing_files
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake
from tillhouse.streaming import intake, totals


def stream_ingest_extracts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage each newly landed extract file exactly once, and return row counts per entity and delivery."""
    lake = Lake(spark, lake_dir)
    restore_landing_files(
        SourceTables(spark, data_dir).extract_lines, lake.path("landing")
    )
    intake.ingest_new_files(lake, lake.path("landing"))
    return summarize_staging(lake)


def stream_load_movements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert each delivery and return the updated movement history. Corrections replace rows regardless of age."""
    tables = SourceTables(spark, data_dir)
    lake = Lake(spark, lake_dir, starting_from=tables)
    intake.load_movement_deliveries(
        lake, staged_rows(tables.stream("movement_lines")), tables.movement_headers
    )
    return lake.history(MOVEMENT_LINES).read()


def apply_batches(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the billing date range covered by each delivery and return the updated billing header history."""
    tables = SourceTables(spark, data_dir)
    lake = Lake(spark, lake_dir, starting_from=tables)
    intake.apply_batches(
        lake,
        BILLING_HEADERS,
        staged_rows(tables.stream("billing_headers", bytes_per_batch=None)),
    )
    return lake.history(BILLING_HEADERS).read()


def stream_net_movements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain net stock movement per item and warehouse, retracting lines superseded by a later delivery."""
    return totals.stream_net_movements(
        Lake(spark, lake_dir), SourceTables(spark, data_dir).stream("movement_lines")
    )


def stream_footfall_hourly(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain hourly visitor counts per store from the footfall stream."""
    tables = SourceTables(spark, data_dir)
    return totals.stream_footfall_hourly(
        Lake(spark, lake_dir), tables.stream("footfall"), tables.stores
    )


def stream_invoice_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain invoice totals and discounts, updating them for late-arriving POS lines."""
    return totals.stream_invoice_totals(
        Lake(spark, lake_dir), SourceTables(spark, data_dir).stream("pos_lines")
    )


def stream_effective_prices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Maintain the prices effective on ``as_of`` from the stream of price versions and corrections."""
    versions = get_price_versions(
        SourceTables(spark, data_dir).stream("price_list"), as_of
    )
    return totals.stream_effective_prices(Lake(spark, lake_dir), versions)


def stream_billing_costs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain the latest cost per week, POS invoice, item and warehouse from the billing header and line streams."""
    tables = SourceTables(spark, data_dir)
    headers = tables.stream("billing_headers")
    lines = tables.stream("billing_lines")
    return totals.stream_billing_costs(Lake(spark, lake_dir), headers, lines)
