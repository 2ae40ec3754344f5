"""Example config-driven jobs: ingesting a custom extract, exporting to an external directory, and merging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.configured import Configuration, run_job
from tillhouse.jobs.run_log import FAILURE
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.schemas import VALUATIONS
from tillhouse.sinks.workbooks import read_workbooks
from tillhouse.sources.landing import restore_landing_files
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake

_BILLS = "SELECT vbeln, fkdat, xblnr, netwr FROM billing_headers WHERE "
BILL_REGISTER_STEPS = [
    {
        "method": "replace_by_key_distinct",
        "sql": _BILLS + "vbeln IS NOT NULL AND delivery = 0",
    },
    {
        "method": "replace_by_key_distinct",
        "sql": _BILLS + "vbeln IS NOT NULL AND delivery <> 0",
    },
    {"method": "delete", "sql": _BILLS + "fksto = 'X'"},
]
COUNT_SHEET_STATEMENT = (
    "SELECT matnr, lfgja, lfmon, lbkum FROM stock_balances WHERE bwkey = $Warehouse"
)


def stage_configured_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load landing files with a configured prefix into a custom staging table, using ERP valuations as the example."""
    lake = Lake(spark, lake_dir)
    tables = SourceTables(spark, data_dir)
    restore_landing_files(tables.extract_lines, lake.path("landing"))
    step = {
        "type": "ingest",
        "landing": lake.path("landing"),
        "entities": ["erp_stock"],
    }
    _run(
        lake,
        tables,
        [step],
        extracts={"erp_stock": {"prefix": "MBEWH", "fields": VALUATIONS.headings}},
    )
    return (
        lake.table("staging/erp_stock")
        .read()
        .select("file_path", "delivery", *VALUATIONS.columns)
    )


def export_count_sheets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Export a numbered workbook of stock balances to ``destination`` for each configured warehouse."""
    lake = Lake(spark, lake_dir)
    destination = destination or lake.path("outbox/count_sheets")
    step = {
        "type": "export",
        "sql": COUNT_SHEET_STATEMENT,
        "name": "count",
        "format": "xlsx",
    }
    _run(
        lake,
        SourceTables(spark, data_dir),
        [step | {"destination": destination}],
        as_of,
    )
    return read_workbooks(
        spark, destination, "workbook", ["matnr", "lfgja", "lfmon", "lbkum"]
    )


def maintain_bill_register(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain a table of active bills with merge steps: load history, upsert staged bills and delete cancelled ones."""
    lake = Lake(spark, lake_dir)
    merge_config = {"type": "merge", "into": "bill_register", "keys": ["vbeln"]}
    _run(
        lake,
        SourceTables(spark, data_dir),
        [merge_config | step for step in BILL_REGISTER_STEPS],
    )
    return lake.table("results/bill_register").read()


def _run(
    lake: Lake,
    tables: SourceTables,
    steps: Sequence[Mapping],
    as_of: date = DEFAULT_AS_OF,
    **definitions: Mapping,
) -> None:
    numbered_steps = [
        {"job": 1, "step": step_number, **step}
        for step_number, step in enumerate(steps, 1)
    ]
    results_df = run_job(
        lake, tables, Configuration(numbered_steps, **definitions), 1, as_of
    )
    if failure := results_df.where(results_df.status == FAILURE).first():
        raise RuntimeError(f"Step {failure.step} failed: {failure.message}")
