"""Data quality checks and reconciliations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.filters import history_rows, staged_rows
from tillhouse.plans import audits, footfall, lineage, reconciliation, stores
from tillhouse.plans.loads import (
    merge_staged_rows,
    build_history_from_extracts,
    merge_staged_movements,
)
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.sources.tables import SourceTables


def erp_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid and ambiguous values in each batch's date and numeric string fields."""
    tables = SourceTables(spark, data_dir)
    return audits.profile_erp_fields(
        {name: tables.read(name) for name in audits.CHECKED_FIELDS}
    )


def match_store_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fact table codes to stores to identify rows that reports drop or double-count."""
    tables = SourceTables(spark, data_dir)
    codes_by_source = {
        "till": tables.pos_lines.select("warehouse"),
        "footfall": tables.footfall.select("shop_no"),
        "movements": tables.movement_lines.select("werks"),
    }
    return stores.match_store_codes(codes_by_source, tables.stores)


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting week and month boundaries for each possible run date, with their line coverage."""
    tables = SourceTables(spark, data_dir)
    return audits.build_reporting_calendar(
        tables.pos_lines, history_rows(tables.movement_lines)
    )


def dropped_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the POS lines dropped from the sales report, broken down by which data is missing."""
    tables = SourceTables(spark, data_dir)
    return audits.audit_dropped_sales(
        tables.pos_lines, tables.item_master, tables.price_list, tables.stores
    )


def master_data_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find items with transactions that are missing a material, product, barcode or price."""
    tables = SourceTables(spark, data_dir)
    materials = build_history_from_extracts(tables.extract_lines, schemas.MATERIALS)
    return audits.find_master_data_gaps(
        history_rows(tables.movement_lines),
        tables.pos_lines,
        materials,
        tables.item_master,
        tables.price_list,
        as_of,
    )


def footfall_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days with no data from a footfall counter, along with the sales during each outage."""
    tables = SourceTables(spark, data_dir)
    return footfall.find_footfall_outages(tables.footfall, tables.pos_lines)


def till_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice items that differ between POS data and ERP billing."""
    tables = SourceTables(spark, data_dir)
    headers = history_rows(tables.billing_headers)
    lines = history_rows(tables.billing_lines)
    return reconciliation.till_billing_reconciliation(tables.pos_lines, headers, lines)


def bill_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills with inconsistent headers and lines after merging staged rows."""
    tables = SourceTables(spark, data_dir)
    headers = merge_staged_rows(tables.billing_headers, schemas.BILLING_HEADERS)
    return reconciliation.check_bill_integrity(
        headers, merge_staged_rows(tables.billing_lines, schemas.BILLING_LINES)
    )


def range_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the bills that a date range overwrite would delete without reinserting."""
    headers = SourceTables(spark, data_dir).billing_headers
    return reconciliation.range_load_losses(history_rows(headers), staged_rows(headers))


def bill_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replacement bill to the root bill number in its chain, whether or not that bill exists."""
    return lineage.bill_replacement_chains(
        SourceTables(spark, data_dir).billing_headers
    )


def movement_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movement documents with no header or no unique posting date, whose lines may fall in the wrong month."""
    tables = SourceTables(spark, data_dir)
    return reconciliation.movement_header_conflicts(
        tables.movement_headers, tables.movement_lines
    )


def posting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between loaded stock movements and ERP material postings per item, warehouse and day."""
    tables = SourceTables(spark, data_dir)
    movements = merge_staged_movements(tables.movement_lines, tables.movement_headers)
    return reconciliation.posting_reconciliation(
        movements, build_history_from_extracts(tables.extract_lines, schemas.POSTINGS)
    )


def valuation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile working stock balances against the ERP's monthly valuations."""
    tables = SourceTables(spark, data_dir)
    valuations = build_history_from_extracts(tables.extract_lines, schemas.VALUATIONS)
    return reconciliation.valuation_reconciliation(tables.stock_balances, valuations)
