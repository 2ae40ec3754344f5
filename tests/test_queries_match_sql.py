"""Every entry point with an exact result returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries import (
    audits,
    audits_sql,
    exports,
    exports_sql,
    flows,
    flows_sql,
    intake,
    intake_sql,
    inventory,
    inventory_sql,
    loads,
    loads_sql,
    maintenance,
    maintenance_sql,
    master_data,
    master_data_sql,
    readings,
    readings_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    trading,
    trading_sql,
)

CASES = [
    (intake.ingest_extracts, intake_sql.FILE_AUDIT_SQL),
    (intake.stage_movement_extracts, intake_sql.STAGED_MOVEMENTS_SQL),
    (intake.load_postings, intake_sql.POSTINGS_SQL),
    (intake.load_valuations, intake_sql.VALUATIONS_SQL),
    (intake.load_materials, intake_sql.MATERIALS_SQL),
    (intake.landing_to_history_job, intake_sql.HISTORY_AUDIT_SQL),
    (intake.failure_digest, intake_sql.FAILURE_DIGEST_SQL),
    (intake.scan_attachments, intake_sql.ATTACHMENTS_SQL),
    (intake.scan_landing, intake_sql.LANDED_FILES_SQL),
    (intake.read_extract, intake_sql.EXTRACTED_BILL_LINES_SQL),
    (intake.append_by_name, intake_sql.STAGED_HEADERS_SQL),
    (intake.load_with_quarantine, intake_sql.QUARANTINE_SQL),
    (loads.load_movement_headers, loads_sql.MOVEMENT_HEADERS_SQL),
    (loads.load_movements, loads_sql.MOVEMENTS_SQL),
    (loads.load_billing_headers, loads_sql.BILLING_HEADERS_SQL),
    (loads.load_billing_lines, loads_sql.BILLING_LINES_SQL),
    (loads.load_movements_replay_safe, loads_sql.IDEMPOTENT_MOVEMENTS_SQL),
    (loads.clean_staged_movements, loads_sql.CLEANED_MOVEMENTS_SQL),
    (loads.superseded_movements, loads_sql.SUPERSEDED_MOVEMENTS_SQL),
    (loads.type_movement_history, loads_sql.TYPED_MOVEMENTS_SQL),
    (loads.restate_balances, loads_sql.RESTATED_BALANCES_SQL),
    (loads.restate_balances_accumulating, loads_sql.ACCUMULATED_BALANCES_SQL),
    (loads.roll_balances_forward, loads_sql.ROLLED_BALANCES_SQL),
    (reports.weekly_sales_report, reports_sql.WEEKLY_SALES_SQL),
    (reports.stock_on_hand_report, reports_sql.STOCK_ON_HAND_SQL),
    (reports.weekly_footfall_report, reports_sql.WEEKLY_FOOTFALL_SQL),
    (reports.sales_report_backfill, reports_sql.SALES_BACKFILL_SQL),
    (reports.nightly_sales_job, reports_sql.NIGHTLY_SALES_SQL),
    (reports.nightly_stock_job, reports_sql.NIGHTLY_STOCK_SQL),
    (reports.allocate_discounts, reports_sql.ALLOCATED_DISCOUNTS_SQL),
    (reports.allocate_discounts_corrected, reports_sql.CORRECTED_DISCOUNTS_SQL),
    (reports.billing_costs, reports_sql.BILLING_COSTS_SQL),
    (reports.stock_positions, reports_sql.STOCK_POSITIONS_SQL),
    (master_data.effective_prices, master_data_sql.EFFECTIVE_PRICES_SQL),
    (master_data.current_products, master_data_sql.CURRENT_PRODUCTS_SQL),
    (master_data.store_catalogue, master_data_sql.STORE_CATALOGUE_SQL),
    (master_data.single_fallback_prices, master_data_sql.SINGLE_FALLBACK_PRICES_SQL),
    (master_data.price_at_sale_date, master_data_sql.PRICE_AT_SALE_DATE_SQL),
    (master_data.price_timeline, master_data_sql.PRICE_TIMELINE_SQL),
    (master_data.material_succession, master_data_sql.MATERIAL_SUCCESSION_SQL),
    (master_data.barcode_item_groups, master_data_sql.BARCODE_ITEM_GROUPS_SQL),
    (inventory.daily_stock_ledger, inventory_sql.DAILY_LEDGER_SQL),
    (inventory.month_end_balances, inventory_sql.MONTH_END_BALANCES_SQL),
    (inventory.stockout_spells, inventory_sql.STOCKOUT_PERIODS_SQL),
    (inventory.stock_ageing, inventory_sql.STOCK_AGEING_SQL),
    (inventory.moving_average_cost, inventory_sql.MOVING_AVERAGE_COST_SQL),
    (inventory.weeks_of_cover, inventory_sql.WEEKS_OF_COVER_SQL),
    (inventory.transfer_flows, inventory_sql.TRANSFER_FLOWS_SQL),
    (inventory.reversal_chains, inventory_sql.REVERSAL_CHAINS_SQL),
    (inventory.stock_shrinkage, inventory_sql.STOCK_SHRINKAGE_SQL),
    (trading.sales_rollup, trading_sql.SALES_ROLLUP_SQL),
    (trading.style_margins, trading_sql.STYLE_MARGINS_SQL),
    (trading.top_styles_per_store, trading_sql.TOP_STYLES_SQL),
    (trading.abc_item_classes, trading_sql.ABC_CLASSES_SQL),
    (trading.match_returns_to_sales, trading_sql.MATCHED_RETURNS_SQL),
    (trading.basket_pairs, trading_sql.BASKET_PAIRS_SQL),
    (trading.store_conversion_daily, trading_sql.STORE_CONVERSION_SQL),
    (trading.price_elasticity, trading_sql.PRICE_ELASTICITY_SQL),
    (audits.erp_field_quality, audits_sql.FIELD_QUALITY_SQL),
    (audits.match_store_codes, audits_sql.STORE_CODE_MATCHES_SQL),
    (audits.reporting_calendar, audits_sql.REPORTING_CALENDAR_SQL),
    (audits.dropped_sales_audit, audits_sql.DROPPED_SALES_SQL),
    (audits.master_data_gaps, audits_sql.MASTER_DATA_GAPS_SQL),
    (audits.footfall_outages, audits_sql.FOOTFALL_OUTAGES_SQL),
    (audits.till_billing_reconciliation, audits_sql.POS_BILLING_RECONCILIATION_SQL),
    (audits.bill_integrity_check, audits_sql.BILL_INTEGRITY_SQL),
    (audits.posting_reconciliation, audits_sql.POSTING_RECONCILIATION_SQL),
    (audits.valuation_reconciliation, audits_sql.VALUATION_RECONCILIATION_SQL),
    (audits.range_load_losses, audits_sql.RANGE_LOAD_LOSSES_SQL),
    (audits.bill_replacement_chains, audits_sql.BILL_REPLACEMENT_CHAINS_SQL),
    (audits.movement_header_conflicts, audits_sql.HEADER_CONFLICTS_SQL),
    (exports.export_delimited, exports_sql.DELIMITED_LINES_SQL),
    (exports.export_named_files, exports_sql.NAMED_LINES_SQL),
    (exports.export_per_binding, exports_sql.BINDING_OUTPUTS_SQL),
    (exports.export_workbooks, exports_sql.WORKBOOK_ROWS_SQL),
    (exports.run_sql_with_parameters, exports_sql.LINE_SUMMARY_SQL),
    (exports.sweep_parameters, exports_sql.MONTH_TO_DATE_SQL),
    (exports.run_sql, exports_sql.LINE_TYPES_SQL),
    (streams.stream_ingest_extracts, streams_sql.STAGING_AUDIT_SQL),
    (streams.stream_load_movements, streams_sql.DELIVERED_MOVEMENTS_SQL),
    (streams.stream_net_movements, streams_sql.CURRENT_NET_MOVEMENTS_SQL),
    (streams.stream_footfall_hourly, streams_sql.HOURLY_FOOTFALL_SQL),
    (streams.stream_invoice_totals, streams_sql.ASSEMBLED_INVOICES_SQL),
    (streams.stream_effective_prices, master_data_sql.EFFECTIVE_PRICES_SQL),
    (streams.stream_billing_costs, streams_sql.WEEKLY_COSTS_SQL),
    (streams.apply_batches, streams_sql.DELIVERED_BILLS_SQL),
    (maintenance.ensure_table, maintenance_sql.TABLE_SIZES_SQL),
    (maintenance.replace_by_key, maintenance_sql.BILLS_BY_NUMBER_SQL),
    (maintenance.replace_by_key_distinct, maintenance_sql.BILL_LINES_BY_NUMBER_SQL),
    (maintenance.replace_by_date_range, maintenance_sql.IDEMPOTENT_BILLS_SQL),
    (maintenance.update_from, maintenance_sql.DATED_LINES_SQL),
    (maintenance.delete_where, maintenance_sql.UNCANCELLED_BILLS_SQL),
    (maintenance.upsert, maintenance_sql.REVALUED_BALANCES_SQL),
    (maintenance.date_bounds, maintenance_sql.DELIVERY_RANGES_SQL),
    (maintenance.distinct_rows, maintenance_sql.DISTINCT_MOVEMENTS_SQL),
    (maintenance.join_semi, maintenance_sql.SUPERSEDED_HEADERS_SQL),
    (maintenance.join_anti, maintenance_sql.KEYS_WITHOUT_BALANCE_SQL),
    (maintenance.union_keys, maintenance_sql.ALL_KEYS_SQL),
    (steps.filter_date_range, steps_sql.LAST_WEEKS_BILLS_SQL),
    (steps.filter_date_key, steps_sql.LAST_WEEKS_POS_LINES_SQL),
    (steps.filter_pos_lines, steps_sql.FILTERED_POS_LINES_SQL),
    (steps.filter_movements, steps_sql.FILTERED_MOVEMENTS_SQL),
    (steps.filter_in_scope, steps_sql.REPORTED_PRODUCTS_SQL),
    (steps.filter_trading_hours, steps_sql.TRADING_HOURS_FOOTFALL_SQL),
    (steps.filter_positive_stock, steps_sql.STOCKED_PERIODS_SQL),
    (steps.filter_closed_period, steps_sql.BACK_DATED_LINES_SQL),
    (steps.project_layout, steps_sql.COUNT_SHEET_SQL),
    (steps.join_inner, steps_sql.INVOICED_COSTS_SQL),
    (steps.join_left, steps_sql.STOCKED_BARCODES_SQL),
    (steps.join_discount_lines, steps_sql.ITEMS_WITH_DISCOUNTS_SQL),
    (steps.join_invoice_total, steps_sql.ITEMS_WITH_TOTALS_SQL),
    (steps.join_store_contains, steps_sql.FOOTFALL_BY_STORE_SQL),
    (steps.join_store_exact, steps_sql.STORE_BALANCES_SQL),
    (steps.join_normalised_keys, steps_sql.ITEMS_WITH_COSTS_SQL),
    (steps.join_since_period, steps_sql.OPEN_MONTHS_SQL),
    (steps.join_on_key_spine, steps_sql.OPENINGS_AND_MOVEMENTS_SQL),
    (steps.price_with_fallback, steps_sql.FALLBACK_PRICES_SQL),
    (steps.invoice_totals, steps_sql.INVOICE_TOTALS_SQL),
    (steps.net_movements, steps_sql.NET_MOVEMENTS_SQL),
    (steps.opening_plus_movements, steps_sql.CLOSING_BALANCES_SQL),
    (steps.last_movement_date, steps_sql.LAST_MOVEMENTS_SQL),
    (steps.daily_totals, steps_sql.DAILY_VISITORS_SQL),
    (steps.latest_per_key, steps_sql.LATEST_BARCODES_SQL),
    (steps.best_by_priority, steps_sql.PRICES_WITHOUT_CUTOFF_SQL),
    (steps.rerank_coarser, steps_sql.BEST_ITEM_PRICES_SQL),
    (steps.union_sales_returns, steps_sql.SALES_AND_RETURNS_SQL),
    (readings.strip_leading_zeros, readings_sql.MATERIAL_FORMATS_SQL),
    (readings.clean_code, readings_sql.POS_CODES_SQL),
    (readings.parse_amount, readings_sql.PARSED_AMOUNTS_SQL),
    (readings.parse_quantity, readings_sql.PARSED_QUANTITIES_SQL),
    (readings.debit_credit_sign, readings_sql.DIRECTION_SIGNS_SQL),
    (readings.default_if_null, readings_sql.POS_QUANTITIES_SQL),
    (readings.parse_dotted_date, readings_sql.POSTING_DATES_SQL),
    (readings.parse_date_key, readings_sql.DATE_KEYS_SQL),
    (readings.format_date, readings_sql.DATE_FORMATS_SQL),
    (readings.date_parts, readings_sql.READING_HOURS_SQL),
    (readings.next_period_start, readings_sql.BALANCE_PERIODS_SQL),
    (readings.price_ex_vat, readings_sql.NET_PRICES_SQL),
    (readings.gross_price, readings_sql.GROSS_PRICES_SQL),
    (readings.unit_cost, readings_sql.UNIT_COSTS_SQL),
    (flows.stage_configured_extract, intake_sql.EXTRACTED_VALUATIONS_SQL),
    (flows.export_count_sheets, flows_sql.COUNT_SHEETS_SQL),
    (flows.maintain_bill_register, flows_sql.BILL_REGISTER_SQL),
]
TABLES = [
    "sample",
    *(
        pytest.param(name, marks=pytest.mark.thorough)
        for name in ("scrambled", "empty")
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, scrambled_dir, empty_dir):
    """Run the selected comparisons concurrently, because one query on such small tables leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "scrambled": scrambled_dir, "empty": empty_dir}

    def compare(query, sql, tables):
        return assert_matches_sql(
            query(spark, data_dirs[tables]), sql, data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(comparisons, query, sql, tables):
    row_count = comparisons[query, tables].result()
    assert row_count > 0 or tables != "sample"
