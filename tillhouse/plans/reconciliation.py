"""Reconciliation of POS data, loaded history and ERP records.

The two sides are unioned and aggregated rather than joined, so a measure is null exactly when its side has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import clean_code, strip_leading_zeros
from tillhouse.functions.columns import MONEY_TYPE, default_if_null, total
from tillhouse.functions.dates import parse_dotted_date
from tillhouse.functions.numbers import parse_amount, parse_quantity
from tillhouse.operators.filters import filter_date_range, filter_not_null
from tillhouse.operators.joins import join_anti, skew_join, union_by_name
from tillhouse.periods import Period
from tillhouse.plans.balances import aggregate_balances_by_period
from tillhouse.plans.billing import INVOICE_ITEM_KEY, is_cancelled
from tillhouse.plans.loads import LOAD_RULES
from tillhouse.plans.movements import DOCUMENT_KEY, signed_quantity, signed_value
from tillhouse.plans.stock import POSITION_KEY
from tillhouse.plans.till import filter_valid_item_lines
from tillhouse.schemas import BILLING_HEADERS
from tillhouse.storage.workspace import materialize_with_metric


def till_billing_reconciliation(
    pos_lines: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return invoice items whose POS quantity differs from the quantity on non-cancelled bills."""
    pos_items = filter_valid_item_lines(pos_lines).select(
        clean_code("invoice_number").alias("invoice_ref"),
        *POSITION_KEY,
        default_if_null("invoice_quantity").alias("till_quantity"),
    )
    active_bills = (
        filter_not_null(headers, "vbeln", "xblnr")
        .where(~is_cancelled())
        .select("vbeln", "xblnr")
        .distinct()
    )
    billed_items = skew_join(
        filter_not_null(lines, "matnr", "werks"), active_bills, ["vbeln"], salted=True
    ).select(
        F.col("xblnr").alias("invoice_ref"),
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("werks").alias("warehouse"),
        parse_quantity("fkimg").alias("billed_quantity"),
    )
    finding = (
        F.when(F.isnull("billed_quantity"), "till_only")
        .when(F.isnull("till_quantity"), "bill_only")
        .when(
            ~F.equal_null(
                "till_quantity", F.col("billed_quantity").try_cast(MONEY_TYPE)
            ),
            "differs",
        )
    )
    comparison = (
        union_by_name(pos_items, billed_items)
        .groupBy(*INVOICE_ITEM_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("till_quantity", "billed_quantity"))
        )
        .withColumn("till_quantity", F.col("till_quantity").cast(MONEY_TYPE))
    )
    return filter_not_null(comparison.withColumn("finding", finding), "finding")


def check_bill_integrity(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return bills with inconsistent headers and lines, which can result from loading them by separate date ranges."""
    line_totals = lines.groupBy("vbeln", "posnr").agg(
        F.count("*").alias("line_rows"), F.sum(parse_amount("netwr")).alias("lines_net")
    )
    headers_and_lines = union_by_name(
        headers.select("vbeln", parse_amount("netwr").alias("header_net")), line_totals
    )
    bills = (
        filter_not_null(headers_and_lines, "vbeln")
        .groupBy("vbeln")
        .agg(
            F.count("header_net").alias("header_rows"),
            total("line_rows", "bigint").alias("line_rows"),
            F.max("header_net").alias("header_net"),
            F.sum("lines_net").alias("lines_net"),
            F.bool_or(F.isnotnull("posnr") & (F.col("line_rows") > 1)).alias(
                "repeats_a_line"
            ),
        )
    )
    finding = (
        F.when(F.col("header_rows") == 0, "no_header")
        .when(F.col("line_rows") == 0, "no_lines")
        .when(F.col("header_rows") > 1, "repeated_header")
        .when(F.col("repeats_a_line"), "repeated_line")
        .when(F.col("header_net") != F.col("lines_net"), "total_differs")
    )
    return filter_not_null(bills.withColumn("finding", finding), "finding").drop(
        "repeats_a_line"
    )


def range_load_losses(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return bills the load would permanently delete: absent from the batch, with all their rows in its date range."""
    replaced_headers = LOAD_RULES[BILLING_HEADERS].replaced(history, batch)
    merged_headers = LOAD_RULES[BILLING_HEADERS].merge(history, batch)
    return (
        join_anti(filter_not_null(replaced_headers, "vbeln"), merged_headers, ["vbeln"])
        .groupBy("vbeln")
        .agg(
            F.max(parse_dotted_date("fkdat")).alias("billing_date"),
            F.count("*").alias("header_rows"),
            F.max(parse_amount("netwr")).alias("header_net"),
        )
    )


def movement_header_conflicts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return documents whose lines have no reliable posting date: ``no_header``, ``undated`` or ``dates_differ``."""
    headers_and_lines = union_by_name(
        lines.select(*DOCUMENT_KEY, F.lit(True).alias("is_line")),
        headers.select(
            *DOCUMENT_KEY,
            F.lit(False).alias("is_line"),
            parse_dotted_date("budat").alias("day"),
        ),
    )
    documents = (
        filter_not_null(headers_and_lines, *DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count_if("is_line").alias("line_rows"),
            F.count_if(~F.col("is_line")).alias("header_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    finding = (
        F.when(F.col("header_rows") == 0, "no_header")
        .when(F.isnull("first_date"), "undated")
        .when(F.col("first_date") < F.col("last_date"), "dates_differ")
    )
    return filter_not_null(
        documents.where("line_rows > 0").withColumn("finding", finding), "finding"
    )


def posting_reconciliation(movement_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return mismatched movement and posting totals per item, warehouse and day, within the postings' date range."""
    date_bounds = F.array(F.min("posting_date"), F.max("posting_date")).cast(
        "array<string>"
    )
    parsed_postings = _prepare_reconciliation_side(postings, "bwkey", "budat", "posted")
    parsed_postings, (min_date, max_date) = materialize_with_metric(
        parsed_postings, "postings", date_bounds
    )
    movements = (
        filter_date_range(movement_lines, "hsdat", Period.parse(min_date, max_date))
        if min_date
        else movement_lines.limit(0)
    )
    measures = ["moved_quantity", "moved_value", "posted_quantity", "posted_value"]
    comparison = (
        filter_not_null(
            union_by_name(
                _prepare_reconciliation_side(movements, "werks", "hsdat", "moved"),
                parsed_postings,
            ),
            *POSITION_KEY,
            "posting_date",
        )
        .groupBy(*POSITION_KEY, "posting_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    is_mismatch = (F.col("moved_quantity") != F.col("posted_quantity")) | (
        F.col("moved_value") != F.col("posted_value")
    )
    finding = (
        F.when(F.isnull("posted_quantity"), "movements_only")
        .when(F.isnull("moved_quantity"), "postings_only")
        .when(is_mismatch, "differs")
    )
    return filter_not_null(comparison.withColumn("finding", finding), "finding")


def valuation_reconciliation(balances: DataFrame, valuations: DataFrame) -> DataFrame:
    """Compare each working balance with the ERP valuation for the same item, warehouse and month."""
    join_keys = [*POSITION_KEY, "period_start"]
    balance_totals = aggregate_balances_by_period(balances).toDF(
        *join_keys, "balance_quantity", "balance_value"
    )
    erp_totals = aggregate_balances_by_period(valuations).toDF(
        *join_keys, "erp_quantity", "erp_value"
    )
    finding = (
        F.when(F.isnull("erp_quantity"), "no_valuation")
        .when(F.col("balance_quantity") != F.col("erp_quantity"), "quantity_differs")
        .when(F.col("balance_value") != F.col("erp_value"), "value_differs")
        .otherwise("equal")
    )
    return balance_totals.join(erp_totals, join_keys, "left").withColumn(
        "finding", finding
    )


def _prepare_reconciliation_side(
    df: DataFrame, warehouse_col: str, date_col: str, prefix: str
) -> DataFrame:
    return df.select(
        strip_leading_zeros("matnr").alias("item_number"),
        F.col(warehouse_col).alias("warehouse"),
        parse_dotted_date(date_col).alias("posting_date"),
        signed_quantity().alias(f"{prefix}_quantity"),
        signed_value().alias(f"{prefix}_value"),
    )
