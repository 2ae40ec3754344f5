"""Stock movement lines: dates, signed quantities and values, and the impact of loading a staged batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import (
    INTEGER_DECIMAL_TYPE,
    ColumnOrName,
    greatest_first,
    safe_divide,
    total,
)
from tillhouse.functions.dates import NULL_DATE_SENTINEL, parse_dotted_date, week_start
from tillhouse.functions.numbers import (
    MinusSignMode,
    debit_credit_sign,
    is_malformed_amount,
    is_malformed_quantity,
    parse_amount,
    parse_quantity,
)
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_semi, skew_join
from tillhouse.operators.merge import delete_where, update_from
from tillhouse.operators.ranking import join_as_of, deduplicate_by_priority
from tillhouse.storage.workspace import materialize

DOCUMENT_KEY = ["mblnr", "mjahr"]
REPLACEMENT_KEY = ("matnr", "werks", "mblnr")

# ERP movement types; sales include returns, and the groups include reversals.
RECEIPT, TRANSFER = "101", "301"
SALES = ("601", "602", "651", "652")
SCRAP = ("551", "552")
COUNTS = ("701", "702")
# Marks lines auto-generated by the ERP: the receiving side of a transfer.
AUTO_GENERATED_FLAG = "X"

_HEADER_DATES = {"vfdat": "bldat", "hsdat": "budat"}


def posting_date() -> Column:
    return parse_dotted_date("hsdat")


def last_movement_date() -> Column:
    """Return the latest posting date in a group of lines."""
    return F.max(posting_date()).alias("last_movement")


def signed_quantity(minus_mode: MinusSignMode = MinusSignMode.ANYWHERE) -> Column:
    return parse_quantity("menge", minus_mode) * debit_credit_sign("shkzg")


def signed_value(minus_mode: MinusSignMode = MinusSignMode.ANYWHERE) -> Column:
    return parse_amount("dmbtr", minus_mode) * debit_credit_sign("shkzg")


def has_unparseable_number() -> Column:
    return is_malformed_quantity("menge") | is_malformed_amount("dmbtr")


def filter_movements(lines: DataFrame, exclude_prefix: str | None = None) -> DataFrame:
    """Keep the lines used in the stock report: those with a document number and a type other than goods receipt.

    ``exclude_prefix`` also drops lines whose document number starts with that prefix.
    """
    filtered = lines.where(F.isnotnull("mblnr") & (F.col("bwart") != RECEIPT))
    return (
        filtered
        if exclude_prefix is None
        else filtered.where(~F.col("mblnr").startswith(exclude_prefix))
    )


def net_movements(
    lines: DataFrame,
    keys: Sequence[ColumnOrName],
    *measures: Column,
    quantity_minus: MinusSignMode = MinusSignMode.ANYWHERE,
    value_minus: MinusSignMode = MinusSignMode.ANYWHERE,
) -> DataFrame:
    """Aggregate ``line_count``, ``net_quantity``, ``net_value`` and any ``measures`` per key. Outflows are negative."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sum(signed_quantity(quantity_minus)).alias("net_quantity"),
        F.sum(signed_value(value_minus)).alias("net_value"),
        *measures,
    )


def join_header_dates(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Update each line's document and posting dates from its latest header. Unmatched lines keep their dates."""
    matched_headers = join_semi(
        headers.select(*DOCUMENT_KEY, "budat", "bldat"),
        lines,
        DOCUMENT_KEY,
        salted=True,
    )
    return update_from(
        lines,
        deduplicate_by_priority(matched_headers, DOCUMENT_KEY, _header_priority()),
        DOCUMENT_KEY,
        _HEADER_DATES,
    )


def join_header_dates_by_delivery(
    lines: DataFrame, history_headers: DataFrame, staged_headers: DataFrame
) -> DataFrame:
    """Update dates as in :func:`join_header_dates`, ignoring staged headers delivered after the line."""
    headers = history_headers.withColumn("delivery", F.lit(-(2**31))).unionByName(
        staged_headers
    )
    headers = headers.select(
        *DOCUMENT_KEY, "budat", "bldat", F.col("delivery").alias("known_from")
    )
    lookup_keys = filter_not_null(lines, *DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "delivery"
    )
    matched_headers = join_semi(headers, lookup_keys, DOCUMENT_KEY, salted=True)
    latest = join_as_of(
        lookup_keys,
        matched_headers,
        DOCUMENT_KEY,
        "delivery",
        "known_from",
        _header_priority(),
    )
    return update_from(
        lines,
        filter_not_null(latest, "known_from"),
        [*DOCUMENT_KEY, "delivery"],
        _HEADER_DATES,
    )


def clean_staged_movements(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join header dates, then drop lines that still have no document date or were auto-generated by the ERP."""
    is_undated = F.isnull("vfdat") | (F.col("vfdat") == NULL_DATE_SENTINEL)
    return delete_where(
        join_header_dates(lines, headers),
        is_undated | (F.col("xauto") == AUTO_GENERATED_FLAG),
    )


def parse_movements(lines: DataFrame) -> DataFrame:
    """Parse dates and signed numbers. Malformed values become null or 0, and no rows are dropped."""
    return lines.withColumn("posting_date", posting_date()).select(
        *DOCUMENT_KEY,
        "zeile",
        "bwart",
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("werks").alias("warehouse"),
        parse_dotted_date("vfdat").alias("document_date"),
        "posting_date",
        week_start("posting_date").alias("week_start"),
        F.last_day("posting_date").alias("month_end"),
        signed_quantity().alias("signed_quantity"),
        signed_value().alias("signed_value"),
        has_unparseable_number().alias("unreadable"),
    )


def superseded_movements(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the history lines that loading the batch would delete, with each line's change type in ``fate``.

    ``other_year``: the document number was reused. ``dropped``: the document was redelivered without this line.
    ``same`` or ``changed``: the line was redelivered.
    """
    compare_columns = ["mjahr", "zeile", "bwart", "shkzg", "menge", "dmbtr"]
    superseded = join_semi(
        history.select(*REPLACEMENT_KEY, *compare_columns),
        batch,
        REPLACEMENT_KEY,
        salted=True,
    )
    # Duplicate lines have the same change type, so classify each distinct line once.
    superseded, line_columns = materialize(superseded, "erased"), superseded.columns
    flagged = superseded.distinct()
    for flag, columns in (
        ("has_year", compare_columns[:1]),
        ("has_line", compare_columns[:2]),
        ("has_content", compare_columns),
    ):
        join_keys = [*REPLACEMENT_KEY, *columns]
        batch_keys = batch.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        flagged = skew_join(flagged, batch_keys, join_keys, "left", null_safe=True)
    change_type = (
        F.when(F.isnull("has_year"), "other_year")
        .when(F.isnull("has_line"), "dropped")
        .when(F.col("has_content"), "same")
        .otherwise("changed")
    )
    classified = skew_join(
        superseded,
        flagged.select(*line_columns, change_type.alias("fate")),
        line_columns,
        null_safe=True,
        salted=True,
    )
    return classified.select(
        *DOCUMENT_KEY, "zeile", "matnr", "werks", "menge", "dmbtr", "fate"
    )


def aggregate_transfers(lines: DataFrame) -> DataFrame:
    """Sum quantities sent and received per warehouse pair; a transfer's missing side has a null warehouse."""
    is_inbound = F.col("xauto").eqNullSafe(AUTO_GENERATED_FLAG)
    transfer_lines = lines.where(F.col("bwart") == TRANSFER).withColumns(
        {
            "transfer": F.when(is_inbound, F.col("parent_id")).otherwise(
                F.col("line_id")
            ),
            "pieces": parse_quantity("menge", MinusSignMode.IGNORED),
        }
    )
    transfers = (
        filter_not_null(transfer_lines, *DOCUMENT_KEY, "transfer")
        .groupBy(*DOCUMENT_KEY, "transfer")
        .agg(
            F.min(F.when(~is_inbound, F.col("werks"))).alias("from_warehouse"),
            F.min(F.when(is_inbound, F.col("werks"))).alias("to_warehouse"),
            total(F.when(~is_inbound, F.col("pieces")), INTEGER_DECIMAL_TYPE).alias(
                "sent"
            ),
            total(F.when(is_inbound, F.col("pieces")), INTEGER_DECIMAL_TYPE).alias(
                "received"
            ),
        )
    )
    return transfers.groupBy("from_warehouse", "to_warehouse").agg(
        F.count("*").alias("transfers"),
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.count_if(F.col("sent") != F.col("received")).alias("mismatched"),
    )


def stock_shrinkage(lines: DataFrame) -> DataFrame:
    """Compute scrap and stock count losses by value, and their ratio to cost of goods sold, per warehouse and month."""
    types_by_measure = {"cost_of_sales": SALES, "scrapped": SCRAP, "missing": COUNTS}
    outflows = lines.where(F.col("bwart").isin(*SALES, *SCRAP, *COUNTS)).select(
        F.col("werks").alias("warehouse"),
        F.trunc(posting_date(), "month").alias("month_start"),
        "bwart",
        (signed_value() * -1).alias("outflow"),
    )
    measures = (
        total(
            F.when(outflows.bwart.isin(*types), outflows.outflow), INTEGER_DECIMAL_TYPE
        ).alias(name)
        for name, types in types_by_measure.items()
    )
    rate = F.when(
        F.col("cost_of_sales") > 0,
        safe_divide(F.col("scrapped") + F.col("missing"), "cost_of_sales"),
    )
    return (
        outflows.groupBy("warehouse", "month_start")
        .agg(*measures)
        .withColumn("shrinkage_rate", rate)
    )


def _header_priority() -> list[Column]:
    latest_first = [
        greatest_first(F.unix_date(parse_dotted_date(column)))
        for column in ("budat", "bldat")
    ]
    return [*latest_first, F.col("budat"), F.col("bldat")]
