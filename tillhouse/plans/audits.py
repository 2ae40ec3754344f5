"""Data quality checks for records that loads and reports would otherwise silently drop or misparse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import default_if_null, total
from tillhouse.functions.dates import (
    last_full_week,
    parse_date_key,
    parse_dotted_date,
    previous_month_end,
    reporting_month_start,
    to_date_key,
    week_end,
    week_start,
)
from tillhouse.functions.numbers import (
    has_non_leading_minus,
    is_malformed_amount,
    is_malformed_quantity,
)
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.plans.catalogue import (
    filter_barcode_records,
    get_item_locations,
    filter_product_records,
)
from tillhouse.plans.movements import posting_date
from tillhouse.plans.prices import ITEM_KEY, STOCKED_ITEM_KEY, get_price_versions
from tillhouse.plans.stores import join_store_contains
from tillhouse.plans.till import filter_pos_lines, is_item

# String fields that loads and reports depend on, mapped to the type they are parsed as.
CHECKED_FIELDS = {
    "movement_headers": {"budat": "date", "bldat": "date"},
    "movement_lines": {"hsdat": "date", "dmbtr": "amount", "menge": "quantity"},
    "billing_headers": {"fkdat": "date", "netwr": "amount"},
    "billing_lines": {"prsdt": "date", "wavwr": "amount", "fkimg": "quantity"},
}


def profile_erp_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, malformed and ambiguous values per table, checked field and delivery, scanning each table once."""
    profiles = []
    for table_name, df in tables.items():
        fields = [
            _profile_field(field, field_type)
            for field, field_type in CHECKED_FIELDS[table_name].items()
        ]
        deliveries = df.groupBy("delivery").agg(F.array(*fields).alias("fields"))
        profiles.append(
            deliveries.select(F.lit(table_name).alias("table_name"), F.inline("fields"))
        )
    return union_by_name(*profiles)


def audit_dropped_sales(
    pos_lines: DataFrame,
    item_master: DataFrame,
    price_list: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Summarize all item lines by outcome: reported, incomplete, or missing a product, location, price or store."""
    week_end_key = F.when(
        F.isnotnull("invoice_number"),
        to_date_key(week_end(parse_date_key("create_date"))),
    )
    lines = (
        filter_pos_lines(pos_lines)
        .where(is_item())
        .groupBy("is_return", *STOCKED_ITEM_KEY, week_end_key.alias("sunday"))
        .agg(F.count("*").alias("line_count"), F.sum("local_amount").alias("amount"))
    )
    products = (
        filter_product_records(item_master)
        .select(*ITEM_KEY, F.lit(True).alias("has_product"))
        .distinct()
    )
    stocked_items = (
        union_by_name(
            get_item_locations(item_master).withColumn("has_location", F.lit(True)),
            get_price_versions(price_list),
        )
        .groupBy(*STOCKED_ITEM_KEY)
        .agg(
            F.max("has_location").alias("has_location"),
            F.min("valid_from").alias("priced_from"),
        )
    )
    drop_reason = (
        F.when(F.greatest(*map(F.isnull, [*STOCKED_ITEM_KEY, "sunday"])), "incomplete")
        .when(F.isnull("has_product"), "no_product")
        .when(F.isnull("has_location"), "no_location")
        .when(
            F.isnull("priced_from") | (F.col("priced_from") > F.col("sunday")),
            "no_price",
        )
    )
    classified = (
        skew_join(
            skew_join(lines, products, ITEM_KEY, "left"),
            stocked_items,
            STOCKED_ITEM_KEY,
            "left",
        )
        .groupBy("warehouse", "is_return", drop_reason.alias("loss"))
        .agg(F.sum("line_count").alias("line_count"), total("amount").alias("amount"))
    )
    with_stores = join_store_contains(classified, stores, how="left").groupBy(
        *classified.columns
    )
    outcome = F.coalesce(
        "loss", F.when(F.count("store_code") > 0, "reported").otherwise("no_store")
    )
    return with_stores.agg(outcome.alias("outcome")).select(
        "warehouse", "is_return", "outcome", "line_count", "amount"
    )


def find_master_data_gaps(
    movement_lines: DataFrame,
    pos_lines: DataFrame,
    materials: DataFrame,
    item_master: DataFrame,
    price_list: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return items that have transactions but are missing a material, product, barcode or price."""
    material_item = strip_leading_zeros("matnr").alias("item_number")
    transactions = {
        "movement_count": movement_lines.select(material_item),
        "till_count": filter_pos_lines(pos_lines).where(is_item()),
    }
    master_data = {
        "has_material": materials.select(material_item),
        "has_product": filter_product_records(item_master),
        "has_barcode": filter_barcode_records(item_master).where(
            F.col("alias_number") != ""
        ),
        "has_price": filter_not_null(
            get_price_versions(price_list, as_of), "sales_price"
        ),
    }
    item_refs = [
        df.select("item_number", F.lit(name).alias("kind"))
        for name, df in (transactions | master_data).items()
    ]
    items = (
        filter_not_null(union_by_name(*item_refs), "item_number")
        .groupBy("item_number")
        .agg(
            *(F.count_if(F.col("kind") == name).alias(name) for name in transactions),
            *(F.bool_or(F.col("kind") == name).alias(name) for name in master_data),
        )
    )
    return items.where((F.greatest(*transactions) > 0) & ~F.least(*master_data))


def build_reporting_calendar(
    pos_lines: DataFrame, movement_lines: DataFrame
) -> DataFrame:
    """Return the reporting period bounds and their line counts, treating each trading day as a run date."""
    pos_daily = (
        pos_lines.groupBy("create_date")
        .count()
        .select(parse_date_key("create_date").alias("as_of"), "count")
    )
    monday, sunday = last_full_week("as_of")
    calendar = filter_not_null(pos_daily, "as_of").select(
        "as_of",
        monday.alias("week_start"),
        sunday.alias("week_end"),
        previous_month_end("as_of").alias("previous_month_end"),
        reporting_month_start("as_of").alias("month_start"),
    )
    pos_weekly = pos_daily.groupBy(week_start("as_of").alias("week_start")).agg(
        F.sum("count").alias("till_count")
    )
    movement_counts = (
        movement_lines.groupBy("hsdat")
        .count()
        .select(posting_date().alias("posting_date"), "count")
    )
    # Last Sunday is never later than yesterday, so all counted days fall in the month starting at ``month_start``.
    movement_counts = movement_counts.withColumn(
        "month_start", F.trunc("posting_date", "month")
    )
    count_in_period = F.when(F.col("posting_date") <= F.col("week_end"), F.col("count"))
    return (
        calendar.join(pos_weekly, "week_start", "left")
        .join(movement_counts, "month_start", "left")
        .groupBy(*calendar.columns, default_if_null("till_count").alias("till_count"))
        .agg(total(count_in_period, "bigint").alias("movement_count"))
    )


def _profile_field(field: str, field_type: str) -> Column:
    if field_type == "date":
        parsed_date = parse_dotted_date(field)
        non_leading_minus = F.lit(False)
        is_malformed = F.isnotnull(field) & parsed_date.isNull()
    else:
        is_malformed = (
            is_malformed_amount(field)
            if field_type == "amount"
            else is_malformed_quantity(field)
        )
        parsed_date = F.lit(None).cast("date")
        non_leading_minus = has_non_leading_minus(field) & ~is_malformed
    return F.struct(
        F.lit(field).alias("field_name"),
        F.col("delivery"),
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull(field)).alias("null_rows"),
        F.count_if(is_malformed).alias("bad_rows"),
        F.count_if(non_leading_minus).alias("late_minus_rows"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )
