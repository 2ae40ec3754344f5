"""POS sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import MONEY_TYPE, greatest_first, safe_divide, total
from tillhouse.functions.dates import parse_date_key, week_start
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.overlap import find_frequent_pairs
from tillhouse.operators.ranking import join_as_of, rank_globally, top_n_per_key
from tillhouse.plans.catalogue import with_style
from tillhouse.plans.prices import STOCKED_ITEM_KEY
from tillhouse.plans.till import (
    filter_complete_lines,
    invoice_totals,
    negate_if_return,
    filter_sales,
    filter_valid_item_lines,
)
from tillhouse.storage.workspace import materialize

# An item is class A, or else B, if the cumulative sales share of higher-ranked items is below this percentage.
_CLASS_A_PERCENT, _CLASS_B_PERCENT = 80, 95


def sales_rollup(pos_lines: DataFrame) -> DataFrame:
    """Roll up sales, discounts and refunds from company, warehouse and week (depth 3) to the grand total (depth 0)."""
    invoices = invoice_totals(filter_complete_lines(pos_lines))
    invoices = invoices.withColumn(
        "week_start", week_start(parse_date_key("create_date"))
    )
    # A rollup of empty input has no grand total, so add an all-null row. It is filtered out at every other depth.
    invoices = union_by_name(
        invoices, pos_lines.sparkSession.range(1, numPartitions=1).select()
    )
    is_sale = ~F.col("is_return")
    is_return = F.col("is_return")
    has_items = F.col("item_lines") > 0
    dimensions = ["company", "warehouse", "week_start"]
    measures = {
        "sold": total(F.when(is_sale, F.col("total"))),
        "discounts": total(F.when(is_sale, F.col("discount"))),
        "refunded": total(F.when(is_return, F.col("total") - F.col("discount"))),
        "net": total(negate_if_return(F.col("total") - F.col("discount"))),
        "sale_invoices": F.count_if(is_sale & has_items),
        "return_invoices": F.count_if(is_return & has_items),
    }
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    totals = invoices.rollup(*dimensions).agg(
        depth, *(expr.alias(name) for name, expr in measures.items())
    )
    return totals.where((F.col("depth") == 0) | F.isnotnull("company")).select(
        "depth", *dimensions, *measures
    )


def rank_top_styles_per_store(
    pos_lines: DataFrame, item_master: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top-selling styles per warehouse and week, with their previous week's rank even if outside the top N.

    Only the top N styles are ranked. Their previous rank is computed by counting higher-ranked styles, which avoids
    sorting all of the busiest warehouse's styles in a single task.
    """
    weekly_sales = (
        with_style(filter_valid_item_lines(pos_lines), item_master)
        .groupBy("warehouse", week_start("day").alias("week_start"), "style_code")
        .agg(
            total(negate_if_return("local_amount")).alias("net_amount"),
            total(negate_if_return("invoice_quantity")).alias("net_quantity"),
        )
        .where("net_amount > 0")
        .withColumn(
            "standing",
            F.struct((-F.col("net_amount")).alias("shortfall"), "style_code"),
        )
    )
    weekly_sales = materialize(weekly_sales, "weekly-styles")
    store_week_key = ["warehouse", "week_start"]
    previous_week = weekly_sales.select(
        "warehouse",
        F.date_add("week_start", 7).alias("week_start"),
        "style_code",
        "standing",
    )
    top_styles = top_n_per_key(weekly_sales, store_week_key, ["standing"], top_n).drop(
        "standing"
    )
    top_styles = top_styles.join(
        previous_week.withColumnRenamed("standing", "earlier"),
        [*store_week_key, "style_code"],
        "left",
    )
    output_columns = [
        *store_week_key,
        "place",
        "style_code",
        "net_amount",
        "net_quantity",
    ]
    ranked_at_or_above = skew_join(
        previous_week.drop("style_code"), top_styles, store_week_key
    ).where(F.col("standing") <= F.col("earlier"))
    return (
        union_by_name(
            ranked_at_or_above.select(*output_columns, F.lit(1).alias("rival")),
            top_styles.select(*output_columns),
        )
        .groupBy(*output_columns)
        .agg(F.sum("rival").cast("int").alias("previous_place"))
    )


def classify_items_abc(pos_lines: DataFrame) -> DataFrame:
    """Rank all items by net sales and assign ABC classes from the cumulative share of higher-ranked items."""
    item_sales = (
        filter_valid_item_lines(pos_lines)
        .groupBy("item_number")
        .agg(total(negate_if_return("local_amount")).alias("net_amount"))
    )
    net_amount = F.col("net_amount")
    ranked = rank_globally(
        item_sales, [net_amount.desc(), "item_number"], F.greatest(net_amount, F.lit(0))
    )
    scaled_preceding_total = (F.col("running_total") - net_amount) * 100
    abc_class = (
        F.when(net_amount <= 0, "C")
        .when(scaled_preceding_total < F.col("grand_total") * _CLASS_A_PERCENT, "A")
        .when(scaled_preceding_total < F.col("grand_total") * _CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    cumulative_amount = (
        F.col("running_total").cast(MONEY_TYPE).alias("cumulative_amount")
    )
    return ranked.select(
        "item_number",
        "net_amount",
        "place",
        cumulative_amount,
        abc_class.alias("abc_class"),
    )


def match_returns_to_sales(pos_lines: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Match each returned item to its latest sale in the same warehouse within ``lookback_days``, if any."""
    lines = filter_valid_item_lines(pos_lines)
    returns = (
        lines.where("is_return")
        .groupBy(
            *STOCKED_ITEM_KEY,
            F.col("day").alias("return_date"),
            F.col("invoice_number").alias("return_number"),
        )
        .agg(total("invoice_quantity").alias("quantity"))
    )
    sales = filter_sales(lines).where(F.col("invoice_quantity") > 0)
    sales = sales.select(
        *STOCKED_ITEM_KEY,
        F.col("day").alias("sale_date"),
        F.col("invoice_number").alias("sale_number"),
    )
    recency_order = [
        greatest_first(F.unix_date("sale_date")),
        F.bitwise_not("sale_number"),
    ]
    lookup_keys = returns.select(*STOCKED_ITEM_KEY, "return_date")
    matches = join_as_of(
        lookup_keys, sales, STOCKED_ITEM_KEY, "return_date", "sale_date", recency_order
    )
    matches = matches.withColumn("days_between", F.datediff("return_date", "sale_date"))
    recent_matches = matches.where(F.col("days_between") <= lookback_days)
    return_item_key = [
        "company",
        "warehouse",
        "return_date",
        "return_number",
        "item_number",
    ]
    returns_with_sales = skew_join(
        returns, recent_matches, [*STOCKED_ITEM_KEY, "return_date"], "left"
    )
    return returns_with_sales.select(
        *return_item_key, "quantity", "sale_date", "sale_number", "days_between"
    )


def find_basket_pairs(pos_lines: DataFrame) -> DataFrame:
    """Find item pairs bought together at least twice, with support, confidence and lift."""
    lines = filter_valid_item_lines(filter_sales(pos_lines))
    # Length-prefix the company code so basket IDs cannot collide, even if the codes contain the separator.
    basket_id = F.concat_ws(
        " ",
        "invoice_number",
        "create_date",
        F.length("company"),
        "company",
        "warehouse",
    )
    pairs = find_frequent_pairs(
        lines.select(F.col("item_number").alias("member"), basket_id.alias("set"))
    )
    return pairs.select(
        F.col("a").alias("item_a"),
        F.col("b").alias("item_b"),
        "together",
        F.col("sets_a").alias("baskets_a"),
        F.col("sets_b").alias("baskets_b"),
        safe_divide("together", "sets_a").alias("confidence"),
        (safe_divide("together", "sets_a") * safe_divide("all_sets", "sets_b")).alias(
            "lift"
        ),
    )
