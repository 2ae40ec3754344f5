"""Entry points for individual table maintenance operators: lake setup and dry-run previews of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_dotted_date, period_start
from tillhouse.operators import joins, merge
from tillhouse.operators.filters import filter_not_null, history_rows, staged_rows
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.balances import BALANCE_KEY
from tillhouse.plans.loads import LOAD_RULES, build_history_from_extracts
from tillhouse.plans.movements import join_header_dates
from tillhouse.schemas import ENTITIES, MOVEMENT_HEADERS, VALUATIONS
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake


def ensure_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ensure all fifteen lake tables exist, seeding missing ones from the source tables, and return their row counts."""
    lake = Lake(spark, lake_dir, starting_from=SourceTables(spark, data_dir))
    tables = {"balances": lake.balances()}
    for entity in ENTITIES:
        tables |= {
            f"staging/{entity.name}": lake.staging(entity),
            f"history/{entity.name}": lake.history(entity),
        }
    run_concurrently(spark, [table.ensure for table in tables.values()])
    count = F.count("*").alias("row_count")
    return joins.union_by_name(
        *(
            table.read().select(F.lit(name).alias("table_name"), count)
            for name, table in tables.items()
        )
    )


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing billing headers by bill number, preserving bills that are not in the staged batch."""
    return merge.replace_by_key(
        *_split_history_and_batch(SourceTables(spark, data_dir).billing_headers),
        ["vbeln"],
    )


def replace_by_key_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing billing lines by bill number with the deduplicated staged batch."""
    return merge.replace_by_key_distinct(
        *_split_history_and_batch(SourceTables(spark, data_dir).billing_lines),
        ["vbeln"],
    )


def replace_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing billing headers by date range. Undated rows are also replaced, making the load idempotent."""
    history, batch = _split_history_and_batch(
        SourceTables(spark, data_dir).billing_headers
    )
    return merge.replace_by_date_range(history, batch, "fkdat", null_safe=True)


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged movement lines with dates from their latest header."""
    tables = SourceTables(spark, data_dir)
    return join_header_dates(
        staged_rows(tables.movement_lines), tables.movement_headers
    )


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview deleting cancelled bills. Rows with a null cancellation flag are retained."""
    return merge.delete_where(
        SourceTables(spark, data_dir).billing_headers, F.col("fksto") == "X"
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview upserting the latest ERP valuation per material and warehouse into the stock balances."""
    tables = SourceTables(spark, data_dir)
    value_cols = ["lfgja", "lfmon", "lbkum", "salk3"]
    valuations = build_history_from_extracts(tables.extract_lines, VALUATIONS)
    valid = filter_not_null(
        valuations.withColumn("period", period_start("lfgja", "lfmon")),
        *BALANCE_KEY,
        "period",
    )
    latest = latest_per_key(valid, BALANCE_KEY, "period", value_cols).select(
        *BALANCE_KEY, F.struct(*value_cols).alias("erp")
    )
    assignments = {name: F.col("erp")[name] for name in value_cols}
    return merge.upsert(
        tables.stock_balances,
        latest,
        BALANCE_KEY,
        on_match=assignments,
        on_insert=assignments,
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing date range that each delivery covers and would overwrite."""
    return merge.date_bounds(
        SourceTables(spark, data_dir).billing_headers,
        parse_dotted_date("fkdat"),
        ["delivery"],
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movement lines within and across deliveries."""
    return SourceTables(spark, data_dir).movement_lines.drop("delivery").distinct()


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movement headers in history that are superseded by staged headers."""
    history, batch = _split_history_and_batch(
        SourceTables(spark, data_dir).movement_headers
    )
    return joins.join_semi(history, batch, LOAD_RULES[MOVEMENT_HEADERS].keys)


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (material, warehouse) keys that have movements but no balance."""
    tables = SourceTables(spark, data_dir)
    movement_keys = (
        tables.movement_lines.select("matnr", "werks").toDF(*BALANCE_KEY).distinct()
    )
    return joins.join_anti(movement_keys, tables.stock_balances, BALANCE_KEY)


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (material, warehouse) keys across movements and balances."""
    tables = SourceTables(spark, data_dir)
    movements = tables.movement_lines.withColumnRenamed("werks", "bwkey")
    return joins.union_keys(movements, tables.stock_balances, BALANCE_KEY)


def _split_history_and_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return history_rows(df).drop("delivery"), staged_rows(df).drop("delivery")
