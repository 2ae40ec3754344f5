"""Joins from fact table warehouse codes to the store dimension, by exact or substring match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.filters import filter_in_scope
from tillhouse.operators.joins import join_contains, join_semi, skew_join, union_by_name


def get_active_stores(stores: DataFrame) -> DataFrame:
    """Return ``store_code`` and ``store_name`` for each active store row, including duplicates."""
    return filter_in_scope(stores, "active", 1).select(
        "store_code", F.col("shop_no").alias("store_name")
    )


def join_store_exact(
    facts: DataFrame, stores: DataFrame, code_col: str = "warehouse"
) -> DataFrame:
    """Add ``store_name`` by exact code match, returning one row per fact and matching active store row."""
    return skew_join(
        facts,
        get_active_stores(stores).withColumnRenamed("store_code", code_col),
        [code_col],
        salted=True,
    )


def join_store_contains(
    facts: DataFrame, stores: DataFrame, code_col: str = "warehouse", how: str = "inner"
) -> DataFrame:
    """Add ``store_code`` and ``store_name`` from every active store row whose code contains the fact's code.

    A store code may list several warehouses. Substring matching can produce false matches: ``310`` also matches
    ``3101``, and an empty code matches every store. Use :func:`match_store_codes` to find these cases.
    """
    return join_contains(facts, get_active_stores(stores), code_col, "store_code", how)


def filter_by_active_stores(
    facts: DataFrame, stores: DataFrame, code_col: str = "warehouse"
) -> DataFrame:
    """Keep facts whose code exactly matches an active store, without duplicating rows."""
    return join_semi(
        facts,
        get_active_stores(stores).withColumnRenamed("store_code", code_col),
        [code_col],
        salted=True,
    )


def match_store_codes(
    codes_by_source: Mapping[str, DataFrame], stores: DataFrame
) -> DataFrame:
    """Count exact and substring store matches for each code in the given single-column DataFrames."""
    codes = union_by_name(
        *(
            df.toDF("code").withColumn("fact_source", F.lit(source))
            for source, df in codes_by_source.items()
        )
    )
    code_counts = codes.groupBy("fact_source", "code").agg(
        F.count("*").alias("fact_rows")
    )
    return (
        join_store_contains(code_counts, stores, "code", "left")
        .groupBy("fact_source", "code", "fact_rows")
        .agg(
            F.count_if(F.col("store_code") == F.col("code")).alias("equal_stores"),
            F.count("store_code").alias("containing_stores"),
            F.array_join(F.sort_array(F.collect_set("store_name")), ",").alias("shops"),
        )
    )
