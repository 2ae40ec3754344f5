"""Projections that conform a DataFrame to a report or table schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import ColumnOrName, as_column


def project_columns(df: DataFrame, projection: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the columns of ``projection`` in order. It maps output names to input column names or expressions."""
    return df.select(
        *(as_column(value).alias(name) for name, value in projection.items())
    )


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing columns become null; unknown ones raise ``ValueError``."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    input_cols = set(df.columns)
    if unknown_cols := input_cols.difference(schema.names):
        raise ValueError(f"The table has no column {', '.join(sorted(unknown_cols))}")
    projection = {
        field.name: (
            F.col(field.name) if field.name in input_cols else F.lit(None)
        ).cast(field.dataType)
        for field in schema
    }
    return project_columns(df, projection)


def conform_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the first ``len(names)`` columns to ``names`` and drop the rest."""
    extra_count = len(df.columns) - len(names)
    if extra_count < 0:
        raise ValueError(
            f"{len(names)} columns are needed but the rows have {len(df.columns)}"
        )
    unused_cols = [f"_unused_{index}" for index in range(extra_count)]
    return df.toDF(*names, *unused_cols).drop(*unused_cols)
