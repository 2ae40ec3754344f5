"""Filters applied directly to stored columns to allow Parquet predicate pushdown."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.dates import parse_dotted_date
from tillhouse.periods import Period, date_key
from tillhouse.schemas import HISTORY_DELIVERY

_MAX_ENUMERATED_PERIOD = timedelta(days=92)


def history_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("delivery") == HISTORY_DELIVERY)


def staged_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("delivery") != HISTORY_DELIVERY)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_in_scope(df: DataFrame, column: str, value: str | int) -> DataFrame:
    return df.where(F.col(column) == value)


def filter_by_batch_bounds(df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Keep rows whose document number in ``column`` is within the batch's min/max bounds, for Parquet file skipping.

    The first two digits identify an ERP document number range. Each range (at most 111) gets its own bounds.
    """
    ranges = (
        batch.groupBy(F.regexp_extract(column, "^[0-9]{0,2}", 0))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (
        F.isnull(column) if low is None else F.col(column).between(low, high)
        for _, low, high in ranges
    )
    return df.where(reduce(or_, predicates, F.lit(False)))


def filter_date_range(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows whose ERP date string, date or timestamp falls within the period.

    For short periods, strings are matched against every padded and unpadded form of each date to avoid parsing.
    """
    value = F.col(column)
    data_type = df.schema[column].dataType
    if not isinstance(data_type, StringType):
        start = F.lit(period.first)
        end = F.date_add(F.lit(period.last), 1)
        return df.where(
            (value >= start.cast(data_type)) & (value < end.cast(data_type))
        )
    if period.last - period.first > _MAX_ENUMERATED_PERIOD:
        return df.where(parse_dotted_date(value).between(period.first, period.last))
    date_strings = {
        f"{day.day:0{day_width}}.{day.month:0{month_width}}.{day.year}"
        for day in period.days()
        for day_width in (1, 2)
        for month_width in (1, 2)
    }
    return df.where(value.isin(sorted(date_strings)))


def filter_date_key(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows whose ``yyyyMMdd`` integer date key falls within the period, inclusive."""
    return df.where(
        F.col(column).between(date_key(period.first), date_key(period.last))
    )
