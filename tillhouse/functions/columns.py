"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
MONEY_TYPE = "decimal(38,2)"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def default_if_null(value: ColumnOrName, default: Column | int | bool = 0) -> Column:
    """Replace nulls in ``value`` with ``default``."""
    return F.coalesce(value, F.lit(default))


def total(value: ColumnOrName, data_type: str = MONEY_TYPE) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return default_if_null(F.sum(value)).cast(data_type)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def greatest_first(number: ColumnOrName) -> Column:
    """Build an ascending sort key that orders integers from largest to smallest, with nulls last."""
    return F.coalesce(-as_column(number).cast("bigint"), F.lit(2**63 - 1))
