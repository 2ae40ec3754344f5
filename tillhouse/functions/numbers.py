"""Column expressions for parsing ERP numeric strings.

An *amount* is parsed by removing all separators, so ``12,500.00`` becomes 1250000. A *quantity* keeps its decimal
point and is rounded to an integer, so ``1,234.500`` becomes 1235. The ERP writes both leading and trailing minus
signs, and jobs interpret them differently; see :class:`MinusSignMode`.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    INTEGER_DECIMAL_TYPE,
    ColumnOrName,
    as_column,
    default_if_null,
)

# Validate the format before casting, because a cast alone would accept strings such as ``1e3``.
_AMOUNT_PATTERN = r"^[0-9]{1,38}\z"
_QUANTITY_PATTERN = r"^(?:[0-9]{1,38}|(?=.{2,39}\z)[0-9]*\.[0-9]*)\z"

OUTFLOW_FLAG = "H"


class MinusSignMode(Enum):
    """How to interpret a minus sign in a numeric string."""

    ANYWHERE = "negative wherever it stands"
    LEADING = "negative in front, unreadable elsewhere"
    IGNORED = "ignored wherever it stands"
    LEADING_IGNORED = "ignored in front, unreadable elsewhere"


def parse_amount(
    text: ColumnOrName,
    minus: MinusSignMode = MinusSignMode.ANYWHERE,
    *,
    strict: bool = False,
) -> Column:
    """Parse an amount as a decimal with scale 0.

    Nulls become 0. Malformed values also become 0, or raise an error if ``strict`` is set.
    """
    return _parse_number(as_column(text), _extract_amount_digits(text), minus, strict)


def parse_quantity(
    text: ColumnOrName,
    minus: MinusSignMode = MinusSignMode.ANYWHERE,
    *,
    strict: bool = False,
) -> Column:
    """Parse a quantity, rounding half away from zero.

    Null and malformed values are handled as in :func:`parse_amount`.
    """
    return _parse_number(as_column(text), _extract_quantity_digits(text), minus, strict)


def is_malformed_amount(text: ColumnOrName) -> Column:
    return F.isnotnull(text) & _extract_amount_digits(text).isNull()


def is_malformed_quantity(text: ColumnOrName) -> Column:
    return F.isnotnull(text) & _extract_quantity_digits(text).isNull()


def has_non_leading_minus(text: ColumnOrName) -> Column:
    """Check whether a minus sign appears after the first character."""
    return F.locate("-", text, 2) > 0


def debit_credit_sign(flag: ColumnOrName) -> Column:
    """Return -1 for an outflow and 1 for any other value, including null."""
    return F.when(as_column(flag) == OUTFLOW_FLAG, -1).otherwise(1)


def _extract_amount_digits(text: ColumnOrName) -> Column:
    return _extract_digits(text, ",.-", _AMOUNT_PATTERN)


def _extract_quantity_digits(text: ColumnOrName) -> Column:
    return _extract_digits(text, ",-", _QUANTITY_PATTERN)


def _extract_digits(text: ColumnOrName, chars_to_remove: str, pattern: str) -> Column:
    for character in chars_to_remove:
        text = F.replace(text, F.lit(character))
    return F.regexp_substr(F.trim(text), F.lit(pattern))


def _parse_number(
    text: Column, digits: Column, minus: MinusSignMode, strict: bool
) -> Column:
    sign = F.lit("")
    if minus in (MinusSignMode.ANYWHERE, MinusSignMode.LEADING):
        sign = F.when(text.contains("-"), "-").otherwise("")
    if minus in (MinusSignMode.LEADING, MinusSignMode.LEADING_IGNORED):
        sign = F.when(~has_non_leading_minus(text), sign)
    value = F.concat(sign, digits).cast(INTEGER_DECIMAL_TYPE)
    if strict:
        value = F.coalesce(
            value,
            F.when(
                text.isNotNull(), F.raise_error(F.concat(F.lit("Not a number: "), text))
            ),
        )
    return default_if_null(value)
