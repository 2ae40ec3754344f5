"""Price and cost calculations. All use decimal arithmetic and round half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import INTEGER_DECIMAL_TYPE, ColumnOrName, as_column

# POS amounts and list prices include 10% VAT. Campaign code N denotes the normal price.
VAT_FACTOR = Decimal("1.1")
NORMAL_CAMPAIGN = "N"


def price_ex_vat(
    price: ColumnOrName, scale: int, vat_factor: Decimal = VAT_FACTOR
) -> Column:
    """Return the price excluding VAT, rounded to ``scale`` decimal places."""
    return (as_column(price) / F.lit(vat_factor)).cast(f"decimal(36,{scale})")


def gross_price(
    price: ColumnOrName,
    campaign: ColumnOrName,
    scale: int,
    vat_factor: Decimal = VAT_FACTOR,
) -> Column:
    """Return the list price for reporting. VAT is removed from normal prices but not from campaign prices."""
    list_price = as_column(price).cast(f"decimal(36,{scale})")
    return F.when(
        as_column(campaign) == NORMAL_CAMPAIGN, price_ex_vat(price, scale, vat_factor)
    ).otherwise(list_price)


def unit_cost(value: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Divide an integer value by an integer quantity and round to an integer. Return null if the quantity is 0.

    Rounding is based on the remainder to avoid double rounding: high-precision decimal division rounds to six
    decimal places, and rounding that result again would turn 0.4999996 into 1.
    """
    value = as_column(value).cast(INTEGER_DECIMAL_TYPE)
    quantity = as_column(quantity).cast(INTEGER_DECIMAL_TYPE)
    remainder = F.try_mod(value, quantity)
    quotient_sign = (F.signum(value) * F.signum(quantity)).cast("int")
    rounding_adjustment = F.when(
        F.abs(remainder) >= F.abs(quantity) - F.abs(remainder), quotient_sign
    ).otherwise(0)
    divisible_value = value - remainder
    # A scale of 6 leaves 32 integer digits. To avoid overflow, compute larger quotients in millions and then
    # remove the decimal point.
    scaled_quotient = F.try_divide(
        divisible_value, F.try_multiply(quantity, F.lit(10**6))
    )
    large_quotient = F.replace(scaled_quotient.cast("string"), F.lit("."))
    quotient = F.coalesce(
        F.try_divide(divisible_value, quantity).cast(INTEGER_DECIMAL_TYPE),
        large_quotient.cast(INTEGER_DECIMAL_TYPE),
    )
    return (quotient + rounding_adjustment).cast("decimal(36,0)")
