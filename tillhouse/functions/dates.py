"""Column expressions for parsing ERP dates and POS date keys, and for the reporting calendar.

Only real calendar dates in the years 1900 to 9999 are valid. Anything else, such as ``00.00.0000``, is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

NULL_DATE_SENTINEL = "00.00.0000"

# Date formats expected by report consumers.
SLASH_DATE_FORMAT = "yyyy/MM/dd"
ISO_DATE_FORMAT = "yyyy-MM-dd"

_YEAR_PATTERN = "(?:19|[2-9][0-9])[0-9]{2}"


def parse_dotted_date(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse a ``day.month.year`` string. Invalid dates return null, or raise an error if ``strict`` is set."""
    text = as_column(text)
    year = F.substring_index(text, ".", -1)
    day = F.substring_index(text, ".", 1)
    month = F.substring_index(F.substring_index(text, ".", 2), ".", -1)
    # Reordering the parts and casting is several times faster than parsing with a format pattern.
    parsed = F.when(
        text.rlike(rf"^[0-9]{{1,2}}\.[0-9]{{1,2}}\.{_YEAR_PATTERN}\z"),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )
    if strict:
        return F.coalesce(
            parsed,
            F.when(
                text.isNotNull(), F.raise_error(F.concat(F.lit("Not a date: "), text))
            ),
        )
    return parsed


def parse_date_key(key: ColumnOrName) -> Column:
    """Parse an integer ``yyyyMMdd`` date key, returning null if it is invalid."""
    key, zero = as_column(key), F.lit(0)
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(key.between(1900_01_01, 9999_12_31), midnight.cast("date"))


def to_date_key(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def format_date(date_col: ColumnOrName, date_format: str = ISO_DATE_FORMAT) -> Column:
    return F.date_format(date_col, date_format)


def date_parts(timestamp_col: ColumnOrName) -> Column:
    """Split a local timestamp into a struct of date, year, month, day of month, weekday name and hour."""
    date_col = as_column(timestamp_col).cast("date")
    return F.struct(
        date_col.alias("day"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day_of_month"),
        F.date_format(date_col, "EEEE").alias("weekday"),
        F.hour(timestamp_col).alias("hour"),
    )


def period_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of a balance period from its year and month strings, or null if they are invalid."""
    year_month = F.concat(year, F.lit("-"), month)
    return F.when(
        year_month.rlike(rf"^{_YEAR_PATTERN}-[0-9]{{1,2}}\z"),
        year_month.try_cast("date"),
    )


def next_period_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the next period. The given period's balance excludes movements from that day on."""
    return F.add_months(period_start(year, month), 1)


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def week_end(date_col: ColumnOrName) -> Column:
    """Return the Sunday on or after the date."""
    return F.date_add(week_start(date_col), 6)


def last_full_week(as_of: ColumnOrName) -> tuple[Column, Column]:
    """Return the Monday and Sunday of the latest week that ends strictly before ``as_of``."""
    return F.date_sub(week_start(as_of), 7), F.date_sub(week_start(as_of), 1)


def previous_month_end(as_of: ColumnOrName) -> Column:
    return F.date_sub(F.trunc(as_of, "month"), 1)


def reporting_month_start(as_of: ColumnOrName) -> Column:
    """Return the first day of the reporting month. On the 1st, the previous month is still being reported."""
    return F.trunc(F.date_sub(as_of, 1), "month")
