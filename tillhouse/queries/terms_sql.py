"""DuckDB SQL fragments for the domain definitions shared by the ``*_sql`` modules.

Those modules are reference implementations for testing the Spark plans. They deliberately use naive joins and ignore
performance, so that they stay independent of the plans' optimisations. They expect one view per source table.
"""

from __future__ import annotations


def erp_date(column: str) -> str:
    pattern = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
    return (
        f"(CASE WHEN regexp_full_match({column}, '{pattern}') AND right({column}, 4) >= '1900' "
        f"THEN try_strptime({column}, '%d.%m.%Y')::DATE END)"
    )


def date_from_key(key: str) -> str:
    return f"(CASE WHEN {key} BETWEEN 19000101 AND 99991231 THEN try_strptime({key}::VARCHAR, '%Y%m%d')::DATE END)"


def period() -> str:
    return (
        "(CASE WHEN regexp_full_match(lfgja, '[0-9]{4}') AND lfgja >= '1900' "
        "AND regexp_full_match(lfmon, '0?[1-9]|1[0-2]') THEN make_date(lfgja::INT, lfmon::INT, 1) END)"
    )


def trunc_to_week(date_expr: str) -> str:
    return f"date_trunc('week', {date_expr})::DATE"


def to_item_number(column: str = "matnr") -> str:
    return f"ltrim({column}, '0')"


def is_amount(column: str) -> str:
    return f"regexp_full_match(regexp_replace({column}, '[,.-]', '', 'g'), ' *[0-9]{{1,38}} *')"


def is_quantity(column: str) -> str:
    return f"({is_amount(column)} AND regexp_full_match(regexp_replace({column}, '[,-]', '', 'g'), ' *[0-9]*[.]?[0-9]* *'))"


def amount(column: str) -> str:
    return _parse_number(column, is_amount(column), "[, .-]")


def quantity(column: str) -> str:
    return _parse_number(column, is_quantity(column), "[, -]")


def has_non_leading_minus(column: str) -> str:
    return f"coalesce({column} LIKE '_%-%', false)"


def zero_if_non_leading_minus(column: str, value: str) -> str:
    return f"(CASE WHEN {has_non_leading_minus(column)} THEN 0 ELSE {value} END)"


def negate_if(condition: str, value: str) -> str:
    return f"({value} * CASE WHEN {condition} THEN -1 ELSE 1 END)"


def apply_debit_credit_sign(value: str) -> str:
    return negate_if("shkzg = 'H'", value)


def same(left: str, right: str, columns: str, operator: str = "=") -> str:
    """Build a join condition between two table aliases on the comma-separated ``columns``."""
    return " AND ".join(
        f"{left}.{column} {operator} {right}.{column}" for column in columns.split(", ")
    )


def null_safe_equal(left: str, right: str, columns: str) -> str:
    """Build a join condition like :func:`same`, using null-safe equality."""
    return same(left, right, columns, "IS NOT DISTINCT FROM")


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Divide an integer by a positive integer, rounding half away from zero. Avoids DuckDB's cast to double."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"({denominator})::HUGEINT"
    return (
        f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor})))"
    )


def _parse_number(column: str, is_valid: str, strip_pattern: str) -> str:
    digits = f"CASE WHEN contains({column}, '-') THEN '-0' ELSE '0' END || regexp_replace({column}, '{strip_pattern}', '', 'g')"
    return f"(CASE WHEN {is_valid} THEN {digits} ELSE '0' END)::DECIMAL(38, 0)"


SIGNED_QUANTITY = apply_debit_credit_sign(quantity("menge"))
SIGNED_VALUE = apply_debit_credit_sign(amount("dmbtr"))
POSTING_DATE = erp_date("hsdat")
INVOICE_KEY = "is_return, company, warehouse, create_date, invoice_number"
ITEM_WAREHOUSE_KEY = "company, item_number, warehouse"

POS_LINES = f"""(
    SELECT *, {date_from_key("create_date")} AS day FROM pos_lines
    WHERE invoice_type IN (31, 35) AND local_amount <> 0 AND (is_return OR coalesce(lot_number, '') = '')
)"""
IS_COMPLETE = "company IS NOT NULL AND warehouse IS NOT NULL AND invoice_number IS NOT NULL AND day IS NOT NULL"
COMPLETE_LINES = f"(FROM {POS_LINES} WHERE {IS_COMPLETE})"
SALES_LINES = (
    f"(FROM {COMPLETE_LINES} WHERE invoice_type = 31 AND item_number IS NOT NULL)"
)
ACTIVE_STORE_CODES = "(SELECT store_code FROM stores WHERE active = 1)"
