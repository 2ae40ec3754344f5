"""DuckDB reference queries for the load and balance entry points, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries.intake_sql import HEADER_ORDER
from tillhouse.queries.terms_sql import (
    POSTING_DATE,
    SIGNED_QUANTITY,
    SIGNED_VALUE,
    null_safe_equal,
    amount,
    erp_date,
    is_amount,
    is_quantity,
    to_item_number,
    trunc_to_week,
    period,
    quantity,
    same,
    apply_debit_credit_sign,
    zero_if_non_leading_minus,
)


def dated_lines_sql(header_condition: str = "true") -> str:
    """Build a subquery of staged lines ``l`` with dates from the top-ranked header ``h`` matching ``header_condition``."""
    return f"""(
        SELECT l.* EXCLUDE (line)
                   REPLACE (if(h.mblnr IS NULL, vfdat, bldat) AS vfdat, if(h.mblnr IS NULL, hsdat, budat) AS hsdat)
        FROM (SELECT *, row_number() OVER () AS line FROM movement_lines WHERE delivery <> 0) l
        LEFT JOIN movement_headers h ON {same("h", "l", "mblnr, mjahr")} AND ({header_condition})
        QUALIFY row_number() OVER (PARTITION BY line ORDER BY {HEADER_ORDER}) = 1
    )"""


def _retained_history_sql(table: str, match_condition: str) -> str:
    return f"""
    SELECT * EXCLUDE (delivery) FROM {table} h
    WHERE delivery = 0 AND NOT EXISTS (FROM {table} s WHERE s.delivery <> 0 AND {match_condition})
    """


def _replace_by_range_sql(table: str, date_column: str) -> str:
    date_expr = erp_date(date_column)
    return f"""
    SELECT * EXCLUDE (delivery) FROM {table}
    WHERE delivery <> 0 OR NOT coalesce({date_expr} BETWEEN (SELECT min({date_expr}) FROM {table} WHERE delivery <> 0)
                                                  AND (SELECT max({date_expr}) FROM {table} WHERE delivery <> 0), false)
    """


def _upsert_balances_sql(totals_sql: str, new_quantity: str, new_value: str) -> str:
    return f"""
    WITH totals AS MATERIALIZED ({totals_sql})
    SELECT b.* REPLACE (if(t.matnr IS NULL, lfgja, '2024') AS lfgja, if(t.matnr IS NULL, lfmon, '2') AS lfmon,
                        if(t.matnr IS NULL, lbkum, ({new_quantity})::VARCHAR) AS lbkum,
                        if(t.matnr IS NULL, salk3, ({new_value})::VARCHAR) AS salk3)
    FROM stock_balances b LEFT JOIN totals t ON t.matnr = b.matnr AND t.werks = b.bwkey
    UNION ALL BY NAME
    SELECT matnr, werks AS bwkey, year(latest)::VARCHAR AS lfgja, month(latest)::VARCHAR AS lfmon,
           pieces::VARCHAR AS lbkum, worth::VARCHAR AS salk3
    FROM totals t WHERE NOT EXISTS (FROM stock_balances b WHERE t.matnr = b.matnr AND t.werks = b.bwkey)
    """


_DISTINCT_DATED_LINES = f"SELECT DISTINCT * EXCLUDE (delivery) FROM {dated_lines_sql()}"
_KEY_MATCH_CONDITION = same("s", "h", "matnr, werks, mblnr")

MOVEMENT_HEADERS_SQL = f"""
{_retained_history_sql("movement_headers", same("s", "h", "mblnr, mjahr, budat, bldat"))}
UNION ALL SELECT * EXCLUDE (delivery) FROM movement_headers WHERE delivery <> 0
"""
MOVEMENTS_SQL = f"{_retained_history_sql('movement_lines', _KEY_MATCH_CONDITION)} UNION ALL {_DISTINCT_DATED_LINES}"
IDEMPOTENT_MOVEMENTS_SQL = f"""
{_retained_history_sql("movement_lines", null_safe_equal("s", "h", "matnr, werks, mblnr, mjahr"))} UNION ALL {_DISTINCT_DATED_LINES}
"""
BILLING_HEADERS_SQL = _replace_by_range_sql("billing_headers", "fkdat")
BILLING_LINES_SQL = _replace_by_range_sql("billing_lines", "prsdt")

CLEANED_MOVEMENTS_SQL = f"""
SELECT * EXCLUDE (delivery) FROM {dated_lines_sql("h.delivery <> 0")}
WHERE vfdat <> '00.00.0000' AND xauto IS DISTINCT FROM 'X'
"""

_REDELIVERED_LINES = (
    f"FROM movement_lines s WHERE s.delivery <> 0 AND {_KEY_MATCH_CONDITION}"
)

SUPERSEDED_MOVEMENTS_SQL = f"""
SELECT mblnr, mjahr, zeile, matnr, werks, menge, dmbtr,
       CASE WHEN NOT EXISTS ({_REDELIVERED_LINES} AND {null_safe_equal("s", "h", "mjahr")}) THEN 'other_year'
            WHEN NOT EXISTS ({_REDELIVERED_LINES} AND {null_safe_equal("s", "h", "mjahr, zeile")}) THEN 'dropped'
            WHEN EXISTS ({_REDELIVERED_LINES} AND {null_safe_equal("s", "h", "mjahr, zeile, bwart, shkzg, menge, dmbtr")}) THEN 'same'
            ELSE 'changed' END AS fate
FROM movement_lines h WHERE delivery = 0 AND EXISTS ({_REDELIVERED_LINES})
"""

TYPED_MOVEMENTS_SQL = f"""
SELECT mblnr, mjahr, zeile, bwart, {to_item_number()} AS item_number, werks AS warehouse, {erp_date("vfdat")} AS document_date,
       {POSTING_DATE} AS posting_date, {trunc_to_week("posting_date")} AS week_start, last_day(posting_date) AS month_end,
       {SIGNED_QUANTITY} AS signed_quantity, {SIGNED_VALUE} AS signed_value,
       NOT (coalesce({is_quantity("menge")}, true) AND coalesce({is_amount("dmbtr")}, true)) AS unreadable
FROM movement_lines WHERE delivery = 0
"""

RESTATED_BALANCES_SQL = _upsert_balances_sql(
    f"""
    SELECT matnr, werks, sum({apply_debit_credit_sign(zero_if_non_leading_minus("menge", f"abs({quantity('menge')})"))}) AS pieces,
           sum({SIGNED_VALUE}) AS worth, max({POSTING_DATE}) AS latest
    FROM {dated_lines_sql()} WHERE xauto IS NULL AND {POSTING_DATE} < DATE '2024-02-29' GROUP BY ALL
    """,
    "sum(pieces) OVER (PARTITION BY b.matnr, b.bwkey)",
    "sum(worth) OVER (PARTITION BY b.matnr, b.bwkey)",
)

ACCUMULATED_BALANCES_SQL = _upsert_balances_sql(
    f"""
    SELECT matnr, werks, sum({SIGNED_QUANTITY}) AS pieces, sum({SIGNED_VALUE}) AS worth, max({POSTING_DATE}) AS latest
    FROM ({_DISTINCT_DATED_LINES}) WHERE xauto IS NULL AND {POSTING_DATE} <= DATE '2024-02-29' GROUP BY ALL
    """,
    f"pieces + {quantity('lbkum')}",
    f"worth + {amount('salk3')}",
)

ROLLED_BALANCES_SQL = _upsert_balances_sql(
    f"""
    SELECT b.matnr, werks, max({quantity("lbkum")}) + sum({SIGNED_QUANTITY}) AS pieces,
           max(abs({amount("salk3")})) + sum({SIGNED_VALUE}) AS worth, max({POSTING_DATE}) AS latest
    FROM stock_balances b JOIN movement_lines l ON l.matnr = b.matnr AND l.werks = b.bwkey
    WHERE delivery = 0 AND {POSTING_DATE} > last_day({period()}) AND {POSTING_DATE} <= DATE '2024-02-29'
    GROUP BY ALL
    """,
    "pieces",
    "worth",
)
