"""DuckDB reference queries for the maintenance entry points."""

from __future__ import annotations

from tillhouse.queries.intake_sql import VALUATIONS_SQL
from tillhouse.queries.loads_sql import BILLING_HEADERS_SQL, dated_lines_sql
from tillhouse.queries.terms_sql import null_safe_equal, erp_date, period
from tillhouse.schemas import BILLING_HEADERS


def _replace_by_bill_sql(table: str, quantifier: str) -> str:
    return f"""
    SELECT * EXCLUDE (delivery) FROM {table} h
    WHERE delivery = 0 AND NOT EXISTS (FROM {table} s WHERE s.delivery <> 0 AND s.vbeln = h.vbeln)
    UNION ALL SELECT {quantifier} * EXCLUDE (delivery) FROM {table} WHERE delivery <> 0
    """


TABLE_SIZES_SQL = """
WITH given AS (
    SELECT 'mkpf' AS entity, delivery FROM movement_headers UNION ALL SELECT 'mseg', delivery FROM movement_lines
    UNION ALL SELECT 'vbrk', delivery FROM billing_headers UNION ALL SELECT 'vbrp', delivery FROM billing_lines
    UNION ALL SELECT unnest(['mara', 'mkpf', 'mseg', 'mbewh', 'bsim', 'vbrk', 'vbrp']), NULL
)
SELECT 'balances' AS table_name, count(*) AS row_count FROM stock_balances
UNION ALL SELECT 'history/' || entity, count(*) FILTER (delivery = 0) FROM given GROUP BY entity
UNION ALL SELECT 'staging/' || entity, count(*) FILTER (delivery <> 0) FROM given GROUP BY entity
"""

BILLS_BY_NUMBER_SQL = _replace_by_bill_sql("billing_headers", "ALL")
BILL_LINES_BY_NUMBER_SQL = _replace_by_bill_sql("billing_lines", "DISTINCT")

IDEMPOTENT_BILLS_SQL = f"""
FROM ({BILLING_HEADERS_SQL})
EXCEPT ALL
SELECT * EXCLUDE (delivery) FROM billing_headers h
WHERE delivery = 0 AND {erp_date("fkdat")} IS NULL
  AND EXISTS (FROM billing_headers s WHERE s.delivery <> 0 AND {null_safe_equal("s", "h", ", ".join(BILLING_HEADERS.columns))})
"""

DATED_LINES_SQL = f"FROM {dated_lines_sql()}"
UNCANCELLED_BILLS_SQL = "FROM billing_headers WHERE fksto IS DISTINCT FROM 'X'"

REVALUED_BALANCES_SQL = f"""
WITH latest AS (
    SELECT matnr, bwkey, lfgja, lfmon, lbkum, salk3 FROM ({VALUATIONS_SQL})
    WHERE matnr IS NOT NULL AND bwkey IS NOT NULL AND {period()} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY matnr, bwkey
                               ORDER BY {period()} DESC, lfmon, lbkum NULLS FIRST, salk3 NULLS FIRST) = 1
)
FROM stock_balances ANTI JOIN latest USING (matnr, bwkey)
UNION ALL BY NAME
FROM latest LEFT JOIN (SELECT * EXCLUDE (lfgja, lfmon, lbkum, salk3) FROM stock_balances) USING (matnr, bwkey)
"""

DELIVERY_RANGES_SQL = f"""
SELECT delivery, min({erp_date("fkdat")}) AS first_date, max({erp_date("fkdat")}) AS last_date
FROM billing_headers GROUP BY ALL
"""

DISTINCT_MOVEMENTS_SQL = "SELECT DISTINCT * EXCLUDE (delivery) FROM movement_lines"

SUPERSEDED_HEADERS_SQL = """
SELECT * EXCLUDE (delivery) FROM (FROM movement_headers WHERE delivery = 0)
SEMI JOIN (FROM movement_headers WHERE delivery <> 0) USING (mblnr, mjahr, budat, bldat)
"""

KEYS_WITHOUT_BALANCE_SQL = """
FROM (SELECT DISTINCT matnr, werks AS bwkey FROM movement_lines) ANTI JOIN stock_balances USING (matnr, bwkey)
"""

ALL_KEYS_SQL = "SELECT matnr, bwkey FROM stock_balances UNION SELECT matnr, werks FROM movement_lines"
