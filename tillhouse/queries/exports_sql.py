"""Reference DuckDB SQL for the export and SQL statement entry points, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries.terms_sql import COMPLETE_LINES, date_from_key
from tillhouse.schemas import MOVEMENT_HEADERS

_BALANCE_COLUMNS = ["matnr", "lfgja", "lfmon", "lbkum", "salk3"]


def _lines(columns: list[str], separator: str) -> str:
    concat_expr = f" || {separator} || ".join(
        f"coalesce({column}, '')" for column in columns
    )
    return rf"unnest(regexp_split_to_array({concat_expr} || chr(10), '\r\n|\r|\n')[:-2]) AS line_text"


def _values(placeholder: str, alias: str) -> str:
    return f"(SELECT param_value AS {alias} FROM job_parameters WHERE param_field = '{placeholder}')"


def _resolve_getdate(value: str) -> str:
    return f"if(upper({value}) = 'GETDATE()', '2024-03-20', {value})"


def _scalar_parameter_sql(placeholder: str) -> str:
    return f"(SELECT {_resolve_getdate('min(setting)')} FROM {_values(placeholder, 'setting')})"


DELIMITED_LINES_SQL = f"""
SELECT 'tab' AS export_name, {_lines(MOVEMENT_HEADERS.columns, "chr(9)")} FROM movement_headers
UNION ALL SELECT 'comma', {_lines(MOVEMENT_HEADERS.columns, "','")} FROM movement_headers
"""

NAMED_LINES_SQL = f"""
SELECT 'Stock' AS stem, concat('Stock', bwkey, '.txt') AS output_name, {_lines(_BALANCE_COLUMNS, "chr(9)")} FROM stock_balances
UNION ALL
SELECT 'Temp', coalesce(bwkey, 'Temp') || '.txt', {_lines([*_BALANCE_COLUMNS, "bwkey || '.txt'"], "chr(9)")} FROM stock_balances
"""

BINDING_OUTPUTS_SQL = f"""
WITH bindings AS (
    SELECT *, row_number() OVER (ORDER BY warehouse, line_type) AS binding
    FROM {_values("$Warehouse", "warehouse")}, {_values("$LineType", "line_type")}
)
SELECT if(binding = 1, 'lines', 'lines_' || binding) AS output_name, b.warehouse, line_type,
       count(is_return) AS exported_rows, coalesce(sum(local_amount), 0) AS amount
FROM bindings b LEFT JOIN pos_lines l ON l.warehouse = b.warehouse AND invoice_type::VARCHAR = line_type
GROUP BY ALL
"""

WORKBOOK_ROWS_SQL = f"""
SELECT bwkey AS warehouse, {", ".join(f"coalesce({column}, '') AS {column}" for column in _BALANCE_COLUMNS)} FROM stock_balances
"""

LINE_TYPES_SQL = """
SELECT invoice_type, is_return, count(*) AS line_count, sum(local_amount) AS amount FROM pos_lines GROUP BY ALL
"""

LINE_SUMMARY_SQL = f"""
SELECT company, warehouse, is_return, count(*) AS line_count, coalesce(sum(invoice_quantity), 0) AS quantity,
       coalesce(sum(local_amount), 0) AS amount
FROM pos_lines
WHERE {date_from_key("create_date")}::VARCHAR BETWEEN {_scalar_parameter_sql("@FromDate")} AND {_scalar_parameter_sql("@ToDate")}
  AND invoice_type::VARCHAR = {_scalar_parameter_sql("@LineType")}
GROUP BY ALL
"""

MONTH_TO_DATE_SQL = f"""
WITH bindings AS (
    SELECT *, if(regexp_full_match({_resolve_getdate("run_value")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'),
                 try_cast({_resolve_getdate("run_value")} AS DATE), NULL) AS run_date
    FROM {_values("$Warehouse", "warehouse")}, {_values("$RunDate", "run_value")}
)
SELECT b.*, count(day) AS line_count,
       count(DISTINCT (company, day, invoice_number)) FILTER (day IS NOT NULL) AS invoices,
       coalesce(sum(local_amount), 0) AS amount
FROM bindings b LEFT JOIN (FROM {COMPLETE_LINES} WHERE invoice_type = 31 AND NOT is_return) l
  ON l.warehouse = b.warehouse AND day BETWEEN date_trunc('month', run_date) AND run_date
GROUP BY ALL
"""
