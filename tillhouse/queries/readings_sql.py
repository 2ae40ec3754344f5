"""DuckDB reference queries for the raw value profiling entry points."""

from __future__ import annotations

from tillhouse.queries.terms_sql import (
    amount,
    erp_date,
    to_item_number,
    date_from_key,
    period,
    quantity,
    rounded_quotient,
    zero_if_non_leading_minus,
)


def _value_counts_sql(table: str, fields: str, derived_columns: str) -> str:
    return f"SELECT *, {derived_columns} FROM (SELECT {fields}, count(*) AS row_count FROM {table} GROUP BY ALL)"


def _sign_rule_columns_sql(raw_column: str, parsed_expr: str) -> str:
    return f"""{parsed_expr} AS minus_anywhere, {zero_if_non_leading_minus(raw_column, parsed_expr)} AS minus_leading,
        abs(minus_anywhere) AS minus_ignored, abs(minus_leading) AS minus_leading_ignored"""


_NET_PRICE = f"({rounded_quotient('sales_price * 1000', '11')}::DECIMAL(30, 0) * 0.01)::DECIMAL(36, 2)"
_BILLING_DATE = erp_date("fkdat")

MATERIAL_FORMATS_SQL = _value_counts_sql(
    "movement_lines", "matnr", f"{to_item_number()} AS item_number"
)
POS_CODES_SQL = _value_counts_sql(
    "pos_lines",
    "warehouse, item_number",
    "trim(warehouse, ' ') AS clean_warehouse, trim(item_number, ' ') AS clean_item_number",
)
PARSED_AMOUNTS_SQL = _value_counts_sql(
    "movement_lines", "dmbtr", _sign_rule_columns_sql("dmbtr", amount("dmbtr"))
)
PARSED_QUANTITIES_SQL = _value_counts_sql(
    "movement_lines", "menge", _sign_rule_columns_sql("menge", quantity("menge"))
)
DIRECTION_SIGNS_SQL = _value_counts_sql(
    "movement_lines", "bwart, shkzg", "if(shkzg = 'H', -1, 1) AS sign"
)
POS_QUANTITIES_SQL = _value_counts_sql(
    "pos_lines",
    "invoice_type, invoice_quantity",
    "coalesce(invoice_quantity, 0) AS counts_as",
)
POSTING_DATES_SQL = _value_counts_sql(
    "movement_lines", "hsdat", f"{erp_date('hsdat')} AS day"
)
DATE_KEYS_SQL = _value_counts_sql(
    "pos_lines", "create_date", f"{date_from_key('create_date')} AS day"
)
DATE_FORMATS_SQL = _value_counts_sql(
    "billing_headers",
    "fkdat",
    f"""strftime({_BILLING_DATE}, '%Y%m%d')::INT AS date_key, strftime({_BILLING_DATE}, '%Y/%m/%d') AS slashed,
        {_BILLING_DATE}::VARCHAR AS iso""",
)
READING_HOURS_SQL = """
SELECT traffic_date::DATE AS day, year(traffic_date)::INT AS year, month(traffic_date)::INT AS month,
       day(traffic_date)::INT AS day_of_month, dayname(traffic_date) AS weekday, hour(traffic_date)::INT AS hour,
       count(*) AS row_count
FROM footfall GROUP BY ALL
"""
BALANCE_PERIODS_SQL = _value_counts_sql(
    "stock_balances", "lfgja, lfmon", f"last_day({period()}) + 1 AS open_from"
)
NET_PRICES_SQL = _value_counts_sql(
    "price_list", "sales_price", f"{_NET_PRICE} AS net_price"
)
GROSS_PRICES_SQL = _value_counts_sql(
    "price_list",
    "sales_campaign, sales_price",
    f"""if(sales_campaign = 'N', {rounded_quotient("sales_price * 100", "110")}, round(sales_price))::DECIMAL(36, 0)
            AS in_sales_report,
        if(sales_campaign = 'N', {_NET_PRICE}, sales_price) AS in_stock_report""",
)
UNIT_COSTS_SQL = _value_counts_sql(
    "stock_balances",
    "lbkum, salk3",
    f"""(sign({quantity("lbkum")}) * {rounded_quotient(amount("salk3"), f"nullif(abs({quantity('lbkum')}), 0)")})
        ::DECIMAL(36, 0) AS unit_cost""",
)
