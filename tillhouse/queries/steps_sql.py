"""DuckDB reference queries for the individual report transformations, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries.loads_sql import dated_lines_sql
from tillhouse.queries.master_data_sql import (
    EFFECTIVE_PRICES_SQL,
    LOCATIONS,
    PRICE_ORDER,
    PRICES,
)
from tillhouse.queries.reports_sql import CURRENT_MONTH_MOVEMENTS, weekly_costs_sql
from tillhouse.queries.terms_sql import (
    INVOICE_KEY,
    POSTING_DATE,
    SIGNED_QUANTITY,
    SIGNED_VALUE,
    ITEM_WAREHOUSE_KEY,
    POS_LINES,
    amount,
    erp_date,
    to_item_number,
    date_from_key,
    trunc_to_week,
    period,
    quantity,
    same,
    zero_if_non_leading_minus,
)

_HISTORY = "(FROM movement_lines WHERE delivery = 0)"
_VALID_LOCATIONS = f"(FROM {LOCATIONS} WHERE company IS NOT NULL AND item_number IS NOT NULL AND warehouse IS NOT NULL)"
_INVOICE_NUMBER_KEY = "is_return, company, create_date, invoice_number"

LAST_WEEKS_BILLS_SQL = (
    f"FROM billing_headers WHERE {trunc_to_week(erp_date('fkdat'))} = DATE '2024-03-11'"
)
LAST_WEEKS_POS_LINES_SQL = f"FROM pos_lines WHERE {trunc_to_week(date_from_key('create_date'))} = DATE '2024-03-11'"
FILTERED_POS_LINES_SQL = f"SELECT * EXCLUDE (day) FROM {POS_LINES}"
FILTERED_MOVEMENTS_SQL = f"FROM {_HISTORY} WHERE mblnr IS NOT NULL AND bwart <> '101'"
REPORTED_PRODUCTS_SQL = (
    "FROM item_master WHERE record_type = 'product' AND business_area = '10'"
)
TRADING_HOURS_FOOTFALL_SQL = "FROM footfall WHERE traffic_date::TIME >= TIME '08:00:00'"
BACK_DATED_LINES_SQL = f"FROM {dated_lines_sql()} WHERE xauto IS NULL AND {POSTING_DATE} < DATE '2024-02-29'"

STOCKED_PERIODS_SQL = f"""
SELECT {to_item_number()} AS item_number, bwkey AS warehouse, {period()} AS period_start, sum({quantity("lbkum")}) AS quantity,
       sum({amount("salk3")}) AS value
FROM stock_balances WHERE matnr IS NOT NULL AND bwkey IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL HAVING quantity > 0
"""

COUNT_SHEET_SQL = f"""
SELECT bwkey AS warehouse, {to_item_number()} AS item_number, {quantity("lbkum")} AS book_quantity, '' AS counted
FROM stock_balances
"""

INVOICED_COSTS_SQL = f"""
SELECT vbeln AS bill_number, {to_item_number()} AS item_number, werks AS warehouse, {erp_date("prsdt")} AS pricing_date,
       {zero_if_non_leading_minus("wavwr", amount("wavwr"))} AS unit_cost, week_start, xblnr AS invoice_ref
FROM billing_lines JOIN (
    SELECT DISTINCT vbeln, xblnr, {trunc_to_week(erp_date("fkdat"))} AS week_start FROM billing_headers WHERE delivery = 0
) USING (vbeln)
WHERE delivery = 0 AND week_start = {trunc_to_week("pricing_date")}
"""

LATEST_BARCODES_SQL = """
SELECT company, item_number,
       first(alias_number ORDER BY create_date DESC NULLS LAST, alias_number NULLS FIRST) AS barcode
FROM item_master WHERE record_type = 'barcode' GROUP BY ALL
"""
STOCKED_BARCODES_SQL = f"FROM {_VALID_LOCATIONS} LEFT JOIN ({LATEST_BARCODES_SQL}) USING (company, item_number)"

INVOICE_TOTALS_SQL = f"""
SELECT {INVOICE_KEY}, count(*) FILTER (invoice_type = 31) AS item_lines,
       count(*) FILTER (invoice_type = 35) AS discount_lines, sum(if(invoice_type = 31, local_amount, 0)) AS total,
       sum(if(invoice_type = 35, local_amount, 0)) AS discount
FROM {POS_LINES} GROUP BY ALL
"""

_INVOICE_ITEMS = f"""(
    SELECT {INVOICE_KEY}, item_number, sum(invoice_quantity) AS quantity,
           sum(local_amount::DOUBLE / nullif(invoice_quantity, 0)) AS unit_price
    FROM {POS_LINES}
    WHERE invoice_type = 31 AND company IS NOT NULL AND create_date IS NOT NULL AND invoice_number IS NOT NULL
    GROUP BY ALL
)"""

ITEMS_WITH_DISCOUNTS_SQL = f"""
SELECT i.*, local_amount AS discount, nullif(count(local_amount), 0) AS equal_discounts
FROM {_INVOICE_ITEMS} i LEFT JOIN {POS_LINES} d ON {same("d", "i", INVOICE_KEY)} AND invoice_type = 35 GROUP BY ALL
"""

ITEMS_WITH_TOTALS_SQL = f"""
SELECT i.*, total AS invoice_total, count(*) AS equal_totals
FROM {_INVOICE_ITEMS} i JOIN ({INVOICE_TOTALS_SQL}) t ON {same("t", "i", _INVOICE_NUMBER_KEY)} AND item_lines > 0 GROUP BY ALL
"""

ITEMS_WITH_COSTS_SQL = f"""
SELECT i.*, bill_number, pricing_date, unit_cost
FROM (SELECT *, {trunc_to_week(date_from_key("create_date"))} AS week_start FROM {_INVOICE_ITEMS}) i
LEFT JOIN ({weekly_costs_sql("l.delivery = 0 AND h.delivery = 0")}) c
  ON {same("c", "i", "week_start, item_number, warehouse")} AND invoice_ref = invoice_number::VARCHAR
"""

FOOTFALL_BY_STORE_SQL = """
SELECT f.*, store_code, s.shop_no AS store_name
FROM footfall f JOIN stores s ON active = 1 AND contains(store_code, f.shop_no)
"""

STORE_BALANCES_SQL = """
SELECT b.*, shop_no AS store_name FROM stock_balances b JOIN stores ON active = 1 AND store_code = bwkey
"""

NET_MOVEMENTS_SQL = f"""
SELECT matnr, werks, count(*) AS line_count, sum({SIGNED_QUANTITY}) AS net_quantity, sum({SIGNED_VALUE}) AS net_value
FROM {_HISTORY} GROUP BY ALL
"""

LAST_MOVEMENTS_SQL = f"SELECT matnr, werks, max({POSTING_DATE}) AS last_movement FROM {_HISTORY} GROUP BY ALL"

DAILY_VISITORS_SQL = """
SELECT shop_no AS warehouse, traffic_date::DATE AS day, sum(in_count)::BIGINT AS visitors FROM footfall GROUP BY ALL
"""

OPEN_MONTHS_SQL = f"""
FROM (
    SELECT matnr, bwkey, last_day({period()}) + 1 AS open_from, count(*) AS balance_rows,
           max({quantity("lbkum")}) AS opening_quantity, max(abs({amount("salk3")})) AS opening_value
    FROM stock_balances GROUP BY ALL
) JOIN (
    SELECT matnr, werks AS bwkey, date_trunc('month', {POSTING_DATE})::DATE AS month, count(*) AS line_count,
           sum({SIGNED_QUANTITY}) AS net_quantity, sum({SIGNED_VALUE}) AS net_value
    FROM {_HISTORY} GROUP BY ALL
) USING (matnr, bwkey)
WHERE month BETWEEN open_from AND DATE '2024-02-01'
"""

CLOSING_BALANCES_SQL = f"""
SELECT b.matnr, bwkey, max({quantity("lbkum")}) + sum({SIGNED_QUANTITY}) AS quantity,
       max(abs({amount("salk3")})) + sum({SIGNED_VALUE}) AS value,
       date_trunc('month', min({POSTING_DATE}))::DATE AS first_month,
       date_trunc('month', max({POSTING_DATE}))::DATE AS last_month
FROM stock_balances b JOIN {_HISTORY} l ON l.matnr = b.matnr AND werks = bwkey
WHERE {POSTING_DATE} > last_day({period()}) AND {POSTING_DATE} <= DATE '2024-02-29'
GROUP BY ALL
"""

OPENINGS_AND_MOVEMENTS_SQL = f"""
SELECT item_number, warehouse, o.pieces AS opening_quantity, o.worth AS opening_value, m.pieces AS moved_quantity,
       m.worth AS moved_value
FROM (
    SELECT {to_item_number()} AS item_number, bwkey AS warehouse, {quantity("lbkum")} AS pieces, {amount("salk3")} AS worth
    FROM stock_balances
) o FULL JOIN {CURRENT_MONTH_MOVEMENTS} m USING (item_number, warehouse)
WHERE item_number IS NOT NULL AND warehouse IS NOT NULL
"""

FALLBACK_PRICES_SQL = f"""
WITH in_force AS ({EFFECTIVE_PRICES_SQL})
SELECT DISTINCT l.*, coalesce(o.sales_campaign, f.sales_campaign) AS sales_campaign,
       coalesce(o.sales_price, f.sales_price) AS sales_price,
       CASE WHEN o.sales_price IS NOT NULL THEN 'own' WHEN f.sales_price IS NOT NULL THEN 'fallback'
            ELSE 'none' END AS price_source
FROM {_VALID_LOCATIONS} l
LEFT JOIN in_force o ON {same("o", "l", ITEM_WAREHOUSE_KEY)}
LEFT JOIN in_force f ON {same("f", "l", "company, item_number")}
"""

PRICES_WITHOUT_CUTOFF_SQL = f"""
FROM {PRICES} p WHERE valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {ITEM_WAREHOUSE_KEY} ORDER BY {PRICE_ORDER}) = 1
"""

BEST_ITEM_PRICES_SQL = f"""
FROM {PRICES} p WHERE valid_from <= 20240320
QUALIFY row_number() OVER (PARTITION BY company, item_number ORDER BY {PRICE_ORDER}, warehouse NULLS FIRST) = 1
"""

SALES_AND_RETURNS_SQL = f"""
SELECT DISTINCT * EXCLUDE (is_return, day)
                  REPLACE (if(is_return, -invoice_quantity, invoice_quantity) AS invoice_quantity)
FROM {POS_LINES} WHERE invoice_type = 31
"""
