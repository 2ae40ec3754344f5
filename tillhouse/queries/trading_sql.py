"""DuckDB reference queries for the expected results of the trading entry points as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries.master_data_sql import CURRENT_PRODUCTS_SQL
from tillhouse.queries.terms_sql import (
    ACTIVE_STORE_CODES,
    COMPLETE_LINES,
    INVOICE_KEY,
    ITEM_WAREHOUSE_KEY,
    SALES_LINES,
    amount,
    erp_date,
    to_item_number,
    trunc_to_week,
    negate_if,
    quantity,
    same,
)

_LINES_WITH_STYLE = f"""(
    FROM {SALES_LINES} JOIN ({CURRENT_PRODUCTS_SQL}) USING (company, item_number) WHERE style_code IS NOT NULL
)"""
_NET_AMOUNT = f"sum({negate_if('is_return', 'local_amount')})"

SALES_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(company, warehouse, week_start)))::INT AS depth, company, warehouse, week_start,
       coalesce(sum(local_amount) FILTER (NOT is_return AND invoice_type = 31), 0) AS sold,
       coalesce(sum(local_amount) FILTER (NOT is_return AND invoice_type = 35), 0) AS discounts,
       coalesce(sum({negate_if("invoice_type = 35", "local_amount")}) FILTER (is_return), 0) AS refunded,
       sold - discounts - refunded AS net,
       count(DISTINCT ({INVOICE_KEY})) FILTER (NOT is_return AND invoice_type = 31) AS sale_invoices,
       count(DISTINCT ({INVOICE_KEY})) FILTER (is_return AND invoice_type = 31) AS return_invoices
FROM (SELECT *, {trunc_to_week("day")} AS week_start FROM {COMPLETE_LINES})
GROUP BY ROLLUP (company, warehouse, week_start)
"""

STYLE_MARGINS_SQL = f"""
WITH styles AS (SELECT item_number, min(style_code) AS style_code FROM ({CURRENT_PRODUCTS_SQL}) GROUP BY ALL)
SELECT style_code, date_trunc('month', {erp_date("prsdt")})::DATE AS month_start,
       sum({negate_if("shkzg = 'X'", quantity("fkimg"))}) AS quantity,
       sum({negate_if("shkzg = 'X'", amount("netwr"))}) AS revenue,
       sum({negate_if("shkzg = 'X'", amount("wavwr"))}) AS cost,
       revenue - cost AS margin, margin::DOUBLE / nullif(revenue, 0) AS margin_rate
FROM billing_lines l LEFT JOIN styles ON item_number = {to_item_number()}
WHERE delivery = 0 AND month_start IS NOT NULL
  AND NOT EXISTS (FROM billing_headers h WHERE h.delivery = 0 AND h.vbeln = l.vbeln AND fksto = 'X')
GROUP BY 1, 2
"""

TOP_STYLES_SQL = f"""
WITH placed AS (
    SELECT warehouse, {trunc_to_week("day")} AS week_start, style_code, {_NET_AMOUNT} AS net_amount,
           coalesce(sum({negate_if("is_return", "invoice_quantity")}), 0) AS net_quantity,
           (row_number() OVER (PARTITION BY warehouse, week_start ORDER BY net_amount DESC, style_code))::INT AS place
    FROM {_LINES_WITH_STYLE} GROUP BY 1, 2, 3 HAVING net_amount > 0
)
SELECT p.warehouse, p.week_start, p.place, p.style_code, p.net_amount, p.net_quantity, b.place AS previous_place
FROM placed p LEFT JOIN placed b ON {same("b", "p", "warehouse, style_code")} AND b.week_start = p.week_start - 7
WHERE p.place <= 5
"""

ABC_CLASSES_SQL = f"""
WITH items AS (
    SELECT item_number, {_NET_AMOUNT} AS net_amount FROM {SALES_LINES} GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(greatest(net_amount, 0)) OVER ranking AS cumulative_amount,
           sum(greatest(net_amount, 0)) OVER () AS grand_total
    FROM items WINDOW ranking AS (ORDER BY net_amount DESC, item_number)
)
SELECT * EXCLUDE (grand_total),
       CASE WHEN net_amount > 0 AND cumulative_amount - net_amount < 0.8 * grand_total THEN 'A'
            WHEN net_amount > 0 AND cumulative_amount - net_amount < 0.95 * grand_total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

MATCHED_RETURNS_SQL = f"""
SELECT r.*, s.day AS sale_date, s.invoice_number AS sale_number, (return_date - s.day)::INT AS days_between
FROM (
    SELECT company, warehouse, day AS return_date, invoice_number AS return_number, item_number,
           coalesce(sum(invoice_quantity), 0) AS quantity
    FROM {SALES_LINES} WHERE is_return GROUP BY ALL
) r LEFT JOIN (FROM {SALES_LINES} WHERE NOT is_return AND invoice_quantity > 0) s
  ON {same("s", "r", ITEM_WAREHOUSE_KEY)} AND s.day BETWEEN return_date - 30 AND return_date
QUALIFY row_number() OVER (PARTITION BY r.company, r.warehouse, return_date, return_number, r.item_number
                           ORDER BY s.day DESC, s.invoice_number DESC) = 1
"""

BASKET_PAIRS_SQL = f"""
WITH baskets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item_number) AS baskets, dense_rank() OVER (ORDER BY {INVOICE_KEY}) AS basket
    FROM (SELECT DISTINCT {INVOICE_KEY}, item_number FROM {SALES_LINES} WHERE NOT is_return)
)
SELECT a.item_number AS item_a, b.item_number AS item_b, count(*) AS together, a.baskets AS baskets_a,
       b.baskets AS baskets_b, together::DOUBLE / a.baskets AS confidence,
       together::DOUBLE * (SELECT max(basket) FROM baskets) / (a.baskets * b.baskets) AS lift
FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.item_number < b.item_number
GROUP BY a.item_number, b.item_number, a.baskets, b.baskets HAVING together >= 2
"""

_DAILY_VISITORS = f"""(
    SELECT shop_no AS warehouse, traffic_date::DATE AS day, coalesce(sum(in_count), 0)::BIGINT AS visitors
    FROM footfall WHERE hour(traffic_date) >= 8 AND shop_no IN {ACTIVE_STORE_CODES} GROUP BY ALL
)"""

STORE_CONVERSION_SQL = f"""
WITH sales AS (
    SELECT warehouse, day, count(DISTINCT ({INVOICE_KEY})) FILTER (invoice_type = 31) AS written,
           sum({negate_if("invoice_type = 35", "local_amount")}) AS taken
    FROM {COMPLETE_LINES} WHERE NOT is_return AND warehouse IN {ACTIVE_STORE_CODES} GROUP BY ALL
)
SELECT warehouse, day AS trade_date, visitors, coalesce(written, 0) AS invoices, coalesce(taken, 0) AS takings,
       if(visitors > 0, invoices::DOUBLE / visitors, NULL) AS conversion
FROM {_DAILY_VISITORS} FULL JOIN sales USING (warehouse, day)
"""

PRICE_ELASTICITY_SQL = f"""
WITH observed AS (
    SELECT style_code, item_number, {trunc_to_week("day")} AS week, ln(sum(invoice_quantity)::DOUBLE) AS y,
           ln(sum(local_amount)::DOUBLE / sum(invoice_quantity)) AS x
    FROM {_LINES_WITH_STYLE} WHERE NOT is_return AND local_amount > 0 AND invoice_quantity > 0 GROUP BY ALL
), centred AS (
    SELECT style_code, item_number, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM observed WINDOW own AS (PARTITION BY style_code, item_number)
)
SELECT style_code, count(*) AS observations, count(DISTINCT item_number) AS item_count,
       if(sum(dx * dx) >= 0.001, round(sum(dx * dy) / sum(dx * dx), 6), NULL) AS elasticity
FROM centred GROUP BY ALL
"""

# Ground truth for testing the approximate aggregations and models.
DISTINCT_COUNTS_SQL = f"""
SELECT warehouse, week_start, count(*) AS line_count, count(DISTINCT item_number) AS distinct_items,
       count(DISTINCT ({INVOICE_KEY})) AS distinct_invoices
FROM (SELECT *, {trunc_to_week("day")} AS week_start FROM {SALES_LINES} WHERE NOT is_return)
GROUP BY CUBE (warehouse, week_start)
"""

INVOICE_VALUES_SQL = f"""
SELECT warehouse, sum({negate_if("invoice_type = 35", "local_amount")}) AS invoice_value
FROM {COMPLETE_LINES} WHERE NOT is_return GROUP BY {INVOICE_KEY} HAVING bool_or(invoice_type = 31)
"""

OBSERVED_FOOTFALL_SQL = f"""
WITH days AS {_DAILY_VISITORS}, wanted AS (
    SELECT warehouse, DATE '2024-03-11' + unnest(range(7))::INT AS traffic_day
    FROM (SELECT DISTINCT warehouse FROM days WHERE day < DATE '2024-03-11')
)
SELECT warehouse, traffic_day, sum(if(day = traffic_day, visitors, 0))::BIGINT AS actual,
       sum(if(day = traffic_day - 7, visitors, 0))::BIGINT AS baseline
FROM wanted JOIN days USING (warehouse) GROUP BY ALL
"""

OBSERVED_DEMAND_SQL = f"""
SELECT item_number, sum(if({trunc_to_week("day")} = DATE '2024-03-11', invoice_quantity, 0)) AS actual,
       sum(if({trunc_to_week("day")} = DATE '2024-03-04', invoice_quantity, 0)) AS baseline
FROM {SALES_LINES} WHERE NOT is_return AND invoice_quantity > 0
GROUP BY item_number HAVING min(day) < DATE '2024-03-11'
"""

VISITOR_SLOTS_SQL = f"""
SELECT shop_no AS warehouse, hour(traffic_date) AS hour_of_day, isodow(traffic_date) - 1 AS weekday,
       sum(in_count)::BIGINT AS visitors
FROM footfall WHERE traffic_date IS NOT NULL AND in_count > 0 AND shop_no IN {ACTIVE_STORE_CODES} GROUP BY ALL
"""
