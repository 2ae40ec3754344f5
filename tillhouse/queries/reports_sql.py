"""DuckDB reference queries for the report entry points, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries import loads_sql
from tillhouse.queries.master_data_sql import (
    CURRENT_PRODUCTS_SQL,
    EFFECTIVE_PRICES_SQL,
    LOCATIONS,
    PRICE_ORDER,
    PRICES,
    STORE_CATALOGUE_SQL,
)
from tillhouse.queries.terms_sql import (
    COMPLETE_LINES,
    INVOICE_KEY,
    POSTING_DATE,
    ITEM_WAREHOUSE_KEY,
    POS_LINES,
    amount,
    erp_date,
    to_item_number,
    date_from_key,
    trunc_to_week,
    negate_if,
    quantity,
    rounded_quotient,
    same,
    apply_debit_credit_sign,
    zero_if_non_leading_minus,
)

ALLOCATED_DISCOUNTS_SQL = f"""
WITH lines AS {POS_LINES}, totals AS (
    SELECT {INVOICE_KEY}, sum(local_amount) AS total FROM lines WHERE invoice_type = 31 GROUP BY ALL
)
SELECT i.is_return, i.company, i.warehouse, i.create_date, i.invoice_number, i.item_number,
       total AS invoice_total, d.local_amount AS discount, sum(i.invoice_quantity) AS quantity,
       round(sum((i.local_amount - i.local_amount / nullif(total, 0) * coalesce(d.local_amount, 0))
                 / nullif(i.invoice_quantity, 0) / 1.1), 6)::DOUBLE AS unit_net_price
FROM lines i
LEFT JOIN lines d ON {same("d", "i", INVOICE_KEY)} AND d.invoice_type = 35
JOIN totals t ON {same("t", "i", "is_return, company, create_date, invoice_number")}
WHERE i.invoice_type = 31
GROUP BY ALL
"""

CORRECTED_DISCOUNTS_SQL = f"""
WITH lines AS {COMPLETE_LINES}, invoices AS (
    SELECT {INVOICE_KEY}, sum(if(invoice_type = 31, local_amount, 0))::DOUBLE AS total,
           sum(if(invoice_type = 35, local_amount, 0))::DOUBLE AS discount
    FROM lines GROUP BY ALL
), items AS (
    SELECT {INVOICE_KEY}, item_number, coalesce(sum(invoice_quantity), 0) AS quantity, sum(local_amount) AS amount
    FROM lines WHERE invoice_type = 31 GROUP BY ALL
)
SELECT items.*, round(amount * discount / nullif(total, 0), 6) AS discount_share,
       round(amount * (total - discount) / nullif(total * quantity * 1.1, 0), 6) AS unit_net_price
FROM items JOIN invoices USING ({INVOICE_KEY})
"""


def weekly_costs_sql(condition: str) -> str:
    """Build a query for the latest costs per week, filtering headers ``h`` and lines ``l`` by ``condition``."""
    return f"""
    SELECT * EXCLUDE (delivery) FROM (
        SELECT {trunc_to_week(erp_date("prsdt"))} AS week_start, xblnr AS invoice_ref, {to_item_number()} AS item_number,
               werks AS warehouse, vbeln AS bill_number, {erp_date("prsdt")} AS pricing_date,
               {zero_if_non_leading_minus("wavwr", amount("wavwr"))} AS unit_cost, l.delivery
        FROM billing_lines l JOIN billing_headers h USING (vbeln)
        WHERE {condition} AND {trunc_to_week(erp_date("fkdat"))} = {trunc_to_week(erp_date("prsdt"))}
    )
    QUALIFY row_number() OVER (PARTITION BY week_start, invoice_ref, item_number, warehouse
                               ORDER BY pricing_date DESC, delivery DESC, bill_number, unit_cost) = 1
    """


_HISTORY_COSTS = weekly_costs_sql("l.delivery = 0 AND h.delivery = 0")
BILLING_COSTS_SQL = f"SELECT * EXCLUDE (week_start) FROM ({_HISTORY_COSTS}) WHERE week_start = DATE '2024-03-11'"

_SALES_COLUMNS = f"""
    'Vietnam' AS country, strftime({date_from_key("a.create_date")}, '%Y/%m/%d') AS date, location, style_code, color, size,
    barcode, round(coalesce({negate_if("is_return", "quantity")}, 0))::DECIMAL(36, 0) AS invoice_quantity, unit_cost,
    if(sales_campaign = 'N', {rounded_quotient("sales_price * 100", "110")}, round(sales_price))::DECIMAL(36, 0)
        AS gross_price,
    round(coalesce(unit_net_price, 0))::DECIMAL(36, 0) AS net_price, '' AS net_sgd, invoice_number AS tran_no,
    '' AS staff_code
"""
_COST_JOIN_CONDITION = f"{same('b', 'a', 'item_number, warehouse')} AND invoice_ref = invoice_number::VARCHAR"

WEEKLY_SALES_SQL = f"""
SELECT DISTINCT {_SALES_COLUMNS}
FROM ({ALLOCATED_DISCOUNTS_SQL}) a
JOIN ({STORE_CATALOGUE_SQL}) c ON {same("c", "a", ITEM_WAREHOUSE_KEY)}
LEFT JOIN ({BILLING_COSTS_SQL}) b ON {_COST_JOIN_CONDITION}
WHERE a.create_date BETWEEN 20240311 AND 20240317
"""

SALES_BACKFILL_SQL = f"""
WITH sold AS (
    SELECT *, {trunc_to_week(date_from_key("create_date"))} AS week_start, row_number() OVER () AS sale
    FROM ({ALLOCATED_DISCOUNTS_SQL})
), priced AS (
    SELECT s.*, sales_campaign, sales_price
    FROM sold s JOIN {PRICES} p ON {same("p", "s", ITEM_WAREHOUSE_KEY)}
    WHERE week_start <= DATE '2024-03-11' AND valid_from <= strftime(week_start + 6, '%Y%m%d')::INT
    QUALIFY row_number() OVER (PARTITION BY sale ORDER BY {PRICE_ORDER}) = 1
), articles AS (
    SELECT *, trim(shop_no, ' ') AS location
    FROM {LOCATIONS} JOIN ({CURRENT_PRODUCTS_SQL}) USING (company, item_number)
    JOIN stores ON active = 1 AND contains(store_code, warehouse)
)
SELECT DISTINCT a.week_start, {_SALES_COLUMNS}
FROM priced a JOIN articles c ON {same("c", "a", ITEM_WAREHOUSE_KEY)}
LEFT JOIN ({_HISTORY_COSTS}) b ON {_COST_JOIN_CONDITION} AND b.week_start = a.week_start
"""

CURRENT_MONTH_MOVEMENTS = f"""(
    SELECT matnr, {to_item_number()} AS item_number, werks AS warehouse, shop_no,
           sum({apply_debit_credit_sign(zero_if_non_leading_minus("menge", quantity("menge")))}) AS pieces,
           sum({apply_debit_credit_sign(f"abs({amount('dmbtr')})")}) AS worth
    FROM movement_lines JOIN stores ON active = 1 AND store_code = werks
    WHERE delivery = 0 AND mblnr IS NOT NULL AND bwart <> '101'
      AND {POSTING_DATE} BETWEEN DATE '2024-03-01' AND DATE '2024-03-17'
    GROUP BY ALL
)"""

STOCK_POSITIONS_SQL = f"""
WITH moved AS {CURRENT_MONTH_MOVEMENTS}, opening AS (
    SELECT {to_item_number()} AS item_number, bwkey AS warehouse, shop_no, {quantity("lbkum")} AS pieces,
           {amount("salk3")} AS worth
    FROM stock_balances JOIN stores ON active = 1 AND store_code = bwkey
), combined AS (
    SELECT k.*, coalesce(m.pieces, 0) + coalesce(o.pieces, 0) AS pieces,
           coalesce(m.worth, 0) + coalesce(o.worth, 0) AS worth
    FROM (SELECT item_number, warehouse, shop_no FROM moved UNION SELECT item_number, warehouse, shop_no FROM opening) k
    LEFT JOIN moved m ON {same("m", "k", "item_number, warehouse")}
    LEFT JOIN opening o ON {same("o", "k", "item_number, warehouse")}
)
SELECT DISTINCT item_number, warehouse, shop_no AS store_name, pieces AS on_hand_qty,
       {rounded_quotient("worth", "pieces")}::DECIMAL(36, 0) AS unit_landed_cost
FROM combined WHERE pieces > 0
"""

STOCK_ON_HAND_SQL = f"""
WITH in_force AS ({EFFECTIVE_PRICES_SQL}), priced AS (
    SELECT store_name, style_code, barcode, on_hand_qty, unit_landed_cost,
           coalesce(o.sales_campaign, f.sales_campaign) AS campaign, coalesce(o.sales_price, f.sales_price) AS price,
           {rounded_quotient("price * 1000", "11")}::DECIMAL(30, 0) * 0.01 AS net_price
    FROM (FROM ({STOCK_POSITIONS_SQL}) JOIN ({CURRENT_PRODUCTS_SQL}) USING (item_number)) s
    LEFT JOIN in_force o ON {same("o", "s", ITEM_WAREHOUSE_KEY)}
    LEFT JOIN in_force f ON {same("f", "s", "company, item_number")}
)
SELECT DISTINCT 'Vietnam' AS country, '2024/03/20' AS date, store_name, style_code AS article_no, barcode, '' AS batch,
       on_hand_qty::DECIMAL(36, 2) AS on_hand_qty, unit_landed_cost,
       if(campaign = 'N', net_price, price)::DECIMAL(36, 2) AS unit_gross_price,
       net_price::DECIMAL(36, 2) AS unit_net_price
FROM priced
"""

WEEKLY_FOOTFALL_SQL = """
SELECT 'VietNam' AS country, strftime(traffic_date, '%Y-%m-%d') AS date, s.shop_no AS location_code,
       sum(in_count)::BIGINT AS incoming
FROM footfall f JOIN stores s ON active = 1 AND contains(store_code, f.shop_no)
WHERE traffic_date::DATE BETWEEN DATE '2024-03-11' AND DATE '2024-03-17' AND hour(traffic_date) >= 8
GROUP BY ALL
"""


def _substitute_tables(sql: str, **replacements: str) -> str:
    """Return the query with the given table names replaced."""
    for table_name, replacement in replacements.items():
        sql = sql.replace(table_name, replacement)
    return sql


NIGHTLY_SALES_SQL = f"""
WITH loaded_headers AS (SELECT *, 0 AS delivery FROM ({loads_sql.BILLING_HEADERS_SQL})),
     loaded_lines AS (SELECT *, 0 AS delivery FROM ({loads_sql.BILLING_LINES_SQL}))
FROM ({_substitute_tables(WEEKLY_SALES_SQL, billing_headers="loaded_headers", billing_lines="loaded_lines")})
"""

NIGHTLY_STOCK_SQL = f"""
WITH loaded AS MATERIALIZED (SELECT *, 0 AS delivery FROM ({loads_sql.MOVEMENTS_SQL})),
     restated AS MATERIALIZED ({loads_sql.RESTATED_BALANCES_SQL}),
     rolled AS ({_substitute_tables(loads_sql.ROLLED_BALANCES_SQL, movement_lines="loaded", stock_balances="restated")})
FROM ({_substitute_tables(STOCK_ON_HAND_SQL, movement_lines="loaded", stock_balances="rolled")})
"""
