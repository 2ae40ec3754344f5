"""Reference DuckDB SQL for the audit entry points, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries import intake_sql, loads_sql
from tillhouse.queries.master_data_sql import LOCATIONS, PRICES
from tillhouse.queries.terms_sql import (
    COMPLETE_LINES,
    INVOICE_KEY,
    IS_COMPLETE,
    POSTING_DATE,
    SIGNED_QUANTITY,
    SIGNED_VALUE,
    ITEM_WAREHOUSE_KEY,
    POS_LINES,
    SALES_LINES,
    amount,
    erp_date,
    is_amount,
    is_quantity,
    to_item_number,
    date_from_key,
    has_non_leading_minus,
    trunc_to_week,
    period,
    quantity,
    same,
)

_PRODUCTS = "(FROM item_master WHERE record_type = 'product' AND business_area = '10')"


def _field_quality_sql(table: str, field: str, numeric_check: str | None = None) -> str:
    date_expr = "NULL::DATE" if numeric_check else erp_date(field)
    return f"""
    SELECT '{table}' AS table_name, '{field}' AS field_name, delivery, count(*) AS total_rows,
           count(*) - count({field}) AS null_rows,
           count({field}) FILTER (NOT {numeric_check or f"({date_expr} IS NOT NULL)"}) AS bad_rows,
           count(*) FILTER ({numeric_check or "false"} AND {has_non_leading_minus(field)}) AS late_minus_rows,
           min({date_expr}) AS first_date, max({date_expr}) AS last_date
    FROM {table} GROUP BY delivery
    """


FIELD_QUALITY_SQL = " UNION ALL ".join(
    [
        _field_quality_sql("movement_headers", "budat"),
        _field_quality_sql("movement_headers", "bldat"),
        _field_quality_sql("movement_lines", "hsdat"),
        _field_quality_sql("billing_headers", "fkdat"),
        _field_quality_sql("billing_lines", "prsdt"),
        _field_quality_sql("movement_lines", "dmbtr", is_amount("dmbtr")),
        _field_quality_sql("billing_headers", "netwr", is_amount("netwr")),
        _field_quality_sql("billing_lines", "wavwr", is_amount("wavwr")),
        _field_quality_sql("movement_lines", "menge", is_quantity("menge")),
        _field_quality_sql("billing_lines", "fkimg", is_quantity("fkimg")),
    ]
)

STORE_CODE_MATCHES_SQL = """
WITH codes AS (
    SELECT 'till' AS fact_source, warehouse AS code, count(*) AS fact_rows FROM pos_lines GROUP BY ALL
    UNION ALL SELECT 'footfall', shop_no, count(*) FROM footfall GROUP BY ALL
    UNION ALL SELECT 'movements', werks, count(*) FROM movement_lines GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM stores WHERE active = 1 AND store_code = code) AS equal_stores,
       (SELECT count(*) FROM stores WHERE active = 1 AND contains(store_code, code)) AS containing_stores,
       coalesce((SELECT string_agg(DISTINCT shop_no, ',' ORDER BY shop_no) FROM stores
                 WHERE active = 1 AND contains(store_code, code)), '') AS shops
FROM codes
"""

REPORTING_CALENDAR_SQL = f"""
WITH tills AS (SELECT {date_from_key("create_date")} AS day FROM pos_lines), calendar AS (
    SELECT DISTINCT day AS as_of, day - isodow(day)::INT - 6 AS week_start, day - isodow(day)::INT AS week_end,
           day - dayofmonth(day)::INT AS previous_month_end,
           date_trunc('month', if(dayofmonth(day) = 1, day - INTERVAL 1 MONTH, day))::DATE AS month_start
    FROM tills WHERE day IS NOT NULL
), moves AS (SELECT {POSTING_DATE} AS day FROM movement_lines WHERE delivery = 0)
SELECT *, (SELECT count(*) FROM tills WHERE day BETWEEN week_start AND week_end) AS till_count,
       (SELECT count(*) FROM moves WHERE day BETWEEN month_start AND week_end) AS movement_count
FROM calendar
"""

DROPPED_SALES_SQL = f"""
SELECT warehouse, is_return, outcome, count(*) AS line_count, sum(local_amount) AS amount
FROM (
    SELECT *, CASE WHEN NOT ({IS_COMPLETE}) OR item_number IS NULL THEN 'incomplete'
                   WHEN NOT EXISTS (FROM {_PRODUCTS} p WHERE {same("p", "l", "company, item_number")}) THEN 'no_product'
                   WHEN NOT EXISTS (FROM {LOCATIONS} p WHERE {same("p", "l", ITEM_WAREHOUSE_KEY)}) THEN 'no_location'
                   WHEN NOT EXISTS (FROM {PRICES} p WHERE {same("p", "l", ITEM_WAREHOUSE_KEY)}
                                    AND valid_from <= strftime({trunc_to_week("day")} + 6, '%Y%m%d')::INT) THEN 'no_price'
                   WHEN NOT EXISTS (FROM stores WHERE active = 1 AND contains(store_code, warehouse)) THEN 'no_store'
                   ELSE 'reported' END AS outcome
    FROM {POS_LINES} l WHERE invoice_type = 31
) GROUP BY ALL
"""

MASTER_DATA_GAPS_SQL = f"""
WITH traded AS (
    SELECT item_number, count(moved) AS movement_count, count(sold) AS till_count FROM (
        SELECT {to_item_number()} AS item_number, 1 AS moved FROM movement_lines WHERE delivery = 0
        UNION ALL BY NAME SELECT item_number, 1 AS sold FROM {POS_LINES} WHERE invoice_type = 31
    ) WHERE item_number IS NOT NULL GROUP BY ALL
), materials AS MATERIALIZED ({intake_sql.MATERIALS_SQL}), flagged AS (
    SELECT *, EXISTS (FROM materials WHERE {to_item_number()} = t.item_number) AS has_material,
           EXISTS (FROM {_PRODUCTS} p WHERE p.item_number = t.item_number) AS has_product,
           EXISTS (FROM item_master b WHERE b.item_number = t.item_number
                   AND record_type = 'barcode' AND alias_number <> '') AS has_barcode,
           EXISTS (FROM price_list p WHERE p.item_number = t.item_number
                   AND sales_price IS NOT NULL AND valid_from <= 20240320) AS has_price
    FROM traded t
)
FROM flagged WHERE NOT (has_material AND has_product AND has_barcode AND has_price)
"""

FOOTFALL_OUTAGES_SQL = f"""
WITH gaps AS (
    SELECT warehouse, day + 1 AS first_day, lead(day) OVER (PARTITION BY warehouse ORDER BY day) - 1 AS last_day
    FROM (SELECT DISTINCT shop_no AS warehouse, traffic_date::DATE AS day FROM footfall)
    WHERE warehouse IS NOT NULL AND day IS NOT NULL
), sales AS (SELECT DISTINCT {INVOICE_KEY}, day FROM {COMPLETE_LINES} WHERE invoice_type = 31 AND NOT is_return)
SELECT *, (last_day - first_day + 1)::INT AS silent_days,
       (SELECT count(*) FROM sales s WHERE s.warehouse = g.warehouse AND day BETWEEN first_day AND last_day) AS invoices
FROM gaps g WHERE last_day >= first_day
"""

POS_BILLING_RECONCILIATION_SQL = f"""
WITH tills AS (
    SELECT invoice_number::VARCHAR AS invoice_ref, item_number, warehouse,
           coalesce(sum(invoice_quantity), 0) AS till_quantity
    FROM {SALES_LINES} GROUP BY ALL
), standing AS (
    SELECT DISTINCT vbeln, xblnr FROM billing_headers
    WHERE delivery = 0 AND xblnr IS NOT NULL AND fksto IS DISTINCT FROM 'X'
), bills AS (
    SELECT xblnr AS invoice_ref, {to_item_number()} AS item_number, werks AS warehouse,
           sum({quantity("fkimg")}) AS billed_quantity
    FROM billing_lines JOIN standing USING (vbeln)
    WHERE delivery = 0 AND matnr IS NOT NULL AND werks IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN billed_quantity IS NULL THEN 'till_only' WHEN till_quantity IS NULL THEN 'bill_only'
               ELSE 'differs' END AS finding
FROM tills FULL JOIN bills USING (invoice_ref, item_number, warehouse)
WHERE till_quantity IS DISTINCT FROM billed_quantity::DECIMAL(38, 2)
"""

BILL_INTEGRITY_SQL = f"""
WITH headers AS (
    SELECT vbeln, count(*) AS headers, max({amount("netwr")}) AS header_net
    FROM ({loads_sql.BILLING_HEADERS_SQL}) GROUP BY ALL
), lines AS (
    SELECT vbeln, count(*) AS lines, sum({amount("netwr")}) AS lines_net,
           count(posnr) > count(DISTINCT posnr) AS repeats
    FROM ({loads_sql.BILLING_LINES_SQL}) GROUP BY ALL
)
SELECT vbeln, coalesce(h.headers, 0) AS header_rows, coalesce(l.lines, 0) AS line_rows, header_net, lines_net,
       CASE WHEN header_rows = 0 THEN 'no_header' WHEN line_rows = 0 THEN 'no_lines'
            WHEN header_rows > 1 THEN 'repeated_header' WHEN repeats THEN 'repeated_line'
            WHEN header_net <> lines_net THEN 'total_differs' END AS finding
FROM headers h FULL JOIN lines l USING (vbeln) WHERE vbeln IS NOT NULL AND finding IS NOT NULL
"""

RANGE_LOAD_LOSSES_SQL = f"""
SELECT vbeln, max({erp_date("fkdat")}) AS billing_date, count(*) AS header_rows, max({amount("netwr")}) AS header_net
FROM billing_headers ANTI JOIN ({loads_sql.BILLING_HEADERS_SQL}) USING (vbeln) WHERE vbeln IS NOT NULL GROUP BY ALL
"""

BILL_REPLACEMENT_CHAINS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT vbeln, min(sfakn) AS replaced FROM billing_headers WHERE vbeln IS NOT NULL AND sfakn IS NOT NULL GROUP BY ALL
), walk AS (
    SELECT vbeln, [vbeln] AS path, replaced FROM links
    UNION ALL
    SELECT w.vbeln, list_append(path, l.vbeln), l.replaced
    FROM walk w JOIN links l ON l.vbeln = w.replaced WHERE NOT list_contains(path, l.vbeln)
)
SELECT vbeln, w.replaced AS original_bill, len(path)::INT AS replacements
FROM links LEFT JOIN (FROM walk ANTI JOIN links ON links.vbeln = walk.replaced) w USING (vbeln)
"""

HEADER_CONFLICTS_SQL = f"""
SELECT mblnr, mjahr, line_rows, count(delivery) AS header_rows, min({erp_date("budat")}) AS first_date,
       max({erp_date("budat")}) AS last_date,
       CASE WHEN header_rows = 0 THEN 'no_header' WHEN first_date IS NULL THEN 'undated'
            ELSE 'dates_differ' END AS finding
FROM (SELECT mblnr, mjahr, count(*) AS line_rows FROM movement_lines GROUP BY ALL)
LEFT JOIN movement_headers USING (mblnr, mjahr)
WHERE mblnr IS NOT NULL AND mjahr IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT {erp_date("budat")}) <> 1
"""

POSTING_RECONCILIATION_SQL = f"""
WITH posted AS MATERIALIZED (
    SELECT {to_item_number()} AS item_number, bwkey AS warehouse, {erp_date("budat")} AS posting_date,
           sum({SIGNED_QUANTITY}) AS posted_quantity, sum({SIGNED_VALUE}) AS posted_value
    FROM ({intake_sql.POSTINGS_SQL}) GROUP BY ALL
), moved AS (
    SELECT {to_item_number()} AS item_number, werks AS warehouse, {POSTING_DATE} AS posting_date,
           sum({SIGNED_QUANTITY}) AS moved_quantity, sum({SIGNED_VALUE}) AS moved_value
    FROM ({loads_sql.MOVEMENTS_SQL}) GROUP BY ALL
)
SELECT *, CASE WHEN posted_value IS NULL THEN 'movements_only' WHEN moved_value IS NULL THEN 'postings_only'
               ELSE 'differs' END AS finding
FROM moved FULL JOIN posted USING (item_number, warehouse, posting_date)
WHERE item_number IS NOT NULL AND warehouse IS NOT NULL
  AND posting_date BETWEEN (SELECT min(posting_date) FROM posted) AND (SELECT max(posting_date) FROM posted)
  AND (moved_quantity IS DISTINCT FROM posted_quantity OR moved_value IS DISTINCT FROM posted_value)
"""


def _valuation_totals_sql(relation: str, prefix: str) -> str:
    return f"""(
        SELECT {to_item_number()} AS item_number, bwkey AS warehouse, {period()} AS period_start,
               sum({quantity("lbkum")}) AS {prefix}_quantity, sum({amount("salk3")}) AS {prefix}_value
        FROM {relation} WHERE matnr IS NOT NULL AND bwkey IS NOT NULL AND period_start IS NOT NULL GROUP BY ALL
    )"""


VALUATION_RECONCILIATION_SQL = f"""
SELECT *, CASE WHEN erp_value IS NULL THEN 'no_valuation' WHEN erp_quantity <> balance_quantity THEN 'quantity_differs'
               WHEN erp_value <> balance_value THEN 'value_differs' ELSE 'equal' END AS finding
FROM {_valuation_totals_sql("stock_balances", "balance")}
LEFT JOIN {_valuation_totals_sql(f"({intake_sql.VALUATIONS_SQL})", "erp")} USING (item_number, warehouse, period_start)
"""
