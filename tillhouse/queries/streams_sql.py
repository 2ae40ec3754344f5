"""DuckDB reference queries for the final state of the streaming entry points, after all input is processed."""

from __future__ import annotations

from tillhouse.queries.intake_sql import FILE_AUDIT_SQL
from tillhouse.queries.loads_sql import dated_lines_sql
from tillhouse.queries.reports_sql import weekly_costs_sql
from tillhouse.queries.terms_sql import (
    COMPLETE_LINES,
    INVOICE_KEY,
    SIGNED_QUANTITY,
    SIGNED_VALUE,
    null_safe_equal,
    erp_date,
    to_item_number,
)

STAGING_AUDIT_SQL = f"""
SELECT entity, delivery, count(*) - count(reason) AS accepted_files, count(reason) AS failed_files,
       sum(if(reason IS NULL, data_rows, 0))::BIGINT AS staged_rows,
       sum(if(reason IS NULL, 0, data_rows))::BIGINT AS quarantined_rows
FROM ({FILE_AUDIT_SQL}) GROUP BY ALL
"""

DELIVERED_MOVEMENTS_SQL = f"""
FROM (
    FROM movement_lines WHERE delivery = 0 UNION ALL
    SELECT DISTINCT * FROM {dated_lines_sql("h.delivery = 0 OR h.delivery <= l.delivery")}
) r
WHERE NOT EXISTS (
    FROM movement_lines s WHERE s.delivery <> 0 AND (r.delivery = 0 OR s.delivery > r.delivery)
    AND {null_safe_equal("s", "r", "matnr, werks, mblnr")}
)
"""

DELIVERED_BILLS_SQL = f"""
WITH ranges AS (
    SELECT delivery, min({erp_date("fkdat")}) AS low, max({erp_date("fkdat")}) AS high
    FROM billing_headers WHERE delivery <> 0 GROUP BY ALL
)
FROM billing_headers h WHERE NOT EXISTS (
    FROM ranges r WHERE (h.delivery = 0 OR r.delivery > h.delivery) AND {erp_date("fkdat")} BETWEEN low AND high
)
"""

CURRENT_NET_MOVEMENTS_SQL = f"""
SELECT {to_item_number()} AS item_number, werks AS warehouse, count(*) AS line_count, sum({SIGNED_QUANTITY}) AS net_quantity,
       sum({SIGNED_VALUE}) AS net_value
FROM (
    SELECT DISTINCT * FROM movement_lines WHERE matnr IS NOT NULL AND werks IS NOT NULL AND mblnr IS NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY matnr, werks, mblnr)
) GROUP BY ALL
"""

HOURLY_FOOTFALL_SQL = """
SELECT s.shop_no AS location_code, traffic_date::DATE AS traffic_day, hour(traffic_date)::INT AS hour_of_day,
       count(*) AS readings, sum(in_count)::BIGINT AS incoming
FROM footfall f JOIN stores s ON active = 1 AND contains(store_code, f.shop_no)
WHERE hour(traffic_date) >= 8 GROUP BY ALL
"""

ASSEMBLED_INVOICES_SQL = f"""
SELECT {INVOICE_KEY}, count(*) FILTER (invoice_type = 31) AS item_lines,
       count(*) FILTER (invoice_type = 35) AS discount_lines, sum(if(invoice_type = 31, local_amount, 0)) AS total,
       sum(if(invoice_type = 35, local_amount, 0)) AS discount, total - discount AS net,
       discount::DOUBLE / nullif(total, 0) AS discount_rate
FROM {COMPLETE_LINES} GROUP BY {INVOICE_KEY}
"""

WEEKLY_COSTS_SQL = f"SELECT * EXCLUDE (pricing_date) FROM ({weekly_costs_sql('true')})"
