"""DuckDB reference queries for the master data entry points, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries.intake_sql import MATERIALS_SQL
from tillhouse.queries.terms_sql import (
    ITEM_WAREHOUSE_KEY,
    SALES_LINES,
    null_safe_equal,
    to_item_number,
    negate_if,
    same,
)

PRICE_ORDER = """p.sales_campaign NULLS FIRST, p.valid_from DESC NULLS LAST, p.create_date DESC NULLS LAST,
    p.create_time DESC NULLS LAST, p.sales_price NULLS FIRST"""
PRICES = """(
    SELECT company, item_number, entitycode1 AS warehouse, sales_campaign, valid_from, create_date, create_time,
           sales_price
    FROM price_list
)"""
LOCATIONS = f"(SELECT DISTINCT {ITEM_WAREHOUSE_KEY} FROM item_master WHERE record_type = 'location')"


def _prices_as_of_sql(as_of_key: int) -> str:
    return f"""
    FROM {PRICES} p WHERE valid_from <= {as_of_key}
    QUALIFY row_number() OVER (PARTITION BY {ITEM_WAREHOUSE_KEY} ORDER BY {PRICE_ORDER}) = 1
    """


EFFECTIVE_PRICES_SQL = _prices_as_of_sql(20240320)

CURRENT_PRODUCTS_SQL = """
WITH products AS (
    SELECT company, item_number, specification1 AS style_code, dimension_x AS color, dimension_y AS size
    FROM item_master WHERE record_type = 'product' AND business_area = '10'
    QUALIFY row_number() OVER (PARTITION BY company, item_number ORDER BY create_date DESC NULLS LAST,
                               specification1 NULLS FIRST, dimension_x NULLS FIRST, dimension_y NULLS FIRST) = 1
), barcodes AS (
    SELECT company, item_number, alias_number AS barcode FROM item_master WHERE record_type = 'barcode'
    QUALIFY row_number() OVER (PARTITION BY company, item_number
                               ORDER BY create_date DESC NULLS LAST, alias_number NULLS FIRST) = 1
)
FROM products LEFT JOIN barcodes USING (company, item_number)
"""

STORE_CATALOGUE_SQL = f"""
SELECT {ITEM_WAREHOUSE_KEY}, trim(shop_no, ' ') AS location, style_code, color, size, barcode, sales_campaign, sales_price
FROM {LOCATIONS} JOIN ({CURRENT_PRODUCTS_SQL}) USING (company, item_number)
JOIN ({_prices_as_of_sql(20240317)}) USING ({ITEM_WAREHOUSE_KEY})
JOIN stores ON active = 1 AND contains(store_code, warehouse)
"""

SINGLE_FALLBACK_PRICES_SQL = f"""
WITH in_force AS ({EFFECTIVE_PRICES_SQL}), best AS (
    FROM in_force p QUALIFY row_number() OVER (PARTITION BY company, item_number ORDER BY {PRICE_ORDER}) = 1
)
SELECT l.*, coalesce(o.sales_campaign, b.sales_campaign) AS sales_campaign,
       coalesce(o.sales_price, b.sales_price) AS sales_price,
       CASE WHEN o.sales_price IS NOT NULL THEN 'own' WHEN b.sales_price IS NOT NULL THEN 'fallback'
            ELSE 'none' END AS price_source
FROM {LOCATIONS} l
LEFT JOIN in_force o ON {same("o", "l", ITEM_WAREHOUSE_KEY)}
LEFT JOIN best b ON {same("b", "l", "company, item_number")}
WHERE l.company IS NOT NULL AND l.item_number IS NOT NULL AND l.warehouse IS NOT NULL
"""

PRICE_AT_SALE_DATE_SQL = f"""
SELECT s.*, sales_campaign, valid_from, sales_price
FROM (
    SELECT {ITEM_WAREHOUSE_KEY}, day AS sale_date, coalesce(sum(invoice_quantity), 0) AS quantity, sum(local_amount) AS amount
    FROM {SALES_LINES} WHERE NOT is_return GROUP BY ALL
) s LEFT JOIN {PRICES} p ON {same("p", "s", ITEM_WAREHOUSE_KEY)} AND valid_from <= strftime(sale_date, '%Y%m%d')::INT
QUALIFY row_number() OVER (PARTITION BY s.company, s.item_number, s.warehouse, sale_date ORDER BY {PRICE_ORDER}) = 1
"""

PRICE_TIMELINE_SQL = f"""
WITH winners AS (
    SELECT c.*, sales_campaign, sales_price
    FROM (SELECT DISTINCT {ITEM_WAREHOUSE_KEY}, valid_from AS cutoff FROM {PRICES}) c
    JOIN {PRICES} p ON {null_safe_equal("p", "c", ITEM_WAREHOUSE_KEY)} AND valid_from <= cutoff
    QUALIFY row_number() OVER (PARTITION BY c.company, c.item_number, c.warehouse, cutoff ORDER BY {PRICE_ORDER}) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {ITEM_WAREHOUSE_KEY} ORDER BY cutoff)
              - row_number() OVER (PARTITION BY {ITEM_WAREHOUSE_KEY}, sales_campaign, sales_price ORDER BY cutoff) AS run
    FROM winners
), runs AS (
    SELECT {ITEM_WAREHOUSE_KEY}, sales_campaign, sales_price, run, min(cutoff) AS from_key FROM numbered GROUP BY ALL
)
SELECT {ITEM_WAREHOUSE_KEY}, from_key, lead(from_key) OVER (PARTITION BY {ITEM_WAREHOUSE_KEY} ORDER BY from_key) AS until_key,
       sales_campaign, sales_price
FROM runs
"""

MATERIAL_SUCCESSION_SQL = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT {to_item_number()} AS item_number, {to_item_number("bismt")} AS predecessor FROM ({MATERIALS_SQL}) WHERE matnr IS NOT NULL
), sold AS (
    SELECT item_number, sum({negate_if("is_return", "invoice_quantity")}) AS pieces FROM {SALES_LINES} GROUP BY ALL
), materials AS MATERIALIZED (
    SELECT item_number, coalesce(pieces, 0)::DECIMAL(38, 2) AS pieces,
           min(predecessor) FILTER (predecessor IN (SELECT item_number FROM named)) AS predecessor
    FROM named LEFT JOIN sold USING (item_number) GROUP BY 1, 2
), walk AS (
    SELECT item_number, [item_number] AS path, predecessor, pieces FROM materials
    UNION ALL
    SELECT w.item_number, list_append(path, m.item_number), m.predecessor, w.pieces + m.pieces
    FROM walk w JOIN materials m ON m.item_number = w.predecessor WHERE NOT list_contains(path, m.item_number)
)
SELECT item_number, path[-1] AS origin_item, (len(path) - 1)::INT AS generations, m.pieces AS own_quantity,
       w.pieces AS chain_quantity
FROM materials m LEFT JOIN (FROM walk WHERE predecessor IS NULL) w USING (item_number)
"""

BARCODE_ITEM_GROUPS_SQL = """
WITH RECURSIVE records AS (
    SELECT DISTINCT item_number, alias_number FROM item_master
    WHERE record_type = 'barcode' AND item_number IS NOT NULL AND alias_number <> ''
), reach AS (
    SELECT item_number, item_number AS reached FROM records
    UNION
    SELECT r.item_number, b.item_number
    FROM reach r JOIN records a ON a.item_number = r.reached JOIN records b ON b.alias_number = a.alias_number
)
SELECT r.item_number, min(reached) AS group_item, count(DISTINCT reached) AS group_items,
       count(DISTINCT alias_number) AS group_barcodes
FROM reach r JOIN records a ON a.item_number = r.reached GROUP BY ALL
"""
