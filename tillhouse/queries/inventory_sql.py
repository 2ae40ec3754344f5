"""DuckDB reference queries for the inventory entry points, as of 2024-03-20."""

from __future__ import annotations

from tillhouse.queries.reports_sql import STOCK_POSITIONS_SQL
from tillhouse.queries.terms_sql import (
    ACTIVE_STORE_CODES,
    POSTING_DATE,
    SIGNED_QUANTITY,
    SIGNED_VALUE,
    SALES_LINES,
    amount,
    to_item_number,
    negate_if,
    period,
    quantity,
    same,
)

_POSITION_KEY = "item_number, warehouse"

_LEDGER_CTES = f"""
opening AS (
    SELECT {to_item_number()} AS item_number, bwkey AS warehouse, {period()} AS opened,
           sum({quantity("lbkum")}) AS opening_pieces, sum({amount("salk3")}) AS opening_worth
    FROM stock_balances WHERE matnr IS NOT NULL AND bwkey IS NOT NULL AND opened IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY opened = max(opened) OVER (PARTITION BY {_POSITION_KEY})
), counted AS (
    SELECT l.* FROM (
        SELECT {to_item_number()} AS item_number, werks AS warehouse, {POSTING_DATE} AS posting_date,
               {SIGNED_QUANTITY} AS pieces, {SIGNED_VALUE} AS worth
        FROM movement_lines WHERE delivery = 0 AND matnr IS NOT NULL AND werks IS NOT NULL
    ) l LEFT JOIN opening USING ({_POSITION_KEY})
    WHERE posting_date < DATE '2024-03-20' AND (opened IS NULL OR posting_date > last_day(opened))
), daily AS (
    SELECT {_POSITION_KEY}, posting_date, sum(greatest(pieces, 0)) AS quantity_in, sum(greatest(-pieces, 0)) AS quantity_out,
           sum(worth) AS worth, sum(if(pieces > 0, abs(worth), 0)) AS worth_in
    FROM counted GROUP BY ALL
), ledger AS MATERIALIZED (
    SELECT daily.*, row_number() OVER to_date AS entry,
           coalesce(opening_pieces, 0) + sum(quantity_in - quantity_out) OVER to_date AS closing_quantity,
           coalesce(opening_worth, 0) + sum(worth) OVER to_date AS closing_value
    FROM daily LEFT JOIN opening USING ({_POSITION_KEY}) WINDOW to_date AS (PARTITION BY {_POSITION_KEY} ORDER BY posting_date)
)"""

DAILY_LEDGER_SQL = f"""
WITH {_LEDGER_CTES} SELECT {_POSITION_KEY}, posting_date, quantity_in, quantity_out, closing_quantity, closing_value FROM ledger
"""

MONTH_END_BALANCES_SQL = f"""
WITH {_LEDGER_CTES}, months AS (
    SELECT *, last_day(unnest(generate_series(opened, DATE '2024-02-01', INTERVAL 1 MONTH))) AS month_end FROM opening
)
SELECT m.item_number, m.warehouse, month_end, count(*) FILTER (last_day(posting_date) = month_end) AS line_count,
       any_value(opening_pieces) + coalesce(sum(pieces), 0) AS quantity,
       any_value(opening_worth) + coalesce(sum(worth), 0) AS stock_value
FROM months m LEFT JOIN counted c ON {same("c", "m", _POSITION_KEY)} AND posting_date <= month_end
GROUP BY ALL
"""

STOCKOUT_PERIODS_SQL = f"""
WITH {_LEDGER_CTES}, out_of_stock AS (
    SELECT *, entry - row_number() OVER (PARTITION BY {_POSITION_KEY} ORDER BY entry) AS spell
    FROM ledger WHERE closing_quantity <= 0
), spells AS (
    SELECT {_POSITION_KEY}, spell, min(posting_date) AS start_date, max(entry) + 1 AS entry,
           min(closing_quantity) AS lowest_quantity
    FROM out_of_stock GROUP BY ALL
)
SELECT {_POSITION_KEY}, start_date, posting_date AS restocked_date,
       (coalesce(posting_date, DATE '2024-03-20') - start_date)::INT AS days_out, lowest_quantity
FROM spells LEFT JOIN ledger USING ({_POSITION_KEY}, entry)
"""

STOCK_AGEING_SQL = f"""
WITH {_LEDGER_CTES}, stock AS (
    SELECT {_POSITION_KEY}, sum(pieces) AS on_hand
    FROM (SELECT {_POSITION_KEY}, pieces FROM counted UNION ALL SELECT {_POSITION_KEY}, opening_pieces FROM opening) GROUP BY ALL
), assigned AS (
    SELECT {_POSITION_KEY}, on_hand, DATE '2024-03-20' - posting_date AS age,
           greatest(0, least(coalesce(quantity_in, 0), on_hand + quantity_in
                             - sum(quantity_in) OVER (PARTITION BY {_POSITION_KEY} ORDER BY posting_date DESC))) AS taken
    FROM stock LEFT JOIN daily USING ({_POSITION_KEY}) WHERE on_hand > 0
)
SELECT {_POSITION_KEY}, on_hand, sum(if(age <= 14, taken, 0)) AS age_to_14,
       sum(if(age BETWEEN 15 AND 45, taken, 0)) AS age_15_to_45, sum(if(age > 45, taken, 0)) AS age_over_45,
       on_hand - sum(taken) AS from_opening
FROM assigned GROUP BY 1, 2, 3
"""

MOVING_AVERAGE_COST_SQL = f"""
WITH RECURSIVE {_LEDGER_CTES}, steps AS (
    SELECT {_POSITION_KEY}, 0::BIGINT AS done, coalesce(opening_pieces, 0) AS held,
           if(opening_pieces > 0, abs(opening_worth)::DOUBLE / opening_pieces::DOUBLE, 0) AS cost, 0::DOUBLE AS issued
    FROM (SELECT DISTINCT {_POSITION_KEY} FROM ledger) LEFT JOIN opening USING ({_POSITION_KEY})
    UNION ALL
    SELECT s.item_number, s.warehouse, entry, held + quantity_in - quantity_out,
           if(quantity_in > 0, (greatest(held, 0) * cost + worth_in) / (greatest(held, 0) + quantity_in), cost) AS next,
           issued + quantity_out * next
    FROM steps s JOIN ledger l ON {same("l", "s", _POSITION_KEY)} AND entry = done + 1
)
SELECT {_POSITION_KEY}, held AS closing_quantity, cost AS unit_cost, issued AS issue_cost
FROM steps QUALIFY done = max(done) OVER (PARTITION BY {_POSITION_KEY})
"""

WEEKS_OF_COVER_SQL = f"""
WITH stock AS (
    SELECT {_POSITION_KEY}, max(on_hand_qty) AS held FROM ({STOCK_POSITIONS_SQL}) GROUP BY ALL
), recent AS (
    SELECT {_POSITION_KEY}, sum({negate_if("is_return", "invoice_quantity")}) AS pieces FROM {SALES_LINES}
    WHERE day BETWEEN DATE '2024-02-19' AND DATE '2024-03-17' AND warehouse IN {ACTIVE_STORE_CODES} GROUP BY ALL
)
SELECT {_POSITION_KEY}, coalesce(held, 0) AS on_hand, coalesce(pieces, 0) AS sold,
       if(sold > 0, 4 * on_hand::DOUBLE / sold, NULL) AS cover_weeks,
       if(sold > 0, sold::DOUBLE / (sold + on_hand::DOUBLE), NULL) AS sell_through
FROM stock FULL JOIN recent USING ({_POSITION_KEY})
"""

TRANSFER_FLOWS_SQL = f"""
WITH sides AS (
    SELECT coalesce(xauto = 'X', false) AS receives, mblnr, mjahr, if(xauto = 'X', parent_id, line_id) AS transfer,
           min(werks) AS warehouse, sum(abs({quantity("menge")})) AS pieces
    FROM movement_lines
    WHERE delivery = 0 AND bwart = '301' AND mblnr IS NOT NULL AND mjahr IS NOT NULL AND transfer IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT i.warehouse AS from_warehouse, r.warehouse AS to_warehouse, count(*) AS transfers,
       coalesce(sum(i.pieces), 0) AS sent, coalesce(sum(r.pieces), 0) AS received,
       count(*) FILTER (coalesce(i.pieces, 0) <> coalesce(r.pieces, 0)) AS mismatched
FROM (FROM sides WHERE NOT receives) i FULL JOIN (FROM sides WHERE receives) r USING (mblnr, mjahr, transfer)
GROUP BY ALL
"""

STOCK_SHRINKAGE_SQL = f"""
SELECT werks AS warehouse, date_trunc('month', {POSTING_DATE})::DATE AS month_start,
       -sum(if(bwart IN ('601', '602', '651', '652'), {SIGNED_VALUE}, 0)) AS cost_of_sales,
       -sum(if(bwart IN ('551', '552'), {SIGNED_VALUE}, 0)) AS scrapped,
       -sum(if(bwart IN ('701', '702'), {SIGNED_VALUE}, 0)) AS missing,
       if(cost_of_sales > 0, (scrapped + missing)::DOUBLE / cost_of_sales, NULL) AS shrinkage_rate
FROM movement_lines WHERE delivery = 0 AND bwart IN ('601', '602', '651', '652', '551', '552', '701', '702')
GROUP BY 1, 2
"""

REVERSAL_CHAINS_SQL = """
WITH RECURSIVE lines AS (
    FROM movement_lines WHERE delivery = 0 AND mblnr IS NOT NULL AND mjahr IS NOT NULL AND zeile IS NOT NULL
), links AS MATERIALIZED (
    SELECT [l.mblnr, l.mjahr, l.zeile] AS node, min([t.mblnr, t.mjahr, t.zeile]) AS target
    FROM lines l JOIN lines t ON t.mblnr = l.smbln AND t.mjahr = l.sjahr AND t.zeile = l.smblp GROUP BY ALL
), walk AS (
    SELECT node, [node] AS path, target FROM links
    UNION ALL
    SELECT w.node, list_append(path, l.node), l.target
    FROM walk w JOIN links l ON l.node = w.target WHERE NOT list_contains(path, l.node)
)
SELECT node[1] AS mblnr, node[2] AS mjahr, node[3] AS zeile, w.target[1] AS root_mblnr, w.target[2] AS root_mjahr,
       w.target[3] AS root_zeile, len(path)::INT AS depth, len(path) % 2 = 1 AS undoes_root
FROM links LEFT JOIN (FROM walk ANTI JOIN links ON links.node = walk.target) w USING (node)
"""

# Exact counts used to test the approximate results.
ITEM_LINE_COUNTS_SQL = f"""
SELECT werks AS warehouse, {to_item_number()} AS item_number, count(*) AS lines,
       (sum(count(*)) OVER (PARTITION BY werks))::BIGINT AS warehouse_lines
FROM movement_lines WHERE delivery = 0 AND matnr IS NOT NULL AND werks IS NOT NULL GROUP BY 1, 2
"""
