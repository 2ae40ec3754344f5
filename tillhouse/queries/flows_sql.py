"""Reference DuckDB SQL for the example config-driven jobs."""

COUNT_SHEETS_SQL = """
WITH listed AS (
    SELECT param_value, row_number() OVER (ORDER BY param_value) AS number
    FROM job_parameters WHERE param_field = '$Warehouse'
)
SELECT if(number = 1, 'count', 'count_' || number) AS workbook, coalesce(matnr, '') AS matnr,
       coalesce(lfgja, '') AS lfgja, coalesce(lfmon, '') AS lfmon, coalesce(lbkum, '') AS lbkum
FROM stock_balances JOIN listed ON bwkey = if(upper(param_value) = 'GETDATE()', '2024-03-20', param_value)
"""

BILL_REGISTER_SQL = """
SELECT DISTINCT vbeln, fkdat, xblnr, netwr
FROM billing_headers bill
WHERE vbeln IS NOT NULL
  AND (delivery <> 0 OR NOT EXISTS (FROM billing_headers later WHERE later.vbeln = bill.vbeln AND later.delivery <> 0))
  AND NOT EXISTS (FROM billing_headers other WHERE other.vbeln = bill.vbeln AND other.fksto = 'X')
"""
