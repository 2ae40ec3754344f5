"""Reference DuckDB SQL for the ingestion entry points."""

from __future__ import annotations

from tillhouse import schemas
from tillhouse.queries.terms_sql import erp_date, same
from tillhouse.schemas import ENTITIES, Entity

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_ENTITY_FIELDS = ", ".join(
    f"('{entity.name}', {entity.headings})" for entity in ENTITIES
)

HEADER_ORDER = f"""{erp_date("h.budat")} DESC NULLS LAST, {erp_date("h.bldat")} DESC NULLS LAST,
    h.budat NULLS FIRST, h.bldat NULLS FIRST"""

_FILE_CTES = rf"""
landed AS (
    SELECT file_path, delivery, line_no, entity, known,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_path, delivery)
                THEN regexp_replace(line_text, '^\x{{FEFF}}', '') ELSE line_text END AS line_text
    FROM extract_lines
    JOIN (VALUES {_ENTITY_FIELDS}) e(entity, known) ON starts_with(lower(string_split(file_path, '/')[-1]), entity)
), split AS MATERIALIZED (
    SELECT file_path, delivery, row_number() OVER (PARTITION BY file_path, delivery ORDER BY line_no) AS place,
           [regexp_replace(field, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')
            FOR field IN string_split(line_text, chr(9))] AS fields
    FROM landed WHERE NOT regexp_full_match(line_text, '{_WHITESPACE_PATTERN}*')
), measured AS (
    SELECT file_path, delivery, any_value(fields) FILTER (place = 1) AS header, count(*) - 1 AS data_rows,
           max(len(fields)) AS widest, max(list_max([length(field) FOR field IN fields])) AS longest
    FROM split GROUP BY ALL
), files AS MATERIALIZED (
    SELECT file_path, delivery, entity, header, coalesce(data_rows, 0) AS data_rows,
           CASE WHEN header IS NULL THEN 'no_header'
                WHEN list_unique(header) < len(header) THEN 'repeated_column'
                WHEN NOT list_has_all(known, header) THEN 'unknown_column'
                WHEN widest > len(header) THEN 'long_row'
                WHEN longest > 2000 THEN 'long_value' END AS reason
    FROM (SELECT DISTINCT file_path, delivery, entity, known FROM landed) LEFT JOIN measured USING (file_path, delivery)
)"""

_REPLACEMENT_KEYS = {
    "mbewh": "matnr, bwkey, lfgja, lfmon",
    "bsim": "matnr, bwkey, budat, bldat",
    "mkpf": "mblnr, mjahr, budat, bldat",
    "mseg": "matnr, werks, mblnr",
}
_DATE_RANGE_COLUMNS = {"mara": "ersda", "vbrk": "fkdat", "vbrp": "prsdt"}


def _staged_rows_sql(entity: Entity) -> str:
    select_list = ", ".join(
        f"nullif(fields[list_position(header, '{header_name}')], '') AS {column}"
        for header_name, column in zip(entity.headings, entity.columns)
    )
    return f"""(
        SELECT file_path, delivery, {select_list} FROM split JOIN files USING (file_path, delivery)
        WHERE entity = '{entity.name}' AND reason IS NULL AND place > 1
    )"""


def _with_superseding_delivery(entity_name: str, subquery: str) -> str:
    """Build SQL that adds a ``remover`` column holding the first later delivery to supersede each row, if any."""
    if entity_name in _REPLACEMENT_KEYS:
        relation = "delivered"
        predicate = same("later", "r", _REPLACEMENT_KEYS[entity_name])
    else:
        date_expr = erp_date(_DATE_RANGE_COLUMNS[entity_name])
        relation = f"(SELECT delivery, min({date_expr}) AS low, max({date_expr}) AS high FROM delivered GROUP BY ALL)"
        predicate = (
            f"{erp_date('r.' + _DATE_RANGE_COLUMNS[entity_name])} BETWEEN low AND high"
        )
    return f"""(
        WITH delivered AS MATERIALIZED {subquery}
        SELECT *, (SELECT min(delivery) FROM {relation} later WHERE later.delivery > r.delivery AND {predicate}) AS remover
        FROM delivered r
    )"""


def _history(entity: Entity) -> str:
    subquery = _with_superseding_delivery(entity.name, _staged_rows_sql(entity))
    return f"WITH {_FILE_CTES} SELECT {', '.join(entity.columns)}, delivery FROM {subquery} WHERE remover IS NULL"


FILE_AUDIT_SQL = f"""
WITH {_FILE_CTES}
SELECT file_path, delivery, entity, if(reason IS NULL, 'Success', 'Fail') AS status, reason, data_rows FROM files
"""

STAGED_MOVEMENTS_SQL = (
    f"WITH {_FILE_CTES} FROM {_staged_rows_sql(schemas.MOVEMENT_LINES)}"
)
EXTRACTED_BILL_LINES_SQL = (
    f"WITH {_FILE_CTES} FROM {_staged_rows_sql(schemas.BILLING_LINES)}"
)
EXTRACTED_VALUATIONS_SQL = (
    f"WITH {_FILE_CTES} FROM {_staged_rows_sql(schemas.VALUATIONS)}"
)
STAGED_HEADERS_SQL = f"""
WITH {_FILE_CTES} FROM movement_headers WHERE delivery <> 0 UNION ALL BY NAME FROM {_staged_rows_sql(schemas.MOVEMENT_HEADERS)}
"""
LANDED_FILES_SQL = f"""
WITH {_FILE_CTES}
SELECT file_path, delivery, entity, count(*) AS line_count, sum(strlen(line_text))::BIGINT AS text_bytes
FROM landed GROUP BY ALL
"""
QUARANTINE_SQL = f"""
WITH {_FILE_CTES}
SELECT file_path, delivery, entity, reason, line_no::DECIMAL(38, 0) AS line_no, line_text
FROM files JOIN extract_lines USING (file_path, delivery) WHERE reason IS NOT NULL
"""

POSTINGS_SQL = _history(schemas.POSTINGS)
VALUATIONS_SQL = _history(schemas.VALUATIONS)
MATERIALS_SQL = _history(schemas.MATERIALS)

_DATED_DELIVERIES = f"""(
    SELECT DISTINCT * EXCLUDE (file_path, line) FROM (
        SELECT l.* REPLACE (if(h.mblnr IS NULL, vfdat, bldat) AS vfdat, if(h.mblnr IS NULL, hsdat, budat) AS hsdat)
        FROM (SELECT *, row_number() OVER () AS line FROM {_staged_rows_sql(schemas.MOVEMENT_LINES)}) l
        LEFT JOIN {_staged_rows_sql(schemas.MOVEMENT_HEADERS)} h ON {same("h", "l", "mblnr, mjahr")} AND h.delivery <= l.delivery
        QUALIFY row_number() OVER (PARTITION BY line ORDER BY {HEADER_ORDER}) = 1
    )
)"""
_ADDED_ROWS = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS entity, delivery, remover FROM "
    + _with_superseding_delivery(
        entity.name,
        (
            _DATED_DELIVERIES
            if entity == schemas.MOVEMENT_LINES
            else _staged_rows_sql(entity)
        ),
    )
    for entity in ENTITIES
)

HISTORY_AUDIT_SQL = f"""
WITH {_FILE_CTES}, added AS MATERIALIZED ({_ADDED_ROWS}), deliveries AS (
    SELECT entity, delivery, count(*) - count(reason) AS accepted_files, count(reason) AS failed_files,
           sum(if(reason IS NULL, data_rows, 0))::BIGINT AS staged_rows
    FROM files GROUP BY ALL
)
SELECT d.*, count(*) FILTER (a.remover = d.delivery) AS removed_rows,
       count(*) FILTER (a.delivery = d.delivery) AS added_rows,
       count(*) FILTER (a.delivery <= d.delivery AND (a.remover IS NULL OR a.remover > d.delivery)) AS history_rows
FROM deliveries d LEFT JOIN added a ON a.entity = d.entity
GROUP BY ALL
"""

_ESCAPED_PATH = (
    "replace(replace(replace(file_path, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
)

FAILURE_DIGEST_SQL = f"""
WITH {_FILE_CTES}, digests AS (
    SELECT delivery, count(*) AS alerts,
           string_agg('<tr><td>' || {_ESCAPED_PATH} || '</td><td>' || entity || '</td><td>' || reason || '</td></tr>',
                      '' ORDER BY file_path) AS table_rows
    FROM files WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT *, '<html><body><h3>Detail Notification</h3><table border="1">'
          || '<tr><th>file_path</th><th>entity</th><th>reason</th></tr>'
          || table_rows || '</table></body></html>' AS body
FROM digests
"""

ATTACHMENTS_SQL = """
SELECT delivery, file_path AS file_name, strlen(content) AS byte_length, sha256(content) AS sha256
FROM (
    SELECT delivery, file_path, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM extract_lines WHERE NOT contains(file_path, '/') AND lower(file_path) LIKE '%.txt' GROUP BY ALL
)
"""
