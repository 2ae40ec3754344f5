"""Aggregate alerts into HTML digests. Sending them is left to downstream consumers."""

from __future__ import annotations

import html
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import escape_markup

# The heading of every digest.
DIGEST_HEADING = "Detail Notification"


def build_html_digest(
    alerts: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build one HTML document per group, with a table of the alerts' ``columns`` in ascending order.

    Each digest is a single string value, so pass one row per failed file or step, never the underlying data rows.
    """
    cells = [
        F.coalesce(escape_markup(F.col(column).cast("string")), F.lit(""))
        for column in columns
    ]
    row_html = F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*columns, row_html.alias("_row")))
    )
    digests = alerts.groupBy(*group_by).agg(
        F.count("*").alias("alerts"),
        F.array_join(sorted_rows["_row"], "").alias("table_rows"),
    )
    header_cells = "".join(f"<th>{html.escape(column)}</th>" for column in columns)
    html_prefix = f'<html><body><h3>{DIGEST_HEADING}</h3><table border="1"><tr>{header_cells}</tr>'
    return digests.withColumn(
        "body",
        F.concat(F.lit(html_prefix), "table_rows", F.lit("</table></body></html>")),
    )
