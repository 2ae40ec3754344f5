"""Entry points for exports and user-supplied SQL. Each export builds its result by reading its output files back."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import MONEY_TYPE, total
from tillhouse.functions.dates import parse_date_key
from tillhouse.operators import statements
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.statements import ParameterizedStatement
from tillhouse.plans.till import filter_complete_lines, is_item, filter_sales
from tillhouse.queries import DEFAULT_AS_OF
from tillhouse.session import run_concurrently
from tillhouse.sinks import delimited, workbooks
from tillhouse.sinks.delimited import TAB
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake

BALANCE_COLUMNS = ["matnr", "lfgja", "lfmon", "lbkum", "salk3"]

LINE_TYPES_STATEMENT = """
SELECT invoice_type, is_return, count(*) AS line_count, CAST(sum(local_amount) AS DECIMAL(38, 2)) AS amount
FROM pos_lines
GROUP BY invoice_type, is_return
"""

LINE_SUMMARY_STATEMENT = """
SELECT company, warehouse, is_return, count(*) AS line_count,
       CAST(coalesce(sum(invoice_quantity), 0) AS DECIMAL(38, 2)) AS quantity,
       CAST(coalesce(sum(local_amount), 0) AS DECIMAL(38, 2)) AS amount
FROM pos_lines
WHERE CAST(day AS STRING) BETWEEN @FromDate AND @ToDate AND CAST(invoice_type AS STRING) = @LineType
GROUP BY company, warehouse, is_return
"""

# Explode the date range into days to allow an equi-join. Union the run row to preserve run_date when there are no sales.
MONTH_TO_DATE_STATEMENT = """
WITH run AS (
    SELECT $Warehouse AS warehouse, try_cast($RunDate AS DATE) AS run_date
    WHERE $RunDate = CAST(try_cast($RunDate AS DATE) AS STRING) AND length($RunDate) = 10
), days AS (
    SELECT *, explode(sequence(trunc(run_date, 'month'), run_date)) AS day FROM run
), invoices AS (
    SELECT run_date, count(*) AS lines, sum(local_amount) AS amount
    FROM sold_lines JOIN days USING (warehouse, day)
    GROUP BY run_date, company, day, invoice_number
)
SELECT max(run_date) AS run_date, coalesce(sum(lines), 0) AS line_count, count(lines) AS invoices,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS amount
FROM (SELECT * FROM invoices UNION ALL SELECT run_date, NULL, NULL FROM run)
"""

LINES_BY_TYPE_STATEMENT = """
SELECT invoice_number, create_date, invoice_quantity, local_amount
FROM pos_lines
WHERE warehouse = $Warehouse AND CAST(invoice_type AS STRING) = $LineType
"""


def export_delimited(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export movement headers in two unquoted formats: TSV without a header row and CSV with one."""
    lake = Lake(spark, lake_dir)
    headers_df = SourceTables(spark, data_dir).movement_headers.drop("delivery")

    def export(name: str, separator: str, include_header: bool) -> DataFrame:
        destination = lake.path(f"exports/{name}")
        delimited.export_delimited(headers_df, destination, separator, include_header)
        lines_df = delimited.read_delimited(
            spark,
            destination,
            separator.join(headers_df.columns) if include_header else None,
        )
        return lines_df.select(F.lit(name).alias("export_name"), "line_text")

    return union_by_name(
        *run_concurrently(
            spark,
            [partial(export, "tab", TAB, False), partial(export, "comma", ",", True)],
        )
    )


def export_named_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export stock balances to one output per warehouse, both with and without the ``file_name`` column."""
    lake = Lake(spark, lake_dir)
    file_name = F.concat("bwkey", F.lit(".txt")).alias("file_name")
    balances_df = SourceTables(spark, data_dir).stock_balances.select(
        *BALANCE_COLUMNS, file_name
    )

    def export(stem: str, keep_name: bool) -> DataFrame:
        destination = lake.path(f"exports/{stem}")
        delimited.export_by_name(
            balances_df, destination, stem, "file_name", keep_name=keep_name
        )
        return delimited.read_outputs(spark, destination).select(
            F.lit(stem).alias("stem"), "*"
        )

    return union_by_name(
        *run_concurrently(
            spark, [partial(export, "Stock", False), partial(export, "Temp", True)]
        )
    )


def export_per_binding(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Export POS lines per configured warehouse and line type, and return each output's row count and total amount."""
    tables = SourceTables(spark, data_dir)
    destination = Lake(spark, lake_dir).path("exports/lines")
    statement = ParameterizedStatement(
        LINES_BY_TYPE_STATEMENT, tables.job_parameters, as_of
    )
    lines_df = statement.sweep_parameters({"pos_lines": tables.pos_lines})
    bindings_df = statement.bindings()
    delimited.export_per_binding(lines_df, bindings_df, destination, "lines")

    header = TAB.join(lines_df.drop(*bindings_df.columns).columns)
    amount = F.substring_index("line_text", TAB, -1).try_cast(MONEY_TYPE)
    outputs_df = bindings_df.withColumn(
        "output_name", delimited.numbered_name("lines", "binding")
    )
    return (
        union_by_name(outputs_df, delimited.read_outputs(spark, destination, header))
        .groupBy("output_name")
        .agg(
            F.max("$Warehouse").alias("warehouse"),
            F.max("$LineType").alias("line_type"),
            F.count("line_text").alias("exported_rows"),
            total(amount).alias("amount"),
        )
    )


def export_workbooks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export stock balances as one formatted Excel workbook per warehouse."""
    destination = Lake(spark, lake_dir).path("exports/balances")
    balances_df = SourceTables(spark, data_dir).stock_balances.select(
        "bwkey", *BALANCE_COLUMNS
    )
    workbooks.export_workbooks(balances_df, destination, "balances", by="bwkey")
    return workbooks.read_workbooks(spark, destination, "warehouse", BALANCE_COLUMNS)


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = LINE_TYPES_STATEMENT
) -> DataFrame:
    """Run user-supplied Spark SQL on the source tables. The default statement aggregates POS lines by line type."""
    tables = statements.load_referenced_tables(
        statement, SourceTables(spark, data_dir).readers()
    )
    return statements.run_sql(spark, statement, tables)


def run_sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    lake_dir: str | None = None,
    statement: str = LINE_SUMMARY_STATEMENT,
) -> DataFrame:
    """Run SQL on ``pos_lines`` with ``@`` parameters bound from ``job_parameters``, and save the summary table."""
    tables = SourceTables(spark, data_dir)
    pos_lines_df = tables.pos_lines.withColumn("day", parse_date_key("create_date"))
    summary_df = ParameterizedStatement(
        statement, tables.job_parameters, as_of
    ).bind_parameters({"pos_lines": pos_lines_df})
    return Lake(spark, lake_dir).save("results/line_summary", summary_df)


def sweep_parameters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    statement: str = MONTH_TO_DATE_STATEMENT,
) -> DataFrame:
    """Run SQL on ``sold_lines`` for each configured warehouse and run date. Defaults to month-to-date sales."""
    tables = SourceTables(spark, data_dir)
    sales_df = filter_complete_lines(filter_sales(tables.pos_lines)).where(is_item())
    results_df = ParameterizedStatement(
        statement, tables.job_parameters, as_of
    ).sweep_parameters({"sold_lines": sales_df})
    return results_df.drop("binding").withColumnsRenamed(
        {"$Warehouse": "warehouse", "$RunDate": "run_value"}
    )
