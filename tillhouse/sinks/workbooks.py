"""Spreadsheet exports with one workbook per group and every cell formatted as text.

Spark renders the rows as XML, and each task compresses its partition locally. Only the compressed chunks are
shuffled, and the task that writes a workbook concatenates them one sheet at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.codes import escape_markup, to_safe_filename, unescape_markup
from tillhouse.functions.columns import quoted_col, total
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.sharding import gather
from tillhouse.sinks import xlsx
from tillhouse.sinks.archives import compress
from tillhouse.sinks.delimited import numbered_name
from tillhouse.sinks.publishing import NAMES_TABLE_PATH, get_published_path, publishing
from tillhouse.storage.task_files import iter_consecutive_groups, create_file, open_file

_CHUNK_SCHEMA = "book string, name string, rows long, lengths array<long>, data binary, checksum long, size long"
_NAMES_SCHEMA = "file string, name string, rows long"

# Characters that XLSX escapes as ``_xHHHH_``: those XML cannot preserve, and an underscore that looks like an escape.
_NEEDS_ESCAPE = r"[\x00-\x08\x0B-\x1F￾￿]|_(?=x[0-9A-Fa-f]{4})"
_ESCAPE_PATTERN = "_x[0-9A-Fa-f]{4}_"


def export_workbooks(
    df: DataFrame,
    destination: str,
    stem: str,
    by: str | None = None,
    sheet_rows: int = xlsx.SHEET_ROWS,
) -> int:
    """Publish ``<stem>-<value>.xlsx`` for each value of ``by``, and return the row count.

    Rows with a null value, or all rows if ``by`` is not set, go to ``<stem>.xlsx``. Rows that do not fit on one sheet
    overflow to additional sheets, each with its own header.
    """
    group_value = (quoted_col(by) if by else F.lit(None)).cast("string")
    columns = [column for column in df.columns if column != by]
    workbook_name = F.concat_ws("-", F.lit(stem), to_safe_filename(group_value))
    return _export_workbooks(
        df, destination, workbook_name, group_value, columns, sheet_rows
    )


def export_workbooks_per_binding(
    df: DataFrame, bindings_df: DataFrame, destination: str, stem: str
) -> int:
    """Publish a parameter sweep as ``<stem>.xlsx``, ``<stem>_2.xlsx`` and so on, and return the row count.

    A binding with no rows gets a header-only workbook.
    """
    workbook_name = numbered_name(stem, "binding")
    columns = [column for column in df.columns if column not in bindings_df.columns]
    return _export_workbooks(
        df,
        destination,
        workbook_name,
        workbook_name,
        columns,
        xlsx.SHEET_ROWS,
        bindings_df,
    )


def read_workbooks(
    spark: SparkSession, destination: str, by: str, columns: Sequence[str]
) -> DataFrame:
    """Read the data rows of published workbooks, with each workbook's exact group value or numbered name as ``by``."""
    files_df = (
        spark.read.format("binaryFile")
        .load(get_published_path(destination), pathGlobFilter="*.xlsx")
        .select("path")
    )
    sheets_df = gather(
        files_df.mapInArrow(_list_sheets, "path string, sheet string"), "path", "sheet"
    )
    blocks_df = gather(
        sheets_df.mapInArrow(_unpack_sheets, "path string, block bigint, xml string"),
        "path",
        "block",
    )

    names_df = spark.read.schema(_NAMES_SCHEMA).parquet(
        f"{get_published_path(destination)}/{NAMES_TABLE_PATH}"
    )
    joined_df = skew_join(
        blocks_df.withColumn("file", F.substring_index("path", "/", -1)),
        names_df,
        ["file"],
        "left",
    )
    rows_df = joined_df.select(
        F.col("name").alias("group"),
        F.explode(F.split("xml", xlsx.ROW_END)).alias("xml"),
    )
    cell_values = F.regexp_extract_all(
        "xml", F.lit(f"{xlsx.EMPTY_CELL}|{xlsx.CELL_START}([^<]*)")
    )
    data_df = rows_df.where(F.col("xml").startswith(xlsx.ROW_START)).select(
        "group", cell_values.alias("texts")
    )
    return data_df.select(
        "group", *(_text(data_df.texts[index]) for index in range(len(columns)))
    ).toDF(by, *columns)


def _export_workbooks(
    df: DataFrame,
    destination: str,
    workbook_name: Column,
    group_name: Column,
    columns: list[str],
    sheet_rows: int,
    expected_outputs_df: DataFrame | None = None,
) -> int:
    name_cols = (workbook_name.alias("book"), group_name.alias("name"))
    cell_values = [quoted_col(column).cast("string") for column in columns]
    rendered_df = df.select(
        *name_cols,
        F.concat(
            F.lit(xlsx.ROW_START),
            *map(_build_cell_xml, cell_values),
            F.lit(xlsx.ROW_END),
        ).alias("xml"),
        *(
            F.length(value).alias(f"length_{index}")
            for index, value in enumerate(cell_values)
        ),
    )
    if expected_outputs_df is not None:
        rendered_df = union_by_name(rendered_df, expected_outputs_df.select(*name_cols))
    chunks_df = rendered_df.sortWithinPartitions("book").mapInArrow(
        partial(_compress_rows, sheet_rows - 1), _CHUNK_SCHEMA
    )
    sorted_chunks_df = gather(chunks_df, "book").sortWithinPartitions("book")
    observation = Observation()
    with publishing(df.sparkSession, destination) as staging_dir:
        names_df = sorted_chunks_df.mapInArrow(
            partial(_write_workbooks, staging_dir, columns, sheet_rows), _NAMES_SCHEMA
        )
        names_df.observe(
            observation, total("rows", "bigint").alias("rows")
        ).write.parquet(f"{staging_dir}/{NAMES_TABLE_PATH}")
    return observation.get["rows"]


def _build_cell_xml(text: Column) -> Column:
    def escape(character: Column) -> Column:
        return F.format_string("_x%04X_", F.ascii(character))

    content = _replace_matches(escape_markup(text), _NEEDS_ESCAPE, escape)
    return F.coalesce(
        F.concat(F.lit(xlsx.CELL_START), content, F.lit(xlsx.CELL_END)),
        F.lit(xlsx.EMPTY_CELL),
    )


def _text(content: Column) -> Column:
    def unescape(escape_sequence: Column) -> Column:
        return F.decode(F.unhex(F.substring(escape_sequence, 3, 4)), "UTF-16BE")

    return unescape_markup(_replace_matches(content, _ESCAPE_PATTERN, unescape))


def _replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace regex matches like ``regexp_replace``, computing each replacement from the matched text."""
    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), replacement
    )
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, match: F.concat_ws("", prefix, match),
    )
    return F.when(text.rlike(pattern), F.array_join(segments, "")).otherwise(text)


def _compress_rows(
    most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for workbook_name, workbook_batches in iter_consecutive_groups(batches, "book"):
        for rows in (
            batch.slice(start, most_rows)
            for batch in workbook_batches
            for start in range(0, len(batch), most_rows)
        ):
            max_lengths = [pc.max(column).as_py() or 0 for column in rows.columns[3:]]
            xml = rows["xml"].drop_null()
            chunk = {
                "rows": len(xml),
                "lengths": max_lengths,
                **compress("".join(xml.to_pylist())),
            }
            yield pa.RecordBatch.from_pylist(
                [{"book": workbook_name, "name": rows["name"][0], **chunk}]
            )


def _write_workbooks(
    folder: str, columns: list[str], sheet_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for workbook_name, workbook_batches in iter_consecutive_groups(batches, "book"):
        first_batch = next(workbook_batches)
        chunks = chain.from_iterable(
            batch.to_pylist() for batch in chain([first_batch], workbook_batches)
        )
        with create_file(f"{folder}/{workbook_name}.xlsx") as stream:
            row_count = xlsx.write_workbook(stream, columns, chunks, sheet_rows)
        yield pa.record_batch(
            {
                "file": [f"{workbook_name}.xlsx"],
                "name": first_batch["name"][:1],
                "rows": [row_count],
            }
        )


def _list_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as stream, ZipFile(stream) as archive:
            sheets = [
                name
                for name in archive.namelist()
                if name.startswith(xlsx.SHEET_FOLDER)
            ]
        yield pa.record_batch({"path": [path] * len(sheets), "sheet": sheets})


def _unpack_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sheet in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(sheet["path"]) as stream, ZipFile(
            stream
        ) as archive, archive.open(sheet["sheet"]) as xml:
            for block_index, block in enumerate(xlsx.iter_row_blocks(xml)):
                yield pa.record_batch(
                    {"path": [sheet["path"]], "block": [block_index], "xml": [block]}
                )
