"""Parse tab-separated ERP extracts from a DataFrame of text lines.

Every file has its own header, and columns are matched by name. Spark's CSV reader matches by position and would
silently misread a reordered file, so the lines are split here instead. No file is ever collected into one task: one
aggregation validates the files, and the lines are then joined to their file's validation result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import ENTITIES, Entity
from tillhouse.storage.workspace import materialize

FILE_KEY = ["file_path", "delivery"]
ACCEPTED, FAILED = "Success", "Fail"
MAX_VALUE_LENGTH = 2000

_BYTE_ORDER_MARK = "﻿"
_SPACE = r"[\p{IsWhite_Space}&&[^\t]]"
# Matches the leading or trailing whitespace of a field.
_PADDING = rf"{_SPACE}(?:(?<![^\t]{_SPACE}){_SPACE}*+|(?<!{_SPACE}{_SPACE}){_SPACE}*+(?![^\t]))"


def tag_entity_lines(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Tag lines with the first ``entity`` whose prefix matches the file name, ignoring case. Drop unmatched lines."""
    file_name = F.lower(F.substring_index("file_path", "/", -1))
    matches = (
        F.when(
            file_name.startswith((entity.prefix or entity.name).lower()), entity.name
        )
        for entity in entities
    )
    return lines.withColumn("entity", F.coalesce(*matches)).where(F.isnotnull("entity"))


def materialize_by_entity(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Materialize :func:`tag_entity_lines`, partitioned by entity so that each reader scans only its own lines."""
    return materialize(
        tag_entity_lines(lines, entities), "lines", partition_by=["entity"]
    )


def validate_files(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Validate each file from :func:`tag_entity_lines`, returning its ``status``, ``reason``, ``data_rows`` and header.

    The header is the first non-blank line. ``reason`` is the first check that fails, in this order: ``no_header``,
    ``repeated_column``, ``unknown_column``, ``long_row`` (more fields than the header) and ``long_value``.
    """
    header = F.col("header")
    expected = F.coalesce(
        *(
            F.when(F.col("entity") == entity.name, _expected_headers(entity))
            for entity in entities
        )
    )
    reason = (
        F.when(header.isNull(), "no_header")
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated_column")
        .when(F.size(F.array_except(header, expected)) > 0, "unknown_column")
        .when(F.col("most_fields") > F.size(header), "long_row")
        .when(F.col("has_long_value"), "long_value")
    )
    results = _compute_file_stats(lines).withColumn("reason", reason)
    status = F.when(F.isnull("reason"), ACCEPTED).otherwise(FAILED)
    return results.select(
        *FILE_KEY,
        "entity",
        status.alias("status"),
        "reason",
        "data_rows",
        "header_line",
        "header",
    )


def read_extract(
    lines: DataFrame, validation_results: DataFrame, entity: Entity
) -> DataFrame:
    """Parse the data rows of the entity's accepted files into the entity's columns.

    Values are trimmed but otherwise unchanged. Empty values, and values missing from a short row or from the file's
    header, become null.
    """
    positions = F.transform(
        _expected_headers(entity),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    accepted_files = validation_results.where(
        (F.col("entity") == entity.name) & (F.col("status") == ACCEPTED)
    )
    layouts = accepted_files.select(
        *FILE_KEY, "header_line", positions.alias("positions")
    )
    non_blank = lines.where(
        (F.col("entity") == entity.name) & _is_non_blank(F.col("line_text"))
    )
    data_lines = skew_join(non_blank, layouts, FILE_KEY, salted=True).where(
        F.col("line_no") > F.col("header_line")
    )

    def reorder_fields(fields: Column) -> Column:
        return F.transform(
            "positions", lambda position: F.nullif(F.get(fields, position), F.lit(""))
        )

    # Wrapping the fields in a one-element array splits the line once rather than once per column. Extracting all
    # values in one loop keeps the generated code for 73 columns small enough for the JVM to compile.
    values = F.explode(
        F.transform(F.array(_split_fields(F.col("line_text"))), reorder_fields)
    )
    columns = (
        f"get(picked, {index}) AS `{name}`" for index, name in enumerate(entity.columns)
    )
    return data_lines.select(*FILE_KEY, values.alias("picked")).selectExpr(
        *FILE_KEY, *columns
    )


def read_accepted_rows(lines: DataFrame, entity: Entity) -> DataFrame:
    """Validate the entity's files in the raw ``lines`` and parse the accepted ones."""
    lines = tag_entity_lines(lines, [entity])
    return read_extract(
        lines, materialize(validate_files(lines, [entity]), "verdicts"), entity
    )


def strip_bom(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if any, from a file's first line."""
    return F.regexp_replace(text, f"^{_BYTE_ORDER_MARK}", "")


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Return each file's header and the line statistics needed for validation."""
    text = F.col("line_text")
    is_non_blank = F.col("filled")
    field_count = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\t"))) + 1
    )
    has_long_value = (F.octet_length(text) > MAX_VALUE_LENGTH) & F.exists(
        _split_fields(text), lambda v: F.length(v) > MAX_VALUE_LENGTH
    )
    # A BOM-only line is blank only if it is the file's first line, which is not known yet. Aggregate such lines
    # separately, then exclude the one that turns out to be first.
    is_bom_only = text.startswith(_BYTE_ORDER_MARK) & ~_is_non_blank(strip_bom(text))
    partial_stats = (
        lines.withColumn("filled", _is_non_blank(text))
        .groupBy(
            *FILE_KEY,
            "entity",
            F.when(is_bom_only, F.col("line_no")).alias("bare_mark"),
        )
        .agg(
            F.min("line_no").alias("first_line"),
            F.min(F.when(is_non_blank, F.struct("line_no", "line_text"))).alias("top"),
            F.count_if(is_non_blank).alias("filled_lines"),
            F.max(F.when(is_non_blank, field_count)).alias("most_fields"),
            F.max(has_long_value).alias("has_long_value"),
        )
        .withColumn(
            "first_line", F.min("first_line").over(Window.partitionBy(*FILE_KEY))
        )
    )
    is_included = ~F.equal_null("bare_mark", "first_line")
    file_stats = partial_stats.groupBy(*FILE_KEY, "entity", "first_line").agg(
        F.min(F.when(is_included, F.col("top"))).alias("top"),
        F.greatest(
            total(F.when(is_included, F.col("filled_lines")), "bigint") - 1, F.lit(0)
        ).alias("data_rows"),
        F.max(F.when(is_included, F.col("most_fields"))).alias("most_fields"),
        F.max("has_long_value").alias("has_long_value"),
    )
    header_line = F.col("top.line_no")
    raw_header = F.col("top.line_text")
    header_text = F.when(
        header_line == F.col("first_line"), strip_bom(raw_header)
    ).otherwise(raw_header)
    return file_stats.withColumns(
        {"header_line": header_line, "header": _split_fields(header_text)}
    )


def _expected_headers(entity: Entity) -> Column:
    return F.split(F.lit(" ".join(entity.headings)), " ")


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\P{IsWhite_Space}")


def _split_fields(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _PADDING, ""), "\t")
