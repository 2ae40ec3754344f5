"""Unquoted delimited text exports. Values are written verbatim, and nulls are written as empty strings.

Spark's CSV writer always quotes values that contain the separator, so lines are built here and written as text.
Every output is a directory of part files written in parallel. If enabled, the header is written to each part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.codes import to_safe_filename
from tillhouse.functions.columns import ColumnOrName, as_column, quoted_col
from tillhouse.operators.joins import join_anti, skew_join
from tillhouse.operators.sharding import assign_shards, gather, compute_shard_counts
from tillhouse.sinks.publishing import NAMES_TABLE_PATH, get_published_path, publishing
from tillhouse.storage.files import Folder

TAB = "\t"
ROWS_PER_FILE = 4_000_000
_MIN_ROWS_PER_FILE = 50_000

# A stem containing this marker is a placeholder and is replaced by each row's name column value.
_PLACEHOLDER_STEM = "Temp"


def export_delimited(
    rows: DataFrame, destination: str, separator: str = TAB, header: bool = False
) -> int:
    """Publish the rows as a single output without a shuffle, and return the row count."""
    spark = rows.sparkSession
    observation = Observation()
    header_line = separator.join(rows.columns) + "\n"
    line = _format_line(rows.columns, separator)
    if header:
        # The lower 33 bits hold the row number within the partition, and each task writes one file.
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        line = F.concat(F.when(is_first_row, header_line).otherwise(""), line)
    with publishing(spark, destination) as staging_dir:
        lines_df = rows.select(line).observe(observation, F.count("*").alias("rows"))
        lines_df.write.option("maxRecordsPerFile", 0).text(staging_dir)
        if header:
            # The first task writes a file even if it has no rows.
            Folder(spark, staging_dir).fill_empty_files("part-00000*", header_line)
    return observation.get["rows"]


def export_by_name(
    rows: DataFrame,
    destination: str,
    stem: str,
    name_column: str,
    *,
    keep_name: bool = False,
    extension: str = ".txt",
    separator: str = TAB,
    header: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Partition the rows into outputs by ``name_column``, and return the row count.

    The output name is the stem followed by the value, or just the value if the stem is a placeholder. Rows
    without a value go to a default output, named by the stem followed by ``extension``.
    """
    prefix = "" if _PLACEHOLDER_STEM in stem else stem
    derived_name = F.nullif(
        F.concat(F.lit(prefix), quoted_col(name_column).cast("string")), F.lit("")
    )
    output_name = F.coalesce(derived_name, F.lit(stem + extension))
    columns = [column for column in rows.columns if keep_name or column != name_column]
    return _export_outputs(
        rows, destination, output_name, columns, separator, header, rows_per_file
    )


def export_per_binding(
    rows: DataFrame,
    bindings_df: DataFrame,
    destination: str,
    stem: str,
    *,
    separator: str = TAB,
    header: bool = True,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write the results of a parameter sweep as one numbered output per binding, and return the row count.

    If ``header`` is set, a binding with no rows gets a header-only output.
    """
    output_name = numbered_name(stem, "binding")
    columns = [column for column in rows.columns if column not in bindings_df.columns]
    return _export_outputs(
        rows,
        destination,
        output_name,
        columns,
        separator,
        header,
        rows_per_file,
        bindings_df,
    )


def numbered_name(stem: str, number: ColumnOrName) -> Column:
    """Build the output name for ``number``: ``stem``, ``stem_2``, ``stem_3`` and so on."""
    number = as_column(number)
    return F.concat_ws("_", F.lit(stem), F.when(number > 1, number.cast("string")))


def read_delimited(
    spark: SparkSession, destination: str, header_line: str | None = None
) -> DataFrame:
    """Read a single published output as ``line_text``, dropping ``header_line`` from each file."""
    return _drop_header_lines(
        spark.read.text(get_published_path(destination)), header_line
    ).toDF("line_text")


def read_outputs(
    spark: SparkSession, destination: str, header_line: str | None = None
) -> DataFrame:
    """Read named or numbered outputs like :func:`read_delimited`, adding each line's ``output_name``."""
    if Folder(spark, get_published_path(destination)).names():
        lines_df = spark.read.schema("value string, output string").text(
            get_published_path(destination)
        )
    else:
        lines_df = spark.read.text(get_published_path(destination)).withColumn(
            "output", F.lit("")
        )
    names_df = spark.read.schema("output string, output_name string").parquet(
        f"{get_published_path(destination)}/{NAMES_TABLE_PATH}"
    )
    joined_df = skew_join(
        _drop_header_lines(lines_df, header_line),
        names_df,
        ["output"],
        "left",
        salted=True,
    )
    return joined_df.select("output_name", F.col("value").alias("line_text"))


def _export_outputs(
    rows: DataFrame,
    destination: str,
    output_name: Column,
    columns: Sequence[str],
    separator: str,
    header: bool,
    rows_per_file: int,
    expected_outputs_df: DataFrame | None = None,
) -> int:
    name_cols = output_name.alias("output_name"), to_safe_filename(output_name).alias(
        "output"
    )
    shard_counts_df, row_count = compute_shard_counts(
        rows.select(*name_cols),
        ["output", "output_name"],
        rows_per_file,
        fewest_rows=_MIN_ROWS_PER_FILE,
    )
    lines_df = rows.select(
        name_cols[1],
        _format_line(columns, separator).alias("line"),
        F.lit(True).alias("is_data"),
    )
    lines_df = assign_shards(lines_df, shard_counts_df.drop("output_name"), ["output"])
    if header:
        if expected_outputs_df is not None:
            empty_outputs_df = join_anti(
                expected_outputs_df.select(*name_cols), shard_counts_df, ["output"]
            )
            shard_counts_df = shard_counts_df.unionByName(
                empty_outputs_df.withColumn("shards", F.lit(1))
            )
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        header_line = F.lit(separator.join(columns)).alias("line")
        lines_df = lines_df.unionByName(
            shard_counts_df.select(
                "output", header_line, F.lit(False).alias("is_data"), shard
            )
        )
    sorted_df = (
        gather(lines_df, "output", "shard")
        .sortWithinPartitions("output", "shard", "is_data")
        .drop("is_data")
    )
    with publishing(rows.sparkSession, destination) as staging_dir:
        sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
            "output", "shard"
        ).text(staging_dir)
        shard_counts_df.drop("shards").write.parquet(
            f"{staging_dir}/{NAMES_TABLE_PATH}"
        )
    return row_count


def _format_line(columns: Sequence[str], separator: str) -> Column:
    return F.concat_ws(
        separator,
        *(
            F.coalesce(quoted_col(column).cast("string"), F.lit(""))
            for column in columns
        ),
    )


def _drop_header_lines(df: DataFrame, header_line: str | None) -> DataFrame:
    if header_line is None:
        return df
    # A data line can be identical to the header, so drop only one matching line per file.
    match_counts_df = (
        df.where(F.col("value") == header_line)
        .groupBy(*df.columns, "_metadata.file_path")
        .count()
    )
    matching_data_df = match_counts_df.where("count > 1").withColumn(
        "copy", F.explode(F.sequence(F.lit(2), "count"))
    )
    return df.where(F.col("value") != header_line).unionByName(
        matching_data_df.select(*df.columns)
    )
