"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.storage.table import Table


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Omitted fields are null."""
    schema = SOURCE_SCHEMAS[table_name]
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def coerce_value(column: str, value):
        is_decimal = pa.types.is_decimal(schema.field(column).type)
        return Decimal(str(value)) if is_decimal and value is not None else value

    typed_rows = [
        {column: coerce_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def extract_lines(files: Mapping[str, Iterable[str]], delivery: int = 1) -> list[dict]:
    return [
        {"file_path": path, "delivery": delivery, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan. After an action on ``rows``, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_actions(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record every DataFrame collected or written as Parquet in the block, so tests can inspect a job's plans."""
    recorded_dfs: list[DataFrame] = []
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def collect_spy(rows):
        recorded_dfs.append(rows)
        return original_collect(rows)

    def write_spy(writer, *args, **kwargs):
        recorded_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(df_class, "collect", collect_spy), mock.patch.object(
        DataFrameWriter, "parquet", write_spy
    ):
        yield recorded_dfs


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result (doubles within about 1e-6). Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = Counter(as_tuples(actual))
    expected_rows = Counter(as_tuples(expected))
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    mismatches = [
        (left, right)
        for left, right in zip(extra, missing)
        if not all(map(_is_close, left, right))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"
    return actual.num_rows


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1.1e-6)
    return left == right


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def run_with_crash_injection(job: Callable[[], object]) -> int:
    """Rerun the job until it succeeds, crashing each run after its first new table commit. Return the crash count.

    In-flight work on other threads is lost: its files are written but not committed to any table.
    """
    original_commit = Table._commit
    lock = threading.Lock()
    crashed = threading.Event()
    seen_commits = set()

    def commit_and_crash(table: Table, entries: list, markers: dict | None) -> None:
        commit_key = (table.folder.path, bool(entries), tuple(markers or ()))
        with lock:
            if not crashed.is_set():
                original_commit(table, entries, markers)
                if commit_key in seen_commits:
                    return
                seen_commits.add(commit_key)
                crashed.set()
        raise SimulatedCrash

    with mock.patch.object(Table, "_commit", commit_and_crash):
        while True:
            crashed.clear()
            try:
                job()
                return len(seen_commits)
            except (SimulatedCrash, StreamingQueryException):
                if not crashed.is_set():
                    raise
