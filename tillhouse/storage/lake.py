"""The tables and outputs that the jobs maintain under one root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.dates import parse_dotted_date, period_start
from tillhouse.operators.filters import history_rows, staged_rows
from tillhouse.schemas import Entity
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.table import Table
from tillhouse.storage.workspace import new_workspace

_SOURCE_TABLE_BY_ENTITY = {
    schemas.MOVEMENT_HEADERS: "movement_headers",
    schemas.MOVEMENT_LINES: "movement_lines",
    schemas.BILLING_HEADERS: "billing_headers",
    schemas.BILLING_LINES: "billing_lines",
}


class Lake:
    """Staging, history and balance tables under ``root``, by default a new folder in the shared workspace.

    A table that has never been written is seeded from its source table in ``starting_from``, or else starts empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        starting_from: SourceTables | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_workspace(spark, "lake")).rstrip("/")
        self._start = starting_from

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_expr: Column | None = None,
        opening: DataFrame | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_expr, opening)

    def staging(self, entity: Entity) -> Table:
        """Return the entity's staging table: rows pending merge, each with its source file path if known."""
        source_df = self._given(entity)
        seed_df = (
            None
            if source_df is None
            else staged_rows(source_df).withColumn(
                "file_path", F.lit(None).cast("string")
            )
        )
        return self.table(
            f"staging/{entity.name}",
            entity.delivered_schema.add("file_path", "string"),
            opening=seed_df,
        )

    def history(self, entity: Entity) -> Table:
        """Return the entity's history table: merged rows, partitioned by month."""
        source_df = self._given(entity)
        seed_df = None if source_df is None else history_rows(source_df)
        return self.table(
            f"history/{entity.name}",
            entity.delivered_schema,
            _month_partition(entity),
            seed_df,
        )

    def balances(self) -> Table:
        """Return the working table of month-end stock balances."""
        seed_df = self._start.stock_balances if self._start else None
        return self.table("balances", schemas.VALUATIONS.schema, opening=seed_df)

    def save(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, df.schema, partition_expr)
        table.overwrite(df)
        return table.read()

    def _given(self, entity: Entity) -> DataFrame | None:
        if self._start is None or entity not in _SOURCE_TABLE_BY_ENTITY:
            return None
        return self._start.read(_SOURCE_TABLE_BY_ENTITY[entity])


def month_label(date: Column) -> Column:
    """Format a date as its monthly partition value, ``yyyy-MM``."""
    return F.substring(date.cast("string"), 1, 7)


def month_fields(entity: Entity) -> list[str]:
    """Return the columns that determine a row's monthly partition in the history table."""
    return [entity.dated_by] if entity.dated_by else ["lfgja", "lfmon"]


def _month_partition(entity: Entity) -> Column:
    return month_label(
        (parse_dotted_date if entity.dated_by else period_start)(*month_fields(entity))
    )
