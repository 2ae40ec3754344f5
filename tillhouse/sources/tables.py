"""Readers for the source tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import SOURCE_SCHEMAS

# By default a file stream ignores files a week older than its newest one; late files must be processed at any age.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class SourceTables:
    """Reads the tables in ``folder`` with their declared schemas, e.g. ``SourceTables(spark, folder).pos_lines``.

    ``external_readers`` maps names to readers for additional tables, or for tables stored elsewhere, e.g. a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        external_readers: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.elsewhere = dict(external_readers or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(f"No source table is called {name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        if name in self.elsewhere:
            return self.elsewhere[name]()
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a lazy reader for each table, keyed by table name."""
        return {
            name: partial(self.read, name)
            for name in (*SOURCE_SCHEMAS, *self.elsewhere)
        }

    def stream(self, name: str, bytes_per_batch: int | None = 256 * 2**30) -> DataFrame:
        """Read the table as a stream that picks up new files. With no byte limit, a batch takes all available files."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name]).options(
            **NO_FILE_AGE_LIMIT
        )
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # A file stream rejects the path of a single file but accepts a glob that matches only that path.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
