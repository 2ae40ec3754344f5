"""A versioned Parquet table with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and an interrupted overwrite loses rows. Every change is
therefore written to a new folder, and a small versioned JSON manifest then lists the folders that make up the table.
The manifest also stores the table's high-water marks (``marks``): how far it has consumed each of its inputs. Data
and marks are committed together, so a restarted job knows exactly where to resume.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.projections import conform_by_name
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.session import with_settings
from tillhouse.storage.files import Folder

Transform = Callable[[DataFrame], DataFrame]

UNSET = -1

_PARTITION_COLUMN = "part"
_VERSIONS_DIR = "versions"
# Each open Parquet file has its own buffers, so limit how many a task writes concurrently.
_MAX_OPEN_FILES = 12


class _Segment(NamedTuple):
    """One folder of Parquet files."""

    folder: str
    partition: str | None
    version: int


class Table:
    """A table at ``path``, created on first write. ``schema`` is optional once the table exists.

    ``partition_expr`` partitions the rows, so that a change rewrites only the affected partitions. ``opening`` seeds
    version 0, which adopts existing data without copying it first. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_expr: Column | None = None,
        opening: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition = (
            None
            if partition_expr is None
            else F.coalesce(partition_expr.cast("string"), F.lit("none"))
        )
        versions = self.folder.names(_VERSIONS_DIR)
        manifest = (
            json.loads(self.folder.read_text(f"{_VERSIONS_DIR}/{versions[-1]}"))
            if versions
            else {}
        )
        if schema is None:
            if not versions:
                raise FileNotFoundError(f"There is no table at {path}")
            schema = StructType.fromJson(manifest["schema"])
        self.schema: StructType = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.version: int = manifest.get("version", 0)
        self._pieces = [_Segment(*segment) for segment in manifest.get("pieces", [])]
        self._marks: dict[str, int] = manifest.get("marks", {})
        self._opening = None if versions else opening

    def mark(self, source: str) -> int:
        """Return the high-water mark for ``source``: its last version or batch committed to this table."""
        return self._marks.get(source, UNSET)

    def written_after(self, version: int) -> bool:
        """Return whether the table still contains any write made after ``version``."""
        if self._opening is not None:
            return version == UNSET
        return any(segment.version > version for segment in self._pieces)

    def partitions(self) -> set[str]:
        return (
            self.partitions_written_after(UNSET)
            if self._opening is None
            else self.partitions_of(self._opening)
        )

    def partitions_written_after(self, version: int) -> set[str]:
        return {
            segment.partition for segment in self._pieces if segment.version > version
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, after: int = UNSET
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` or to writes newer than version ``after``."""
        if self._opening is not None and after == UNSET:
            return (
                self._opening
                if partitions is None
                else self._opening.where(self._partition.isin(*partitions))
            )
        folders = [
            self.folder / segment.folder
            for segment in self._pieces
            if segment.version > after
            and (partitions is None or segment.partition in partitions)
        ]
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so that it eliminates joins against it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def ensure(self) -> None:
        """Create the table if it does not exist."""
        if self._opening is not None:
            self._commit(self._write(self._opening, 0), None)
        elif self.version == 0:
            self._commit([], None)

    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        """Append rows, matching columns by name. Missing columns become null and unknown columns raise an error."""
        if self._opening is not None:
            self._commit(self._write(self._opening, 0) + self._write(df, 1), marks)
        else:
            self._commit(self._pieces + self._write(df, self.version + 1), marks)

    def overwrite(
        self, df: DataFrame, marks: Mapping[str, int] | None = None, after: int = UNSET
    ) -> None:
        """Replace all rows, or only those newer than version ``after``. ``df`` may be derived from the table itself."""
        retained = [segment for segment in self._pieces if segment.version <= after]
        self._commit(retained + self._write(df, self.version + 1), marks)

    def rewrite(
        self,
        transform: Transform,
        get_affected_rows: Callable[[], DataFrame],
        marks: Mapping[str, int] | None = None,
        adding: DataFrame | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``transform``. Output rows for other partitions are appended to them.

        The affected partitions are those of the rows returned by ``get_affected_rows``. Pass the rows ``transform``
        inserts as ``adding``: a change that is known to span few partitions is written without a shuffle or a sort.
        """
        if self._partition is None:
            self.overwrite(transform(self.read()), marks)
            return
        affected = self.partitions_of(get_affected_rows()) if self._pieces else None
        retained = [
            segment for segment in self._pieces if segment.partition not in affected
        ]
        direct = adding is not None and self._spans_few(affected, adding)
        self._commit(
            retained
            + self._write(
                transform(self.read(affected)), self.version + 1, direct=direct
            ),
            marks,
        )

    def compact(self, combine_fn: Transform) -> None:
        """Compact the latest segments with ``combine_fn``, from the first no larger than all later ones combined.

        Every retained segment is larger than all later ones combined. This keeps the segment count low, and a row is
        rewritten only when the data it is compacted with has doubled in size.
        """
        sizes = [self.folder.size(segment.folder) for segment in self._pieces]
        candidates = (
            segment
            for index, segment in enumerate(self._pieces)
            if sizes[index] <= sum(sizes[index + 1 :])
        )
        if first := next(candidates, None):
            self.overwrite(
                combine_fn(self.read(after=first.version - 1)), after=first.version - 1
            )

    def clear(self, up_to: int | None = None) -> None:
        """Delete all rows, or only those written at or before version ``up_to``. High-water marks are preserved."""
        up_to = self.version if up_to is None else up_to
        retained = [segment for segment in self._pieces if segment.version > up_to]
        if retained != self._pieces or (self._opening is not None and up_to != UNSET):
            self._commit(retained, None)

    def unused_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention policy to remove."""
        used = {segment.folder.partition("/")[0] for segment in self._pieces}
        return [
            self.folder / name
            for name in self.folder.names()
            if name.startswith("rows-") and name not in used
        ]

    def _spans_few(self, affected: set[str] | None, adding: DataFrame) -> bool:
        rewritten = self.partitions() if affected is None else affected
        return (
            len(rewritten) <= _MAX_OPEN_FILES
            and len(rewritten | self.partitions_of(adding)) <= _MAX_OPEN_FILES
        )

    def _write(
        self, df: DataFrame, version: int, *, direct: bool = False
    ) -> list[_Segment]:
        name = f"rows-{version:08d}-{uuid.uuid4().hex[:8]}"
        df = conform_by_name(df, self.schema)
        if self._partition is None:
            df.write.parquet(self.folder / name)
            return [_Segment(name, None, version)]
        with_partition_col = df.withColumn(_PARTITION_COLUMN, self._partition)
        if direct:
            output_df = _with_concurrent_writers(with_partition_col)
        else:
            # Rebalancing produces few files per partition while spreading a large one over many tasks. It relies on
            # compressed size, so the salt is needed for highly compressible partitions full of duplicates.
            salted_df = with_partition_col.withColumn(
                "_salt", F.spark_partition_id() % get_shuffle_partitions(df)
            )
            output_df = salted_df.hint("rebalance", _PARTITION_COLUMN, "_salt").drop(
                "_salt"
            )
        output_df.write.parquet(self.folder / name, partitionBy=_PARTITION_COLUMN)
        return [
            _Segment(f"{name}/{subdir}", subdir.partition("=")[2], version)
            for subdir in self.folder.names(name)
        ]

    def _commit(
        self, segments: list[_Segment], marks: Mapping[str, int] | None
    ) -> None:
        version = self.version + 1
        marks = {**self._marks, **(marks or {})}
        manifest = {
            "version": version,
            "marks": marks,
            "pieces": segments,
            "schema": self.schema.jsonValue(),
        }
        self.folder.write_text(
            f"{_VERSIONS_DIR}/{version:08d}.json", json.dumps(manifest)
        )
        self.version, self._pieces, self._marks, self._opening = (
            version,
            segments,
            marks,
            None,
        )


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``df``, so that each task streams rows into one open file per partition."""
    advisory_size = df.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    settings = {
        # Spark falls back to sorting when this limit is reached, not when it is exceeded.
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES + 1),
        # A join now runs in the same task as the open writers. Use a shuffled hash join if every build-side partition
        # is measured to be within this size, and a sort-merge join otherwise.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    return with_settings(df, settings)
