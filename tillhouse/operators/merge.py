"""Table merge operators. Each returns the updated table; the caller is responsible for writing it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, default_if_null
from tillhouse.functions.dates import parse_dotted_date
from tillhouse.operators.joins import join_anti, join_semi, skew_join, union_by_name
from tillhouse.operators.projections import conform_by_name, project_columns


class MergeStrategy(ABC):
    """Base class for delete-and-insert strategies that replace part of a table with a batch."""

    @abstractmethod
    def replaced(
        self, target: DataFrame, batch: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``target`` rows that the batch deletes, treating each ``group_by`` group as a separate batch."""

    @abstractmethod
    def merge(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the result of merging one batch into ``target``."""

    @abstractmethod
    def trace(self, target: DataFrame, batches: DataFrame, sequence: str) -> DataFrame:
        """Return the table's full row history when batches are merged in ``sequence`` order.

        ``added_by`` is null for the original ``target`` rows, and ``removed_by`` is null for rows never deleted.
        """

    def merge_in_sequence(
        self, target: DataFrame, batches: DataFrame, sequence: str
    ) -> DataFrame:
        """Merge multiple batches, with the same result as applying them one at a time in ``sequence`` order."""
        return (
            self.trace(target, batches, sequence)
            .where(F.isnull("removed_by"))
            .drop("added_by", "removed_by")
        )


@dataclass(frozen=True)
class ReplaceByKey(MergeStrategy):
    """Replace target rows whose business key appears in the batch.

    Unless ``null_safe`` is set, keys containing a null never match, so replaying a batch duplicates those rows.
    With ``distinct``, the batch is deduplicated on all columns before it is inserted.
    """

    keys: tuple[str, ...]
    distinct: bool = False
    null_safe: bool = False

    def replaced(
        self, target: DataFrame, batch: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        return join_semi(
            target, batch, self.keys, null_safe=self.null_safe, salted=True
        )

    def merge(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        unmatched = join_anti(
            target, batch, self.keys, null_safe=self.null_safe, salted=True
        )
        return unmatched.unionByName(self._incoming(batch))

    def trace(self, target: DataFrame, batches: DataFrame, sequence: str) -> DataFrame:
        """Build the row history of all batches in one join: each row is deleted by the next batch with its key."""
        prev_batch = F.lag(sequence).over(
            Window.partitionBy(*self.keys).orderBy(sequence)
        )
        batch_keys = batches.select(*self.keys, sequence).distinct()
        successors = batch_keys.select(
            *self.keys,
            prev_batch.alias("added_by"),
            F.col(sequence).alias("removed_by"),
        )
        if not self.null_safe:
            successors = successors.dropna(subset=list(self.keys))
        df = union_by_name(
            target, self._incoming(batches).withColumn("added_by", F.col(sequence))
        )
        history = skew_join(
            df,
            successors,
            [*self.keys, "added_by"],
            "left",
            null_safe=True,
            salted=True,
        )
        return history.select(*target.columns, "added_by", "removed_by")

    def _incoming(self, batch: DataFrame) -> DataFrame:
        return batch.distinct() if self.distinct else batch


@dataclass(frozen=True)
class ReplaceByDateRange(MergeStrategy):
    """Replace target rows within the batch's ERP date range, including days absent from the batch. Keep null dates.

    Each batch's date bounds are collected first. The merge is then a filter with no shuffle, however long the range.
    """

    field: str

    def ranges(self, batch: DataFrame, group_by: Sequence[str] = ()) -> list[Row]:
        """Collect the :func:`date_bounds` of each batch that has dates, sorted by ``group_by``."""
        return sorted(
            date_bounds(batch, parse_dotted_date(self.field), group_by)
            .dropna()
            .collect()
        )

    def replaced(
        self, target: DataFrame, batch: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        return target.where(self._in_any(self.ranges(batch, group_by)))

    def merge(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return delete_where(target, self._in_any(self.ranges(batch))).unionByName(batch)

    def trace(self, target: DataFrame, batches: DataFrame, sequence: str) -> DataFrame:
        df = union_by_name(target, batches.withColumn("added_by", F.col(sequence)))
        removals = (
            F.when(
                F.col("_day").between(first, last)
                & default_if_null(F.col("added_by") < batch_id, True),
                batch_id,
            )
            for batch_id, first, last in self.ranges(batches, [sequence])
        )
        removed_by = F.coalesce(
            *removals, F.lit(None).cast(batches.schema[sequence].dataType)
        )
        return (
            df.withColumn("_day", parse_dotted_date(self.field))
            .withColumn("removed_by", removed_by)
            .drop("_day")
        )

    def _in_any(self, ranges: Sequence[Row]) -> Column:
        predicates = (
            parse_dotted_date(self.field).between(bounds.first_date, bounds.last_date)
            for bounds in ranges
        )
        return reduce(or_, predicates, F.lit(False))


def date_bounds(
    df: DataFrame, date_col: ColumnOrName, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``first_date`` and ``last_date`` per group; both are null if the group has no dates."""
    return df.groupBy(*group_by).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
    )


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch, including duplicates."""
    return ReplaceByKey(tuple(keys), null_safe=null_safe).merge(target, batch)


def replace_by_key_distinct(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Like :func:`replace_by_key`, but deduplicate the batch on all columns first."""
    return ReplaceByKey(tuple(keys), distinct=True, null_safe=null_safe).merge(
        target, batch
    )


def replace_by_date_range(
    target: DataFrame, batch: DataFrame, date_col: str, *, null_safe: bool = False
) -> DataFrame:
    """Delete target rows within the batch's date range, then insert the whole batch.

    With ``null_safe``, undated rows that also appear in the batch are replaced too, making replays idempotent.
    """
    if null_safe:
        undated = parse_dotted_date(date_col).isNull()
        unmatched = join_anti(
            target.where(undated),
            batch.where(undated),
            target.columns,
            null_safe=True,
            salted=True,
        )
        target = target.where(~undated).unionByName(unmatched)
    return ReplaceByDateRange(date_col).merge(target, batch)


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Update matched rows using expressions over ``source``. Nulls also overwrite existing values.

    ``source`` must have at most one row per key so that the row count is preserved.
    """
    values = F.struct(
        *(as_column(value).alias(name) for name, value in assignments.items())
    )
    joined = skew_join(
        target, source.select(*keys, values.alias("_new")), keys, "left", salted=True
    )
    new_values = F.col("_new")
    updates = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in assignments
    }
    return joined.withColumns(updates).drop("_new")


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it evaluates to null are kept."""
    return df.where(~default_if_null(condition, False))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Column],
    on_insert: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Update matched rows and insert unmatched ``source`` rows. Unassigned columns of inserted rows are null.

    ``on_match`` may reference columns from both sides, so only the keys may share names. ``source`` must have at
    most one row per key.
    """
    joined = skew_join(
        target, source.withColumn("_matched", F.lit(True)), keys, "left", salted=True
    )
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in on_match.items()
    }
    inserts = project_columns(
        join_anti(source, target, keys), {key: key for key in keys} | dict(on_insert)
    )
    return union_by_name(joined.withColumns(updates).select(*target.columns), inserts)


def merge_by_method(
    target: DataFrame, source: DataFrame, method: str, keys: Sequence[str]
) -> DataFrame:
    """Merge ``source`` into ``target`` using the configured ``method``, matching columns by name.

    ``update`` and ``upsert`` set only the columns in ``source``. For duplicate keys, the row that sorts first is used.
    """
    batch = conform_by_name(source, target.schema)
    value_cols = [column for column in source.columns if column not in keys]
    assignments = {column: F.col("_values")[column] for column in value_cols}

    def deduplicate_by_key() -> DataFrame:
        return batch.groupBy(*keys).agg(F.min(F.struct(*value_cols)).alias("_values"))

    methods = {
        "replace_by_key": lambda: replace_by_key(target, batch, keys),
        "replace_by_key_distinct": lambda: replace_by_key_distinct(target, batch, keys),
        "replace_by_date_range": lambda: replace_by_date_range(target, batch, *keys),
        "update": lambda: update_from(target, deduplicate_by_key(), keys, assignments),
        "upsert": lambda: upsert(
            target, deduplicate_by_key(), keys, assignments, assignments
        ),
        "delete": lambda: join_anti(target, batch, keys, salted=True),
    }
    if method not in methods:
        raise ValueError(f"A merge's method must be one of {', '.join(methods)}")
    return methods[method]()
