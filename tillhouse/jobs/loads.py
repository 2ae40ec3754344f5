"""Merge staging tables into history tables.

Each history table stores the last merged staging version as a watermark, committed atomically with the data. Staging
is cleared only afterwards, so an interrupted run never loses a batch or merges one twice. Only the monthly partitions
that a batch can affect are read, and only those with deleted rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.filters import filter_by_batch_bounds
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import ReplaceByDateRange, MergeStrategy
from tillhouse.plans import movements
from tillhouse.plans.loads import LOAD_RULES
from tillhouse.schemas import HISTORY_DELIVERY, MOVEMENT_HEADERS, MOVEMENT_LINES, Entity
from tillhouse.storage.lake import Lake, month_fields
from tillhouse.storage.table import UNSET, Table

STAGING = "staging"


def get_pending_rows(staging: Table, consumer: Table) -> DataFrame | None:
    """Return the staged rows that ``consumer`` has not processed yet, or None if there are none."""
    watermark = consumer.mark(STAGING)
    return (
        staging.read(after=watermark).drop("file_path")
        if staging.written_after(watermark)
        else None
    )


def replaced_rows(
    history: Table,
    entity: Entity,
    rule: MergeStrategy,
    batch: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the history rows that merging a batch removes, scanning only the data that could match.

    Partitions are pruned to the months covered by the batch's date range or keys. Movement keys contain no date, so
    movements rely on file skipping by the batch's document number bounds instead.
    """
    if not history.written_after(UNSET):
        return history.read()
    if isinstance(rule, ReplaceByDateRange):
        month_ranges = [
            (f"{date_range.first_date:%Y-%m}", f"{date_range.last_date:%Y-%m}")
            for date_range in rule.ranges(batch, by)
        ]
        months = history.partitions()
        candidates_df = history.read(
            {
                month
                for month in months
                for start, end in month_ranges
                if start <= month <= end
            }
        )
    elif set(month_fields(entity)) <= set(rule.keys):
        candidates_df = history.read(history.partitions_of(batch))
    else:
        candidates_df = filter_by_batch_bounds(
            history.read(), batch, "mblnr" if "mblnr" in rule.keys else rule.keys[0]
        )
    return rule.replaced(candidates_df, batch, by)


def merge_staging(
    lake: Lake,
    entity: Entity,
    rule: MergeStrategy | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge all pending staged rows into history as a single batch, leaving staging unchanged."""
    staging = lake.staging(entity)
    history = lake.history(entity)
    rule = rule or LOAD_RULES[entity]
    batch = get_pending_rows(staging, history)
    if batch is None:
        history.ensure()
        return
    incoming_df = (transform(batch) if transform else batch).withColumn(
        "delivery", F.lit(HISTORY_DELIVERY)
    )
    merge = partial(rule.merge, batch=incoming_df)
    get_replaced_rows = partial(replaced_rows, history, entity, rule, batch)
    history.rewrite(
        merge, get_replaced_rows, {STAGING: staging.version}, adding=incoming_df
    )


def drain_staging(lake: Lake, entity: Entity) -> None:
    """Merge all pending staged rows into history as a single batch, then clear staging."""
    if entity == MOVEMENT_LINES:
        merge_movements(lake)
    else:
        merge_staging(lake, entity)
    purge_consumed_staging(lake, entity)


def purge_consumed_staging(lake: Lake, entity: Entity, *other_consumers: Table) -> None:
    """Delete the staged rows that history and all other consumers have processed, keeping any newer rows."""
    lake.staging(entity).clear(
        up_to=min(
            table.mark(STAGING) for table in (lake.history(entity), *other_consumers)
        )
    )


def date_staged_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Join header dates to movement lines, using both history and staged headers so load order does not matter."""
    headers = union_by_name(
        lake.history(MOVEMENT_HEADERS).read(), lake.staging(MOVEMENT_HEADERS).read()
    )
    return movements.join_header_dates(
        lines, filter_by_batch_bounds(headers, lines, "mblnr")
    )


def merge_movements(lake: Lake, rule: MergeStrategy | None = None) -> None:
    """Join header dates to staged movement lines and merge them into history, keeping staging for restatement."""
    merge_staging(lake, MOVEMENT_LINES, rule, partial(date_staged_lines, lake))


def load_deliveries(lake: Lake, entity: Entity, *, keep_ledger: bool = False) -> None:
    """Merge the staged deliveries in ascending order in a single pass, then clear staging."""
    staging = lake.staging(entity)
    history = lake.history(entity)
    rule = LOAD_RULES[entity]
    batches = get_pending_rows(staging, history)
    if batches is None:
        history.ensure()
    else:
        get_replaced_rows = partial(
            replaced_rows, history, entity, rule, batches, ["delivery"]
        )
        if keep_ledger:
            _record(
                merge_ledger(lake, entity),
                history.version + 1,
                rule.trace(get_replaced_rows(), batches, "delivery"),
            )
        merge = partial(rule.merge_in_sequence, batches=batches, sequence="delivery")
        history.rewrite(merge, get_replaced_rows, {STAGING: staging.version})
    purge_consumed_staging(lake, entity)


def merge_ledger(lake: Lake, entity: Entity) -> Table:
    """Return the table of added and removed row counts per history version and delivery."""
    schema = "history_version int, delivery int, added_rows bigint, removed_rows bigint"
    return lake.table(f"merge_ledger/{entity.name}", schema, F.col("history_version"))


def clean_staged_movements(lake: Lake) -> None:
    """Join staged header dates to the staged lines, drop invalid lines and clear header staging.

    Lines that were already cleaned or consumed are skipped, because rewriting them would make them a new batch.
    """
    lines = lake.staging(MOVEMENT_LINES)
    headers = lake.staging(MOVEMENT_HEADERS)
    watermark = max(
        lines.mark("cleaned"),
        lake.history(MOVEMENT_LINES).mark(STAGING),
        lake.balances().mark(STAGING),
    )
    if lines.written_after(watermark):
        cleaned_df = movements.clean_staged_movements(
            lines.read(after=watermark), headers.read()
        )
        lines.overwrite(cleaned_df, {"cleaned": lines.version + 1}, after=watermark)
    headers.clear()


def _record(ledger: Table, history_version: int, trace_df: DataFrame) -> None:
    """Write the added and removed row counts for each delivery to the merge ledger.

    This runs before the merge. If the merge is interrupted and retried, its entries are overwritten.
    """
    events = trace_df.unpivot(
        [], ["added_by", "removed_by"], "event", "delivery"
    ).where(F.isnotnull("delivery"))
    entries = events.groupBy(
        F.lit(history_version).alias("history_version"), "delivery"
    ).agg(
        F.count_if(F.col("event") == "added_by").alias("added_rows"),
        F.count_if(F.col("event") == "removed_by").alias("removed_rows"),
    )
    ledger.rewrite(lambda _: entries, lambda: ledger.read([str(history_version)]))
