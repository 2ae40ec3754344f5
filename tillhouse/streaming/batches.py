"""Write streaming micro-batches to stored tables with exactly-once semantics.

Corrections can arrive arbitrarily late, so no job can use a watermark, and a state store keyed by invoice or
document would grow without bound. That state is kept in tables instead. A batch rewrites only the daily partitions
it affects, or appends its changes if the rows have no date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame

from tillhouse.storage.lake import Lake
from tillhouse.storage.table import UNSET, Table, Transform

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def process_available(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with the checkpoint ``name``, then stop."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for the duration of the block, so that it is computed only once."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def merge_rows(
    table: Table,
    updates: DataFrame,
    merge_fn: MergeFunction,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Rewrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""
    # An empty table needs no partition lookup, so its first batch, usually the largest, is read once and not cached.
    with (
        cached(updates)
        if table.written_after(UNSET) and not updates.is_cached
        else nullcontext()
    ):
        table.rewrite(
            lambda existing: merge_fn(existing, updates), lambda: updates, marks
        )


def merge_batch(
    table: Table, updates: DataFrame, batch_id: int, merge_fn: MergeFunction
) -> None:
    """Merge a micro-batch with :func:`merge_rows`, skipping it if it has already been committed.

    Spark replays a batch if a run stops before checkpointing it as complete. The table's high-water mark, which is
    committed atomically with its rows, shows whether the batch was applied.
    """
    if table.mark("batch") < batch_id:
        merge_rows(table, updates, merge_fn, {"batch": batch_id})


def append_batch(
    table: Table, changes: DataFrame, batch_id: int, combine_fn: Transform
) -> None:
    """Append a batch idempotently, then compact with ``combine_fn``, which reduces the table's rows to its state."""
    if table.mark("batch") < batch_id:
        table.append(changes, {"batch": batch_id})
    table.compact(combine_fn)
