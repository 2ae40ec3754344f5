"""Streaming ingestion of landed files and staged deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.jobs.intake import take_landed_files
from tillhouse.jobs.loads import replaced_rows
from tillhouse.operators.filters import (
    history_rows,
    staged_rows,
    filter_by_batch_bounds,
)
from tillhouse.operators.merge import ReplaceByKey
from tillhouse.plans.loads import LOAD_RULES
from tillhouse.plans.movements import REPLACEMENT_KEY, join_header_dates_by_delivery
from tillhouse.schemas import ENTITIES, MOVEMENT_LINES, Entity
from tillhouse.sources.landing import stream_landing
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize
from tillhouse.streaming.batches import process_available

_MOVEMENT_RULE = ReplaceByKey(REPLACEMENT_KEY, distinct=True, null_safe=True)


def ingest_new_files(
    lake: Lake, root: str, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Stage each file that has landed since the last run, without rereading older files.

    Spark's file source skips empty and hidden files, so a final listing of the folder picks those up.
    """

    def process_batch(new_files: DataFrame, _: int) -> None:
        take_landed_files(lake, root, entities, new_files)

    process_available(lake, "landing", stream_landing(lake.spark, root), process_batch)
    take_landed_files(lake, root, entities)


def apply_batches(lake: Lake, entity: Entity, deliveries: DataFrame) -> None:
    """Merge a stream of complete deliveries, arriving in ascending order, into an entity's history by its load rule."""
    rule = LOAD_RULES[entity]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = lake.history(entity)
        if history.mark("batch") < batch_id:
            get_replaced_rows = partial(
                replaced_rows, history, entity, rule, batch, ["delivery"]
            )
            history.rewrite(
                lambda existing: rule.merge_in_sequence(existing, batch, "delivery"),
                get_replaced_rows,
                {"batch": batch_id},
            )

    process_available(lake, f"history/{entity.name}", deliveries, process_batch)


def load_movement_deliveries(lake: Lake, lines: DataFrame, headers: DataFrame) -> None:
    """Join header dates to a stream of staged movement lines and merge each key's latest delivery into history.

    Lines from earlier batches are compared with new ones by delivery number, so the result is the same even if a
    delivery is split across batches, arrives out of order or is duplicated.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        history = lake.history(MOVEMENT_LINES)
        candidate_headers = filter_by_batch_bounds(headers, batch, "mblnr")
        dated_lines = materialize(
            join_header_dates_by_delivery(
                batch, history_rows(candidate_headers), staged_rows(candidate_headers)
            ),
            "delivered",
        )

        def merge(existing: DataFrame) -> DataFrame:
            delivered_lines = staged_rows(existing).unionByName(dated_lines)
            return _MOVEMENT_RULE.merge_in_sequence(
                history_rows(existing), delivered_lines, "delivery"
            )

        history.rewrite(
            merge,
            partial(
                replaced_rows, history, MOVEMENT_LINES, _MOVEMENT_RULE, dated_lines
            ),
        )

    process_available(lake, "movement_deliveries", lines, process_batch)
