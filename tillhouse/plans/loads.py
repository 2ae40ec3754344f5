"""Merge strategies for loading each entity's staged rows into its history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.operators.filters import history_rows, staged_rows
from tillhouse.operators.merge import ReplaceByDateRange, ReplaceByKey, MergeStrategy
from tillhouse.plans.movements import REPLACEMENT_KEY, join_header_dates
from tillhouse.schemas import Entity
from tillhouse.sources.extracts import read_accepted_rows
from tillhouse.storage.workspace import materialize

# The business key or date column used to replace each entity's rows.
LOAD_RULES: dict[Entity, MergeStrategy] = {
    schemas.MATERIALS: ReplaceByDateRange("ersda"),
    schemas.MOVEMENT_HEADERS: ReplaceByKey(("mblnr", "mjahr", "budat", "bldat")),
    schemas.MOVEMENT_LINES: ReplaceByKey(REPLACEMENT_KEY, distinct=True),
    schemas.VALUATIONS: ReplaceByKey(("matnr", "bwkey", "lfgja", "lfmon")),
    schemas.POSTINGS: ReplaceByKey(("matnr", "bwkey", "budat", "bldat")),
    schemas.BILLING_HEADERS: ReplaceByDateRange("fkdat"),
    schemas.BILLING_LINES: ReplaceByDateRange("prsdt"),
}

# Keying on the year stops reused document numbers from deleting history; null-safe matching makes replays idempotent.
IDEMPOTENT_MOVEMENT_RULE = ReplaceByKey(
    (*REPLACEMENT_KEY, "mjahr"), distinct=True, null_safe=True
)


def merge_staged_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Merge the staged rows of ``df`` into its history rows as a single batch, returning the entity's columns."""
    return LOAD_RULES[entity].merge(
        history_rows(df).drop("delivery"), staged_rows(df).drop("delivery")
    )


def merge_staged_movements(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join header dates to the staged movement lines, then apply :func:`merge_staged_rows`."""
    dated_lines = history_rows(lines).unionByName(
        join_header_dates(staged_rows(lines), headers)
    )
    return merge_staged_rows(dated_lines, schemas.MOVEMENT_LINES)


def build_history_from_extracts(extract_lines: DataFrame, entity: Entity) -> DataFrame:
    """Build the entity's history from scratch by merging its accepted files in delivery order."""
    # The merge reads its input twice, and materializing it is cheaper than parsing the lines again.
    accepted_rows = materialize(
        read_accepted_rows(extract_lines, entity).select(*entity.columns, "delivery"),
        entity.name,
    )
    return LOAD_RULES[entity].merge_in_sequence(
        accepted_rows.limit(0), accepted_rows, "delivery"
    )
