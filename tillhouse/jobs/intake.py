"""Ingest extract files from the landing folder into staging and history, with file and row-count auditing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.jobs.loads import load_deliveries, merge_ledger
from tillhouse.operators.joins import join_semi, skew_join, union_by_name
from tillhouse.operators.ranking import cumulative_window
from tillhouse.plans.movements import join_header_dates_by_delivery
from tillhouse.schemas import ENTITIES, MOVEMENT_HEADERS, MOVEMENT_LINES, Entity
from tillhouse.session import run_concurrently
from tillhouse.sources.attachments import scan_attachments
from tillhouse.sources.extracts import (
    ACCEPTED,
    FAILED,
    FILE_KEY,
    validate_files,
    tag_entity_lines,
    read_extract,
    materialize_by_entity,
)
from tillhouse.sources.landing import list_landing, read_lines
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import UNSET, Table
from tillhouse.storage.workspace import materialize, materialize_with_metric

_AUDIT_KEYS = [*FILE_KEY, "entity"]


def file_audit(lake: Lake) -> Table:
    """Return the audit table: one row per file, where ``intake`` is the ID of the ingestion run that first saw it."""
    schema = "file_path string, delivery int, entity string, status string, reason string, data_rows bigint, intake int"
    return lake.table("file_audit", schema)


def quarantine(lake: Lake) -> Table:
    """Return the quarantine table, which holds every line of each failed file along with the failure reason."""
    schema = "file_path string, delivery int, entity string, reason string, line_no decimal(38,0), line_text string"
    return lake.table("quarantine", schema)


class Intake:
    """Validates and audits the files in a DataFrame of lines, then loads their rows incrementally into target tables.

    The audit table records the ID of the intake that first saw each file, and each target table stores the last
    intake it loaded as a watermark. This makes ingestion idempotent: reprocessing the same files after an
    interruption at any point adds only the missing rows.
    """

    def __init__(
        self, lake: Lake, lines: DataFrame, entities: Sequence[Entity] = ENTITIES
    ):
        self._lake, self._lines = lake, lines
        audit = file_audit(lake)
        intake_id = audit.version + 1
        validation_df = validate_files(lines, entities).join(
            audit.read().select(*_AUDIT_KEYS, "intake"), _AUDIT_KEYS, "left"
        )
        status_metric = F.collect_set(F.struct("intake", "entity", "status"))
        self._verdicts, intake_statuses = materialize_with_metric(
            validation_df.fillna({"intake": intake_id}), "verdicts", status_metric
        )
        self._latest = {
            (entity, status): intake
            for intake, entity, status in sorted(intake_statuses)
        }
        if intake_id in self._latest.values():
            audit.append(
                self._verdicts.where(F.col("intake") == intake_id).select(
                    *audit.schema.names
                )
            )

    def stage(
        self, entity: Entity, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Append rows from the entity's accepted files to its staging table, creating the table if needed."""
        staging = self._lake.staging(entity)
        latest_intake = self._latest.get((entity.name, ACCEPTED), UNSET)
        if latest_intake <= staging.mark("intake"):
            staging.ensure()
            return
        pending_files = self._verdicts.where(F.col("intake") > staging.mark("intake"))
        df = read_extract(self._lines, pending_files, entity).select(
            *staging.schema.names
        )
        staging.append(transform(df) if transform else df, {"intake": latest_intake})

    def set_failures_aside(self) -> None:
        """Append the lines of failed files to the quarantine table."""
        table = quarantine(self._lake)
        latest_failures = {
            entity: intake
            for (entity, status), intake in self._latest.items()
            if status == FAILED
        }
        new_watermarks = {
            entity: intake
            for entity, intake in latest_failures.items()
            if intake > table.mark(entity)
        }
        if new_watermarks:
            current_watermark = F.coalesce(
                *(
                    F.when(F.col("entity") == entity, table.mark(entity))
                    for entity in new_watermarks
                )
            )
            pending_files = self._verdicts.where(
                (F.col("status") == FAILED) & (F.col("intake") > current_watermark)
            )
            lines = self._lines.where(F.col("entity").isin(*new_watermarks))
            table.append(
                skew_join(
                    lines,
                    pending_files.select(*FILE_KEY, "reason"),
                    FILE_KEY,
                    salted=True,
                ),
                new_watermarks,
            )


def load_with_quarantine(
    lake: Lake, lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Stage accepted files and quarantine failed ones.

    ``lines`` must have an ``entity`` column. A failed file does not affect the other files.
    """
    intake = Intake(lake, lines, entities)
    run_concurrently(
        lake.spark,
        [
            intake.set_failures_aside,
            *(partial(intake.stage, entity) for entity in entities),
        ],
    )


def take_landed_files(
    lake: Lake,
    root: str,
    entities: Sequence[Entity] = ENTITIES,
    arrived: DataFrame | None = None,
) -> None:
    """Stage or quarantine the files in a landing folder, without rereading files that are already processed.

    If ``arrived`` is given, process only the files in its ``location`` column, plus any that an earlier run left
    partially processed.
    """
    landed_files = tag_entity_lines(list_landing(lake.spark, root), entities)
    quarantine_table = quarantine(lake)

    def get_watermark(entity: Entity) -> Column:
        staging_watermark = F.when(
            F.col("status") == ACCEPTED, lake.staging(entity).mark("intake")
        )
        return F.when(
            F.col("entity") == entity.name,
            staging_watermark.otherwise(quarantine_table.mark(entity.name)),
        )

    files = landed_files.join(file_audit(lake).read(), _AUDIT_KEYS, "left")
    pending_files = files.where(
        F.isnull("intake")
        | (F.col("intake") > F.coalesce(*map(get_watermark, entities)))
    )
    if arrived is not None:
        pending_files = materialize(pending_files, "listing")
        arrived_files = join_semi(
            pending_files.select(*FILE_KEY, F.inline("pieces")), arrived, ["location"]
        )
        pending_files = join_semi(
            pending_files,
            union_by_name(arrived_files, pending_files.where(F.isnotnull("intake"))),
            FILE_KEY,
        )
    load_with_quarantine(
        lake, materialize_by_entity(read_lines(pending_files), entities), entities
    )


def store_attachments(lake: Lake, root: str, glob: str) -> DataFrame:
    """Save the matching files' bytes to ``attachment_pieces`` and return ``attachments``, with one row per file."""
    attachments = scan_attachments(lake.spark, root, glob)
    lake.save("attachment_pieces", attachments.pieces)
    return lake.save("attachments", attachments.files)


def landing_to_history(lake: Lake, lines: DataFrame) -> None:
    """Stage all entities and merge their deliveries into history in ascending order."""
    intake = Intake(lake, lines)

    def load_entity(entity: Entity) -> None:
        intake.stage(entity)
        load_deliveries(lake, entity, keep_ledger=True)

    def load_movements() -> None:
        # Join header dates to the lines during staging, while each header's first delivery is still known.
        intake.stage(MOVEMENT_HEADERS)
        history_headers = lake.history(MOVEMENT_HEADERS).read()
        staged_headers = lake.staging(MOVEMENT_HEADERS).read()
        intake.stage(
            MOVEMENT_LINES,
            lambda df: join_header_dates_by_delivery(
                df, history_headers, staged_headers.drop("file_path")
            ),
        )
        for entity in (MOVEMENT_HEADERS, MOVEMENT_LINES):
            load_deliveries(lake, entity, keep_ledger=True)

    other_loads = [
        partial(load_entity, entity)
        for entity in ENTITIES
        if entity not in (MOVEMENT_HEADERS, MOVEMENT_LINES)
    ]
    run_concurrently(
        lake.spark, [load_movements, *other_loads, intake.set_failures_aside]
    )


def summarize_staging(lake: Lake) -> DataFrame:
    """Count files, currently staged rows and quarantined data rows per entity and delivery."""
    staged_dfs = [
        lake.staging(e).read().select(F.lit(e.name).alias("entity"), "delivery")
        for e in ENTITIES
    ]
    combined_df = union_by_name(
        file_audit(lake).read(),
        union_by_name(*staged_dfs).withColumn("staged", F.lit(True)),
    )
    return combined_df.groupBy("entity", "delivery").agg(
        *_file_counts(),
        F.count("staged").alias("staged_rows"),
        total(F.when(F.col("status") == FAILED, F.col("data_rows")), "bigint").alias(
            "quarantined_rows"
        ),
    )


def summarize_history(lake: Lake) -> DataFrame:
    """Count files and staged, removed and added rows per entity and delivery loaded by :func:`landing_to_history`."""
    ledgers = [
        merge_ledger(lake, entity).read().withColumn("entity", F.lit(entity.name))
        for entity in ENTITIES
    ]
    summary_df = (
        union_by_name(file_audit(lake).read(), *ledgers)
        .groupBy("entity", "delivery")
        .agg(
            *_file_counts(),
            total(
                F.when(F.col("status") == ACCEPTED, F.col("data_rows")), "bigint"
            ).alias("staged_rows"),
            total("removed_rows", "bigint").alias("removed_rows"),
            total("added_rows", "bigint").alias("added_rows"),
        )
    )
    net_row_change = F.col("added_rows") - F.col("removed_rows")
    return summary_df.withColumn(
        "history_rows",
        F.sum(net_row_change).over(cumulative_window(["entity"], "delivery")),
    )


def _file_counts() -> list[Column]:
    status_by_column = {"accepted_files": ACCEPTED, "failed_files": FAILED}
    return [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in status_by_column.items()
    ]
