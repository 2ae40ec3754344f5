"""Entry points for ingesting landed extract files, whose raw lines are stored in ``extract_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.jobs import intake
from tillhouse.jobs.loads import load_deliveries
from tillhouse.plans.alerts import build_html_digest
from tillhouse.schemas import Entity
from tillhouse.sources import extracts, landing
from tillhouse.sources.extracts import (
    FAILED,
    FILE_KEY,
    read_accepted_rows,
    validate_files,
    tag_entity_lines,
    materialize_by_entity,
)
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake


def ingest_extracts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Restore the landing directory, stage valid files, quarantine invalid ones, and return the file audit log."""
    lake = Lake(spark, lake_dir)
    landing.restore_landing_files(
        SourceTables(spark, data_dir).extract_lines, lake.path("landing")
    )
    intake.take_landed_files(lake, lake.path("landing"))
    return intake.file_audit(lake).read().drop("intake")


def stage_movement_extracts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load movement files into one staging table regardless of column order, and return the table."""
    lake = Lake(spark, lake_dir)
    entity = schemas.MOVEMENT_LINES
    _stage(lake, data_dir, entity)
    return lake.staging(entity).read().select(*FILE_KEY, *entity.columns)


def load_postings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load material posting history. Each delivery replaces rows by material, warehouse, posting date and document date."""
    return _load(Lake(spark, lake_dir), data_dir, schemas.POSTINGS)


def load_valuations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load monthly valuation history. Each delivery replaces rows by material, warehouse and period."""
    return _load(Lake(spark, lake_dir), data_dir, schemas.VALUATIONS)


def load_materials(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the material master. Each delivery replaces all rows in its creation date range."""
    return _load(Lake(spark, lake_dir), data_dir, schemas.MATERIALS)


def landing_to_history_job(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the extracts of all seven entities into history, and return file and row counts per delivery."""
    lake = Lake(spark, lake_dir)
    intake.landing_to_history(
        lake, materialize_by_entity(SourceTables(spark, data_dir).extract_lines)
    )
    return intake.summarize_history(lake)


def failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one HTML notification per delivery, listing its failed files and their failure reasons."""
    validation_df = validate_files(
        tag_entity_lines(SourceTables(spark, data_dir).extract_lines)
    )
    return build_html_digest(
        validation_df.where(F.col("status") == FAILED),
        ["delivery"],
        ["file_path", "entity", "reason"],
    )


def scan_attachments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store each delivery's top-level text files as binary, and return their names, sizes and SHA-256 checksums."""
    lake = Lake(spark, lake_dir)
    landing.restore_landing_files(
        SourceTables(spark, data_dir).extract_lines, lake.path("outbox")
    )
    attachments_df = intake.store_attachments(lake, lake.path("outbox"), "*.txt")
    return attachments_df.select("delivery", "file_name", "byte_length", "sha256")


def scan_landing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the landing files that ingestion would pick up, with their line and byte counts."""
    landing_dir = Lake(spark, lake_dir).path("landing")
    landing.restore_landing_files(
        SourceTables(spark, data_dir).extract_lines, landing_dir
    )
    files_df = tag_entity_lines(landing.list_landing(spark, landing_dir))
    lines_by_file = tag_entity_lines(landing.read_lines(files_df)).groupBy(
        *FILE_KEY, "entity"
    )
    text = F.when(
        F.col("line_no") == 0, extracts.strip_bom(F.col("line_text"))
    ).otherwise(F.col("line_text"))
    return lines_by_file.agg(
        F.count("line_text").alias("line_count"),
        F.sum(F.octet_length(text)).alias("text_bytes"),
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of valid billing line extracts without staging them."""
    return read_accepted_rows(
        SourceTables(spark, data_dir).extract_lines, schemas.BILLING_LINES
    )


def append_by_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append landed movement headers to the existing staging table by column name, and return the table."""
    lake = Lake(spark, lake_dir, starting_from=SourceTables(spark, data_dir))
    _stage(lake, data_dir, schemas.MOVEMENT_HEADERS)
    return lake.staging(schemas.MOVEMENT_HEADERS).read()


def load_with_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage all valid files, and return the quarantined lines with their failure reasons so the files can be fixed."""
    lake = Lake(spark, lake_dir)
    intake.load_with_quarantine(
        lake, materialize_by_entity(SourceTables(spark, data_dir).extract_lines)
    )
    return intake.quarantine(lake).read()


def _stage(lake: Lake, data_dir: str, entity: Entity) -> None:
    lines_df = tag_entity_lines(
        SourceTables(lake.spark, data_dir).extract_lines, [entity]
    )
    intake.load_with_quarantine(lake, lines_df, [entity])


def _load(lake: Lake, data_dir: str, entity: Entity) -> DataFrame:
    _stage(lake, data_dir, entity)
    load_deliveries(lake, entity)
    return lake.history(entity).read()
