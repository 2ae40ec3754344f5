"""Numbered jobs whose steps are defined in a JSON configuration. See the README for the supported step types."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import balances, intake, loads
from tillhouse.jobs.reports import REPORTS
from tillhouse.jobs.run_log import JobRun, step_outcomes
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import merge_by_method
from tillhouse.operators.statements import (
    ParameterizedStatement,
    find_placeholders,
    load_referenced_tables,
)
from tillhouse.plans.balances import RestatementRules
from tillhouse.schemas import ENTITIES, ENTITY_BY_NAME, MOVEMENT_LINES, Entity
from tillhouse.sinks.delimited import (
    TAB,
    export_delimited,
    export_by_name,
    export_per_binding,
)
from tillhouse.sinks.workbooks import export_workbooks, export_workbooks_per_binding
from tillhouse.sources import database
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake

# A result column with this name (case-insensitive) determines the output file for each row.
FILENAME_COLUMN = "@FILENAME"

_STEP_TYPES = (
    "ingest",
    "load",
    "clean",
    "restate",
    "roll",
    "statement",
    "merge",
    "export",
    "copy",
    "call",
    "attach",
)
_TEXT_FORMATS = ("txt", "csv")


@dataclass(frozen=True)
class Configuration:
    """Step definitions (each with a ``job``, ``step`` and ``type``) and the databases and extracts they reference."""

    steps: list[Mapping[str, Any]]
    connections: Mapping[str, Mapping[str, Any]] = field(
        default_factory=dict, repr=False
    )
    remote_tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    extracts: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Configuration:
        folder, _, filename = str(path).rpartition("/")
        return cls(**json.loads(Folder(spark, folder or ".").read_text(filename)))

    def steps_of(self, job_id: int) -> list[Mapping[str, Any]]:
        steps = sorted(
            (step for step in self.steps if step["job"] == job_id),
            key=lambda step: step["step"],
        )
        if not steps:
            raise LookupError(f"Job {job_id} has no steps")
        if len({step["step"] for step in steps}) < len(steps):
            raise ValueError(f"Job {job_id} uses a step number twice")
        return steps

    def connection(self, name: str) -> database.Connection:
        return database.Connection(**self.connections[name])

    def entities(self) -> dict[str, Entity]:
        """Return the configured extracts and ERP entities by name. Extracts take precedence when matching files."""
        custom_entities = {
            name: Entity(
                name, " ".join(settings["fields"]).lower(), prefix=settings["prefix"]
            )
            for name, settings in self.extracts.items()
        }
        return custom_entities | ENTITY_BY_NAME

    def remote_statements(
        self, connection: str, sql: str, tables: SourceTables, as_of: date
    ) -> list[str]:
        """Render SQL for a remote database, returning one statement per binding of its placeholders."""
        if not find_placeholders(sql):
            return [sql]
        to_literal = partial(
            database.text_literal, tables.spark, self.connection(connection)
        )
        return ParameterizedStatement(sql, tables.job_parameters, as_of).texts(
            to_literal
        )

    def add_remote_tables(self, tables: SourceTables, as_of: date) -> SourceTables:
        """Return the source tables extended with the configured remote tables.

        A remote table overrides a source table of the same name, including in reports.
        """

        def read_remote_table(
            connection: str, query: str, split_by: str | None = None
        ) -> DataFrame:
            source = self.connection(connection)
            queries = self.remote_statements(connection, query, tables, as_of)
            if not queries:
                raise LookupError(
                    "A marker in the query of a remote table has no values"
                )
            return union_by_name(
                *(
                    database.read_query(tables.spark, source, sql, split_by)
                    for sql in queries
                )
            )

        remote_readers = {
            name: partial(read_remote_table, **settings)
            for name, settings in self.remote_tables.items()
        }
        return SourceTables(
            tables.spark, tables.folder, tables.elsewhere | remote_readers
        )


def run_job(
    lake: Lake,
    tables: SourceTables,
    configuration: Configuration,
    job_id: int,
    as_of: date,
) -> DataFrame:
    """Run a job's steps in ascending order and return their outcomes. A failed step does not stop later ones."""
    executor = _StepExecutor(
        lake, configuration.add_remote_tables(tables, as_of), configuration, as_of
    )
    run = JobRun(lake, str(job_id))
    for step in configuration.steps_of(job_id):
        # Safe to suppress: JobRun logs the failure and writes an alert before re-raising.
        with suppress(Exception):
            run.step(step["step"], step["type"], partial(executor.perform, step))
    outcomes = step_outcomes(lake).where(F.col("run") == run.id).orderBy("step")
    return outcomes.select(
        F.lit(job_id).alias("job"), "step", "status", "result_rows", "message"
    )


@dataclass(frozen=True)
class _StepExecutor:
    """Dispatches steps to one method per step type. Each method takes the step's settings and returns a row count."""

    lake: Lake
    tables: SourceTables
    configuration: Configuration
    as_of: date

    def perform(self, step: Mapping[str, Any]) -> int:
        if step["type"] not in _STEP_TYPES:
            raise ValueError(f"A step's type must be one of {', '.join(_STEP_TYPES)}")
        settings = {
            name: value
            for name, value in step.items()
            if name not in ("job", "step", "type")
        }
        return getattr(self, step["type"])(**settings)

    def ingest(self, landing: str, entities: list[str] | None = None) -> int:
        entities_by_name = self.configuration.entities()
        selected_entities = [
            entities_by_name[name] for name in entities or entities_by_name
        ]
        intake.take_landed_files(self.lake, landing, selected_entities)
        return sum(
            self.lake.staging(entity).read().count() for entity in selected_entities
        )

    def load(self, entity: str) -> int:
        loads.drain_staging(self.lake, ENTITY_BY_NAME[entity])
        return self.lake.history(ENTITY_BY_NAME[entity]).read().count()

    def clean(self) -> int:
        loads.clean_staged_movements(self.lake)
        return self.lake.staging(MOVEMENT_LINES).read().count()

    def restate(self, **rules: bool) -> int:
        balances.restate_balances(self.lake, self.as_of, RestatementRules(**rules))
        return self.lake.balances().read().count()

    def roll(self, signed_opening: bool = False) -> int:
        balances.roll_balances_forward(
            self.lake, self.as_of, signed_opening=signed_opening
        )
        return self.lake.balances().read().count()

    def statement(self, sql: str, into: str | None = None) -> int:
        df, _ = self._evaluate(sql)
        return (self.lake.save(f"results/{into}", df) if into else df).count()

    def merge(self, sql: str, into: str, method: str, keys: Sequence[str]) -> int:
        source_df = _drop_binding_columns(*self._evaluate(sql))
        target = self.lake.table(f"results/{into}", source_df.schema)
        if target.version:
            target = self.lake.table(f"results/{into}")
        target.overwrite(merge_by_method(target.read(), source_df, method, keys))
        return target.read().count()

    def export(
        self,
        sql: str,
        name: str,
        format: str = "txt",
        separator: str = TAB,
        header: bool = False,
        keep_name: bool = False,
        destination: str | None = None,
    ) -> int:
        df, bindings = self._evaluate(sql)
        destination = destination or self.lake.path(f"exports/{name}")
        format_options = {"separator": separator, "header": header}
        filename_column = next(
            (column for column in df.columns if column.upper() == FILENAME_COLUMN), None
        )
        if format.lower() not in _TEXT_FORMATS:
            if bindings is None:
                return export_workbooks(df, destination, name, filename_column)
            return export_workbooks_per_binding(df, bindings, destination, name)
        if filename_column:
            filename_options = {"keep_name": keep_name, "extension": f".{format}"}
            return export_by_name(
                _drop_binding_columns(df, bindings),
                destination,
                name,
                filename_column,
                **filename_options,
                **format_options,
            )
        if bindings is not None:
            return export_per_binding(df, bindings, destination, name, **format_options)
        return export_delimited(df, destination, **format_options)

    def copy(self, sql: str, connection: str, table: str, columns: int) -> int:
        df, bindings = self._evaluate(sql)
        return database.copy_query(
            _drop_binding_columns(df, bindings),
            self.configuration.connection(connection),
            table,
            columns,
        )

    def call(self, connection: str, sql: str, markers: bool = True) -> int:
        statements = (
            self.configuration.remote_statements(
                connection, sql, self.tables, self.as_of
            )
            if markers
            else [sql]
        )
        return sum(
            database.execute(
                self.lake.spark, self.configuration.connection(connection), statement
            )
            for statement in statements
        )

    def attach(self, landing: str, glob: str) -> int:
        return intake.store_attachments(self.lake, landing, glob).count()

    def _evaluate(self, sql: str) -> tuple[DataFrame, DataFrame | None]:
        """Return a statement's result and its parameter bindings, which are None if it has no list placeholders."""
        tables = load_referenced_tables(sql, self._readers())
        statement = ParameterizedStatement(sql, self.tables.job_parameters, self.as_of)
        if statement.list_markers:
            return statement.sweep_parameters(tables), statement.bindings()
        return statement.bind_parameters(tables), None

    def _readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a reader for every table a statement can reference, reflecting changes made by earlier steps."""
        lake = self.lake
        readers = self.tables.readers()
        readers |= {
            name: partial(report, lake, self.tables, self.as_of)
            for name, report in REPORTS.items()
        }
        readers["balances"] = lambda: lake.balances().read()
        for entity in ENTITIES:
            readers[f"{entity.name}_history"] = (
                lambda e=entity: lake.history(e).read().select(*e.columns)
            )
        for entity in self.configuration.entities().values():
            readers[f"{entity.name}_staging"] = lambda e=entity: lake.staging(e).read()
        for name in Folder(lake.spark, lake.root).names("results"):
            readers[name] = lambda n=name: lake.table(f"results/{n}").read()
        return readers


def _drop_binding_columns(df: DataFrame, bindings: DataFrame | None) -> DataFrame:
    """Drop any parameter binding columns, leaving only the columns the statement selects."""
    return df if bindings is None else df.drop(*bindings.columns)
