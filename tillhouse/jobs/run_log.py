"""Run log that records the outcome of each job step and an alert for each failure."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from tillhouse.plans.alerts import build_html_digest
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake

Result = TypeVar("Result")

SUCCESS, FAILURE = "S", "F"

_OUTCOMES = "step_outcomes"
_ALERTS = "pending_alerts"
_SCHEMA = "run string, job string, step int, name string, status string, result_rows bigint, message string"
_log = logging.getLogger(__name__)


class JobRun:
    """One run of a job. Outcomes are small JSON files, so a failure is recorded even when Spark cannot run tasks."""

    def __init__(self, lake: Lake, job: str):
        self.job = job
        self.id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._folder = Folder(lake.spark, lake.root)

    def step(self, step_number: int, name: str, action: Callable[[], Result]) -> Result:
        """Run a step and record its outcome. An int result is logged as the row count; exceptions are re-raised."""
        try:
            result = action()
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            _log.error(
                "Job %s failed at step %s: %s",
                self.job,
                step_number,
                message.splitlines()[0],
            )
            for table in (_OUTCOMES, _ALERTS):
                self._record(
                    table, step=step_number, name=name, status=FAILURE, message=message
                )
            raise
        row_count = result if isinstance(result, int) else None
        self._record(
            _OUTCOMES,
            step=step_number,
            name=name,
            status=SUCCESS,
            result_rows=row_count,
        )
        return result

    def _record(self, table: str, **outcome: str | int | None) -> None:
        row = json.dumps({"run": self.id, "job": self.job, **outcome})
        self._folder.write_text(f"{table}/{self.id}-{outcome['step']}.json", row + "\n")


def step_outcomes(lake: Lake) -> DataFrame:
    """Return one row per step of every run."""
    return _read_run_log(lake, _OUTCOMES)


def pending_alerts(lake: Lake) -> DataFrame:
    """Return one row per failed step."""
    return _read_run_log(lake, _ALERTS).drop("status", "result_rows")


def build_alert_digests(lake: Lake) -> DataFrame:
    """Build one HTML notification for each run with failed steps."""
    return build_html_digest(
        pending_alerts(lake), ["job", "run"], ["step", "name", "message"]
    )


def _read_run_log(lake: Lake, table: str) -> DataFrame:
    paths = [lake.path(table)] if Folder(lake.spark, lake.root).has(table) else []
    return lake.spark.read.schema(_SCHEMA).json(paths)
