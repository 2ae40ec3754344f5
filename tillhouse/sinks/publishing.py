"""Publish through a staging directory, so an output is replaced only after the new write completes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.storage.files import Folder

# Sidecar Parquet table that stores the exact output names, since names on the file system are shortened.
NAMES_TABLE_PATH = "_names/table"

_CURRENT_DIR = "current"
_PREVIOUS_DIR = "earlier"


def get_published_path(destination: str) -> str:
    """Return the directory where consumers read the latest complete output."""
    return f"{str(destination).rstrip('/')}/{_CURRENT_DIR}"


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a new staging directory and promote it to ``current`` if the block succeeds.

    The previous output is archived under ``earlier``. Other contents of ``destination`` are left untouched.
    """
    folder = Folder(spark, destination)
    staging_name = f"draft-{uuid.uuid4().hex}"
    yield folder / staging_name
    folder.create(staging_name)
    if folder.has(_CURRENT_DIR):
        folder.create(_PREVIOUS_DIR)
        latest_version = max(
            (int(name) for name in folder.names(_PREVIOUS_DIR) if name.isdigit()),
            default=0,
        )
        folder.rename(_CURRENT_DIR, f"{_PREVIOUS_DIR}/{latest_version + 1:06d}")
    folder.rename(staging_name, _CURRENT_DIR)
