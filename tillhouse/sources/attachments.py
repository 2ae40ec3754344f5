"""Ingest landed files as raw bytes. All files are read in splits, so no file has to fit in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sharding import gather
from tillhouse.sources.extracts import FILE_KEY
from tillhouse.sources.landing import SPLIT_BYTES, distribute_splits, list_landing
from tillhouse.storage.task_files import open_file
from tillhouse.storage.workspace import materialize


class Attachments(NamedTuple):
    """Attachment metadata and content.

    ``files`` has one row per file, with its ``byte_length`` and ``sha256``. ``pieces`` has one row per split, with
    its ``piece`` number and binary ``content``.
    """

    files: DataFrame
    pieces: DataFrame


def scan_attachments(
    spark: SparkSession, root: str, glob: str, piece_bytes: int = SPLIT_BYTES
) -> Attachments:
    """Scan top-level files whose names match ``glob``. Matching is case-insensitive and supports ``*`` and ``?``."""
    pattern = "".join(
        {"*": "[^/]*", "?": "[^/]"}.get(char, rf"\x{{{ord(char):x}}}") for char in glob
    )
    matched_df = list_landing(spark, root, piece_bytes).where(
        F.col("file_path").rlike(rf"(?iu)\A{pattern}\z")
    )
    files_df = materialize(matched_df, "attachments")
    key_schema = "file_name string, delivery int"
    return Attachments(
        gather(files_df, *FILE_KEY).mapInArrow(
            _hash_files, f"{key_schema}, byte_length bigint, sha256 string"
        ),
        distribute_splits(files_df).mapInArrow(
            _read_splits, f"{key_schema}, piece int, content binary"
        ),
    )


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_sha256(splits: list[Mapping]) -> str:
        hasher = hashlib.sha256()
        for split in splits:
            hasher.update(_read_split_bytes(split))
        return hasher.hexdigest()

    for batch in batches:
        yield batch.drop_columns("pieces").append_column(
            "sha256", list(map(compute_sha256, batch["pieces"].to_pylist()))
        )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, split in enumerate(batch.to_pylist()):
            yield batch.slice(index, 1).select([*FILE_KEY, "piece"]).append_column(
                "content", [_read_split_bytes(split)]
            )


def _read_split_bytes(split: Mapping) -> bytes:
    with open_file(split["location"]) as stream:
        return stream.read_at(split["length"], split["start"])
