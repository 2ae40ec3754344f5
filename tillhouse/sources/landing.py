"""List, read and restore the landing folder. Files may be in any subfolder and must be moved into place atomically.

A file under ``delivery=<number>/`` belongs to that delivery. Any other file is its own delivery, numbered by its
modification time in seconds, so a resent file is treated as a new one.

A folder containing :data:`MANIFEST_FILENAME` is a single multipart file. The manifest stores its exact path and part
count, and the file counts as landed once all numbered parts exist. No metadata is inferred from data file names.

Spark's file sources skip empty files and certain names, and strip the byte-order mark. Every landed file has to be
accounted for, so tasks list and read the folder directly.
"""

from __future__ import annotations

import io
import json
import posixpath
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.codes import to_safe_filename
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.sharding import gather, compute_shard_counts
from tillhouse.sources.extracts import FILE_KEY
from tillhouse.sources.tables import NO_FILE_AGE_LIMIT
from tillhouse.storage.files import Folder
from tillhouse.storage.task_files import (
    iter_consecutive_groups,
    create_file,
    file_exists,
    list_entries,
    open_file,
)

MANIFEST_FILENAME = "file-in-parts.json"
SPLIT_BYTES = 32 * 2**20

_SPLITS_TYPE = pa.list_(
    pa.struct({"location": pa.string(), "start": pa.int64(), "length": pa.int64()})
)
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "delivery": pa.int32(),
        "byte_length": pa.int64(),
        "pieces": _SPLITS_TYPE,
    }
)
_DELIVERY_PATH_PATTERN = re.compile(r"delivery=(-?[0-9]+)/(.*)", re.DOTALL)
_START_OF_2020 = 1_577_836_800


def restore_landing_files(
    lines: DataFrame, root: str, lines_per_part: int = 200_000
) -> None:
    """Restore a landing folder from a table of lines, skipping files that already exist.

    Every file is written in parts of consecutive lines, so that large files are written in parallel. Part boundaries
    depend only on the file itself, so they are deterministic across restarts.
    """
    landing = Folder(lines.sparkSession, root)
    landing.create()
    folder = F.format_string(
        "%s/delivery=%d/file-%s",
        F.lit(landing.path),
        "delivery",
        to_safe_filename("file_path"),
    )
    line_no = F.col("line_no").cast("double")
    line_range = F.min(line_no).alias("first"), (
        F.max(line_no) - F.min(line_no) + 1
    ).alias("span")
    files = compute_shard_counts(lines, FILE_KEY, lines_per_part, *line_range)[
        0
    ].withColumn("folder", folder)

    last_part = F.col("shards") - 1
    part = F.least(
        F.floor((line_no - F.col("first")) / F.col("span") * F.col("shards")), last_part
    )
    part_lines = skew_join(lines, files, FILE_KEY, "left", salted=True).select(
        _path_in_folder(part), "line_no", "line_text"
    )
    # Gaps in the line numbers can leave a part empty, but its file must still be created.
    part_paths = files.withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    ).select(_path_in_folder(F.col("part")))
    manifest = F.to_json(F.struct("file_path", F.col("shards").alias("parts"))).alias(
        "line_text"
    )
    contents = union_by_name(
        part_lines,
        part_paths,
        files.select(_path_in_folder(F.lit(MANIFEST_FILENAME)), manifest),
    )
    written = (
        gather(contents, "path")
        .sortWithinPartitions("path", "line_no")
        .mapInArrow(_write_files, "path string")
    )
    written.write.format("noop").mode("append").save()


def list_landing(
    spark: SparkSession, root: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """List every landed file with its ``file_path``, ``delivery``, ``byte_length`` and input splits (``pieces``)."""
    root = Folder(spark, root).path
    folders = [
        "",
        *(
            name
            for name, entry in list_entries(root, "", recursive=False).items()
            if not entry.is_file
        ),
    ]
    folders_df = spark.createDataFrame(pa.table({"folder": folders}))
    return folders_df.mapInArrow(
        partial(_list_files, root, piece_bytes), from_arrow_schema(_LISTING_SCHEMA)
    )


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``location`` of each new file or part that is visible to Spark's file source."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT)
    )
    return reader.load(root).select(F.col("path").alias("location"))


def distribute_splits(files: DataFrame) -> DataFrame:
    """Explode the listed files into one row per split, indexed by ``piece``, and distribute them across all tasks."""
    splits = files.select(*FILE_KEY, F.posexplode("pieces").alias("piece", "extent"))
    return gather(splits.select(*FILE_KEY, "piece", "extent.*"), *FILE_KEY, "piece")


def read_lines(files: DataFrame) -> DataFrame:
    """Read the listed files as lines. ``line_no`` is increasing but has gaps. An empty file yields one null line."""
    return distribute_splits(files).mapInArrow(
        _read_lines, "file_path string, delivery int, line_no long, line_text string"
    )


def _path_in_folder(name: Column) -> Column:
    return F.concat_ws("/", "folder", name).alias("path")


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, file_batches in iter_consecutive_groups(batches, "path"):
        if file_exists(path):
            continue
        with create_file(path) as stream:
            for batch in file_batches:
                stream.write(
                    "\n".join(
                        [*batch["line_text"].drop_null().to_pylist(), ""]
                    ).encode()
                )
        yield pa.record_batch({"path": [path]})


def _list_files(
    root: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in chain.from_iterable(batch["folder"].to_pylist() for batch in batches):
        entries = list_entries(root, folder, recursive=bool(folder))
        listing = []
        for file_path, delivery, parts in _iter_complete_files(root, entries):
            # An empty file still gets one split.
            splits = [
                {
                    "location": f"{root}/{part}",
                    "start": start,
                    "length": min(piece_bytes, entries[part].size - start),
                }
                for part in parts
                for start in range(
                    0, entries[part].size or int(part == parts[0]), piece_bytes
                )
            ]
            size = sum(split["length"] for split in splits)
            listing.append(
                {
                    "file_path": file_path,
                    "delivery": delivery,
                    "byte_length": size,
                    "pieces": splits,
                }
            )
        yield pa.RecordBatch.from_pylist(listing, _LISTING_SCHEMA)


def _iter_complete_files(
    root: str, entries: Mapping[str, FileInfo]
) -> Iterator[tuple[str, int, list[str]]]:
    """Yield the path, delivery number and parts of each complete file."""
    for name, entry in entries.items():
        if not entry.is_file:
            continue
        delivery_match = _DELIVERY_PATH_PATTERN.fullmatch(name)
        if delivery_match and -(2**31) <= int(delivery_match[1]) < 2**31:
            delivery = int(delivery_match[1])
            file_path = delivery_match[2]
        else:
            delivery = max(int(entry.mtime.timestamp()) - _START_OF_2020, 1)
            file_path = name
        folder, basename = posixpath.split(name)
        if folder and basename == MANIFEST_FILENAME:
            with open_file(f"{root}/{name}") as stream:
                manifest = json.loads(stream.read())
            parts = [f"{folder}/{index}" for index in range(manifest["parts"])]
            if all(part in entries for part in parts):
                yield manifest["file_path"], delivery, parts
        elif not (basename.isdigit() and f"{folder}/{MANIFEST_FILENAME}" in entries):
            yield file_path, delivery, [name]


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines of each split. A line belongs to the split in which it starts."""
    for split in chain.from_iterable(batch.to_struct_array() for batch in batches):
        location, start, length, split_index = (
            split[name].as_py() for name in ("location", "start", "length", "piece")
        )
        with io.BufferedReader(open_file(location)) as stream:
            if start:
                stream.seek(start - 1)
                stream.readline(length + 1)
            content = stream.read(start + length - stream.tell())
            if content and not content.endswith(b"\n"):
                content += stream.readline()
        if content or not length:
            text = content.decode(errors="replace").removesuffix("\n")
            lines = (
                pc.split_pattern(text, "\n").values
                if content
                else pa.nulls(1, pa.string())
            )
            key_columns = {
                name: pa.repeat(split[name], len(lines)) for name in FILE_KEY
            }
            yield pa.record_batch(
                key_columns
                | {
                    "line_no": (split_index << 32) + np.arange(len(lines)),
                    "line_text": lines,
                }
            )
