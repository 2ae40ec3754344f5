"""File access from inside Python tasks, for the few outputs whose names or format Spark's writers cannot produce."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle

import tillhouse

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillhouse)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed or retried task leaves no partial file."""
    fs, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def file_exists(path: str) -> bool:
    fs, fs_path = _resolve_filesystem(path)
    return fs.get_file_info(fs_path).is_file


def list_entries(root: str, folder: str, *, recursive: bool) -> dict[str, FileInfo]:
    """List all files and folders in a subfolder of ``root``, hidden or not, keyed by path relative to ``root``."""
    fs, fs_path = _resolve_filesystem(root)
    entries = fs.get_file_info(
        FileSelector(posixpath.join(fs_path, folder).rstrip("/"), recursive=recursive)
    )
    return {entry.path.removeprefix(f"{fs_path}/"): entry for entry in entries}


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield each key of a sorted partition with an iterator over its batches, so that no group is held in memory."""
    for value, runs in groupby(_iter_key_runs(batches, key), key=itemgetter(0)):
        yield value, map(itemgetter(1), runs)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded = pc.run_end_encode(batch[key])
        ends = encoded.run_ends.to_pylist()
        for value, start, end in zip(encoded.values.to_pylist(), [0, *ends], ends):
            yield value, batch.slice(start, end - start)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
