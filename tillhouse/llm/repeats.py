"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix sorting.

A window is the first ``length`` bytes of a suffix. A global suffix array would shuffle every byte ``length`` times,
so the array is built in independent buckets, and only for windows that could be duplicates:

1. Each window selects a minimiser from its own bytes as its anchor. Equal windows select equal anchors, and runs of
   consecutive windows share one.
2. Only the anchor hashes are shuffled. A run with a unique anchor cannot contain a duplicate.
3. The bytes of the remaining runs are bucketed by anchor, and deep-shallow sorting groups equal windows together.

Hashes are used only for partitioning; equality is checked on the bytes. Two measures limit skew: a task emits at most
two copies of a run, and the windows of a hot anchor are repartitioned by their own hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array_by_row,
    merge_ranges_by_row,
    lengths_to_segment_ids,
    run_offsets,
    expand_ranges,
    make_struct_array,
)
from tillhouse.llm.suffix_sorting import suffix_ranks
from tillhouse.llm.tasks import (
    bounded_batches,
    text_or_empty,
    temp_column_name,
    group_aligned_batches,
    expand_struct,
)
from tillhouse.llm.texts import Texts
from tillhouse.operators.joins import join_anti, join_semi
from tillhouse.operators.sharding import gather
from tillhouse.storage.workspace import materialize

# Run states within a task: not known to recur; anchor recurs and this run reports it to the anchor's partition;
# anchor recurs and was already reported; all windows are known duplicates.
_OPEN, _ANNOUNCING, _ANNOUNCED, _REPEATED = range(4)

_POSITION_BATCH_SIZE = 2**15
_SUFFIX_BATCH_SIZE = 2**18
_MAX_CACHE_ENTRIES = 100_000


def remove_repeats(
    documents: DataFrame, length: int = 200, max_bucket_runs: int = 2**15
) -> DataFrame:
    """Add ``removed``, the maximal half-open ranges of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a ``length``-byte substring that also starts elsewhere in the input, in the
    same document or another, overlapping or not. All occurrences are removed, and matches never span documents. Null,
    empty and shorter texts are unaffected. Each row is a document regardless of ``doc_id``, so duplicate rows match
    each other. Anchors with more than ``max_bucket_runs`` runs are hot keys, which changes the plan but not the result.
    """
    if length < 8:
        raise ValueError("A repeat must have 8 bytes or more")
    digest_col = temp_column_name()
    runs_col = temp_column_name()
    keyed_df = documents.withColumn(digest_col, F.xxhash64("doc_id", "text"))
    doc_cols = (
        F.col("doc_id"),
        F.col(digest_col).alias("digest"),
        text_or_empty().alias("text"),
    )
    span_schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, digest bigint, first int, count int"
    run_schema = f"{span_schema}, anchor bigint, state tinyint"

    def join_documents(runs_df: DataFrame, how: str) -> DataFrame:
        """Join runs to their documents. Every call uses the same join keys, so the texts are shuffled only once."""
        runs_by_doc_df = runs_df.groupBy("doc_id", "digest").agg(
            F.collect_set(F.struct(*runs_df.columns[2:]))
        )
        join_keys = temp_column_name(), temp_column_name()
        condition = F.equal_null("doc_id", join_keys[0]) & (
            F.col(digest_col) == F.col(join_keys[1])
        )
        return keyed_df.join(
            runs_by_doc_df.toDF(*join_keys, runs_col), condition, how
        ).drop(*join_keys)

    def with_texts(runs_df: DataFrame) -> DataFrame:
        return _sort_deterministically(
            join_documents(runs_df, "inner").select(
                *doc_cols, F.sort_array(runs_col).alias("runs")
            )
        )

    anchored_df = _sort_deterministically(keyed_df.select(*doc_cols)).mapInArrow(
        partial(_anchor_texts, length), run_schema
    )
    runs_df = materialize(_filter_recurring_runs(anchored_df), "runs")
    hot_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.count("*").alias("runs"))
        .where(F.col("runs") > max_bucket_runs)
    )
    regular_df, skewed_df = (
        join_fn(runs_df, hot_anchors_df, ["anchor"])
        for join_fn in (join_anti, join_semi)
    )
    windows_df = _filter_recurring_runs(
        with_texts(skewed_df).mapInArrow(partial(_anchor_windows, length), run_schema)
    )

    run_bytes_df = with_texts(regular_df.union(windows_df)).mapInArrow(
        partial(_cut_runs, length), f"{run_schema}, bytes binary"
    )
    repeats_df = (
        gather(run_bytes_df, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_extract_runs, length), span_schema)
    )
    return_type = "removed array<struct<start: bigint, end: bigint>>, kept binary"

    def remove_ranges(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return _remove_repeated_ranges(length, Texts.of(texts), repeats)

    result = F.arrow_udf(remove_ranges, return_type).asNondeterministic()(
        text_or_empty(), runs_col
    )
    return expand_struct(join_documents(repeats_df, "left"), result).drop(
        digest_col, runs_col
    )


def _sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort each partition so that a retried task picks the same first copy of a run, which is handled differently."""
    return df.sortWithinPartitions("digest", "doc_id")


def _filter_recurring_runs(runs_df: DataFrame) -> DataFrame:
    """Keep runs whose anchor occurs more than once. Runs already known to recur are salted to avoid skew."""
    salt = F.when(F.col("state") >= _ANNOUNCED, F.col("digest"))
    counted_df = runs_df.withColumn(
        "others", F.count("*").over(Window.partitionBy("anchor", salt)) - 1
    )
    return counted_df.where((F.col("state") != _OPEN) | (F.col("others") > 0)).drop(
        "others"
    )


class _WindowRuns(NamedTuple):
    """Runs of ``counts`` consecutive windows beginning at ``starts``, which are byte offsets into one batch's texts."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    states: np.ndarray

    @classmethod
    def listed(cls, column: pa.ListArray, texts: Texts) -> _WindowRuns:
        first, count, anchor, state = (
            field.to_numpy().astype(np.int64) for field in column.flatten().flatten()
        )
        return cls(
            np.repeat(texts.offsets[:-1], column.value_lengths()) + first,
            count,
            anchor,
            state,
        )

    def take(self, mask: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(column[mask] for column in self))

    def rows(self, batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        row_ids = texts.row_at(self.starts)
        columns = [
            (self.starts - texts.offsets[row_ids]).astype(np.int32),
            self.counts.astype(np.int32),
        ]
        keys = [batch[name].take(row_ids) for name in ("doc_id", "digest")]
        names = ["doc_id", "digest", "first", "count", "anchor", "state"]
        return pa.record_batch(
            [*keys, *columns, self.anchors, self.states.astype(np.int8)], names=names
        )

    def repeated_rows(self, batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        """Return known duplicate runs, merged where adjacent, with synthetic anchors that only balance partitions."""
        duplicates = self.take(self.states == _REPEATED)
        row_ids, starts, ends = merge_ranges_by_row(
            texts.row_at(duplicates.starts),
            duplicates.starts,
            duplicates.starts + duplicates.counts,
        )
        anchors = batch["digest"].to_numpy()[row_ids] + starts
        return _WindowRuns(
            starts, ends - starts, anchors, np.full(len(starts), _REPEATED)
        ).rows(batch, texts)


class _TaskCache:
    """Per-task cache of recently seen runs and anchors. Eviction only increases the amount of data shuffled."""

    def __init__(self, length: int):
        self._length = length
        self._copies: Counter[bytes] = Counter()
        self._announced = np.zeros(0, np.int64)

    def mark_copies(self, texts: Texts, runs: _WindowRuns, mask: np.ndarray) -> None:
        """Mark the third and later copies of a run as duplicates. Only the first two are sorted, and they match."""
        indices = np.flatnonzero(mask)
        ends = runs.starts[indices] + runs.counts[indices] + self._length - 1
        for index, content in zip(
            indices.tolist(), texts.slices(runs.starts[indices], ends)
        ):
            if len(self._copies) > _MAX_CACHE_ENTRIES:
                self._copies.clear()
            self._copies[content] += 1
            if self._copies[content] > 2:
                runs.states[index] = _REPEATED

    def mark_recurring(self, texts: Texts, runs: _WindowRuns) -> None:
        anchors, first_indices, inverse, counts = np.unique(
            runs.anchors, True, True, True
        )
        already_reported = np.isin(anchors, self._announced, assume_unique=True)
        newly_recurring = (counts > 1) & ~already_reported
        runs.states[(already_reported | newly_recurring)[inverse]] = _ANNOUNCED
        runs.states[first_indices[newly_recurring]] = _ANNOUNCING
        self._announced = np.concatenate([self._announced, anchors[newly_recurring]])[
            -_MAX_CACHE_ENTRIES:
        ]
        self.mark_copies(texts, runs, runs.states == _ANNOUNCED)


def _anchor_texts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = _TaskCache(length)
    anchor_bytes = max(8, length // 24 * 8)
    for batch in bounded_batches(batches, "text", 2**21):
        texts = Texts.of(batch["text"])
        minimisers = _minimisers(texts, length, anchor_bytes)
        start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
        boundaries = np.sort(
            np.concatenate([run_offsets(minimisers), texts.offsets, start_limits])
        )
        starts = boundaries[:-1][np.diff(boundaries) > 0]
        counts = np.diff(boundaries)[np.diff(boundaries) > 0]
        in_bounds = starts < start_limits[texts.row_at(starts)]
        anchor_starts = minimisers[starts[in_bounds]].astype(np.int64)
        anchors = texts.hashes(anchor_starts, anchor_starts + anchor_bytes).view(
            np.int64
        )
        runs = _WindowRuns(
            starts[in_bounds], counts[in_bounds], anchors, np.full(len(anchors), _OPEN)
        )
        cache.mark_recurring(texts, runs)
        yield from (
            runs.take(runs.states != _REPEATED).rows(batch, texts),
            runs.repeated_rows(batch, texts),
        )


def _minimisers(texts: Texts, length: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost 8-byte sequence with the lowest hash where the anchor fits."""
    n_candidates = length - anchor_bytes + 1
    anchor_starts = np.empty(max(len(texts.data) - length + 1, 0), np.uint32)
    for start in range(0, len(anchor_starts), _POSITION_BATCH_SIZE):
        end = min(start + _POSITION_BATCH_SIZE, len(anchor_starts))
        min_keys = texts.octets[start : end + n_candidates - 1] * GOLDEN_RATIO_64
        min_keys.view("<u4")[::2] = np.arange(
            start, end + n_candidates - 1, dtype=np.uint32
        )
        width = 1
        while step := min(width, n_candidates - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width += step
        anchor_starts[start:end] = min_keys
    return anchor_starts


def _anchor_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    run_cache = _TaskCache(length)
    window_cache = _TaskCache(length)
    for batch in bounded_batches(batches, "text", 2**18):
        texts = Texts.of(batch["text"])
        runs = _WindowRuns.listed(batch["runs"], texts)
        run_cache.mark_copies(texts, runs, runs.states != _REPEATED)
        starts = expand_ranges(*runs.take(runs.states != _REPEATED)[:2])
        anchors = texts.hashes(starts, starts + length).view(np.int64)
        windows = _WindowRuns(
            starts, np.ones_like(starts), anchors, np.full(len(starts), _OPEN)
        )
        window_cache.mark_recurring(texts, windows)
        yield windows.take(windows.states != _REPEATED).rows(batch, texts)
        yield from (
            runs.repeated_rows(batch, texts),
            windows.repeated_rows(batch, texts),
        )


def _cut_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = _TaskCache(length)
    for batch in bounded_batches(batches, "text"):
        texts = Texts.of(batch["text"])
        runs = _WindowRuns.listed(batch["runs"], texts)
        cache.mark_copies(texts, runs, runs.states != _REPEATED)
        duplicates = runs.repeated_rows(batch, texts)
        candidates = runs.take(runs.states != _REPEATED)
        contents = texts.slices(
            candidates.starts, candidates.starts + candidates.counts + length - 1
        )
        yield candidates.rows(batch, texts).append_column(
            "bytes", pa.array(contents, pa.binary())
        )
        yield duplicates.append_column("bytes", pa.nulls(len(duplicates), pa.binary()))


def _extract_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share a rank in their bucket's suffix array, plus the known duplicate runs."""
    for batch, bucket_offsets in group_aligned_batches(
        batches, ["anchor"], "bytes", 2**18
    ):
        texts = Texts.of(batch["bytes"])
        is_known_duplicate = batch["state"].to_numpy() == _REPEATED
        counts = np.where(is_known_duplicate, 0, batch["count"].to_numpy())
        starts = expand_ranges(texts.offsets[:-1], counts)
        bucket_ids = np.repeat(lengths_to_segment_ids(np.diff(bucket_offsets)), counts)
        # Suffixes with different prefixes cannot tie, so a large bucket is sorted in chunks split by prefix hash.
        n_chunks = len(starts) // _SUFFIX_BATCH_SIZE + 1
        chunk_ids = (texts.octets[starts] * GOLDEN_RATIO_64 >> 48).astype(
            np.uint16
        ) % n_chunks
        is_repeat = np.zeros(len(texts.data) + 2, bool)
        for chunk_id in range(n_chunks):
            indices = np.flatnonzero(chunk_ids == chunk_id)
            ranks = suffix_ranks(texts, starts[indices], bucket_ids[indices], length)
            is_repeat[starts[indices] + 1] = np.bincount(ranks)[ranks] > 1
        repeat_starts, repeat_ends = (
            np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
        )
        row_ids = texts.row_at(repeat_starts)
        spans = batch.select(["doc_id", "digest", "first", "count"])
        doc_ids, digests, run_starts, _ = spans.take(row_ids).columns
        extents = (
            run_starts.to_numpy() + repeat_starts - texts.offsets[row_ids],
            repeat_ends - repeat_starts,
        )
        yield pa.record_batch([doc_ids, digests, *extents], spans.schema)
        yield spans.filter(is_known_duplicate)


def _remove_repeated_ranges(
    length: int, texts: Texts, repeats: pa.ListArray
) -> pa.StructArray:
    first, count = (
        field.to_numpy().astype(np.int64) for field in repeats.flatten().flatten()
    )
    row_ids = lengths_to_segment_ids(repeats.value_lengths().fill_null(0).to_numpy())
    row_ids, starts, ends = merge_ranges_by_row(
        row_ids, first, first + count + length - 1
    )
    remaining_bytes = texts.without(
        texts.offsets[row_ids] + starts, texts.offsets[row_ids] + ends
    )
    return make_struct_array(
        removed=make_list_array_by_row(
            row_ids, len(texts), make_struct_array(start=starts, end=ends)
        ),
        kept=remaining_bytes,
    )
