"""Detect and remove benchmark contamination in training documents.

Benchmark word n-grams are broadcast as a set of hashes. A single pass over the documents, with no shuffle, hashes
every n-gram and verifies each hash match by comparing the actual words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array_by_row,
    merge_ranges_by_row,
    expand_ranges,
    make_struct_array,
)
from tillhouse.llm.tasks import (
    map_column,
    share,
    text_or_empty,
    temp_column_name,
    expand_struct,
)
from tillhouse.llm.texts import Texts, Words
from tillhouse.operators.ranking import rank_globally
from tillhouse.storage.workspace import materialize

_MATCH_SCHEMA = """n_words bigint, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"""
_FILTER_BITS = 22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``contaminated``, the sorted matching ``item_ids`` and the matched ``spans``.

    Each benchmark row (``item_id``, ``text``) yields n-grams of ``window`` words, or a single n-gram if it is shorter.
    See :class:`Words` for word splitting. A document word is a hit if it is part of a matching n-gram. A span is a
    maximal run of hits, given as half-open UTF-8 byte and word ranges. Null and empty texts have no words in either
    input. Rows with the same item id form one item; items with a null id still match but are not listed.

    Each broadcast holds at most ``broadcast_bytes`` of items plus one extra item. A larger benchmark is split into
    chunks, each requiring one pass over the documents.
    """
    matches_col = temp_column_name()
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        index = share(documents.sparkSession, partial(_WindowIndex, items, window))
        matches = map_column(
            lambda texts, index=index: index().scan(texts),
            text_or_empty(),
            _MATCH_SCHEMA,
        )
        if chunk_index == 0:
            documents = documents.withColumn(matches_col, matches)
        else:
            new_matches_col = temp_column_name()
            scanned_df = materialize(documents, "contamination").withColumn(
                new_matches_col, matches
            )
            documents = scanned_df.withColumn(
                matches_col, _merge_matches(F.col(matches_col), F.col(new_matches_col))
            ).drop(new_matches_col)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    annotated_df = expand_struct(documents, F.col(matches_col)).drop(matches_col)
    return annotated_df.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("spans") > 0}
    )


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Filter out documents that match the benchmark, returning only the input columns."""
    annotated_df = find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, **settings
    )
    return annotated_df.where(~F.col("contaminated")).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Remove matched spans from ``text``, returning every document with only the input columns."""

    @F.arrow_udf("string")
    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        row_offsets = np.repeat(texts.offsets[:-1], spans.value_lengths())
        starts, ends = (
            row_offsets + spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        return texts.without(starts, ends).view(pa.string())

    annotated_df = find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, **settings
    )
    cleaned_text = F.when(
        F.col("text").isNotNull(), remove_spans(text_or_empty(), "spans")
    )
    return annotated_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items_df.toArrow()
        return
    ranked_df = rank_globally(items_df, ["text", "item_id"], item_bytes)
    for start in range(0, total_bytes, chunk_bytes):
        chunk_df = ranked_df.where(
            F.col("running_total").between(start + 1, start + chunk_bytes)
        )
        yield chunk_df.select(items_df.columns).toArrow()


def _merge_matches(left: Column, right: Column) -> Column:
    """Union the item ids of two match results and merge their overlapping or adjacent spans.

    Starts and ends are sorted independently, so a merged span ends wherever the next start exceeds the current end.
    """
    spans = F.concat(left["spans"], right["spans"])
    field_names = "start", "end", "first_word", "end_word"
    sorted_bounds = F.arrays_zip(
        *(F.sort_array(spans[name]).alias(name) for name in field_names)
    )

    def extend_span(first_span: Column, last_span: Column) -> Column:
        return first_span.withField("end", last_span["end"]).withField(
            "end_word", last_span["end_word"]
        )

    def merge_spans(bounds: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(bounds, index + 1)["first_word"]
                > F.get(bounds, index)["end_word"],
                F.lit(True),
            )

        return F.zip_with(
            F.filter(bounds, lambda _, i: has_gap_after(i - 1)),
            F.filter(bounds, lambda _, i: has_gap_after(i)),
            extend_span,
        )

    item_ids = F.sort_array(F.array_union(left["item_ids"], right["item_ids"]))
    return left.withField("item_ids", item_ids).withField(
        "spans", F.transform(F.array(sorted_bounds), merge_spans)[0]
    )


def _window_hashes(
    words: Words, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of the n-grams starting at every word, ignoring row boundaries."""
    word_hashes = hashes = words.hashes()
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length - 1 :]
        if length in lengths:
            yield length, hashes


class _WindowIndex:
    """Sorted benchmark n-gram hashes keyed by length, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = Words(Texts.of(items["text"].combine_chunks()))
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.minimum(words.counts, window)
        for length, hashes in _window_hashes(words, set(lengths.tolist())):
            starts = expand_ranges(
                words.offsets[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            starts = starts[np.argsort(hashes[starts])]
            self._windows[length] = hashes[starts], starts
            self._filter[hashes[starts] >> (64 - _FILTER_BITS)] = True

    def scan(self, column: pa.Array) -> pa.StructArray:
        texts = Texts.of(column)
        words = Words(texts)
        matches, item_ids = [], defaultdict(set)
        for length, hashes in _window_hashes(words, self._windows):
            starts = self._candidates(length, hashes)
            rows = texts.row_at(words.starts[starts])
            within_row = starts + length <= words.offsets[rows + 1]
            starts = starts[within_row]
            rows = rows[within_row]
            items_by_ngram = {}
            for row, start, ngram in zip(
                rows.tolist(), starts.tolist(), words.phrases(starts, length)
            ):
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_with(
                        ngram, length, hashes[start]
                    )
                if items_by_ngram[ngram]:
                    matches.append((row, start, start + length))
                    item_ids[row] |= items_by_ngram[ngram]
        rows, starts, ends = merge_ranges_by_row(
            *np.array(matches, np.int64).reshape(-1, 3).T
        )
        spans = make_struct_array(
            start=words.starts[starts] - texts.offsets[rows],
            end=words.ends[ends - 1] - texts.offsets[rows],
            first_word=starts - words.offsets[rows],
            end_word=ends - words.offsets[rows],
        )
        sorted_ids = pa.array(
            [sorted(item_ids[row] - {None}) for row in range(len(texts))],
            pa.list_(pa.string()),
        )
        return make_struct_array(
            n_words=words.counts,
            item_ids=sorted_ids,
            spans=make_list_array_by_row(rows, len(texts), spans),
        )

    def _candidates(self, length: int, hashes: np.ndarray) -> np.ndarray:
        sorted_hashes, _ = self._windows[length]
        candidates = np.flatnonzero(
            self._filter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
        )
        return candidates[
            sorted_hashes.take(
                np.searchsorted(sorted_hashes, hashes[candidates]), mode="clip"
            )
            == hashes[candidates]
        ]

    def _items_with(
        self, ngram: bytes, length: int, ngram_hash: np.uint64
    ) -> set[str | None]:
        sorted_hashes, starts = self._windows[length]
        starts = starts[
            sorted_hashes.searchsorted(ngram_hash) : sorted_hashes.searchsorted(
                ngram_hash, "right"
            )
        ]
        rows = self._words.lowered.row_at(self._words.starts[starts])
        return {
            self._item_ids[row]
            for row, candidate in zip(rows, self._words.phrases(starts, length))
            if candidate == ngram
        }
