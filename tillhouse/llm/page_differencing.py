"""Extract the main text of web pages by diffing each page against the page with the most similar URL.

Pages with similar paths on the same host usually share a template. Each page's lines are aligned with its neighbour's
by longest common subsequence (LCS), and the shared lines are removed. On its own, this would keep rotating ads and drop
paragraphs quoted by both articles, so explicit markup overrides the diff in both directions. Duplicate pages carry no
information about the template, so any number of them are skipped when selecting a neighbour.

Pages are paired using only their addresses, line fingerprints and line lengths. They are reduced to their visible lines
before being joined to their neighbours, so markup, scripts and styles are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.page_lines import MAIN, UNMARKED, Line, parse_page_lines
from tillhouse.llm.tasks import (
    attach,
    bounded_slices,
    map_column,
    temp_column_name,
    expand_struct,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import cumulative_window
from tillhouse.storage.workspace import materialize

# A neighbour containing at least this fraction of a page's text is a duplicate and cannot identify the template.
_DUPLICATE_THRESHOLD = 0.95
# Exception: an unshared line over this many times the longest shared line indicates a short article on a menu-heavy page.
_ARTICLE_FACTOR = 2
# Markup-based markers (drop, undecided, keep) prefixed to each line of a serialized page.
_GOES, _UNDECIDED, _STAYS = "-?+"


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add the columns ``text``, ``n_chars``, ``neighbour`` (a host and path) and ``n_shared_lines``.

    Lines marked up as boilerplate are dropped, as is everything outside the article or main element if the page has
    one. Lines shared with the neighbour are then dropped, except for headings and paragraphs inside such an element.
    The remaining lines are joined with single spaces. Null or empty ``html`` produces empty text.

    Pages with the same host and path get the same neighbour, which always has a different path. A page has no neighbour
    if its ``url`` is null, has no host or is the only one on its host; such pages are filtered by markup alone.

    Page B is a duplicate of page A if it contains at least 95% of A's text after markup filtering, and no unshared line
    of A is more than twice as long as the longest shared line. Runs of consecutive duplicates are skipped in both
    directions in path order, and the closer of the two resulting candidates becomes the neighbour. If the host has only
    duplicates, the closest one is used and shared lines are kept, since the template cannot be distinguished from the
    article. Shared lines are also kept if the selected neighbour still turns out to be a duplicate, unless both pages
    have unique text, in which case the lines are common to two distinct pages.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    url_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)/?([^?#]*)"
    )
    address = F.concat(
        F.lower(F.regexp_extract(url, url_pattern, 1)),
        F.lit("/"),
        F.regexp_extract(url, url_pattern, 2),
    )
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page_col = temp_column_name()
    neighbour_col = temp_column_name()

    def build_outlines(column: pa.Array) -> pa.Array:
        return pa.array(map(_pack_outline, _parse_pages(column)), pa.binary())

    def serialize_pages(column: pa.Array) -> pa.Array:
        return pa.array(map(_serialize_lines, _parse_pages(column)), pa.string())

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, neighbours in batches:
            for rows in bounded_slices(pages):
                yield pa.array(
                    map(
                        _extract_page_text,
                        pages[rows].to_pylist(),
                        neighbours[rows].to_pylist(),
                    )
                )

    outlines_df = pages_df.select(
        address.alias("address"),
        map_column(build_outlines, html, "binary").alias("lines"),
    )
    valid_df = outlines_df.where(
        (F.length("lines") > 0) & ~F.col("address").startswith("/")
    )
    neighbours_df = _find_nearest_pages(
        valid_df.groupBy("address").agg(F.max("lines").alias("lines"))
    )
    serialized_df = pages_df.withColumn(
        page_col, map_column(serialize_pages, html, "string")
    )
    joined_df = attach(
        serialized_df,
        address,
        neighbours_df.withColumnRenamed("found", neighbour_col),
        "address",
    )
    result = F.arrow_udf(
        extract, "text string, n_shared_lines bigint"
    ).asNondeterministic()(page_col, neighbour_col)
    return (
        expand_struct(joined_df, result)
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop(page_col, neighbour_col)
    )


def lcs_mask(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` in an LCS with ``other``, using Hirschberg's linear-space algorithm."""
    in_lcs = np.zeros(len(values), bool)
    common = set(values.tolist()).intersection(other.tolist())
    indices = np.flatnonzero([value in common for value in values.tolist()])
    stack = (
        [(indices, other[[value in common for value in other.tolist()]])]
        if common
        else []
    )
    while stack:
        indices, other = stack.pop()
        # The common prefix and suffix need no search: strip the prefix, then reverse both sequences and repeat.
        for _ in range(2):
            prefix_len = len(commonprefix([values[indices].tolist(), other.tolist()]))
            in_lcs[indices[:prefix_len]] = True
            indices, other = indices[prefix_len:][::-1], other[prefix_len:][::-1]
        if len(indices) == 1:
            in_lcs[indices] = values[indices[0]] in other
        elif len(indices) and len(other):
            left, right = np.array_split(indices, 2)
            split = np.argmax(
                _lcs_lengths(values[left], other)
                + _lcs_lengths(values[right][::-1], other[::-1])[::-1]
            )
            stack += [(left, other[:split]), (right, other[split:])]
    return in_lcs


def _lcs_lengths(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``values`` and each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, np.int32)
    for value in values:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other == value))
        )
    return lengths


def _find_nearest_pages(outlines_df: DataFrame) -> DataFrame:
    """Return each ``address``, its ``neighbour`` and a ``found`` struct of neighbour ``lines`` and ``past_copies``.

    The candidates are the first non-duplicate pages before and after the address in sort order. The one with the longer
    common prefix is selected, with ties going to the preceding page. If neither exists, the same rule is applied to the
    adjacent pages and ``past_copies`` is false.
    """
    with_host_df = outlines_df.withColumn("host", F.substring_index("address", "/", 1))
    # Range boundaries are sampled, so materialize to ensure both consumers see the same partitioning.
    partitioned_df = materialize(
        with_host_df.repartitionByRange("address").withColumn(
            "range", F.spark_partition_id()
        ),
        "addresses",
    )
    candidates_df = _skip_duplicate_neighbours(
        materialize(_find_adjacent_pages(partitioned_df), "adjoining")
    )
    neighbour = F.coalesce(
        _pick_nearer_neighbour("earlier", "later"),
        _pick_nearer_neighbour("before", "after"),
    ).alias("neighbour")
    has_non_duplicate = F.coalesce("earlier", "later").isNotNull().alias("past_copies")
    # Materialize so that size statistics are available when the join is planned.
    neighbours_df = materialize(
        candidates_df.select("address", neighbour, has_non_duplicate), "neighbours"
    )
    joined_df = skew_join(
        neighbours_df,
        partitioned_df.select(F.col("address").alias("neighbour"), "lines"),
        ["neighbour"],
    )
    return joined_df.select(
        "address", "neighbour", F.struct("lines", "past_copies").alias("found")
    )


def _find_adjacent_pages(partitioned_df: DataFrame) -> DataFrame:
    """Add the adjacent addresses as ``before`` and ``after``, and as ``earlier`` and ``later`` unless duplicates.

    A host may span any number of range partitions, so each is padded with the boundary rows of adjacent partitions.
    """

    def flag_duplicates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for outlines, others in batches:
            for rows in bounded_slices(outlines):
                yield pa.array(
                    map(
                        _is_duplicate_outline,
                        outlines[rows].to_pylist(),
                        others[rows].to_pylist(),
                    ),
                    pa.bool_(),
                )

    def get_non_duplicate_address(adjacent_col: str) -> Column:
        is_duplicate = F.arrow_udf(flag_duplicates, "boolean")(
            "lines", f"{adjacent_col}.lines"
        )
        return F.when(~is_duplicate, F.col(f"{adjacent_col}.address"))

    page = F.struct("address", "lines")
    host_window = Window.partitionBy("host").orderBy("range")
    bounds_df = partitioned_df.groupBy("host", "range").agg(
        F.min(page).alias("first"), F.max(page).alias("last")
    )
    bounds_df = bounds_df.withColumn(
        "adjoining",
        F.array(F.lag("last").over(host_window), F.lead("first").over(host_window)),
    )
    padding_df = bounds_df.select(
        "host",
        "range",
        F.inline(F.array_compact("adjoining")),
        F.lit(False).alias("own"),
    )

    range_window = Window.partitionBy("host", "range").orderBy("address")
    df = partitioned_df.withColumn("own", F.lit(True)).unionByName(padding_df)
    df = df.withColumns(
        {
            "before": F.lag(page).over(range_window),
            "after": F.lead(page).over(range_window),
        }
    ).where("own")
    df = df.withColumns(
        {
            "earlier": get_non_duplicate_address("before"),
            "later": get_non_duplicate_address("after"),
        }
    )
    return df.withColumns(
        {name: F.col(name)["address"] for name in ("before", "after")}
    ).drop("lines", "own")


def _skip_duplicate_neighbours(adjacent_df: DataFrame) -> DataFrame:
    """Forward-fill ``earlier`` and backfill ``later`` over runs of duplicates, within and across range partitions."""
    bounds_df = adjacent_df.groupBy("host", "range").agg(
        F.max("earlier").alias("earlier"), F.min("later").alias("later")
    )
    asc_window, desc_window = (
        Window.partitionBy("host")
        .orderBy(order("range"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc, F.desc)
    )
    fallback_cols = F.max("earlier").over(asc_window).alias("below"), F.min(
        "later"
    ).over(desc_window).alias("above")
    keys = ["host", "range"]
    earlier = F.coalesce(
        F.max("earlier").over(cumulative_window(keys, "address")), "below"
    )
    later = F.coalesce(
        F.min("later").over(cumulative_window(keys, F.desc("address"))), "above"
    )
    return skew_join(
        adjacent_df, bounds_df.select(*keys, *fallback_cols), keys
    ).withColumns({"earlier": earlier, "later": later})


def _pick_nearer_neighbour(prev_col: str, next_col: str) -> Column:
    return F.when(
        _url_closeness(next_col) > _url_closeness(prev_col), F.col(next_col)
    ).otherwise(F.col(prev_col))


def _url_closeness(other_col: str) -> Column:
    """Return the 1-based position where ``address`` first differs from ``other_col``, or 0 if null or identical."""
    char_matches = F.zip_with(
        F.split("address", ""), F.split(other_col, ""), F.equal_null
    )
    return F.zeroifnull(F.array_position(char_matches, False))


def _parse_pages(column: pa.Array) -> Iterator[list[Line]]:
    return (
        parse_page_lines(html.decode(errors="replace"))
        for html in column.cast(pa.large_binary()).to_pylist()
    )


def _fingerprint_lines(texts: Iterable[str]) -> bytes:
    """Hash each line to 8 bytes. A 4-byte hash would produce collisions between long pages."""
    return b"".join(blake2b(text.encode(), digest_size=8).digest() for text in texts)


def _marks(lines: Sequence[Line]) -> list[str]:
    content_zone = max([UNMARKED, *(line.zone for line in lines)])
    prose_marker = _STAYS if content_zone >= MAIN else _UNDECIDED
    return [
        (
            _GOES
            if line.zone != content_zone
            else prose_marker if line.is_prose else _UNDECIDED
        )
        for line in lines
    ]


def _serialize_lines(lines: Sequence[Line]) -> str:
    return "\n".join(marker + line.text for marker, line in zip(_marks(lines), lines))


def _pack_outline(lines: Sequence[Line]) -> bytes:
    """Pack the line fingerprints followed by the line lengths. Lines dropped by markup get length 0."""
    lengths = [
        0 if marker == _GOES else len(line.text)
        for marker, line in zip(_marks(lines), lines)
    ]
    return (
        _fingerprint_lines(line.text for line in lines)
        + np.array(lengths, "<u4").tobytes()
    )


def _unpack_outline(outline: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_lines = len(outline) // (8 + 4)
    return np.frombuffer(outline[: 8 * n_lines], "<i8"), np.frombuffer(
        outline[8 * n_lines :], "<u4"
    )


def _is_duplicate_outline(outline: bytes, other: bytes | None) -> bool:
    if other is None:
        return False
    (hashes, lengths), (other_hashes, _) = _unpack_outline(outline), _unpack_outline(
        other
    )
    # Most pages fall below the threshold even when line order is ignored, so the LCS alignment can be skipped.
    other_hash_set = set(other_hashes.tolist())
    if (
        lengths[[line_hash in other_hash_set for line_hash in hashes.tolist()]].sum()
        < _DUPLICATE_THRESHOLD * lengths.sum()
    ):
        return False
    return _is_duplicate_page(lengths, lcs_mask(hashes, other_hashes))


def _is_duplicate_page(lengths: np.ndarray, is_shared: np.ndarray) -> bool:
    has_article = lengths[~is_shared].max(initial=0) > _ARTICLE_FACTOR * lengths[
        is_shared
    ].max(initial=0)
    return not has_article and bool(
        lengths[is_shared].sum() >= _DUPLICATE_THRESHOLD * lengths.sum()
    )


def _extract_page_text(
    reduced: str, neighbour: dict[str, bytes | bool] | None
) -> dict[str, str | int]:
    lines = [(line[0], line[1:]) for line in reduced.split("\n") if line]
    hashes = np.frombuffer(_fingerprint_lines(text for _, text in lines), "<i8")
    lengths = np.array(
        [0 if marker == _GOES else len(text) for marker, text in lines], np.int64
    )
    neighbour_hashes, neighbour_lengths = _unpack_outline(
        neighbour["lines"] if neighbour else b""
    )
    is_shared = lcs_mask(hashes, neighbour_hashes)
    is_duplicate = _is_duplicate_page(lengths, is_shared)
    if is_duplicate and lengths[~is_shared].any() and neighbour["past_copies"]:
        is_duplicate = _is_duplicate_page(
            neighbour_lengths, lcs_mask(neighbour_hashes, hashes)
        )
    template_mask = (is_shared & (not is_duplicate)).tolist()
    content_lines = (
        text
        for (marker, text), is_template in zip(lines, template_mask)
        if marker == _STAYS or (marker != _GOES and not is_template)
    )
    return {"text": " ".join(content_lines), "n_shared_lines": int(is_shared.sum())}
