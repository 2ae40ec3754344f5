"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Each distinct text has a path of MinHash values in every tree. The sorted paths of a tree form a prefix trie in which
similar texts share long prefixes. Candidate generation starts from the longest prefixes and shortens them until a pair
at the threshold is found with the target recall. Connected candidates are then verified by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    union_components,
)
from tillhouse.llm.linking import (
    BLOCK_SIZE,
    find_components,
    count_links,
    assign_blocks,
    build_tiles,
    separate_cores,
    assign_blocks_by_aggregate,
    with_roots,
)
from tillhouse.llm.tasks import (
    attach,
    content_hash,
    map_column,
    text_or_empty,
    group_aligned_batches,
)
from tillhouse.llm.texts import Texts, Words
from tillhouse.operators.joins import skew_join
from tillhouse.storage.workspace import materialize

_BLOCK_BYTES = 2 * 2**20
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JaccardJoin:
    """Link rows whose texts are identical or whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized by :class:`Words`. A text with fewer than ``shingle_words`` words is a single shingle. A text
    with no words links only to its exact duplicates, and null is treated as empty. Each row is a separate document,
    regardless of its ``doc_id``.

    There are no false positives. A pair exactly at the threshold is found with probability at least ``recall``, and
    the false negative rate drops sharply above it. This holds even though each text skips the ``spare_trees`` trees
    where its prefix bucket is largest, which prevents shared boilerplate from generating candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9998
    trees: int = 32
    depth: int = 6
    spare_trees: int = 3
    block_members: int = BLOCK_SIZE

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``n_links`` (number of directly linked rows) and ``class_id`` (minimum id in the connected component).

        Null ids are ignored, so ``class_id`` is null only if every id in the component is null.
        """
        linked = attach(
            documents, content_hash(), self._classes(documents).drop("leads"), "blob"
        )
        return linked.withColumns(
            {
                "class_id": F.coalesce("class_id", "doc_id"),
                "n_links": F.zeroifnull("n_links"),
            }
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per class whose ``doc_id`` equals the class id, preserving the input columns."""
        key = F.concat(F.col("blob"), F.concat_ws("", "doc_id").cast("binary")).alias(
            "key"
        )
        rows = documents.select(
            content_hash().alias("blob"), "doc_id", F.struct("*").alias("row")
        )
        linked = attach(
            rows.drop("row"), F.col("blob"), self._classes(documents), "blob"
        ).where("n_links > 0")
        duplicates = linked.where(
            ~(F.col("leads") & F.equal_null("class_id", "doc_id"))
        ).select(key)
        # Rows with the same id and text are interchangeable here. The deduplication and the join share one shuffle.
        distinct = rows.select(key, "row").dropDuplicates(["key"])
        return distinct.join(duplicates.distinct(), "key", "left_anti").select("row.*")

    def shortest_prefix(self) -> int:
        """Return the prefix length to search down to, using at most half of the false negative budget."""
        for length in range(self.depth, 0, -1):
            if (
                _binomial_cdf(self.spare_trees, self.trees, self.threshold**length)
                <= (1 - self.recall) / 2
            ):
                return length
        raise ValueError("That recall needs more trees")

    def _least_agreement(self) -> int:
        """Return how many MinHash values a candidate pair must share, using half of the false negative budget."""
        n_hashes = self.trees * self.depth
        return next(
            k
            for k in count()
            if _binomial_cdf(k, n_hashes, self.threshold) > (1 - self.recall) / 2
        )

    def _classes(self, documents: DataFrame) -> DataFrame:
        """Return ``class_id``, ``n_links`` and ``leads`` (class representative flag) for each ``blob`` with links."""
        rows = documents.select(
            "doc_id", content_hash().alias("blob"), text_or_empty().alias("text")
        )
        with_signatures = rows.withColumn(
            "signature", map_column(self._signatures, "text", "binary", 2**19)
        )
        distinct = with_signatures.groupBy(
            "blob", "signature", F.octet_length("text").alias("n_bytes")
        )
        distinct = distinct.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        texts = materialize(
            distinct.withColumn("node", F.monotonically_increasing_id()), "signatures"
        )

        links = materialize(
            self._verify(rows, texts, find_components(self._candidates(texts))),
            "verified",
        )
        counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        degrees = skew_join(texts, counts, ["node"], "left")
        degrees = degrees.withColumn(
            "n_links", F.zeroifnull("n_links") + F.col("copies") - 1
        ).where("n_links > 0")
        components = with_roots(
            degrees.select("node", "blob", "doc_id", "n_links"), find_components(links)
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "blob")).alias(
            "leader"
        )
        return skew_join(
            components, components.groupBy("root").agg(representative), ["root"]
        ).select(
            "blob",
            F.col("leader.doc_id").alias("class_id"),
            "n_links",
            F.expr("blob = leader.blob").alias("leads"),
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return links connecting all candidate pairs. Each shortest-prefix bucket is searched independently."""
        prefix = F.substr(
            "signature",
            2 * self.depth * F.col("tree") + 1,
            F.lit(2 * self.shortest_prefix()),
        )
        signatures = texts.where(F.col("signature").isNotNull()).select(
            "node", "copies", "signature"
        )
        paths = signatures.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        paths = paths.select("node", "tree", F.xxhash64("tree", prefix).alias("group"))
        bucket_sizes = (
            paths.groupBy("group").agg(F.count("*").alias("crowd")).where("crowd > 1")
        )

        # Bucket order is global, so two texts sharing more than spare_trees buckets both keep the first shared one.
        ranked = F.sort_array(F.collect_list(F.struct("crowd", "group", "tree")))
        smallest_buckets = F.slice(
            ranked, 1, F.greatest(F.count("*") - self.spare_trees, F.lit(0)).cast("int")
        )
        selected = (
            skew_join(paths, bucket_sizes, ["group"])
            .groupBy("node")
            .agg(smallest_buckets.alias("subtrees"))
        )
        members = signatures.join(selected, "node").select(
            *signatures.columns, F.inline("subtrees")
        )
        members = assign_blocks(members, F.col("crowd") / self.block_members).drop(
            "crowd"
        )
        members, core_links = separate_cores(
            members, "signature", self._match_the_first
        )
        candidate_links = build_tiles(members).mapInArrow(
            self._search_tries, "node bigint, root bigint"
        )
        return candidate_links.union(core_links.select("node", "root"))

    def _match_the_first(self, sample: pa.Array, column: pa.Array) -> np.ndarray:
        """Flag signatures that match the first sampled signature and are therefore connected through it."""
        first, others = (
            Texts.of(arr).data.view(np.uint16).reshape(len(arr), -1)
            for arr in (sample[:1], column)
        )
        return (others == first).sum(axis=1) >= self._least_agreement()

    def _search_tries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find candidate links by comparing sorted paths at increasing offsets, where common prefixes only shrink."""
        min_prefix = self.shortest_prefix()
        min_matches = self._least_agreement()
        for batch, tiles in group_aligned_batches(batches, ["tile"], "signature"):
            signatures = (
                Texts.of(batch["signature"])
                .data.view(np.uint16)
                .reshape(len(batch), self.trees, self.depth)
            )
            paths = np.column_stack(
                [
                    lengths_to_segment_ids(np.diff(tiles)),
                    signatures[np.arange(len(batch)), batch["tree"]],
                ]
            )
            order = np.lexsort(paths.T[::-1])
            paths = paths[order]
            signatures = signatures[order]
            nodes = batch["node"].to_numpy()[order]
            adjacent_prefix_lengths = np.append(
                np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1, 0
            )
            labels = active = np.arange(len(batch))
            prefix_lengths = adjacent_prefix_lengths
            offset = 1
            while (long_enough := prefix_lengths >= min_prefix).any():
                active = active[long_enough]
                prefix_lengths = prefix_lengths[long_enough]
                pending = active[labels[active] != labels[active + offset]]
                similar = pending[
                    (signatures[pending] == signatures[pending + offset]).sum(
                        axis=(1, 2)
                    )
                    >= min_matches
                ]
                labels = union_components(labels, similar, similar + offset)
                prefix_lengths = np.minimum(
                    prefix_lengths, adjacent_prefix_lengths[active + offset]
                )
                offset = offset + 1
            roots = nodes.copy()
            np.minimum.at(roots, labels, nodes)
            yield pa.record_batch({"node": nodes, "root": roots[labels]}).filter(
                nodes != roots[labels]
            )

    def _verify(self, rows: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
        node_groups = roots.union(roots.select("root", "root").distinct()).toDF(
            "node", "group"
        )
        members = texts.drop("signature").join(node_groups, "node")
        blocks_by_bytes = F.least(F.sum("n_bytes") / _BLOCK_BYTES, F.count("*"))
        members = assign_blocks_by_aggregate(
            members, F.greatest(F.count("*") / self.block_members, blocks_by_bytes)
        )
        candidates = skew_join(
            rows, members, ["blob", "doc_id"], null_safe=True
        ).dropDuplicates(["node"])
        candidates, core_links = separate_cores(
            candidates.drop("doc_id", "blob"), "text", self._are_central
        )
        return count_links(candidates, "text", self._are_similar).union(core_links)

    def _signatures(self, column: pa.Array) -> pa.Array:
        """Compute each text's MinHash signature (16 bits per hash), or null for a text with no words."""
        words = Words(Texts.of(column))
        padded, shingle_starts, counts = self._shingles(words, words.hashes())
        rolling_hashes = padded
        for offset in range(1, self.shingle_words):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[offset:]
        shingles = (mix64(rolling_hashes[shingle_starts]) >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(counts)
        scratch = np.empty_like(shingles)
        starts = lengths_to_offsets(counts)[non_empty]
        min_hashes = np.zeros((len(multipliers), len(counts)), "<u2")
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=scratch), starts
            )
        return pa.array(
            [row.tobytes() for row in min_hashes.T], pa.binary(), mask=counts == 0
        )

    def _shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (shingle id, text index) pairs. Shingles are dictionary-encoded, not hashed."""
        words = Words(Texts.of(column))
        padded, shingle_starts, counts = self._shingles(words, words.numbers())
        windows = sliding_window_view(padded, self.shingle_words)[shingle_starts]
        shingles = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
        pairs = np.sort(shingle_ids * len(column) + lengths_to_segment_ids(counts))
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(column))

    def _are_central(self, sample: pa.Array, column: pa.Array) -> np.ndarray:
        """Flag texts close enough to the sample's majority shingles that any two must meet the threshold."""
        shingle_ids, text_ids = self._shingle_sets(pa.concat_arrays([sample, column]))
        is_majority = 2 * np.bincount(shingle_ids, text_ids < len(sample)) > len(sample)
        min_overlap = (
            2 * np.bincount(text_ids, is_majority[shingle_ids]) - is_majority.sum()
        )
        return (
            min_overlap / (2 * np.bincount(text_ids) - min_overlap) >= self.threshold
        )[len(sample) :]

    def _are_similar(self, column: pa.Array) -> np.ndarray:
        """Flag text pairs that meet the Jaccard threshold, counting shared shingles by matrix multiplication."""
        (shingle_ids, text_ids), n_texts = self._shingle_sets(column), len(column)
        set_sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1
        shingle_ids, text_ids = (
            lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]],
            text_ids[is_shared[shingle_ids]],
        )
        overlap = np.zeros((n_texts, n_texts))
        chunk_size = min(_MATRIX_CELLS // n_texts, len(shingle_ids) + 1)
        for start in range(0, is_shared.sum(), chunk_size):
            chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
            incidence = np.zeros((n_texts, chunk_size), np.float32)
            incidence[text_ids[chunk], shingle_ids[chunk] - start] = 1
            overlap += incidence @ incidence.T
        return (
            overlap / (np.add.outer(set_sizes, set_sizes) - overlap) >= self.threshold
        )

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word values zero-padded after each text, shingle start offsets, and shingle counts per text."""
        offsets = lengths_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[expand_ranges(offsets[:-1], words.counts)] = values
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return padded, expand_ranges(offsets[:-1], counts), counts


def _binomial_cdf(successes: int, trials: int, p: float) -> float:
    return sum(
        comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(successes + 1)
    )
