"""Read and write token ids as compressed binary files, sorted by ascending ``doc_id``.

A folder contains ``shards/*.tok`` and a Parquet table ``index`` with one row per block. A shard is a sequence of
blocks of whole documents. Each block is encoded and checksummed independently, with this little-endian layout:

    magic "TOK2", then as unsigned 32-bit integers the CRC-32 of the rest of the block, the CRC-32 of its token ids,
    the vocabulary size and the document count; for each document its id (64 bits), a null flag for the id (8) and
    its token count (32); the range coder output.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import batched, chain, compress, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import range_coder
from tillhouse.llm.arrays import make_list_array, lengths_to_offsets
from tillhouse.llm.pretokens import ENCODING_SLICE_BYTES, LATIN_WORD, CachingEncoder
from tillhouse.llm.tasks import bounded_batches, share, text_or_empty
from tillhouse.operators.ranking import rank_globally
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.storage.files import Folder
from tillhouse.storage.task_files import create_file, open_file

_MAGIC = b"TOK2"
_SEAL_BYTES, _HEADER_BYTES = 8, 12
_WORD_BATCH_SIZE = 128
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    block_ids: int = 2**22,
) -> None:
    """Encode every text with a byte-level BPE tokenizer, append ``eos_id``, and write the token ids to a new folder.

    A null or empty text encodes to just ``eos_id``, and special token strings are treated as ordinary text. Null
    ``doc_id`` values sort first. Rows that share a ``doc_id`` are all written, ordered by text hash. Other columns are
    ignored. A block ends with the document that brings it to ``block_ids`` tokens, however long that document is.

    Each task attempt writes its own file, and only files from committed attempts are indexed.
    """
    spark = documents.sparkSession
    root = Folder(spark, folder).path
    definition = _load_tokenizer_definition(tokenizer_file)
    vocabulary_size = max(Tokenizer.from_str(definition).get_vocab_size(), eos_id + 1)
    get_encoder = share(spark, lambda: _encoder(definition))

    def tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = get_encoder().encode(batch["text"])
        entries = np.zeros(len(batch), _ENTRY_DTYPE)
        entries["doc_id"], entries["is_null"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
        )
        entries["n_tokens"] = np.diff(ids.offsets) + 1
        return entries, np.insert(
            ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_id
        )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(
            map(tokenize, bounded_batches(batches, "text", ENCODING_SLICE_BYTES)),
            block_ids,
        )
        if (first_block := next(blocks, None)) is None:
            return
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
        index_rows = []
        with create_file(f"{root}/shards/{name}") as stream:
            for entries, ids in chain([first_block], blocks):
                block = _pack_block(entries, ids, vocabulary_size)
                index_rows.append(
                    {
                        "shard": name,
                        "position": stream.tell(),
                        "n_bytes": len(block),
                        "n_tokens": len(ids),
                    }
                )
                stream.write(block)
        yield pa.RecordBatch.from_pylist(index_rows)

    # The input partition id is the last sort key, so that even duplicate rows can be split across shards.
    sort_keys = (
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()),
        F.spark_partition_id(),
    )
    sort_cols = ["doc_id", "tie", "origin"]
    keyed_df = documents.select(*sort_keys, text_or_empty()).toDF(*sort_cols, "text")
    sharded_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(keyed_df), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    index_df = sharded_df.mapInArrow(
        write_shard, "shard string, position bigint, n_bytes bigint, n_tokens bigint"
    )
    index_df.write.parquet(f"{root}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode every block and verify its checksums. A corrupt block raises an error.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``ids_crc32`` (computed over its
    ids as unsigned little-endian 32-bit integers) and, if ``with_ids`` is true, ``token_ids``.
    """
    root = Folder(spark, folder).path

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{root}/shards/{block['shard']}") as stream:
                block_bytes = stream.read_at(block["n_bytes"], block["position"])
            entries, ids = _unpack_block(
                block_bytes, f"{block['shard']} at byte {block['position']}"
            )
            offsets = lengths_to_offsets(entries["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["is_null"].copy()
                ),
                "start": block["running_total"] - len(ids) + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"token_ids": make_list_array(offsets, ids.view("<i4"))}
                    if with_ids
                    else {}
                )
            )

    index_df = rank_globally(
        spark.read.parquet(f"{root}/index"), ["shard", "position"], "n_tokens"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    repartitioned_df = index_df.repartition(get_shuffle_partitions(index_df))
    return repartitioned_df.mapInArrow(
        read_blocks, f"{schema}, token_ids array<int>" if with_ids else schema
    )


def _load_tokenizer_definition(path: str) -> str:
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain or any(
        config.get(name) for name in ("normalizer", "truncation", "padding")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _encoder(definition: str) -> CachingEncoder:
    """Build an encoder that sends plain words to the BPE model in batches, separated by a byte that never merges."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    bpe_encode = Tokenizer(tokenizer.model).encode_batch_fast
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    # In a byte-level vocabulary, visible bytes map to themselves and the rest to code points starting at U+0100.
    substitutes = map(chr, count(0x100))
    alphabet = "".join(
        chr(byte) if chr(byte).isprintable() and byte > 32 else next(substitutes)
        for byte in range(256)
    )
    unmerged = (vocabulary.keys() & set(alphabet)) - set(
        "".join(token for token in vocabulary if len(token) > 1)
    )
    separator = None if tokenizer.model.ignore_merges else min(unmerged, default=None)

    def encode_words(words: Iterable[bytes]) -> Iterator[bytes]:
        ids = array("i")
        separator_byte = bytes([alphabet.index(separator)])
        for batch in batched(words, _WORD_BATCH_SIZE):
            ids.fromlist(
                bpe_encode(
                    [
                        charmap_decode(separator_byte.join(batch), None, alphabet)[0]
                        + separator
                    ]
                )[0].ids
            )
        raw = ids.tobytes()
        separator_offsets = 4 * np.flatnonzero(np.asarray(ids) == vocabulary[separator])
        yield from [
            raw[prev_end + 4 : end]
            for prev_end, end in pairwise([-4, *separator_offsets.tolist()])
        ]

    def encode_fallback(chunk: bytes) -> bytes:
        [encoded] = tokenizer.encode_batch_fast(
            [chunk.decode(errors="replace")], add_special_tokens=False
        )
        return array("i", encoded.ids).tobytes()

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        word_mask = [
            bool(separator and LATIN_WORD.fullmatch(chunk)) for chunk in chunks
        ]
        encoded_words = encode_words(compress(chunks, word_mask))
        return [
            next(encoded_words) if is_word else encode_fallback(chunk)
            for chunk, is_word in zip(chunks, word_mask)
        ]

    return CachingEncoder(encode_chunks)


def _iter_blocks(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, remaining = [], block_ids
    for entries, ids in batches:
        while len(ids) >= remaining:
            offsets = lengths_to_offsets(entries["n_tokens"])
            n_documents = np.searchsorted(offsets, remaining)
            yield tuple(
                map(
                    np.concatenate,
                    zip(*buffer, (entries[:n_documents], ids[: offsets[n_documents]])),
                )
            )
            buffer = []
            remaining = block_ids
            entries = entries[n_documents:]
            ids = ids[offsets[n_documents] :]
        if len(entries):
            buffer.append((entries, ids))
            remaining -= len(ids)
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_block(entries: np.ndarray, ids: np.ndarray, vocabulary_size: int) -> bytes:
    header = struct.pack(
        "<III", zlib.crc32(ids.astype("<i4", copy=False)), vocabulary_size, len(entries)
    )
    body = header + entries.tobytes() + range_coder.encode(ids, vocabulary_size)
    return _build_block_header(body) + body


def _unpack_block(block: bytes, location: str) -> tuple[np.ndarray, np.ndarray]:
    body = memoryview(block)[_SEAL_BYTES:]
    if block[:_SEAL_BYTES] != _build_block_header(body):
        raise ValueError(f"The block in {location} is damaged")
    checksum, vocabulary_size, n_documents = struct.unpack_from("<III", body)
    entries = np.frombuffer(body, _ENTRY_DTYPE, n_documents, _HEADER_BYTES)
    ids = range_coder.decode(
        body[_HEADER_BYTES + entries.nbytes :],
        int(entries["n_tokens"].sum()),
        vocabulary_size,
    )
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            f"The block in {location} does not decode to the ids that were written"
        )
    return entries, ids


def _build_block_header(body: bytes) -> bytes:
    return _MAGIC + struct.pack("<I", zlib.crc32(body))
