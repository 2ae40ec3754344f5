"""Byte-level BPE backed by a SentencePiece model built directly from a token rank file.

SentencePiece merges the adjacent pair that forms the highest-scoring piece, leftmost first. Mapping each byte to one
character, using the negated rank as the score and disabling normalisation makes this rank-based byte-level BPE.
"""

from __future__ import annotations

import base64
import struct
from array import array
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from tillhouse.llm.arrays import lengths_to_offsets, make_struct_array
from tillhouse.llm.pretokens import (
    ENCODING_SLICE_BYTES,
    LATIN_WORD,
    SPLIT_PATTERN,
    CachingEncoder,
)
from tillhouse.llm.tasks import map_column, share, text_or_empty, expand_struct
from tillhouse.llm.texts import Texts

# Map each byte to a letter starting at U+0100; none of these is whitespace or special to SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """A serialised SentencePiece model in which each piece's id is its rank."""

    model: bytes

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> ByteBpe:
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or sum(len(token) == 1 for token in ranks) != 256
        ):
            raise ValueError(
                "A vocabulary needs every single byte, and ranks from 0 on without gaps"
            )
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(ranks[token]))
            for token in sorted(ranks, key=ranks.get)
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
        )
        flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
        normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
            _encode_protobuf_field(flag, 0) for flag in flags
        )
        specs = _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
        ) + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer)
        return cls(
            b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces) + specs
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. Null or empty text yields no ids; special tokens are not recognised."""
        encoder = share(documents.sparkSession, self._encoder)
        ids = map_column(
            lambda texts: encoder().encode(texts),
            text_or_empty(),
            "array<int>",
            ENCODING_SLICE_BYTES,
        )
        return documents.withColumn("token_ids", ids).withColumn(
            "n_tokens", F.size("token_ids").cast("bigint")
        )

    def count(self, documents: DataFrame) -> DataFrame:
        """Add only ``n_tokens``, avoiding the cost of transferring token ids back to Spark."""
        encoder = share(documents.sparkSession, self._encoder)
        n_tokens = map_column(
            lambda texts: encoder().encode(texts).value_lengths(),
            text_or_empty(),
            "int",
            ENCODING_SLICE_BYTES,
        )
        return documents.withColumn("n_tokens", n_tokens.cast("bigint"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column. Null yields empty bytes; unknown ids raise."""
        vocab = share(df.sparkSession, self._tokens)
        return df.withColumn(
            "decoded",
            map_column(
                lambda ids: _concatenate_tokens(vocab(), ids), "token_ids", "binary"
            ),
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Combine :meth:`encode` and :meth:`decode`, using one Python worker per task instead of two."""
        codec = share(documents.sparkSession, lambda: (self._encoder(), self._tokens()))

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoder, vocab = codec()
            ids = encoder.encode(texts)
            return make_struct_array(
                token_ids=ids,
                n_tokens=ids.value_lengths(),
                decoded=_concatenate_tokens(vocab, ids),
            )

        schema = "token_ids array<int>, n_tokens bigint, decoded binary"
        return expand_struct(
            documents,
            map_column(
                encode_and_decode, text_or_empty(), schema, ENCODING_SLICE_BYTES
            ),
        )

    def _encoder(self) -> CachingEncoder:
        processor = SentencePieceProcessor(model_proto=self.model)
        unk_id = processor.unk_id()
        # This regex engine matches tiktoken's Unicode tables; the regex module classifies more characters as letters.
        split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

        def pretokenize(chunk: bytes) -> list[bytes]:
            if LATIN_WORD.fullmatch(chunk):
                return [chunk]
            return [
                pretoken.encode()
                for pretoken, _ in split(chunk.decode(errors="replace"))
            ]

        def encode_chunk(chunk: bytes) -> bytes:
            ids = array("i")
            for pretoken in map(_bytes_to_chars, pretokenize(chunk)):
                # Emit an in-vocabulary pre-token as a single token, even if no merge sequence produces it.
                piece_id = processor.piece_to_id(pretoken)
                ids.extend(
                    processor.encode(pretoken) if piece_id == unk_id else [piece_id]
                )
            return ids.tobytes()

        return CachingEncoder(lambda chunks: list(map(encode_chunk, chunks)))

    def _tokens(self) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )


def _concatenate_tokens(vocab: pa.Array, ids: pa.ListArray) -> pa.Array:
    tokens = Texts.of(vocab.take(ids.flatten()))
    row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return tokens.cut_at(tokens.offsets[row_offsets]).cast(pa.binary())


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
