"""Vocabulary reader for SentencePiece model files."""

import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Piece types and field numbers from the public schema, sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX = 3, 24
_DUMMY_PREFIX_FIELD = 3
_UNIGRAM = 1

_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces ordered by id, and whether to prepend a space to text before encoding."""

    pieces: list[Piece]
    dummy_prefix: bool = True


def read_model(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram scores are log probabilities and are used unchanged. Other model types only rank their
    pieces, so their scores are replaced with Zipf log probabilities based on vocabulary order.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    fields = list(_iter_protobuf_fields(model_path.read_bytes()))
    pieces = [
        _parse_piece(value) for field_number, value in fields if field_number == _PIECES
    ]
    trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    normalizer_spec = dict(_iter_protobuf_fields(dict(fields).get(_NORMALIZER, b"")))
    if trainer_spec.get(_MARKER_AS_SUFFIX):
        raise ValueError(
            f"{model_path} marks the ends of words; only marked starts are supported"
        )
    if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        zipf_norm = sum(1 / rank for rank in range(1, len(pieces) + 1))
        pieces = [
            piece._replace(score=-math.log(rank * zipf_norm))
            for rank, piece in enumerate(pieces, 1)
        ]
    return PieceModel(pieces, bool(normalizer_spec.get(_DUMMY_PREFIX_FIELD, True)))


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            if wire_type == _DELIMITED:
                size, position = _read_varint(message, position)
            else:
                size = {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
