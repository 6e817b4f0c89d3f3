"""Byte-level BPE through sentencepiece, with a model written straight from a rank file."""

from __future__ import annotations

import base64
import functools
import struct
from array import array

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.frames import learn, map_texts

CACHED_PARTS = 600_000
# Bytes stand as these characters in the model's pieces: none is white space or special to sentencepiece.
FIRST_CHARACTER = 0x100

ENCODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])


def read_ranks(rank_file: str) -> list[bytes]:
    """Tokens by id from the text of a rank file: base64 of a token and its rank on each line."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(str.split, rank_file.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a 32-bit float or an unsigned number."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def as_characters(data: bytes) -> str:
    """Bytes as the characters that stand for them in the model."""
    return data.decode("latin-1").translate(CHARACTERS)


CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model that merges as the ranks say.

    Each token is a piece of characters that stand for its bytes, scored by its
    negative rank, so the pair with the lowest rank merges first.  The unknown piece,
    which a model must have, comes last and never occurs, as every byte is a token.
    Normalisation is the identity: no prefix, no white space removed or escaped.
    """
    pieces = [_field(1, _field(1, as_characters(t).encode()) + _field(2, -float(i))) for i, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    bpe, off = 2, (1 << 64) - 1
    trainer = _field(3, bpe) + _field(40, len(tokens)) + _field(41, off) + _field(42, off) + _field(43, off)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteEncoder:
    """Encodes and decodes whole texts; ids are little-endian unsigned 32-bit."""

    def __init__(self, rank_file: str, pattern: str):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.tokens = read_ranks(rank_file)
        self.whole = {t: [i] for i, t in enumerate(self.tokens)}
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.pre_tokens = regex.compile(pattern).findall
        self.after_space: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, every pre-token encoded separately.

        A pre-token begins at every single space between two visible characters, so
        the parts between such spaces are encoded by themselves, once, and remembered.
        A text with other white space around a space is encoded as a whole.
        """
        parts = [t.split(" ") for t in texts]
        learn(self.after_space, [p[1:] for p in parts], self._after_space, CACHED_PARTS)
        firsts = self._encode([p[0] for p in parts])
        ids: list[bytes | None] = []
        for (first, *rest), start in zip(parts, firsts, strict=True):
            try:
                ids.append(start + b"".join(map(self.after_space.__getitem__, rest)) if not rest or _visible(first) else None)
            except TypeError:
                ids.append(None)
        whole = iter(self._encode([t for t, i in zip(texts, ids, strict=True) if i is None]))
        return [next(whole) if i is None else i for i in ids]

    def _after_space(self, parts: list[str]) -> list[bytes | None]:
        """Ids of parts with a space before them; None where white space meets a space."""
        made = iter(self._encode([" " + p for p in parts if _visible(p)]))
        return [next(made) if _visible(p) else None for p in parts]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [[t.encode() for t in self.pre_tokens(text)] for text in texts]
        merged = iter(self.model.encode([as_characters(t) for s in split for t in s if t not in self.whole], num_threads=1))
        return [array("I", [i for t in s for i in self.whole.get(t) or next(merged)]).tobytes() for s in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def _visible(part: str) -> bool:
    """Whether a part has characters and no white space at its ends."""
    return part != "" and not part[0].isspace() and not part[-1].isspace()


@functools.lru_cache(maxsize=1)
def byte_encoder(rank_file: str, pattern: str) -> ByteEncoder:
    """One encoder, with its memory of text parts, for all tasks of a Python worker."""
    return ByteEncoder(rank_file, pattern)


def encode_and_decode(df: DataFrame, text_col: str, rank_file: str, pattern: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) of each whole text and ``decoded``, the bytes they give back.

    ``rank_file`` is the text of a rank file and ``pattern`` splits a text into
    pre-tokens.  A null text is an empty one, with no ids.  ``keep`` names the columns
    to carry, by default all; those that have the name of an added one are replaced.
    """

    def make():
        encoder = byte_encoder(rank_file, pattern)

        def compute(texts: list[str]) -> list[list]:
            ids = encoder.encode(texts)
            return [ids, [encoder.decode(i) for i in ids]]

        return compute

    return map_texts(df, text_col, ENCODED, make, keep)
