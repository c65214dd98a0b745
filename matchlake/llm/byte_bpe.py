"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists a byte-level BPE vocabulary as ``base64(bytes) rank`` lines.  It is
turned into a sentencepiece BPE model without training: every byte becomes one
character, every token one piece whose score is its negative rank, so the merge
sentencepiece prefers is the merge of lowest rank.  Normalisation is the identity.
Texts are split by the vocabulary's pattern and each match is encoded separately.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.llm.piecewise import id_lists, joined, matchwise

# Pattern by which GPT-2 style rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First of the 256 consecutive letters that stand for the bytes 0 to 255.
FIRST_LETTER = 0x4E00
BYTE_LETTERS = {b: chr(FIRST_LETTER + b) for b in range(256)}
# Lists of ids that are decoded together.
LISTS_AT_ONCE = 256


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which are the ids."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} aren't 0, 1, 2, ...")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value & (1 << 64) - 1)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` is ``tokens[i]``.

    The last piece is the unknown piece that sentencepiece requires; it is never
    produced, because every single byte is a token.
    """
    pieces = b"".join(
        _block(1, _block(1, letters(token).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    )
    unknown = _block(1, _block(1, b"<unk>") + _number(3, 2))
    # Trainer: BPE (3), vocabulary size (4), id of unknown (40), no begin, end and padding (41 to 43).
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens)) + b"".join(_number(f, -1) for f in (41, 42, 43))
    # Normaliser: identity, no leading space (3), keep repeated spaces (4), no marks for spaces (5).
    normaliser = _block(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))
    return pieces + unknown + _block(2, trainer) + _block(3, normaliser)


def letters(data: bytes) -> str:
    """One letter for each byte."""
    return data.decode("latin-1").translate(BYTE_LETTERS)


@functools.lru_cache(maxsize=2)
def text_encoder(model: bytes, pattern: str) -> Callable[[list[str | None]], list[bytes]]:
    """Encodes texts to their ids as little-endian 32-bit integers."""
    import regex
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern).findall

    def encode_matches(matches: list[str]) -> list[bytes]:
        coded = processor.encode([letters(m.encode()) for m in matches], num_threads=1)
        return [struct.pack(f"<{len(i)}i", *i) for i in coded]

    return matchwise(split, encode_matches)


def encode_text(text: Column | str, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of each whole text; a null or empty text has none.

    ``model`` comes from :func:`sentencepiece_model`.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists(text_encoder(model, pattern)(texts.to_pylist()))

    return ids(text)


def _decoded(lists: pa.Array, of_ids: pa.Array) -> pa.Array:
    """The bytes of each list of ids; ``of_ids`` holds those of each id."""
    parts = []
    for at in range(0, max(len(lists), 1), LISTS_AT_ONCE):
        some = lists[at : at + LISTS_AT_ONCE]
        ends = np.cumsum(pc.fill_null(pc.list_value_length(some), 0).to_numpy())
        parts.append(joined(of_ids.take(some.flatten()), ends).cast(pa.binary()))
    return pa.concat_arrays(parts)


def decode_ids(ids: Column | str, tokens: list[bytes]) -> Column:
    """The bytes (binary) that token ids stand for; null ids give no bytes."""
    of_ids = pa.array(tokens, pa.large_binary())

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        return _decoded(lists, of_ids)

    return text(ids)


def encode_and_decode(text: Column | str, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """What :func:`encode_text` gives, as ``ids``, and what :func:`decode_ids` makes of it, as ``decoded``.

    Spark runs a Python function again for each other one that takes its result.  Here each
    text is encoded once.
    """
    model, of_ids = sentencepiece_model(tokens), pa.array(tokens, pa.large_binary())

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = id_lists(text_encoder(model, pattern)(texts.to_pylist()))
        return pa.StructArray.from_arrays([ids, _decoded(ids, of_ids)], ["ids", "decoded"])

    return both(text)
