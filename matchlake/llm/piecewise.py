"""Encoding whole texts piece by piece, each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct pieces, and their bytes, beyond which an encoder keeps only those of the texts at hand.
REMEMBERED_PIECES = 500_000
REMEMBERED_CHARACTERS = 10_000_000
# Characters of text that are split into pieces at a time.
CHARACTERS_AT_ONCE = 8_000_000
# New pieces that are encoded at a time.
PIECES_AT_ONCE = 5_000

# Which bytes are white space, and the bytes of wider white space as numbers.
_SPACE = np.array([chr(b).isspace() and b < 128 for b in range(256)])
_WIDE_SPACES = np.array([int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace()])


class _Memory:
    """Ids of the pieces seen lately.  It is bounded in pieces and in characters."""

    def __init__(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def recall(self, pieces: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
        """The ids of distinct ``pieces``; only those not seen lately are given to ``encode``."""
        at = pc.index_in(pieces, value_set=self.pieces)
        unknown = at.is_null()
        new = pieces.filter(unknown)
        coded = [pa.array(encode(new[i : i + PIECES_AT_ONCE].to_pylist()), pa.large_binary()) for i in range(0, len(new), PIECES_AT_ONCE)]
        at = pc.replace_with_mask(at, unknown, pa.array(np.arange(len(new), dtype=np.int32) + len(self.pieces)))
        self.pieces, self.ids = pa.concat_arrays([self.pieces, new]), pa.concat_arrays([self.ids, *coded])
        ids = self.ids.take(at)
        if len(self.pieces) > REMEMBERED_PIECES or _size(self.pieces) > REMEMBERED_CHARACTERS:
            self.pieces, self.ids = (pieces, ids) if _size(pieces) <= REMEMBERED_CHARACTERS else (self.pieces[:0], self.ids[:0])
        return ids


def piecewise(encode_pieces: Callable[[list[str]], list[bytes]]) -> Callable[[list[str | None]], list[bytes]]:
    """An encoder of whole texts that gives each distinct piece to ``encode_pieces`` once.

    A piece is a word with the white space before it.  Byte-level BPE vocabularies split
    texts so that no match goes on from a word into white space; the pieces therefore
    encode alone as they do in the text.  What is remembered is bounded, as a text without
    spaces is one piece.  Null and empty texts have no ids.  Ids are little-endian 32-bit
    integers.
    """
    memory = _Memory()

    def encode(texts: list[str | None]) -> list[bytes]:
        out = []
        for group in _groups(texts):
            pieces, ends = _pieces(group)
            pieces = pieces.dictionary_encode()
            ids = memory.recall(pieces.dictionary, encode_pieces)
            out += joined(ids.take(pieces.indices), ends).to_pylist()
        return out

    return encode


def matchwise(split: Callable[[str], list[str]], encode_matches: Callable[[list[str]], list[bytes]]) -> Callable[[list[str | None]], list[bytes]]:
    """Like :func:`piecewise`, for vocabularies that encode each match of a pattern separately.

    ``split`` gives the matches of a piece.  Words that differ only in the marks around
    them share a match; of the pieces that are new at a time, each distinct match is given
    to ``encode_matches`` once.
    """

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        split_pieces = [split(piece) for piece in pieces]
        matches = list(set().union(*split_pieces))
        ids = dict(zip(matches, encode_matches(matches), strict=True))
        return [b"".join([ids[match] for match in one]) for one in split_pieces]

    return piecewise(encode_pieces)


def joined(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbours among large binary ``values`` joined: each result goes on to the next of ``ends``."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), data])


def _pieces(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All pieces of ``texts``, and how many there are up to the end of each text."""
    coded = [(text or "").encode() for text in texts]
    text_ends = np.cumsum([len(c) for c in coded])
    data = b"".join(coded)
    letters = np.frombuffer(data, np.uint8)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((letters[1:] == ord(" ")) | (letters[1:] == ord("\n"))) & ~_SPACE[letters[:-1]]
    wide = np.flatnonzero(starts[1:-1] & (letters[:-1] > 127)) + 1
    before = letters[wide - 3].astype(int) << 16 | letters[wide - 2].astype(int) << 8 | letters[wide - 1]
    starts[wide[np.isin(before, _WIDE_SPACES) | np.isin(before & 0xFFFF, _WIDE_SPACES)]] = False
    starts[0] = True
    starts[text_ends] = True
    offsets = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces, np.searchsorted(offsets, text_ends)


def _size(pieces: pa.Array) -> int:
    return pc.sum(pc.binary_length(pieces)).as_py() or 0


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def id_lists(coded: list[bytes]) -> pa.ListArray:
    """Encoded texts as an Arrow list array of 32-bit ids."""
    ends = np.cumsum([0, *map(len, coded)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(coded))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
