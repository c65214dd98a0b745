"""Token ids in compact files: fixed-size blocks, cut into byte planes and compressed.

Documents are ordered by their id, encoded, and written as segments.  A segment is a
Parquet row that holds some whole documents: their ids' stream is cut into blocks of
``BLOCK_IDS`` 32-bit ids, each block is transposed into its four byte planes, and each
plane is compressed with zstandard.  The row's index says where each plane ends, so a
block can be read alone.  Small ids leave the upper planes empty, which costs nothing.
"""

from __future__ import annotations

import functools
import json
import struct
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.byte_bpe import SPLIT_PATTERN
from matchlake.llm.piecewise import matchwise, piecewise

BLOCK_IDS = 8192
# Ids from which a segment is closed after the document at hand.
SEGMENT_IDS = 1 << 18
PLANES = 4
# Texts that are encoded together, at most.
TEXTS_AT_ONCE = 4096
# How byte-level vocabularies write bytes: printable ones as they are, the others as letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# The same as a table.  No text has the byte 255 in it, so a line break, which is never a letter, ends texts there.
_LETTERS = np.array([*(BYTE_LETTERS.get(b, b) for b in range(255)), ord("\n")], "<u2")

SEGMENT = pa.schema(
    {
        "part": pa.int32(),
        "first": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "plane_ends": pa.list_(pa.int64()),
        "planes": pa.binary(),
    }
)
DOCUMENT = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "token_bytes": pa.binary()})


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of all blocks of ``ids``, and where each plane ends."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES)
        planes += [compress(plane.tobytes()) for plane in block.T]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64).tolist()


def unpack(data: bytes, plane_ends: list[int], block: int | None = None) -> np.ndarray:
    """The ids of all blocks, or of one block."""
    expand = zstandard.ZstdDecompressor().decompress
    starts = [0, *plane_ends[:-1]]
    chosen = range(len(plane_ends)) if block is None else range(block * PLANES, (block + 1) * PLANES)
    planes = [np.frombuffer(expand(data[starts[i] : plane_ends[i]]), np.uint8) for i in chosen]
    blocks = [np.column_stack(planes[i : i + PLANES]).reshape(-1).view("<u4") for i in range(0, len(planes), PLANES)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _in_letters(texts: list[str]) -> list[str]:
    """Texts with a letter for each byte, all mapped at once."""
    return _LETTERS[np.frombuffer(b"\xff".join(map(str.encode, texts)), np.uint8)].tobytes().decode("utf-16-le").split("\n")


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> Callable[[list[str | None]], list[bytes]]:
    import regex
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e)}i", *e.ids) for e in model.encode_batch_fast(pieces, add_special_tokens=False)]

    settings = json.loads(tokenizer)
    split = settings["pre_tokenizer"] or {}
    by_pattern = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    if settings["normalizer"] or not by_pattern or not all(t["special"] for t in settings["added_tokens"]):
        return piecewise(encode_pieces)

    # Nothing but the pattern and the merges decides the ids, so each match is merged once.
    merge = model.model.tokenize

    def encode_matches(matches: list[str]) -> list[bytes]:
        return [array("i", [token.id for token in merge(match)]).tobytes() for match in _in_letters(matches)]

    return matchwise(regex.compile(SPLIT_PATTERN).findall, encode_matches)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the ids, documents in ascending order of ``key``.

    ``tokenizer`` is the content of a byte-level BPE ``tokenizer.json``; ``end_id``
    follows each document.  A null text has no ids but the end; null keys come first,
    and rows of equal key are ordered by their text.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), np.array([end_id], "<i4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        keys, coded, held = [], [], 0

        def segment() -> pa.RecordBatch:
            planes, plane_ends = pack(np.frombuffer(b"".join(coded), "<u4"))
            row = [part, first, held, keys, [len(c) // 4 for c in coded], plane_ends, planes]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, SEGMENT.types, strict=True)], schema=SEGMENT)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, ids in zip(some["key"].to_pylist(), encode(some["text"].to_pylist()), strict=True):
                    keys.append(doc_id)
                    coded.append(ids + end)
                    held += len(coded[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield segment()
                        first += held
                        keys, coded, held = [], [], 0
        if keys:
            yield segment()

    order = ["key", F.xxhash64("text")]
    ordered = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(segments, from_arrow_schema(SEGMENT)).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes``.

    ``start`` counts the ids of all documents before; ``token_bytes`` holds the ids as
    little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"], row["plane_ends"])
                ends = np.cumsum([0, *row["lengths"]])
                texts = [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                columns = [row["doc_ids"], row["start"] + ends[:-1], row["lengths"], texts]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, DOCUMENT.types, strict=True)], schema=DOCUMENT)

    segments = spark.read.schema(from_arrow_schema(SEGMENT)).parquet(path)
    # One row for each written part: few, whatever the number of documents.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    placed = segments.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return placed.select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "plane_ends", "planes").mapInArrow(
        documents, from_arrow_schema(DOCUMENT)
    )
