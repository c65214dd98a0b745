"""Token ids against the tokenizer libraries, and files against what was written."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import byte_bpe, jobs, piecewise, token_files
from matchlake.sources.tables import work_dir

TEXTS = [
    "It's plain text, with 12 numbers.", None, "", " ", "  two  spaces\n\n and\ttabs ", "a\n b\nc ", "日本語 é 🎉🎉", "\x00▁<|endoftext|>", "word " * 50_000, "x" * 3000, "I'LL we'll",
    "Blank\n\nlines \n \n  and\r\n\r\nindents\n\n\tof\u00a0 \u3000all \x1c \x85 kinds\n\n\n", "it 's  'll\n\n's\n",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_the_reference_encoder(spark, folder):
    tokens = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    coded = docs.withColumn("ids", byte_bpe.encode_text("text", byte_bpe.sentencepiece_model(tokens)))
    for row in coded.withColumn("back", byte_bpe.decode_ids("ids", tokens)).collect():
        assert row.ids == encoder.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_documents_are_encoded_once(spark, folder, tmp_path, capsys):
    tokens = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    coded = jobs.encode_documents(spark, str(tmp_path))
    for row in coded.collect():
        ids = encoder.encode_ordinary(TEXTS[row.doc_id] or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (" ".join(map(str, ids)).encode(), (TEXTS[row.doc_id] or "").encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
    capsys.readouterr()
    coded.explain()
    python = [line for line in capsys.readouterr().out.splitlines() if "EvalPython" in line]
    assert len(python) == 1
    assert python[0].count("(text#") == 1


def test_texts_with_blank_lines_are_encoded_by_words(monkeypatch):
    given: list[str] = []

    def lengths(pieces: list[str]) -> list[bytes]:
        given.extend(pieces)
        return [len(piece).to_bytes(4, "little") for piece in pieces]

    encode = piecewise.piecewise(lengths)
    encode(["one two\n\nthree  four\n", "two\n\nthree one two\n\nthree"])
    assert sorted(given) == sorted(["one", " two", "\n\nthree", "  four", "\n", "two", " one"])

    # Long pieces are forgotten: the same one is encoded again.
    monkeypatch.setattr(piecewise, "REMEMBERED_CHARACTERS", 1000)
    given.clear()
    assert encode(["x" * 2000]) == encode(["x" * 2000]) == [(2000).to_bytes(4, "little")]
    assert given == ["x" * 2000] * 2


def test_words_that_differ_in_their_marks_share_what_is_encoded():
    given: list[str] = []

    def lengths(matches: list[str]) -> list[bytes]:
        given.extend(matches)
        return [len(match).to_bytes(4, "little") for match in matches]

    encode = piecewise.matchwise(re.compile(r" ?\w+|[^\w\s]+").findall, lengths)
    first, second = encode(["one two, two.", "one two! two,"])
    assert np.frombuffer(first, "<i4").tolist() == [3, 4, 1, 4, 1] == np.frombuffer(second, "<i4").tolist()
    assert sorted(given) == sorted(["one", " two", ",", ".", "!"])


def test_new_pieces_are_encoded_in_portions(monkeypatch):
    monkeypatch.setattr(piecewise, "PIECES_AT_ONCE", 2, raising=False)
    portions: list[list[str]] = []

    def lengths(pieces: list[str]) -> list[bytes]:
        portions.append(pieces)
        return [len(piece).to_bytes(4, "little") for piece in pieces]

    encode = piecewise.piecewise(lengths)
    # A wide space isn't parted from the white space after it.
    coded = encode(["one two\u3000 three", None, "", "one four"])
    assert [np.frombuffer(c, "<i4").tolist() for c in coded] == [[3, 4 + 7], [], [], [3, 5]]
    assert encode(["one"]) == [(3).to_bytes(4, "little")]
    assert [len(p) for p in portions] == [2, 1]


def test_files_give_back_every_id(spark, folder):
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    path = work_dir(spark, "token-files-test")
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, path, content, 2)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy(F.asc_nulls_first("doc_id")).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(want))
        assert np.frombuffer(row.token_bytes, "<u4").tolist() == want
        start += len(want)


def test_a_block_can_be_read_alone():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 20_000, np.uint64).astype("<u4")
    data, ends = token_files.pack(ids)
    assert (token_files.unpack(data, ends) == ids).all()
    assert (token_files.unpack(data, ends, 1) == ids[token_files.BLOCK_IDS : 2 * token_files.BLOCK_IDS]).all()
    assert len(token_files.unpack(*token_files.pack(ids[:0]))) == 0
