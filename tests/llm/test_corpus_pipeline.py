"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import glob
import os
import random
import tempfile
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.llm.storage import stored

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


@pytest.fixture
def lake(spark):
    """Writes ``documents`` into a fresh folder and returns it with the folder."""

    def write(docs):
        root = tempfile.mkdtemp(prefix="corpus-")
        docs.write.parquet(os.path.join(root, "documents.parquet"))
        return spark.read.parquet(os.path.join(root, "documents.parquet")), root

    return write


def test_near_copies_from_80_percent_on_are_dropped(spark, lake):
    # 100 shingles each; the copies share 90 of 110 (82 percent) and 88 of 112 (79 percent) with the first.
    words = [f"w{i}" for i in range(104)]
    texts = [words, [*words[:94], *(f"x{i}" for i in range(10))], [*(f"y{i}" for i in range(12)), *words[12:]]]
    docs, root = lake(spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string"))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, root).collect()) == [0, 2]


def test_a_text_that_shares_its_id_with_a_copy_stays(spark, lake):
    a, b = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, a), (2, b), (2, a), (3, None), (3, None), (4, a + " more"), (5, "once"), (5, "once")]
    docs, root = lake(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, root).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, None), (3, None), (5, "once")], key=str)


def sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(count)]


def test_copies_are_dropped_though_their_lines_went_before(spark, lake):
    rng = random.Random(8)
    first, other = sentences(rng, 20), sentences(rng, 20)
    copy = [*first[:9], "Omega " + first[9], *first[10:19], "And this is how it all ends."]
    docs, root = lake(spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(copy)), (3, "\n".join([first[0], *other]))], "doc_id long, text string"))
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, root)
    assert [len(r.text.split("\n")) for r in sorted(cut.collect())] == [20, 2, 20]
    assert {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, cut, root).collect()} == {1: "\n".join(first), 3: "\n".join(other)}
    # Texts that have nothing to do with the table's rows of the same ids are compared as they are.
    new = spark.createDataFrame([(i, " ".join(sentences(rng, 9))) for i in (1, 2, 3)], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, new, root).count() == 3


def test_stages_return_the_columns_of_documents_whatever_their_names(spark, lake):
    rng = random.Random(9)
    rows = [(i, "\n".join(sentences(rng, 9)), "ab"[i % 2], None) for i in range(30)] + [(30, None, None, None), (31, "", "a", None)]
    clashing = ["name", "dropped", "size", "verdict", "shard", "row", "key", "target", "block", "text_hash", "kept"]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").select("*", F.lit(-1).cast("long").alias("n_chars"), *[F.lit(7).alias(c) for c in clashing])
    for docs in (table, table.limit(0)):
        docs, root = lake(docs)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, root)
            assert out.columns == docs.columns
            found = out.collect()
            assert all(r[c] == 7 for r in found for c in clashing)
            assert bool(found) == bool(docs.count())


def test_the_whole_pipeline(spark, lake):
    rng = random.Random(10)
    text = "\n".join(sentences(rng, 12))
    rows = [(i, "\n".join(sentences(rng, 12)), "a") for i in range(20)] + [(20, text, "a"), (21, text, "a"), (22, "BUY!! NOW!!", "a")]
    _, root = lake(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    out = corpus_pipeline.run(spark, root)
    assert out.columns == ["doc_id", "source", "token_ids", "n_tokens"]
    # One source: one and a half times its words, each document once or twice.
    times = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert set(times) == set(range(21)) and set(times.values()) == {1, 2}
    assert out.where("n_tokens < 100 OR n_tokens <> size(token_ids)").isEmpty()


def test_stored_tables_leave_no_shuffle_files(spark):
    local = os.path.dirname(os.path.dirname(spark.sparkContext._temp_dir))
    shuffled = lambda: set(glob.glob(os.path.join(local, "blockmgr-*", "*", "shuffle_*")))
    before = shuffled()
    assert len(stored(spark.range(1000).repartition(3), "numbers").collect()) == 1000  # no shuffle of its own
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before


def test_stored_tables_send_long_texts_to_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)

    @F.arrow_udf("long")
    def bytes_together(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    largest = stored(texts.select(bytes_together("text").alias("size")), "sizes").agg(F.max("size")).first()[0]
    assert 100_000 <= largest <= 5_000_000
    assert spark.conf.get(setting, None) == before
