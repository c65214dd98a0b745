"""From raw documents to token ids: clean, de-duplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; all but the last one
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import byte_bpe, line_duplicates, mixing, near_duplicates, quality
from matchlake.llm.storage import stored
from matchlake.sources.tables import table_path

# Removed documents (two numbers each) up to which their list is sent to every task.
BROADCAST_ROWS = 500_000
# Documents that share 80 percent of their shingles are copies here.  16 sub-keys a side miss
# a pair at 80 percent with a chance of about 2 in 100,000.
NEAR_COPIES = near_duplicates.NearRules(percent=80, sub_keys=16)
# Whole tables hold larger groups of copies than what is left of them.  8 sub-keys of 2 minhashes
# give each a quarter of the table keys; they miss a pair at 80 percent in 6 of 10,000 cases.
FIRST_COPIES = near_duplicates.NearRules(percent=80, sub_keys=8, minhashes=2, orders=3)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with everything but id, source and text in one column, where no name can clash."""
    rest = [docs[c] for c in docs.columns if c != "text"]
    return docs.select("doc_id", *[c for c in ("source",) if c in docs.columns], "text", F.struct(*rest).alias("__rest"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now and its length."""
    now = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return packed.select(*[now.get(c, F.col("__rest")[c]).alias(c) for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes bad lines out of every document and drops documents that fail the quality rules.

    A null, empty or wordless text fails.  Each row is judged alone, so repeated rows share a
    fate.  An empty table stays empty.
    """
    judged = quality.judge_documents(_packed(docs)).where("verdict.kept")
    return _unpacked(judged.withColumn("text", F.col("verdict.clean_text")), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps each line in the first document that has it; drops documents left without a word.

    Documents go by id, null first, and then by text.  Documents that have no repeated line
    stay as they are, with a null or empty text too.  An empty table stays empty.
    """
    cut = line_duplicates.drop_repeated_lines(_packed(docs))
    return _unpacked(cut.where((F.size("dropped_lines") == 0) | F.regexp_like("text", F.lit(mixing.WORD))), docs)


def _identified(docs: DataFrame, *columns: Column) -> DataFrame:
    """``row``, which tells rows of one id apart by their text, ``text`` and other columns."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text", *columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` (row) lists."""
    dropped = stored(dropped.select("row.*").distinct().withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_text"}), "dropped-rows")
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["of_id"]) & (F.xxhash64(docs["text"]) == dropped["of_text"]), "left_anti")


def _lined(docs: DataFrame) -> DataFrame:
    """``row`` and a hash of each line of its text, which take much less room than the text."""
    return _identified(docs).select("row", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("lines"))


def _copies_at_first(docs: DataFrame, gone: DataFrame, originals: DataFrame) -> DataFrame:
    """``row`` of each document that was a near copy of another one before lines were taken out.

    Copies lose the lines they share with the first of them, so what is left no longer looks
    alike.  Only texts all of whose lines are in the original of the same id are compared by it.
    Documents that ``gone`` (row) lists are passed over.
    """
    groups = stored(near_duplicates.near_duplicates(_identified(originals), FIRST_COPIES, key="row"), "first-groups")
    shared = groups.where("NOT kept").select("component_id").distinct()
    members = groups.join(shared, "component_id", "left_semi").select("row", F.col("component_id").alias("group")).distinct()
    before = _lined(originals).join(members, "row").select(F.col("row.doc_id").alias("of_id"), F.col("lines").alias("lines_before"), "group").distinct()
    now = _lined(docs).join(before, F.col("row.doc_id") == F.col("of_id")).where(F.size(F.array_except("lines", "lines_before")) == 0)
    now = stored(now.select("row", "group").join(gone, "row", "left_anti"), "grouped-documents")
    lowest = now.groupBy("group").agg(F.min("row").alias("lowest"))
    return now.join(lowest, "group").where("row <> lowest").select("row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    Documents are compared as they are and as they were in the table ``documents`` of
    ``root``.  Of rows that repeat an id and its text one stays.  Texts without a word are
    copies of nothing.  An empty table stays empty.
    """
    found = stored(near_duplicates.near_duplicates(_identified(docs), NEAR_COPIES, key="row"), "near-groups")
    copies = found.where("NOT kept").select("row")
    first = _copies_at_first(docs, copies, spark.read.parquet(table_path(root, "documents")))
    copies = stored(copies.union(first).distinct(), "near-copies")
    again = found.where("n_shingles > 0 AND kept").groupBy("row").count().where("count > 1").select("row")
    again = stored(again.join(copies, "row", "left_anti"), "repeated-rows")
    kept = _without(docs, copies.union(again))
    if again.isEmpty():
        return kept
    once = _identified(docs, F.struct(*docs.columns).alias("whole")).join(again, "row").groupBy("row").agg(F.first("whole").alias("whole"))
    return kept.unionByName(once.select("whole.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix: documents as often as their source's weight asks for, in shuffled shards.

    A null source is one of its own; documents without a word weigh nothing and repeated rows
    share a fate.  An empty table stays empty.
    """
    return _unpacked(mixing.shuffled_shards(mixing.mix_sources(_packed(docs))), docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its ``token_ids`` and ``n_tokens`` instead of its text.

    A null or empty text has no ids.  Columns of these names are replaced.
    """
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = docs.withColumn("token_ids", byte_bpe.encode_text("text", byte_bpe.sentencepiece_model(tokens)))
    return stored(coded.drop("text"), "token-ids").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("clean_lines", clean_lines),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of ``root``, each one's result written before the next."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
