"""Corpus jobs over a folder of tables: one function of ``(spark, root)`` for each result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import byte_bpe, line_duplicates, main_text, mixing, near_duplicates, near_vectors, quality, secrets, sharding, token_files, top_products
from matchlake.sources.tables import table_path, work_dir

N_SHARDS = 24
# Id that ends each document in token files.
END_ID = 2


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal bytes and keep equal texts together."""
    whole = F.coalesce("text", F.lit(""))
    docs = _read(spark, root, "documents")
    digest = docs.select("doc_id", (F.octet_length(whole) + 8).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    key = sharding.shard_key(F.col("text_hash"), [F.col("doc_id")])
    shards = sharding.shard_by_bytes(digest, key, F.col("size"), ["doc_id", "text_hash", "size"], n_shards)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokens = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    coded = _read(spark, root, "documents").select("doc_id", byte_bpe.encode_and_decode("text", tokens).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document, and whether it is kept."""
    judged = quality.judge_documents(_read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[F.col("verdict")[c].alias(c) for c in (*quality.FIGURES, "base_failed", "kept", "n_lost_words")])


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    mixed = mixing.mix_sources(_read(spark, root, "documents").select("doc_id", "source", "text"))
    taken: Column = F.col("size") * F.size("placements")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def write_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes every document's token ids to files; place and checksum of each, as read back."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, root, "documents"), path, tokenizer, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group is kept."""
    return near_duplicates.near_duplicates(_read(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of nearly parallel embeddings, whatever their labels."""
    return near_vectors.near_vectors(_read(spark, root, "embeddings"))


def closest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every 50th embedding, in steps of 1/256, with all others."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _read(spark, root, "embeddings").select("vec_id", F.when(finite, steps).alias("numbers"))
    return top_products.top_products(vectors, F.col("vec_id") % 50 == 0)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_read(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and which lines these were."""
    docs = line_duplicates.drop_repeated_lines(_read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "text", F.size("dropped_lines").cast("long").alias("n_dropped"), "dropped_lines")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and their spans as ``kind:start:end``."""
    found = secrets.scan_documents(_read(spark, root, "documents").select("doc_id", "text"))
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG],
        F.sha2(written(of_kind(*secrets.STRONG)), 256).alias("base_sha256"),
        written("found").alias("spans"),
    )
