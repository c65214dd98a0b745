"""Finding secrets in texts by linking the parts of multipart credentials.

Labelled passwords, access identifiers and long hexadecimal strings are reported wherever
they stand.  A bare 40-character secret or an endpoint means nothing by itself: it is
reported only if the parts that complete it lie within ``scope`` characters, an access
identifier for the secret, identifier and secret for the endpoint.  Parts are joined by
their intervals with range frames over the positions of a document, so the work grows with
the number of parts and not with their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """``pattern``: what a part looks like; ``value``: its group that needs ``least`` characters; ``strong``: reported by itself."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    strong: bool = False


# Order of kinds among parts that start at the same place.
PARTS = (
    Part("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8, True),
    Part("access", r"AKIA[A-Z0-9]{12,}", strong=True),
    Part("hex", r"[0-9a-f]{32,}", strong=True),
    Part("bare", r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Part("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?"),
)
STRONG = [part.kind for part in PARTS if part.strong]


def _matches(text: Column, rank: int, part: Part) -> Column:
    """Every match of a part: its rank and number, the text before it since the last match, and its length."""
    pattern = F.lit(part.pattern)
    before = F.split(text, part.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(part.value)) if part.value else whole
    found = F.transform(
        F.arrays_zip(F.slice(before, 1, F.size(whole)).alias("before"), whole.alias("whole"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(rank).alias("rank"),
            i.alias("number"),
            F.length(m["before"]).cast("long").alias("gap"),
            F.length(m["whole"]).cast("long").alias("size"),
            (F.length(m["value"]) >= part.least).alias("holds"),
        ),
    )
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast("array<struct<rank:int,number:int,gap:bigint,size:bigint,holds:boolean>>"))


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """Reported spans: ``key``, ``text_hash``, ``kind``, ``rank``, ``start`` and ``end`` (code points, end exclusive).

    Texts that are null or have no part give no rows; rows of equal key and text give
    each span once.
    """
    parts = F.explode(F.concat(*[_matches(docs[text], rank, part) for rank, part in enumerate(PARTS)]))
    found = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("text_hash"), parts.alias("part")).select("key", "text_hash", "part.*").distinct()

    in_document = Window.partitionBy("key", "text_hash")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("key", "text_hash", "rank").orderBy("number"))
    placed = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("holds")

    kind = F.element_at(F.array(*[F.lit(part.kind) for part in PARTS]), F.col("rank") + 1)
    nearby = in_document.orderBy("start").rangeBetween(-scope, scope)
    before = in_document.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    strong = F.col("kind").isin(STRONG)
    near = lambda *kinds: F.max(F.col("kind").isin(*kinds)).over(nearby)
    linked = placed.withColumn("kind", kind).withColumns(
        {
            "covered": F.coalesce(F.max(F.when(strong, F.col("end"))).over(before) > F.col("start"), F.lit(False)),
            "identifier": near("access"),
            "secret": near("assign", "hex", "bare"),
        }
    )
    completed = ~F.col("covered") & F.col("identifier") & ((F.col("kind") == "bare") | F.col("secret"))
    return linked.where(strong | completed).select("key", "text_hash", "kind", "rank", "start", "end")


def scan_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """``key`` and ``found`` of every document: its reported spans in order, as structs of start, rank, kind and end."""
    spans = find_spans(docs, key, text, scope).groupBy("key", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found"))
    every = docs.select(docs[key].alias("own_key"), F.xxhash64(docs[text]).alias("own_hash"))
    joined = every.join(spans, every["own_key"].eqNullSafe(spans["key"]) & (every["own_hash"] == spans["text_hash"]), "left")
    nothing = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return joined.select(F.col("own_key").alias(key), F.coalesce("found", nothing).alias("found"))
