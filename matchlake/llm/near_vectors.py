"""Near-duplicate vectors by spherical-cap filters from a random product code.

A filter is a direction; a vector lies in its cap if their inner product exceeds a
threshold.  Directions are pairs of code words, one for either half of the coordinates, so
a vector finds all filters it exceeds by combining its best code words of each half
instead of trying every direction.  Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.components import connected_components, lowest_reachable
from matchlake.llm.storage import stored


@dataclass(frozen=True)
class CapRules:
    """``cosine``: least cosine of a link.  ``codes``: independent product codes, each of
    ``code_words`` words for either half, so of their square as many filters.  ``height``:
    inner product with a filter's direction, in standard deviations of a random vector,
    from which a vector lies in the cap.

    A vector of 64 coordinates lies in about 50 filters.  Of the pairs at a cosine of
    0.9 about 99 percent share one, of those at 0.95 more than 99.5 percent.  For shorter
    vectors there are fewer and wider caps, see :func:`fitted`.  ``chunk``:
    members of one filter that are compared in one task; a fuller filter is dealt to several.
    """

    cosine: float = 0.9
    codes: int = 8
    code_words: int = 724
    height: float = 3.95
    chunk: int = 2048
    seed: int = 31


@functools.lru_cache(maxsize=8)
def _codes(length: int, rules: CapRules) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each code a rotation and the words of both halves, as columns of length 1."""
    rng, half, codes = np.random.default_rng(rules.seed), length // 2, []
    for _ in range(rules.codes):
        rotation = np.linalg.qr(rng.standard_normal((length, length)))[0]
        words = [rng.standard_normal((n, rules.code_words)) for n in (half, length - half)]
        codes.append((rotation, *[w / np.maximum(np.linalg.norm(w, axis=0), 1e-300) for w in words]))
    return codes


# Coordinates from which the rules hold as they are, filters that a vector lies in, and the
# share of linked pairs that must share one.
LONG, MEMBERSHIPS, RECALL = 64, 50, 0.99


@functools.lru_cache(maxsize=64)
def fitted(length: int, rules: CapRules) -> CapRules:
    """``rules`` for vectors of fewer than ``LONG`` coordinates.

    In few coordinates caps as narrow as those of long vectors rarely hold both vectors of a
    pair.  Code words are halved, and the caps widened so that a vector lies in as many of
    them as before, until made-up pairs at the least cosine share one often enough.
    """
    if length >= LONG or length < 2:
        return rules
    rng = np.random.default_rng(rules.seed)
    one, other = rng.standard_normal((2, 400, length))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    pairs = [one, rules.cosine * one + np.sqrt(1 - rules.cosine**2) * other]
    # A few coordinates have few directions that are apart.
    words = min(rules.code_words, 1 << length)
    while True:
        narrow = replace(rules, code_words=words)
        rotation, words_a, words_b = _codes(length, narrow)[0]
        turned = one[:16] @ rotation
        products = ((turned[:, : length // 2] @ words_a)[:, :, None] + (turned[:, length // 2 :] @ words_b)[:, None]).reshape(-1)
        rank = min(len(products) - 1, MEMBERSHIPS * 16 // rules.codes)
        narrow = replace(narrow, height=float(-np.partition(-products, rank)[rank] / np.sqrt(2 / length)))
        shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(*[caps(side, narrow) for side in pairs], strict=True)]
        if np.mean(shared) >= RECALL or words <= 4:
            return narrow
        words //= 2


def caps(units: np.ndarray, rules: CapRules) -> list[np.ndarray]:
    """The filters of each vector of length 1 (rows of ``units``)."""
    length = units.shape[1]
    found: list[list[np.ndarray]] = [[] for _ in units]
    for code, (rotation, words_a, words_b) in enumerate(_codes(length, rules)):
        turned = units @ rotation
        first, second = turned[:, : length // 2] @ words_a, turned[:, length // 2 :] @ words_b
        best_a, best_b = first.max(axis=1), second.max(axis=1)
        # In few coordinates no direction is that far out; a vector then takes its best filter.
        least = np.minimum(rules.height * np.sqrt(2 / length), best_a + best_b)
        for own, a, b, bound, top_a, top_b in zip(found, first, second, least, best_a, best_b, strict=True):
            i, j = np.flatnonzero(a + top_b >= bound), np.flatnonzero(b + top_a >= bound)
            x, y = np.nonzero(a[i, None] + b[j] >= bound)
            own.append((code * rules.code_words + i[x]) * rules.code_words + j[y])
    return [np.concatenate(own) for own in found]


MEMBER = pa.schema({"cap": pa.int64(), "vector_id": pa.int64()})
LINK = pa.schema({"a": pa.int64(), "b": pa.int64()})


def _units(data: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    rows = np.frombuffer(b"".join(data), kind).reshape(len(data), -1).astype("f8")
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(groups: np.ndarray, ids: np.ndarray, data: list[bytes], kind: str, cosine: float) -> pa.RecordBatch:
    """Linked pairs within runs of equal ``groups``; a group's vectors have one length."""
    alone = np.ones(len(groups), bool)
    same = groups[1:] == groups[:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    busy = np.flatnonzero(~alone)
    pairs = [np.zeros((0, 2), np.int64)]
    for length in {len(data[i]) for i in busy}:
        at = np.array([i for i in busy if len(data[i]) == length])
        units, of, own = _units([data[i] for i in at], kind), groups[at], ids[at]
        for apart in range(1, len(at)):
            left = np.flatnonzero(of[apart:] == of[:-apart])
            if not len(left):
                break
            near = left[np.einsum("ij,ij->i", units[left], units[left + apart]) >= cosine]
            pairs.append(np.sort(np.column_stack([own[near], own[near + apart]]), axis=1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=LINK)


def near_vectors(table: DataFrame, rules: CapRules = CapRules(), key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``n_links`` counts the other vectors of a cosine of at least ``rules.cosine``,
    ``component_id`` is the smallest key that links lead to, the vector's own included.
    Vectors that are null or zero or hold a null or non-finite number link with nothing
    and are kept, and so do vectors of different lengths with each other.
    """
    kind = "<f4" if table.schema[vector].dataType.elementType.typeName() == "float" else "<f8"

    @F.arrow_udf("binary")
    def valid(vectors: pa.Array) -> pa.Array:
        rows = (np.array([np.nan if x is None else x for x in v or ()], kind) for v in vectors.to_pylist())
        return pa.array([row.tobytes() if np.isfinite(row).all() and row.any() else None for row in rows], pa.binary())

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data = batch["vector_id"].to_numpy(), batch["data"].to_pylist()
            for length in {len(d) for d in data}:
                at = [i for i, d in enumerate(data) if len(d) == length]
                for some in (at[i : i + 512] for i in range(0, len(at), 512)):
                    found = caps(_units([data[i] for i in some], kind), fitted(length // np.dtype(kind).itemsize, rules))
                    times = [len(f) for f in found]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.repeat(ids[some], times))], schema=MEMBER)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch waits for the next one."""
        waiting = None
        for batch in batches:
            rows = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
            groups = rows["group"].to_numpy()
            end = int(np.searchsorted(groups, groups[-1]))
            waiting = rows.slice(end)
            yield _links(groups[:end], rows["vector_id"].to_numpy()[:end], rows["data"].slice(0, end).to_pylist(), kind, rules.cosine)
        if waiting:
            yield _links(waiting["group"].to_numpy(), waiting["vector_id"].to_numpy(), waiting["data"].to_pylist(), kind, rules.cosine)

    rows = stored(table.select(table[key].alias("key"), valid(table[vector]).alias("data")).withColumn("vector_id", F.xxhash64("data")), "vectors")
    distinct = rows.where("data IS NOT NULL").groupBy("vector_id").agg(F.first("data").alias("data"), F.min("key").alias("lowest"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    dealt = stored(distinct.select("vector_id", "data").repartition("vector_id").mapInArrow(members, from_arrow_schema(MEMBER)), "caps")

    # Filters with more than a chunk of members; each pair of their chunks is a group.
    full = stored(dealt.groupBy("cap").count().where(F.col("count") > rules.chunk).select(F.col("cap").alias("full"), F.ceil(F.col("count") / rules.chunk).alias("chunks")), "full-caps")
    chunked = dealt.join(full, dealt["cap"] == full["full"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("vector_id"), F.col("chunks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda other: F.xxhash64("cap", F.least(own, other), F.greatest(own, other)))
    met = chunked.select(F.explode(meets).alias("group"), "vector_id").join(distinct.select("vector_id", "data"), "vector_id")
    grouped = met.repartition("group").sortWithinPartitions("group")
    linked = stored(grouped.mapInArrow(links, from_arrow_schema(LINK)).distinct(), "vector-links")

    both = linked.union(linked.select("b", "a"))
    others = both.join(distinct.select("vector_id", "copies"), F.col("b") == F.col("vector_id")).groupBy("a").agg(F.sum("copies").alias("others"))
    reached = lowest_reachable(distinct.select(F.col("vector_id").alias("node"), "lowest"), connected_components(linked))
    groups = distinct.select("vector_id", "copies").join(reached, F.col("vector_id") == F.col("node")).join(others, F.col("vector_id") == F.col("a"), "left")
    counted = groups.select("node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.join(counted, rows["data"].isNotNull() & (rows["vector_id"] == counted["node"]), "left")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
