"""Exact search for the vectors with the highest inner products, by a table of pivot distances.

All vectors are lifted to one sphere by one more coordinate, where a higher inner product
is a smaller distance.  The distances of every vector to some pivots are stored once.  By
the triangle inequality each pivot gives a lower bound for the distance between a query and
a vector; the largest of them counts.  Vectors are then compared in the order of their
bounds, until the next bound is above the distance of the last match wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.storage import stored

# Numbers of this size and up would let an inner product of 100 coordinates pass the range of a long.
LIMIT = 1 << 28


@dataclass(frozen=True)
class SearchRules:
    """``best``: matches of each query.  ``pivots`` are picked, far apart, from a ``sample`` of
    different vectors; both only steer how much is compared, never what is found.

    ``least`` and ``most``: vectors that one task holds at a time; between these, the table
    is dealt to as many tasks as a shuffle has partitions.
    """

    best: int = 5
    pivots: int = 32
    sample: int = 1024
    least: int = 2048
    most: int = 131_072


VECTOR = pa.schema({"vector_id": pa.int64(), "data": pa.binary(), "distances": pa.binary(), "nearest": pa.int32()})
TRIP = pa.schema({"chunk": pa.int32(), "is_query": pa.bool_(), "vector_id": pa.int64(), "data": pa.binary(), "distances": pa.binary()})
MATCH = pa.schema({"query_id": pa.int64(), "match_id": pa.int64(), "score": pa.int64()})


class Lifted:
    """Distances between vectors of whole numbers after lifting them to a sphere of a given radius."""

    def __init__(self, pivots: np.ndarray, radius: float) -> None:
        self.pivots, self.radius = pivots.astype("f8"), radius
        self.height = self._height(self.pivots)
        # Distances are kept in single precision; bounds are lowered by what that may lose.
        self.slack = 1e-5 * radius

    def _height(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius**2 - (rows**2).sum(axis=1), 0))

    def of_vectors(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype("f8")
        products = rows @ self.pivots.T + np.outer(self._height(rows), self.height)
        return np.sqrt(np.maximum(2 * (self.radius**2 - products), 0)).astype("f4")

    def of_queries(self, rows: np.ndarray) -> np.ndarray:
        """A query has no height, so its distance to a vector depends on their inner product alone."""
        rows = rows.astype("f8")
        return self.of_scores(rows, rows @ self.pivots.T).astype("f4")

    def of_scores(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((rows.astype("f8") ** 2).sum(axis=-1)[..., None] + self.radius**2 - 2 * scores, 0))


def far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """The places of up to ``count`` rows, each the farthest from those picked before it."""
    rows = rows.astype("f8")
    picked, gap = [], np.full(len(rows), np.inf)
    for _ in range(min(count, len(rows))):
        picked.append(int(gap.argmax()) if picked else int((rows**2).sum(axis=1).argmax()))
        gap = np.minimum(gap, ((rows - rows[picked[-1]]) ** 2).sum(axis=1))
        if not gap.any():
            break
    return np.array(picked)


def nearest(query_id: int, query: np.ndarray, from_pivots: np.ndarray, ids: np.ndarray, rows: np.ndarray, table: np.ndarray, lifted: Lifted, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``best`` rows for one query, other than those of its own id."""
    bounds = np.abs(table - from_pivots).max(axis=1) - lifted.slack
    order = np.argsort(bounds)
    found, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 64
    while at < len(order):
        if len(scores) >= best and bounds[order[at]] > lifted.of_scores(query, scores[best - 1 : best])[0]:
            break
        some = order[at : at + step]
        some = some[ids[some] != query_id]
        found, scores = np.concatenate([found, ids[some]]), np.concatenate([scores, rows[some] @ query])
        kept = np.lexsort((found, -scores))[:best]
        found, scores, at, step = found[kept], scores[kept], at + step, step * 2
    return found, scores


def top_products(vectors: DataFrame, is_query: Column, rules: SearchRules = SearchRules(), key: str = "vec_id", vector: str = "numbers") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the best matches of every query.

    ``vector`` holds whole numbers; ``score`` is the exact inner product.  Equal scores are
    ordered by the smaller key.  Vectors take no part if they or their key are NULL, or if
    they hold a NULL or a number of 2^28 or more, up or down, whose products wouldn't fit a
    long.  Shorter vectors count as filled up with zeros.  Rows that repeat a key and its
    vector count once; a key with several vectors has the best matches of all of them, and
    no row of a query's own key is its match.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    numbers = F.col(vector).cast("array<long>")
    valid = F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(numbers, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    rows = stored(vectors.where(valid).select(F.col(key).cast("long").alias("vector_id"), numbers.alias("numbers"), is_query.alias("asks")).distinct(), "numbers")
    square = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, width, radius = rows.agg(F.count("*"), F.greatest(F.lit(1), F.max(F.size("numbers"))), F.sqrt(F.max(square))).first()
    if not count:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")

    def filled(lists: pa.Array) -> np.ndarray:
        out = np.zeros((len(lists), width), np.int64)
        sizes = lists.value_lengths().to_numpy()
        out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        return out

    owners = F.when(F.min("vector_id") == F.max("vector_id"), F.min("vector_id")).alias("owner")
    sample = rows.groupBy("numbers").agg(owners).orderBy(F.xxhash64("numbers")).limit(rules.sample).toArrow()
    candidates = filled(sample["numbers"].combine_chunks())
    picked = far_apart(candidates, rules.pivots)
    lifted, owner = Lifted(candidates[picked], radius), [sample["owner"][i].as_py() for i in picked]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = filled(batch["numbers"])
            table = lifted.of_vectors(data)
            columns = [batch["vector_id"], pa.array([r.tobytes() for r in data]), pa.array([r.tobytes() for r in table]), pa.array(table.argmin(axis=1), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, schema=VECTOR)

    # Vectors around the same pivot lie together, so that a whole chunk can be out of a query's reach.
    chunks = max(-(-count // rules.most), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // rules.least)))
    table = rows.select("vector_id", "numbers").mapInArrow(measure, from_arrow_schema(VECTOR))
    table = stored(table.repartitionByRange(chunks, "nearest", "distances", "vector_id").withColumn("chunk", F.spark_partition_id()), "pivot-table")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = np.frombuffer(b"".join(batch["distances"].to_pylist()), "f4").reshape(batch.num_rows, -1)
            for chunk in np.unique(batch["chunk"]):
                of_chunk = distances[batch["chunk"].to_numpy() == chunk]
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "low": [of_chunk.min(axis=0).tolist()], "high": [of_chunk.max(axis=0).tolist()]})

    pivots = range(len(lifted.pivots))
    ends = table.select("chunk", "distances").mapInArrow(spans, "chunk int, low array<double>, high array<double>")
    # One row for each chunk, of which a table has at most one in ``most`` vectors or one for each partition.
    reach = ends.groupBy("chunk").agg(F.array(*[F.min(F.col("low")[i]) for i in pivots]).alias("low"), F.array(*[F.max(F.col("high")[i]) for i in pivots]).alias("high")).collect()
    numbers_of, low, high = (np.array([r[c] for r in reach]) for c in ("chunk", "low", "high"))

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query goes to the chunks that may hold one of its matches.

        Pivots are vectors of the table, so nothing is a match beyond the distance of the
        ``best``-th of them.  Those that only the query's own key has don't count.
        """
        for batch in batches:
            data = filled(batch["numbers"])
            distances = lifted.of_queries(data)
            for query_id, query, own in zip(batch["vector_id"].to_pylist(), data, distances, strict=True):
                others = np.sort([d for d, o in zip(own, owner, strict=True) if o != query_id])
                farthest = others[rules.best - 1] if len(others) >= rules.best else np.inf
                bound = np.maximum(low - own, own - high).max(axis=1)
                to = numbers_of[bound <= farthest + 2 * lifted.slack]
                n = len(to)
                columns = [to, [True] * n, [query_id] * n, [query.tobytes()] * n, [own.tobytes()] * n]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TRIP.types, strict=True)], schema=TRIP)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: the vectors of a chunk, then its queries."""
        chunk, held, ready = None, [], None
        for batch in batches:
            group = batch["chunk"].to_numpy().astype(np.int64) * 2 + batch["is_query"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                ids = batch["vector_id"].to_numpy()[start:end]
                data = np.frombuffer(b"".join(batch["data"].slice(start, end - start).to_pylist()), np.int64).reshape(len(ids), -1)
                distances = np.frombuffer(b"".join(batch["distances"].slice(start, end - start).to_pylist()), "f4").reshape(len(ids), -1)
                if group[start] // 2 != chunk:
                    chunk, held = group[start] // 2, []
                if group[start] % 2 == 0:
                    held.append((ids, data, distances))
                    ready = None
                    continue
                ready = ready or [np.concatenate(part) for part in zip(*held, strict=True)]
                matches = [nearest(i, q, d, *ready, lifted, rules.best) for i, q, d in zip(ids, data, distances, strict=True)]
                columns = [np.repeat(ids, [len(found) for found, _ in matches]), *map(np.concatenate, zip(*matches, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=MATCH)

    queries = rows.where("asks").select("vector_id", "numbers").mapInArrow(travel, from_arrow_schema(TRIP))
    met = table.select("chunk", F.lit(False).alias("is_query"), "vector_id", "data", "distances").union(queries)
    matches = met.repartition(chunks, "chunk").sortWithinPartitions("chunk", "is_query").mapInArrow(search, from_arrow_schema(MATCH)).distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id"))
    return matches.withColumn("rank", place).where(F.col("rank") <= rules.best).select("query_id", "rank", F.col("match_id").alias(key), "score")
