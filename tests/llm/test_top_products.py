"""Exact vector search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import top_products


def brute_force(rows: list[tuple[int, list[int]]], best: int) -> list[tuple]:
    want = []
    for query in sorted({i for i, _ in rows if i % 5 == 0}):
        found = {(-sum(a * b for a, b in zip(q, v)), i) for own, q in rows if own == query for i, v in rows if i != query}
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:best], 1)]
    return want


def test_matches_equal_all_products(spark):
    rng = np.random.default_rng(5)
    middles = rng.integers(-300, 300, (6, 8))
    rows = [(i, (middles[i % 6] * rng.choice([1, 2]) + rng.integers(-9, 9, 8)).tolist()) for i in range(150)]
    rows += [(200 + i, rows[10][1]) for i in range(40)] + [rows[5]] * 3 + [(10, rows[3][1]), (300, [0] * 8), (301, [7]), (305, [])]
    odd = [(400, None), (405, [1, None]), (None, [1] * 8), (410, [1 << 40] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, numbers array<long>, score int")
    for rules in (top_products.SearchRules(), top_products.SearchRules(best=3, pivots=12, least=16), top_products.SearchRules(pivots=2, most=50)):
        got = top_products.top_products(table, F.col("vec_id") % 5 == 0, rules)
        assert got.columns == ["query_id", "rank", "vec_id", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force(rows, rules.best)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(5, [1, 2]), (6, [3, 4])], "vec_id long, numbers array<int>")
    assert [tuple(r) for r in top_products.top_products(table, F.col("vec_id") == 5).collect()] == [(5, 1, 6, 11)]
    assert top_products.top_products(table.limit(0), F.col("vec_id") == 5).count() == 0


def test_comparing_stops_at_the_bounds():
    rng = np.random.default_rng(6)
    rows = np.concatenate([rng.integers(-5, 5, (500, 8)) + m for m in (1000, 0, -1000)])
    lifted = top_products.Lifted(rows[::150], float(np.sqrt((rows**2).sum(axis=1).max())))

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                Counted.read += len(at)
            return np.asarray(self)[at]

    ids, query = np.arange(len(rows)), rows[3]
    found, scores = top_products.nearest(3, query, lifted.of_queries(rows[3:4])[0], ids, rows.view(Counted), lifted.of_vectors(rows), lifted, 5)
    products = rows @ query
    want = sorted((-products[i], i) for i in ids if i != 3)[:5]
    assert [(-s, i) for i, s in zip(found, scores, strict=True)] == want
    assert Counted.read <= 700
