"""Merkle manifests against trees built by hand."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from matchlake.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after its own node on every level."""
    siblings, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for run in runs:
            for j, (_, under) in enumerate(run):
                for i in under:
                    siblings[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
        nodes = [(sha(*[d for d, _ in run]), [i for _, under in run for i in under]) for run in runs]
    return nodes[0][0], siblings


def test_manifest_equals_a_tree_built_by_hand(spark):
    parts = ["b"] * 21 + ["a"] * 9 + ["é"] + [None] * 2 + [""] * 5
    rows = [(i * 7 % 40, part, "x", 1) for i, part in enumerate(parts)] + [(3, "b", "again", 1)] * 2 + [(None, "a", "no key", 1)]
    table = spark.createDataFrame(rows, "id int, part string, subroot string, place int").withColumn("leaf", merkle.row_digest("id", "part", "subroot"))
    for shape in (merkle.TreeShape(2, 2), merkle.TreeShape(3, 1), merkle.TreeShape()):
        by_part = {}
        for r in table.collect():
            by_part.setdefault(r.part, []).append(r)
        names = sorted(by_part, key=lambda p: (p is not None, (p or "").encode()))
        ordered = {n: sorted(by_part[n], key=lambda r: (r.id is not None, r.id or 0, r.leaf)) for n in names}
        trees = {n: tree([r.leaf for r in ordered[n]], shape.arity) for n in names}
        root, above = tree([trees[n][0] for n in names], shape.arity)
        want = [(r.leaf, trees[n][0], root, s + top) for n, top in zip(names, above, strict=True) for r, s in zip(ordered[n], trees[n][1], strict=True)]

        proven = merkle.manifest(table.drop("subroot"), "part", "id", "leaf", shape)
        got = [(r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in proven.collect()]
        assert sorted(got) == sorted(want)
        folded = proven.select(merkle.folded_root("leaf", "siblings").alias("now"), merkle.folded_root(F.sha2("leaf", 256), "siblings").alias("changed"), "root").collect()
        assert all(r.now == r.root != r.changed for r in folded)


def test_a_leaf_tells_values_apart(spark):
    row = spark.sql("SELECT 'é' AS a, CAST(NULL AS STRING) AS b, 12 AS c").select(merkle.row_digest("a", "b", "c")).first()
    assert row[0] == sha("2:é", "-", "2:12")


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "a", "leaf")], "id int, part string, leaf string")
    only = merkle.manifest(table, "part", "id", "leaf").withColumn("proof", merkle.proof_digest("siblings")).first()
    assert (only.subroot, only.root, only.siblings, only.proof) == ("leaf", "leaf", [], sha())
    assert merkle.manifest(table.limit(0), "part", "id", "leaf").count() == 0
