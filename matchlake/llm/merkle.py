"""Merkle trees over tables: one digest for a dataset, and a proof for each row.

The rows of a part (all documents of a language, say) are the leaves of its tree, in the
order of their key.  Consecutive nodes are hashed to their parent until one is left, the
part's root; the roots of all parts form one more tree, whose root stands for the table.

A tree is built by window functions.  On every level a node lies on the row of its first
leaf, a fixed number of rows from its siblings, so ``lag`` and ``lead`` by that number find
them.  Windows span blocks of rows, not parts: a part of any size is spread over all tasks,
and the roots of its blocks are the rows of the next, far smaller step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import stored


@dataclass(frozen=True)
class TreeShape:
    """``arity``: nodes that are hashed to one parent.  ``levels``: levels that one step builds,
    in blocks of ``arity ** levels`` rows."""

    arity: int = 2
    levels: int = 8

    @property
    def block(self) -> int:
        return self.arity**self.levels


def digest(*inputs: Column) -> Column:
    """Lower-case hex SHA-256 of the joined inputs."""
    return F.sha2(F.concat(*inputs), 256)


def row_digest(*columns: Column | str) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and the value; ``-`` for NULL.

    The lengths keep values apart, so that no two different rows are written alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 within each ``tree`` in the given order, and ``nodes``, the tree's rows.

    Only the row counts of each tree in each sorted partition are added up across tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "tree-rows")
    part = F.shiftright("at", 33)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("here"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("here").over(of_tree.orderBy("part")) - F.col("here")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("here").over(of_tree).alias("nodes"))
    placed = ordered.withColumn("part", part).join(starts, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block_proofs(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """``nodes`` with ``siblings`` on the levels of one step, and ``top``, the digest above the node's block.

    ``nodes`` has tree, place, nodes and node (the digest).
    """
    rows = Window.partitionBy("tree", "block").orderBy("place")
    out = nodes.withColumn("block", F.floor(F.col("place") / shape.block)).withColumn("level_0", F.col("node"))
    for level in range(shape.levels):
        width = shape.arity**level
        node = F.when(F.col("place") % width == 0, F.col(f"level_{level}"))
        slot = F.floor(F.col("place") / width) % shape.arity
        apart = range(1, shape.arity)
        masked = lambda present, other: F.when(present, other).otherwise("")
        before = [masked(slot >= j, F.lag(f"level_{level}", j * width, "").over(rows)) for j in reversed(apart)]
        after = [masked(slot < shape.arity - j, F.lead(f"level_{level}", j * width, "").over(rows)) for j in apart]
        # A tree that has a single node on this level ends here.
        grows = F.col("nodes") > width
        siblings = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        out = out.withColumn(f"siblings_{level}", F.when(node.isNotNull() & grows, siblings))
        parent = F.when(grows, F.when(slot == 0, digest(node, F.col(f"siblings_{level}.after")))).otherwise(node)
        out = out.withColumn(f"level_{level + 1}", parent)
    # Every row finds its node of a level on the last row before it that holds one.
    above = [F.last(f"siblings_{level}", ignorenulls=True).over(rows).alias(f"siblings_{level}") for level in range(shape.levels)]
    top = F.last(f"level_{shape.levels}", ignorenulls=True).over(rows).alias("top")
    found = out.select(*nodes.columns, "block", *above, top)
    steps = [f"siblings_{level}" for level in range(shape.levels)]
    return found.withColumn("siblings", F.array_compact(F.array(*steps))).drop(*steps)


def _proofs(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """``nodes`` with ``siblings`` on all levels and ``top``, the root of the node's tree."""
    here = _block_proofs(nodes, shape)
    if nodes.where(F.col("nodes") > shape.block).isEmpty():
        return here.drop("block")
    heads = here.where(F.col("place") % shape.block == 0)
    blocks = heads.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / shape.block).alias("nodes"), F.col("top").alias("node"))
    above = _proofs(stored(blocks, "tree-blocks"), shape)
    above = above.select("tree", F.col("place").alias("block"), F.col("siblings").alias("further"), F.col("top").alias("root"))
    joined = here.join(above, ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("siblings", "further").alias("siblings"), F.col("root").alias("top"))


def manifest(rows: DataFrame, part: str, key: str, leaf: str, shape: TreeShape = TreeShape()) -> DataFrame:
    """``rows`` with the root of their part (``subroot``), the ``root`` of all, and their ``siblings``.

    ``leaf`` names the column of the rows' digests.  Leaves ascend by ``key`` and then by
    digest, so repeated keys have a fixed order; fully repeated rows are leaves of their own.
    Parts ascend by their value as UTF-8 bytes.  A NULL part or key comes first.
    ``siblings`` lists for each level, up to the root, the joined digests ``before`` and
    ``after`` the row's own node.  Columns of ``rows`` keep their names, whatever these are;
    an empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    given = rows.select(tree.alias("tree"), F.col(key).alias("order"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    proofs = _proofs(_numbered(given, ["order", "node"]), shape)
    proofs = stored(proofs.select("tree", "row", "siblings", F.col("top").alias("subroot")), "part-proofs")

    parts = proofs.groupBy("tree").agg(F.first("subroot").alias("node"))
    named = parts.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    tops = _proofs(_numbered(named, ["name"]), shape).select(F.col("name").alias("tree"), F.col("siblings").alias("further"), F.col("top").alias("root"))
    full = proofs.join(tops, "tree")
    return full.select("row.*", "subroot", "root", F.concat("siblings", "further").alias("siblings"))


def proof_digest(siblings: Column | str) -> Column:
    """One digest of all ``siblings`` of a row, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf leads to with ``siblings``; it differs from the true root if the row was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, s: digest(s["before"], node, s["after"]))
