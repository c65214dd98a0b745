"""Mixing sources to target weights, in exact quotas of document blocks per output shard.

The documents of each source are dealt into blocks.  A source's target is met by whole
passes over its blocks and a part of one more pass.  A splitting tree then halves the
shards again and again, drawing from a multivariate hypergeometric distribution how many
of each source's blocks go to either half, until each shard has its quota of every
source.  Shards take disjoint runs of a source's permuted blocks and shuffle them locally.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Blocks into which each source is dealt; a source's target is met to about a block.
BLOCKS = 1024
# Placed blocks up to which their table (under 100 bytes a row) is sent to every task.
BROADCAST_BLOCKS = 200_000


@dataclass(frozen=True)
class MixPlan:
    """Weights go to the sources in code point order, null last, and repeat.

    ``share``: words of the mix as a multiple of all words.  ``most``: how often a
    source may be repeated at most.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    n_shards: int = 16
    seed: int = 17


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[int], plan: MixPlan) -> list[float]:
    """Each source's words in the mix; what a source can't take goes to the others by weight."""
    weights = [plan.weights[i % len(plan.weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, free = plan.share * sum(sizes), {i for i, size in enumerate(sizes) if size}
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= plan.most * sizes[i]}
        for i in full or free:
            targets[i] = plan.most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def shard_quotas(blocks: list[int], n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source's blocks each shard gets: a row for each shard."""
    if n_shards == 1:
        return np.array([blocks], dtype=np.int64)
    half = n_shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, sum(blocks) * half // n_shards, method="marginals")
    return np.vstack([shard_quotas(drawn.tolist(), half, rng), shard_quotas((np.array(blocks) - drawn).tolist(), n_shards - half, rng)])


def _table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table of values that the driver has worked out."""
    return df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


# Blocks of a source in the order of its permutation: all of them ``passes`` times, and of one
# more pass each block that still fits the words that are left to take.
_DRAW = """
concat(
  flatten(transform(filter(sequence(0, passes), p -> p > 0), p -> transform(blocks, b -> struct(b.block AS block, p AS pass)))),
  aggregate(
    blocks,
    struct(target - passes * source_size AS left, array_remove(array(struct(0 AS block, 0 AS pass)), struct(0 AS block, 0 AS pass)) AS taken),
    (so_far, b) -> if(
      b.words > 0 AND b.words <= so_far.left,
      struct(so_far.left - b.words AS left, concat(so_far.taken, array(struct(b.block AS block, passes + 1 AS pass))) AS taken),
      so_far
    )
  ).taken
)
"""


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan(), key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``placements`` to every document.

    ``placements`` lists where the mix takes the document: structs of the output
    shard and the place in its shuffled order; it is empty for a document left out.
    ``size`` is the number of words, ``source_size`` that of the document's source and
    ``target`` the words that the source shall have in the mix.  Existing columns of
    these names are replaced.  Equal rows share a fate.  The driver holds a row for
    each source.  An empty table gives no rows.
    """
    block = F.pmod(F.xxhash64(key, text, F.lit(plan.seed)), F.lit(BLOCKS)).cast("int")
    sized = docs.withColumns({"size": word_count(docs[text]), "__source": docs[source], "__block": block}).drop("source_size", "target", "placements")
    blocks = stored(sized.groupBy("__source", "__block").agg(F.sum("size").alias("words")), "mix-blocks")

    sizes = {r[0]: r[1] for r in blocks.groupBy("__source").agg(F.sum("words")).collect()}
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    targets = source_targets([sizes[s] for s in names], plan)
    passes = [int(t / sizes[s] + 1e-9) if sizes[s] else 0 for s, t in zip(names, targets, strict=True)]
    goals = [{"name": s, "source_size": sizes[s], "target": t, "passes": p} for s, t, p in zip(names, targets, passes, strict=True)]
    goals = _table(docs, goals, "name:string,source_size:bigint,target:double,passes:int")

    permuted = F.sort_array(F.collect_list(F.struct(F.xxhash64("__source", "__block", F.lit(plan.seed)).alias("order"), F.col("__block").alias("block"), "words")))
    by_source = blocks.groupBy("__source").agg(permuted.alias("blocks")).join(goals, F.col("__source").eqNullSafe(F.col("name")))
    drawn = stored(by_source.select("name", "source_size", "target", F.expr(_DRAW).alias("drawn")), "mix-draws")

    counts = {r[0]: r[1] for r in drawn.select("name", F.size("drawn")).collect()}
    quotas = shard_quotas([counts[s] for s in names], plan.n_shards, np.random.default_rng(plan.seed)) if names else np.zeros((1, 0))
    runs = _table(docs, [{"of": s, "ends": e} for s, e in zip(names, np.cumsum(quotas, axis=0).T.tolist(), strict=True)], "of:string,ends:array<int>")
    dealt = drawn.join(runs, F.col("name").eqNullSafe(F.col("of"))).select("name", "ends", F.posexplode("drawn").alias("at", "draw"))
    shard = F.size(F.filter("ends", lambda end: end <= F.col("at")))
    placed = dealt.groupBy("name", F.col("draw.block").alias("block")).agg(F.collect_list(F.struct(shard.alias("shard"), "draw.pass")).alias("draws"))

    of_source = drawn.select(F.col("name").alias("__name"), "source_size", "target")
    every = sized.join(of_source, sized["__source"].eqNullSafe(of_source["__name"]), "left").drop("__name")
    placed = placed.select(*[F.col(c).alias(f"__{c}") for c in ("name", "draws")], F.col("block").alias("__in_block"))
    placed = F.broadcast(placed) if sum(counts.values()) <= BROADCAST_BLOCKS else placed
    mixed = every.join(placed, every["__source"].eqNullSafe(placed["__name"]) & (every["__block"] == placed["__in_block"]), "left")
    place = F.transform("__draws", lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64(F.col(key), F.col(text), d["pass"], F.lit(plan.seed)).alias("place")))
    nowhere = F.array().cast("array<struct<shard:int,place:bigint>>")
    return mixed.withColumn("placements", F.coalesce(place, nowhere)).drop("__source", "__block", "__name", "__in_block", "__draws")


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its ``shard`` and ``place``."""
    return mixed.withColumn("__at", F.explode("placements")).withColumns({"shard": F.col("__at.shard"), "place": F.col("__at.place")}).drop("__at", "placements")


def shuffled_shards(mixed: DataFrame) -> DataFrame:
    """The mix in shards, each in its shuffled order; large shards are dealt to several tasks."""
    return mixed_rows(mixed).repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
