"""Cutting a corpus into ordered shards of near equal bytes by histogram sort.

Rows are ordered by a 64-bit key.  The cuts between shards are found by counting, not by
sampling: each round counts the exact bytes and rows below 256 candidate boundaries in
every interval that still holds a cut, and keeps the candidate or narrows the interval.
Once every cut is within tolerance, the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import stored

# Bits of the key by which a round narrows an interval, and bits kept for order within equal groups.
ROUND_BITS = 8
TIE_BITS = 24


@dataclass(frozen=True)
class Cut:
    """A boundary: the first key above it, and the bytes and rows below it."""

    key: int
    size: int
    rows: int


def shard_key(group: Column, ties: list[Column]) -> Column:
    """A key under which rows of equal ``group`` lie together, ordered by ``ties``.

    The upper bits come from the group, the lower ones from the ties, so that a group
    is cut only where it alone exceeds the tolerance.
    """
    low = (1 << TIE_BITS) - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(*ties).bitwiseAND(F.lit(low)))


def find_cuts(keys: DataFrame, n_parts: int, tolerance: float) -> list[Cut]:
    """The cuts before parts 1, 2, ... of ``keys`` (columns key and size).

    A cut is off by at most ``tolerance`` of a part's bytes, or lies beside the one
    key that is too heavy for that.  At most 256 counts an open cut reach the driver.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    goals = {part: total * part / n_parts for part in range(1, n_parts)}
    allowed = tolerance * total / n_parts
    start = Cut(-(1 << 63), 0, 0)
    found: dict[int, Cut] = {}
    # Intervals that hold a cut, by their key's upper bits, with what lies below each.
    intervals = {None: start}
    inside = {part: None for part in goals}
    for bits in range(ROUND_BITS, 65, ROUND_BITS):
        if not inside:
            break
        within = keys if None in intervals else keys.where(F.shiftright("key", 64 - bits + ROUND_BITS).isin([*intervals]))
        counts = within.groupBy(F.shiftright("key", 64 - bits).alias("upper")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        edges: dict[int | None, list[Cut]] = {}
        for upper, size, rows in sorted(counts.collect()):
            above = None if None in intervals else upper >> ROUND_BITS
            known = edges.setdefault(above, [])
            if not known:
                known.append(Cut(upper << (64 - bits), intervals[above].size, intervals[above].rows))
            known[-1] = Cut(upper << (64 - bits), known[-1].size, known[-1].rows)
            known.append(Cut(upper + 1 << (64 - bits), known[-1].size + size, known[-1].rows + rows))
        narrower: dict[int | None, Cut] = {}
        for part, above in [*inside.items()]:
            known = edges[above]
            at = min(max(bisect_right([c.size for c in known], goals[part]), 1), len(known) - 1)
            below, over = known[at - 1], known[at]
            nearest = min(below, over, key=lambda c: abs(c.size - goals[part]))
            if abs(nearest.size - goals[part]) <= allowed or bits == 64:
                found[part] = nearest
                del inside[part]
            else:
                inside[part] = below.key >> (64 - bits)
                narrower[inside[part]] = below
        intervals = narrower
    return [found[part] for part in sorted(found)]


def shard_by_bytes(
    docs: DataFrame, key: Column, size: Column, ties: list[str], n_shards: int, tolerance: float = 0.01, task_bytes: int = 256 << 20
) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards follow the order of ``key``; their sizes differ from each other by about
    ``tolerance``, or by one row where rows are larger than that.  A shard of more than
    ``task_bytes`` is dealt to several tasks; its slots still have no gaps.  Rows that
    agree in the key are ordered by ``ties``.  Existing columns named ``shard`` or
    ``slot`` are replaced.  An empty table gives no rows.
    """
    keys = stored(docs.select(key.alias("key"), size.cast("long").alias("size")), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tasks = max(1, -(-total // (n_shards * task_bytes)))
    cuts = find_cuts(keys, n_shards * tasks, tolerance) if total else []
    first_keys = np.array([c.key for c in cuts if c.key < 1 << 63], dtype=np.int64)
    rows_below = np.array([0, *(c.rows for c in cuts)], dtype=np.int64)

    @F.arrow_udf("struct<part:int,shard:int,first_slot:long>")
    def place(values: pa.Array) -> pa.Array:
        part = np.searchsorted(first_keys, values.to_numpy(zero_copy_only=False), side="right")
        shard = part // tasks
        first = rows_below[part] - rows_below[shard * tasks]
        return pa.StructArray.from_arrays([pa.array(part, pa.int32()), pa.array(shard, pa.int32()), pa.array(first)], ["part", "shard", "first_slot"])

    placed = docs.select(*[docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")], key.alias("__key")).withColumn("__at", place("__key"))
    dealt = placed.withColumn("__part", F.col("__at.part")).repartitionById(n_shards * tasks, F.col("__part"))
    order = Window.partitionBy("__part").orderBy("__key", *ties)
    slots = dealt.withColumn("shard", F.col("__at.shard")).withColumn("slot", F.col("__at.first_slot") + F.row_number().over(order) - 1)
    return slots.drop("__key", "__at", "__part")
