"""Seeded, repeatable sampling of crawl targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchlake.functions.keys import quote, seeded_md5


def sample_n(df: DataFrame, groups: Sequence[str], keys: Sequence[str], n: int | None, seed: str) -> DataFrame:
    """At most ``n`` rows per group, chosen by a seeded hash of ``keys``.

    Rows are ordered by the lower-case hex MD5 of ``seed:key`` and then by
    the key, and the first ``min(n, rows)`` are kept, so the same seed always
    draws the same rows.  ``n`` of None keeps every row.  The ``row_number``
    limit is planned with a partial per-task limit before the shuffle, so a
    large group sends at most ``n`` rows per task across the network.
    """
    cols = [*groups, *keys]
    if n is None:
        return df.select(*cols)
    hashed = df.select(*cols).withColumn("_h", seeded_md5(seed, *keys))
    order = ["_h ASC", *[f"{quote(k)} ASC NULLS FIRST" for k in keys]]
    spec = (
        f"row_number() OVER (PARTITION BY {', '.join(quote(g) for g in groups)} ORDER BY {', '.join(order)}) AS _rn"
    )
    return hashed.selectExpr("*", spec).where(f"_rn <= {int(n)}").select(*cols)


