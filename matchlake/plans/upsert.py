"""Keeping a latest-per-key table current by merging runs into it.

Without a transactional table format, a merge reads the stored rows that a
run can affect, adds the run's rows, keeps the latest row per key and writes
those rows back.  The stored table is split into hash buckets of the key
(a ``_bucket`` partition column), so a run only reads and rewrites the
buckets holding its keys; every other bucket is left untouched by dynamic
partition overwrite, which writes all new files before it replaces old ones.
Rows are dealt by bucket before they are written, so each bucket has one file
however many tasks a merge has.  Re-merging a run, or merging an older run
later, yields the same rows.

Small runs touch most buckets of a large table.  Their rows can therefore wait
in a folder beside the buckets, where only merges look, and be written into the
buckets together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"
# Partition column that holds the table's number of buckets, fixed by its first merge.
COUNT_COLUMN = "_buckets"
DEFAULT_BUCKETS = 64
# Folder of waiting rows in the table's own, which plain readers pass over for its first letter.
WAITING_FOLDER = "_waiting"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of a key, the stored table's partition column."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, if there is one yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_latest(
    spark: SparkSession,
    path: str,
    run: DataFrame,
    keys: Sequence[str],
    latest: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
    most_waiting: int = 0,
) -> DataFrame:
    """Merge one run into the table stored at ``path``; return the whole table.

    ``latest`` reduces rows to one per ``keys`` (for accounts: the newest
    snapshot per player, ties broken by the remaining columns), so a newer
    row replaces the stored one, an older one is ignored, and re-applying a
    run changes nothing.  Only the buckets of the run's keys are read and
    rewritten.  ``buckets`` counts for the merge that creates the table; the
    number is stored with it and every later merge keeps to it.

    While fewer than ``most_waiting`` files wait, the run's rows join them, and
    only the returned table shows them.  Any other merge writes all waiting rows
    into their buckets, so after one with the default, plain readers of ``path``
    see every run.
    """
    stored = _stored(spark, path)
    waiting_path = os.path.join(path, WAITING_FOLDER)
    waiting = None if stored is None else _stored(spark, waiting_path)
    if stored is not None and (len(waiting.inputFiles()) if waiting else 0) < most_waiting:
        latest(run).write.mode("append").parquet(waiting_path)
        return latest(stored.drop(COUNT_COLUMN, BUCKET_COLUMN).unionByName(spark.read.parquet(waiting_path)))
    if waiting is not None:
        run = run.unionByName(waiting)
    if stored is not None:
        buckets = stored.select(COUNT_COLUMN).first()[0]
    split = {COUNT_COLUMN: F.lit(buckets), BUCKET_COLUMN: key_bucket(keys, buckets)}
    incoming = run.withColumns(split)
    combined = incoming
    if stored is not None:
        touched = incoming.select(BUCKET_COLUMN).distinct()
        combined = stored.select(*incoming.columns).join(touched, BUCKET_COLUMN, "left_semi").unionByName(incoming)
    writers = min(buckets, spark.sparkContext.defaultParallelism)
    merged = latest(combined.drop(*split)).withColumns(split).repartition(writers, BUCKET_COLUMN)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*split).parquet(path)
    if waiting is not None:  # a merge that stops before this merges the same rows again, which changes nothing
        spark.createDataFrame([], waiting.schema).write.mode("overwrite").parquet(waiting_path)
    return spark.read.schema(merged.schema).parquet(path).drop(*split)
