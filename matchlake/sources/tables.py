"""Reading the lake's Parquet tables and the pinned game catalogs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Patch the dashboard pins its catalogs to.
DEFAULT_PATCH = "13.7.1"

def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table as it is now; projection and filters push down to the scan."""
    return spark.read.parquet(table_path(root, name))


def catalog_at_patch(catalog: DataFrame, version: str = DEFAULT_PATCH) -> DataFrame:
    """Rows of a catalog whose ``version`` equals ``version`` exactly.

    Joins against a catalog must use one patch, or every champion or item
    would match once per patch and multiply rows.
    """
    return catalog.where(F.col("version") == F.lit(version))


def read_catalog(
    spark: SparkSession,
    root: str,
    name: str,
    columns: list[str] | None = None,
    version: str = DEFAULT_PATCH,
) -> DataFrame:
    """One catalog (champion_info, item_info, rune_info) pinned to a patch inside the Parquet scan."""
    df = catalog_at_patch(read_table(spark, root, name), version)
    return df if columns is None else df.select(*columns)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's written tables, under the shared checkpoint folder.

    Jobs that write lake tables or cut lineage need storage every executor can
    reach.  The cluster names it in ``spark.checkpoint.dir``; this function
    only reads that setting and makes a unique sub-folder for this run.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read back.

    Later steps read the files, so a lost executor repeats no earlier step.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_catalog_parquet(spark: SparkSession, root: str, table: str, version: str = DEFAULT_PATCH) -> DataFrame:
    """A flat catalog table written partitioned by ``version``, pinned to one patch.

    The filter on the partition column prunes every other patch's folder
    before any file is opened.
    """
    return spark.read.parquet(os.path.join(root, table)).where(F.col("version") == F.lit(version))
