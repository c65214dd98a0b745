"""Catalog ingestion: one patch's documents to five tables, and an inventory of documents."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import catalog
from matchlake.sources.catalog_json import CATALOG_FILES, scan_catalog_json

# Table written for each catalog kind.
CATALOG_TABLES = {
    "champion": "champion_info",
    "item": "item_info",
    "rune": "rune_info",
    "map": "map_info",
    "spell": "summoner_spells_info",
}


def document_inventory(spark: SparkSession, docs_root: str) -> DataFrame:
    """``(kind, patch, language, documents, entries)`` over every patch and language.

    Each kind is read in one scan across all patches and languages; the
    folder columns let the counts split by patch and language.
    """
    parts = []
    for kind in CATALOG_FILES:
        docs = scan_catalog_json(spark, os.path.join(docs_root, kind), kind)
        size = F.lit(1) if kind == "rune" else F.size("data")
        parts.append(
            docs.groupBy("patch", "language").agg(
                F.count("*").alias("documents"), F.sum(size).cast("bigint").alias("entries")
            ).select(F.lit(kind).alias("kind"), "patch", "language", "documents", "entries")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flatten_patch(spark: SparkSession, docs_root: str, patch: str, language: str, ts: datetime) -> dict[str, DataFrame]:
    """The five flat catalogs of one patch and language."""

    def docs(kind: str) -> DataFrame:
        return scan_catalog_json(spark, os.path.join(docs_root, kind), kind, [patch], [language])

    maps = catalog.map_catalog(docs("map"))
    return {
        "champion_info": catalog.champion_catalog(docs("champion"), ts),
        "item_info": catalog.item_catalog(docs("item"), maps),
        "rune_info": catalog.rune_catalog(docs("rune")),
        "map_info": maps,
        "summoner_spells_info": catalog.spell_catalog(docs("spell")),
    }


def ingest_catalog(spark: SparkSession, docs_root: str, out: str, patch: str, language: str, ts: datetime) -> DataFrame:
    """Write one patch's five catalog tables (partitioned by version) and count them back.

    Rewriting a patch replaces only that patch's partition.
    """
    tables = flatten_patch(spark, docs_root, patch, language, ts)
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(os.path.join(out, name))
        )
    parts = [
        spark.read.parquet(os.path.join(out, name))
        .where(F.col("version") == F.lit(patch))
        .agg(F.count("*").cast("bigint").alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in tables
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
