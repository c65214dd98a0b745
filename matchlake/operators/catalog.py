"""Flattening static game catalog documents into one row per champion, item, map, rune or spell.

Catalog documents key their entries by id inside one object, so each
flattener explodes that map.  Columns that depend on the data (stat names,
tags, maps, game modes) are discovered from the documents: only those small
key sets reach the driver, never the entries.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Champion info ratings, in the order the catalog lists them.
CHAMPION_INFO_KEYS = ["attack", "defense", "magic", "difficulty"]


def _ts(ts: datetime | Column) -> Column:
    return ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")


def _distinct_keys(df: DataFrame, keys: Column) -> list[str]:
    """Sorted distinct values of an array-of-strings column (bounded metadata)."""
    rows = df.select(F.explode(keys).alias("k")).where(F.col("k").isNotNull()).distinct().collect()
    return sorted(r["k"] for r in rows)


def _entries(docs: DataFrame, doc_version: Column | None = None) -> DataFrame:
    cols = [F.explode("data").alias("_key", "e")]
    if doc_version is not None:
        cols.insert(0, doc_version.alias("_doc_version"))
    return docs.select(*cols)


def stat_column(name: str) -> str:
    """Column of a champion stat: per-level stats keep their name, others get ``base_``."""
    return name if "perlevel" in name else f"base_{name}"


def champion_catalog(docs: DataFrame, ts: datetime | Column, stat_keys: list[str] | None = None) -> DataFrame:
    """One row per champion: ids, texts, class tags, info ratings and stats.

    Tags become ``primary_class``, ``secondary_class``, then ``tag_2`` and
    on; info rating ``k`` becomes ``k_stat``.
    """
    rows = _entries(docs)
    if stat_keys is None:
        stat_keys = _distinct_keys(rows, F.map_keys("e.stats"))
    info_found = _distinct_keys(rows, F.map_keys("e.info"))
    info_keys = [k for k in CHAMPION_INFO_KEYS if k in info_found] + [k for k in info_found if k not in CHAMPION_INFO_KEYS]
    max_tags = rows.agg(F.max(F.size("e.tags"))).first()[0] or 0
    tag_names = ["primary_class", "secondary_class"] + [f"tag_{i}" for i in range(2, max(max_tags, 2))]
    e = F.col("e")
    cols = [
        e["version"].alias("version"),
        e["id"].alias("id"),
        e["key"].try_cast("int").alias("key"),
        e["name"].alias("name"),
        e["title"].alias("title"),
        e["blurb"].alias("blurb"),
        e["image"]["full"].alias("image"),
        *[F.get(e["tags"], i).alias(n) for i, n in enumerate(tag_names)],
        e["partype"].alias("partype"),
        *[F.try_element_at(e["info"], F.lit(k)).cast("int").alias(f"{k}_stat") for k in info_keys],
        *[F.try_element_at(e["stats"], F.lit(k)).alias(stat_column(k)) for k in stat_keys],
        _ts(ts).alias("created_at"),
    ]
    return rows.select(*cols)


def map_catalog(docs: DataFrame) -> DataFrame:
    """One row per map: version, id, MapName, image."""
    rows = _entries(docs, F.col("version"))
    return rows.select(
        F.col("_doc_version").alias("version"),
        F.col("_key").alias("id"),
        F.col("e.MapName").alias("MapName"),
        F.col("e.image.full").alias("image"),
    )


def map_column_names(maps: DataFrame) -> list[tuple[str, str]]:
    """``(map id, column suffix)`` for each distinct map.

    The suffix is the map name without spaces or apostrophes; when two maps
    share a name, the id is appended so neither overwrites the other.
    """
    pairs = sorted({(r["id"], r["MapName"]) for r in maps.select("id", "MapName").distinct().collect()}, key=lambda p: str(p[0]))
    cleaned = [(i, re.sub(r"[\s'’]", "", n or "")) for i, n in pairs]
    counts: dict[str, int] = {}
    for _, n in cleaned:
        counts[n] = counts.get(n, 0) + 1
    return [(i, n if counts[n] == 1 else f"{n}{i}") for i, n in cleaned]


def item_catalog(
    docs: DataFrame,
    maps: DataFrame,
    tags: list[str] | None = None,
    stat_keys: list[str] | None = None,
) -> DataFrame:
    """One row per item with gold, rune, recipe, store, tag, map and stat columns.

    Recipes are comma-joined (NULL when absent); ``inStore`` defaults to
    true and ``hideFromAll`` to false; ``itemIs{Tag}`` defaults to false,
    ``stat_{k}`` to 0, and ``availableIn{Map}`` has no default.
    """
    rows = _entries(docs, F.col("version"))
    if tags is None:
        tags = _distinct_keys(rows, F.col("e.tags"))
    if stat_keys is None:
        stat_keys = _distinct_keys(rows, F.map_keys("e.stats"))
    map_cols = map_column_names(maps)
    e = F.col("e")
    cols = [
        F.col("_doc_version").alias("version"),
        F.col("_key").try_cast("int").alias("id"),
        e["name"].alias("name"),
        e["description"].alias("description"),
        e["colloq"].alias("colloq"),
        e["plaintext"].alias("plaintext"),
        F.array_join(e["from"], ",").alias("buildsFrom"),
        F.array_join(e["into"], ",").alias("buildsInto"),
        e["gold"]["base"].cast("int").alias("baseGold"),
        e["gold"]["sell"].cast("int").alias("sellGold"),
        e["gold"]["total"].cast("int").alias("totalGold"),
        e["gold"]["purchasable"].alias("isGoldPurchasable"),
        e["depth"].cast("int").alias("depth"),
        F.coalesce(e["inStore"], F.lit(True)).alias("inStore"),
        F.coalesce(e["hideFromAll"], F.lit(False)).alias("hideFromAll"),
        e["requiredChampion"].alias("requiredChampion"),
        e["requiredAlly"].alias("requiredAlly"),
        e["rune"]["isrune"].alias("isItemRune"),
        e["rune"]["tier"].cast("int").alias("itemRuneTier"),
        e["rune"]["type"].alias("itemRuneType"),
        e["stacks"].cast("int").alias("maximumStacks"),
        e["specialRecipe"].cast("int").alias("specialRecipe"),
        e["consumed"].alias("isConsumable"),
        e["consumeOnFull"].alias("onlyConsumeOnFull"),
        *[F.coalesce(F.array_contains(e["tags"], t), F.lit(False)).alias(f"itemIs{t}") for t in tags],
        *[F.try_element_at(e["maps"], F.lit(str(i))).alias(f"availableIn{n}") for i, n in map_cols],
        *[F.coalesce(F.try_element_at(e["stats"], F.lit(k)), F.lit(0.0)).alias(f"stat_{k}") for k in stat_keys],
    ]
    return rows.select(*cols)


def rune_catalog(paths: DataFrame, version: str | Column | None = None) -> DataFrame:
    """One row per rune path and one per rune.

    Both name the path's key as ``rune_path``.  Path rows carry the path's icon as
    ``rune_path_icon``; rune rows carry their own icon and texts, and ``rune_level``,
    the place of their slot from 1.  ``version`` defaults to the ``patch`` the documents
    were read from; their ``language`` is kept if they have one.
    """
    ver = F.col("patch") if version is None else (version if isinstance(version, Column) else F.lit(version))
    of_document = ["version", *(c for c in paths.columns if c == "language")]
    base = paths.withColumn("version", ver).select(*of_document, "id", "key", "name", "icon", "slots")
    null = F.lit(None).cast("string")
    path_rows = base.select(
        *of_document,
        F.col("id").cast("int").alias("id"),
        "key",
        "name",
        F.col("key").alias("rune_path"),
        F.col("icon").alias("rune_path_icon"),
        null.alias("icon"),
        null.alias("shortDesc"),
        null.alias("longDesc"),
        F.lit(None).cast("int").alias("rune_level"),
    )
    slots = base.select(*of_document, F.col("key").alias("_path"), F.posexplode("slots").alias("_slot", "s"))
    runes = slots.select(*of_document, "_path", "_slot", F.explode("s.runes").alias("r"))
    rune_rows = runes.select(
        *of_document,
        F.col("r.id").cast("int").alias("id"),
        F.col("r.key").alias("key"),
        F.col("r.name").alias("name"),
        F.col("_path").alias("rune_path"),
        null.alias("rune_path_icon"),
        F.col("r.icon").alias("icon"),
        F.col("r.shortDesc").alias("shortDesc"),
        F.col("r.longDesc").alias("longDesc"),
        (F.col("_slot") + 1).cast("int").alias("rune_level"),
    )
    return path_rows.unionByName(rune_rows)


def spell_catalog(docs: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """One row per summoner spell, with joined cooldowns and costs and per-mode flags."""
    rows = _entries(docs, F.col("version"))
    if modes is None:
        modes = _distinct_keys(rows, F.col("e.modes"))
    e = F.col("e")
    return rows.select(
        F.col("_doc_version").alias("version"),
        e["id"].alias("id"),
        e["key"].alias("key"),
        e["name"].alias("name"),
        e["description"].alias("description"),
        e["tooltip"].alias("tooltip"),
        e["maxrank"].cast("int").alias("maxrank"),
        F.array_join(e["cooldown"], ",").alias("cooldown"),
        e["cooldownBurn"].alias("cooldownBurn"),
        F.array_join(e["cost"], ",").alias("cost"),
        e["costType"].alias("costType"),
        e["maxammo"].alias("maxammo"),
        e["range"].alias("range"),
        e["rangeBurn"].alias("rangeBurn"),
        e["image"]["full"].alias("image"),
        e["resource"].alias("resource"),
        e["summonerLevel"].alias("minimumSummonerLevel"),
        *[F.coalesce(F.array_contains(e["modes"], m), F.lit(False)).alias(f"availableIn{m}") for m in modes],
    )
