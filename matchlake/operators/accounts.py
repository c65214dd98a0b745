"""Building account and mastery snapshot rows from one crawl run's responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import desc, first_per_key, tie_break
from matchlake.functions.regions import region_group

# Column order of the account lake table.
ACCOUNT_LAKE_COLUMNS = [
    "name", "region", "leagueId", "region_group", "rank", "profileIconId", "summonerLevel", "leaguePoints",
    "wins", "losses", "veteran", "inactive", "freshBlood", "hotStreak", "revisionDate", "last_updated",
]
# Column order of the mastery lake table.
MASTERY_LAKE_COLUMNS = [
    "summonerName", "region", "championId", "championLevel", "championPoints", "lastPlayTime",
    "championPointsSinceLastLevel", "championPointsUntilNextLevel", "chestGranted", "tokensEarned",
]


def _ts(ts: datetime | Column) -> Column:
    return ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")


def build_accounts(summoners: DataFrame, entries: DataFrame, ts: datetime | Column) -> DataFrame:
    """Account rows: each fetched profile left-joined to its ladder entry.

    The join is on summoner id and region (ids are unique per platform);
    profiles without a ladder entry keep NULL ladder fields.  A page fetched
    twice lists a player twice, so entries are first reduced to one per
    player (the highest league points, then the smallest remaining fields).
    Opaque ids are dropped and the region's routing group is added.
    """
    fields = ["leagueId", "rank", "leaguePoints", "wins", "losses", "veteran", "inactive", "freshBlood", "hotStreak"]
    order = [desc("leaguePoints"), *tie_break([f for f in fields if f != "leaguePoints"])]
    entries = first_per_key(entries.select("summonerId", "region", *fields), ["summonerId", "region"], order)
    e = entries.select(
        F.col("summonerId").alias("_sid"),
        F.col("region").alias("_region"),
        "leagueId", "rank", "leaguePoints", "wins", "losses", "veteran", "inactive", "freshBlood", "hotStreak",
    )
    j = summoners.join(e, (summoners["id"] == e["_sid"]) & (summoners["region"] == e["_region"]), "left")
    return j.select(
        "name",
        "region",
        "leagueId",
        region_group(F.col("region")).alias("region_group"),
        "rank",
        F.col("profileIconId").cast("int").alias("profileIconId"),
        F.col("summonerLevel").cast("int").alias("summonerLevel"),
        "leaguePoints", "wins", "losses", "veteran", "inactive", "freshBlood", "hotStreak",
        F.col("revisionDate").cast("bigint").alias("revisionDate"),
        _ts(ts).alias("last_updated"),
    )


def build_mastery(lists: DataFrame, summoners: DataFrame) -> DataFrame:
    """Mastery rows: each fetched mastery list flattened, with player name and region.

    ``lists`` holds one row per fetched list: ``region``, ``summonerId`` and
    ``masteries``; ``summoners`` one row per player.  Name and region come from
    the profiles by summoner id and region; ids are then dropped.
    """
    rows = lists.select("summonerId", "region", F.inline("masteries"))
    names = summoners.select(F.col("id").alias("summonerId"), "region", F.col("name").alias("summonerName"))
    j = rows.join(names, ["summonerId", "region"], "left")
    return j.select(
        "summonerName",
        "region",
        F.col("championId").cast("int").alias("championId"),
        F.col("championLevel").cast("int").alias("championLevel"),
        F.col("championPoints").cast("bigint").alias("championPoints"),
        F.col("lastPlayTime").cast("bigint").alias("lastPlayTime"),
        F.col("championPointsSinceLastLevel").cast("bigint").alias("championPointsSinceLastLevel"),
        F.col("championPointsUntilNextLevel").cast("bigint").alias("championPointsUntilNextLevel"),
        "chestGranted",
        F.col("tokensEarned").cast("int").alias("tokensEarned"),
    )
