"""Typed lake rows, pinned catalogs and match routing as jobs, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.regions import REGION_GROUPS, match_region, region_group
from matchlake.operators import conform
from matchlake.sources.tables import DEFAULT_PATCH, catalog_at_patch as pin_patch, read_table


def type_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account snapshots with a timestamp revision date and integer counters."""
    return conform.type_accounts(read_table(spark, root, "accounts"))


def type_mastery(spark: SparkSession, root: str) -> DataFrame:
    """Mastery rows with integer ids, numeric points and a timestamp last play."""
    return conform.type_mastery(read_table(spark, root, "champion_mastery"))


def type_matches(spark: SparkSession, root: str) -> DataFrame:
    """General match rows with timestamps, an interval duration and integer versions."""
    return conform.type_matches(read_table(spark, root, "general_match"))


def type_catalogs(spark: SparkSession, root: str, version: str = DEFAULT_PATCH) -> DataFrame:
    """Typed item catalog at one patch."""
    return conform.type_catalogs(pin_patch(read_table(spark, root, "item_info"), version))


def catalog_at_patch(spark: SparkSession, root: str, version: str = DEFAULT_PATCH) -> DataFrame:
    """Champion catalog rows of one patch, all columns unchanged."""
    return pin_patch(read_table(spark, root, "champion_info"), version)


def route_matches(spark: SparkSession, root: str) -> DataFrame:
    """Region and regional routing group of every distinct match id."""
    ids = read_table(spark, root, "general_match").select("matchId").distinct()
    return ids.select("matchId", match_region("matchId").alias("region")).withColumn(
        "region_group", region_group(F.col("region"))
    )


TYPE_ACCOUNTS_SQL = """
SELECT name, region, leagueId, region_group, rank, CAST(profileIconId AS INTEGER) AS profileIconId,
  CAST(summonerLevel AS INTEGER) AS summonerLevel, CAST(leaguePoints AS INTEGER) AS leaguePoints,
  CAST(wins AS INTEGER) AS wins, CAST(losses AS INTEGER) AS losses, veteran, inactive, freshBlood, hotStreak,
  make_timestamp(revisionDate * 1000) AS revisionDate, last_updated
FROM accounts
"""

TYPE_MASTERY_SQL = """
SELECT summonerName, region, CAST(championId AS INTEGER) AS championId, CAST(championLevel AS INTEGER) AS championLevel,
  CAST(championPoints AS BIGINT) AS championPoints, make_timestamp(lastPlayTime * 1000) AS lastPlayTime,
  CAST(championPointsSinceLastLevel AS BIGINT) AS championPointsSinceLastLevel,
  CAST(championPointsUntilNextLevel AS BIGINT) AS championPointsUntilNextLevel, chestGranted,
  CAST(tokensEarned AS INTEGER) AS tokensEarned
FROM champion_mastery
"""

TYPE_MATCHES_SQL = """
SELECT matchId, gameName, gameMode, gameType, gameVersion, tournamentCode, CAST(queueId AS INTEGER) AS queueId,
  CAST(mapId AS INTEGER) AS mapId, TRY_CAST(dataVersion AS INTEGER) AS dataVersion,
  to_seconds(gameDuration) AS gameDuration, make_timestamp(gameCreation * 1000) AS gameCreation,
  make_timestamp(gameStartTimestamp * 1000) AS gameStartTimestamp,
  make_timestamp(gameEndTimestamp * 1000) AS gameEndTimestamp, last_update
FROM general_match
"""

TYPE_CATALOGS_SQL = """
SELECT version, CAST(id AS INTEGER) AS id, name, CAST(baseGold AS INTEGER) AS baseGold,
  CAST(sellGold AS INTEGER) AS sellGold, CAST(totalGold AS INTEGER) AS totalGold, CAST(depth AS INTEGER) AS depth,
  CAST(maximumStacks AS INTEGER) AS maximumStacks, buildsFrom, buildsInto
FROM item_info WHERE version = '13.7.1'
"""

CATALOG_AT_PATCH_SQL = "SELECT * FROM champion_info WHERE version = '13.7.1'"

_GROUP_CASE = " ".join(
    f"WHEN region IN ({', '.join(repr(r) for r in regions)}) THEN '{group}'" for group, regions in REGION_GROUPS.items()
)

ROUTE_MATCHES_SQL = f"""
SELECT matchId, region, CASE {_GROUP_CASE} END AS region_group
FROM (SELECT matchId, lower(split_part(matchId, '_', 1)) AS region FROM (SELECT DISTINCT matchId FROM general_match))
"""
