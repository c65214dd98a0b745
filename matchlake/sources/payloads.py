"""Explicit schemas of crawled responses, and readers that apply them.

Reading with a declared schema (never inference) keeps every run's types
identical, lets Parquet prune nested fields, and means an odd document
cannot change the shape of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ENTRY_SCHEMA = _struct(
    ("summonerId", StringType()),
    ("summonerName", StringType()),
    ("leaguePoints", IntegerType()),
    ("rank", StringType()),
    ("wins", IntegerType()),
    ("losses", IntegerType()),
    ("veteran", BooleanType()),
    ("inactive", BooleanType()),
    ("freshBlood", BooleanType()),
    ("hotStreak", BooleanType()),
    ("leagueId", StringType()),
    ("tier", StringType()),
    ("queueType", StringType()),
)

# One ladder response: request context, then the league document or page.
LADDER_RESPONSE_SCHEMA = _struct(
    ("region", StringType()),
    ("queue", StringType()),
    ("tier", StringType()),
    ("division", StringType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("leagueId", StringType()),
    ("name", StringType()),
    ("entries", ArrayType(ENTRY_SCHEMA)),
)

SELECTION_SCHEMA = _struct(("perk", IntegerType()), ("var1", IntegerType()), ("var2", IntegerType()), ("var3", IntegerType()))
STYLE_SCHEMA = _struct(("description", StringType()), ("style", IntegerType()), ("selections", ArrayType(SELECTION_SCHEMA)))
PERKS_SCHEMA = _struct(
    ("statPerks", _struct(("defense", IntegerType()), ("flex", IntegerType()), ("offense", IntegerType()))),
    ("styles", ArrayType(STYLE_SCHEMA)),
)

PARTICIPANT_SCHEMA = _struct(
    ("puuid", StringType()),
    ("summonerId", StringType()),
    ("summonerName", StringType()),
    ("participantId", IntegerType()),
    ("teamId", IntegerType()),
    ("championId", IntegerType()),
    ("championName", StringType()),
    ("win", BooleanType()),
    ("kills", IntegerType()),
    ("deaths", IntegerType()),
    ("assists", IntegerType()),
    ("champLevel", IntegerType()),
    ("goldEarned", IntegerType()),
    ("totalMinionsKilled", IntegerType()),
    ("visionScore", IntegerType()),
    ("timePlayed", IntegerType()),
    *[(f"item{k}", IntegerType()) for k in range(7)],
    ("summoner1Id", IntegerType()),
    ("summoner2Id", IntegerType()),
    ("individualPosition", StringType()),
    ("teamPosition", StringType()),
    ("challenges", MapType(StringType(), DoubleType())),
    ("perks", PERKS_SCHEMA),
)

TEAM_SCHEMA = _struct(
    ("teamId", IntegerType()),
    ("win", BooleanType()),
    ("bans", ArrayType(_struct(("championId", IntegerType()), ("pickTurn", IntegerType())))),
    ("objectives", MapType(StringType(), _struct(("first", BooleanType()), ("kills", IntegerType())))),
)

INFO_SCHEMA = _struct(
    ("gameCreation", LongType()),
    ("gameDuration", LongType()),
    ("gameEndTimestamp", LongType()),
    ("gameId", LongType()),
    ("gameMode", StringType()),
    ("gameName", StringType()),
    ("gameStartTimestamp", LongType()),
    ("gameType", StringType()),
    ("gameVersion", StringType()),
    ("mapId", IntegerType()),
    ("platformId", StringType()),
    ("queueId", IntegerType()),
    ("tournamentCode", StringType()),
    ("participants", ArrayType(PARTICIPANT_SCHEMA)),
    ("teams", ArrayType(TEAM_SCHEMA)),
)

# One match response with the crawl context it was fetched under.
MATCH_RESPONSE_SCHEMA = _struct(
    ("match_id", StringType()),
    ("region", StringType()),
    ("crawl_queue", StringType()),
    ("crawl_tier", StringType()),
    ("crawl_division", StringType()),
    ("fetched_at", TimestampType()),
    ("metadata", _struct(("matchId", StringType()), ("dataVersion", StringType()))),
    ("info", INFO_SCHEMA),
)

# One player profile, with the region it was asked from.
PROFILE_RESPONSE_SCHEMA = _struct(
    ("region", StringType()),
    ("id", StringType()),
    ("puuid", StringType()),
    ("name", StringType()),
    ("profileIconId", IntegerType()),
    ("revisionDate", LongType()),
    ("summonerLevel", IntegerType()),
    ("fetched_at", TimestampType()),
)

# The ids of a player's last matches.
HISTORY_RESPONSE_SCHEMA = _struct(
    ("region_group", StringType()),
    ("puuid", StringType()),
    ("fetched_at", TimestampType()),
    ("match_ids", ArrayType(StringType())),
)

MASTERY_SCHEMA = _struct(
    ("championId", LongType()),
    ("championLevel", IntegerType()),
    ("championPoints", LongType()),
    ("lastPlayTime", LongType()),
    ("championPointsSinceLastLevel", LongType()),
    ("championPointsUntilNextLevel", LongType()),
    ("chestGranted", BooleanType()),
    ("tokensEarned", IntegerType()),
)

# A player's champions with the points on each.
MASTERY_RESPONSE_SCHEMA = _struct(
    ("region", StringType()),
    ("summonerId", StringType()),
    ("fetched_at", TimestampType()),
    ("masteries", ArrayType(MASTERY_SCHEMA)),
)

SCHEMAS = {
    "ladder": LADDER_RESPONSE_SCHEMA,
    "match": MATCH_RESPONSE_SCHEMA,
    "profile": PROFILE_RESPONSE_SCHEMA,
    "history": HISTORY_RESPONSE_SCHEMA,
    "mastery": MASTERY_RESPONSE_SCHEMA,
}


def scan_payloads(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses of one kind (a key of ``SCHEMAS``) with their schema.

    ``fmt`` is ``parquet`` for landed tables or ``json`` for raw documents
    (one per line).  Folders named ``key=value`` add their values as columns.
    """
    return spark.read.schema(SCHEMAS[kind]).format(fmt).load(path)
