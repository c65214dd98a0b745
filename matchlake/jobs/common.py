"""Shared building blocks for jobs that read a folder of lake tables.

Every job takes ``(spark, root)``: ``root`` holds one ``<table>.parquet``
per lake table.  These helpers assemble the staging chain the marts share,
projecting only the columns each consumer needs so the Parquet scans read
nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import staging
from matchlake.sources.tables import DEFAULT_PATCH, read_catalog, read_table

CHAMPION_COLUMNS = ["key", "id", "name", "title", "image", "primary_class", "secondary_class"]
ITEM_COLUMNS = ["id", "name", "depth", "itemIsTrinket", "itemIsVision", "itemIsBoots"]
RUNE_COLUMNS = ["id", "key", "name", "icon", "rune_path", "rune_path_icon"]

def champions(spark: SparkSession, root: str, version: str = DEFAULT_PATCH) -> DataFrame:
    return read_catalog(spark, root, "champion_info", CHAMPION_COLUMNS, version)


def items(spark: SparkSession, root: str, version: str = DEFAULT_PATCH) -> DataFrame:
    return read_catalog(spark, root, "item_info", ITEM_COLUMNS, version)


def runes(spark: SparkSession, root: str, version: str = DEFAULT_PATCH) -> DataFrame:
    return read_catalog(spark, root, "rune_info", RUNE_COLUMNS, version)


def staged_players(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return staging.dedup_players(read_table(spark, root, "players_match"), columns)


def staged_teams(spark: SparkSession, root: str) -> DataFrame:
    return staging.dedup_teams(read_table(spark, root, "teams_match"))


def ranked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return staging.ranked_accounts(read_table(spark, root, "accounts"), read_table(spark, root, "leagues"))


def participant_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(matchId, summonerName)`` of the participant rows.

    Deduplicating participants never changes which keys exist, so rank
    lookups read this hash-aggregated key set instead of sorting full rows.
    """
    return read_table(spark, root, "players_match").select("matchId", "summonerName").distinct()


def ranked_participants(spark: SparkSession, root: str) -> DataFrame:
    """Participant keys with their account's rank."""
    players = read_table(spark, root, "players_match").select("matchId", "summonerName")
    return staging.ranked_participants(players, ranked_accounts(spark, root))


def match_rank(spark: SparkSession, root: str) -> DataFrame:
    return staging.match_rank(ranked_participants(spark, root))
