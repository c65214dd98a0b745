"""Staging models as jobs over a folder of lake tables, with SQL statements of each.

The ``*_SQL`` constants state each result in plain SQL over views named like
the lake tables (they run on DuckDB in the tests).  ``STAGING_CTES_SQL`` is
the shared chain of common table expressions the mart statements build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.ranks import RANK_LADDER
from matchlake.jobs import common
from matchlake.operators import staging
from matchlake.operators.staging import PLAYER_MART_COLUMNS, TEAM_COLUMNS
from matchlake.sources.tables import read_table


def dedup_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot per player (name, region)."""
    return staging.dedup_accounts(read_table(spark, root, "accounts"))


def dedup_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot per league."""
    return staging.dedup_leagues(read_table(spark, root, "leagues"))


def dedup_mastery(spark: SparkSession, root: str) -> DataFrame:
    """Highest-points mastery row per player and champion."""
    return staging.dedup_mastery(read_table(spark, root, "champion_mastery"))


def dedup_matches(spark: SparkSession, root: str) -> DataFrame:
    """One general row per match with the lowest data version."""
    return staging.dedup_matches(read_table(spark, root, "general_match"))


def dedup_players(spark: SparkSession, root: str) -> DataFrame:
    """Earliest row per participant, all staged columns."""
    return staging.dedup_players(read_table(spark, root, "players_match"))


def dedup_teams(spark: SparkSession, root: str) -> DataFrame:
    """One team row per match."""
    return common.staged_teams(spark, root)


def dedup_challenges(spark: SparkSession, root: str) -> DataFrame:
    """One challenge row per participant."""
    return staging.dedup_challenges(read_table(spark, root, "player_challenges_match"))


def ranked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest accounts with their league's latest rank."""
    return common.ranked_accounts(spark, root)


def ranked_participants(spark: SparkSession, root: str) -> DataFrame:
    """Staged participants with the rank of the matching crawled account."""
    return common.ranked_participants(spark, root)


def match_rank(spark: SparkSession, root: str) -> DataFrame:
    """Estimated rank of each match."""
    return common.match_rank(spark, root)


def _asc(cols: list[str]) -> str:
    return ", ".join(f'"{c}" ASC NULLS FIRST' for c in cols)


def _ladder_values() -> str:
    return ", ".join(f"('{t}', '{d}', {p})" for t, d, p in RANK_LADDER)


_TEAM_REST = TEAM_COLUMNS[1:]

STAGING_CTES_SQL = f"""
dedup_accounts AS (
  SELECT leagueId, name, region, summonerLevel, leaguePoints, wins, losses FROM (
    SELECT *, row_number() OVER (PARTITION BY name, region ORDER BY last_updated DESC NULLS LAST,
      {_asc(["leagueId", "summonerLevel", "leaguePoints", "wins", "losses"])}) AS rn
    FROM accounts) WHERE rn = 1
),
dedup_leagues AS (
  SELECT leagueId, region, queue, tier, division FROM (
    SELECT *, row_number() OVER (PARTITION BY leagueId ORDER BY last_updated DESC NULLS LAST,
      {_asc(["region", "queue", "tier", "division"])}) AS rn
    FROM leagues) WHERE rn = 1
),
ranked_accounts AS (
  SELECT a.name, a.region, a.summonerLevel, a.leaguePoints, a.wins, a.losses, l.queue, l.tier, l.division
  FROM dedup_accounts a LEFT JOIN dedup_leagues l ON a.leagueId = l.leagueId AND a.region = l.region
),
ranked_participants AS (
  SELECT p.matchId, p.summonerName, lower(split_part(p.matchId, '_', 1)) AS region, r.queue, r.tier, r.division
  FROM (SELECT DISTINCT matchId, summonerName FROM players_match) p
  LEFT JOIN ranked_accounts r ON r.name = p.summonerName AND r.region = lower(split_part(p.matchId, '_', 1))
),
ladder(tier, division, points) AS (VALUES {_ladder_values()}),
match_rank AS (
  SELECT m.matchId, l.tier, l.division FROM (
    SELECT rp.matchId, round(avg(ld.points)) AS pts
    FROM ranked_participants rp LEFT JOIN ladder ld ON ld.tier = rp.tier AND ld.division = rp.division
    GROUP BY rp.matchId) m
  LEFT JOIN ladder l ON l.points = m.pts
),
dedup_players AS (
  SELECT matchId, summonerName, {", ".join(PLAYER_MART_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId, summonerName ORDER BY last_update ASC NULLS LAST,
      {_asc(PLAYER_MART_COLUMNS)}) AS rn
    FROM players_match) WHERE rn = 1
),
dedup_teams AS (
  SELECT {", ".join(TEAM_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY {_asc(_TEAM_REST)}) AS rn
    FROM teams_match) WHERE rn = 1
),
dedup_mastery AS (
  SELECT summonerName, region, championId, championLevel, championPoints, chestGranted, tokensEarned FROM (
    SELECT *, row_number() OVER (PARTITION BY summonerName, region, championId ORDER BY championPoints DESC NULLS LAST,
      {_asc(["championLevel", "chestGranted", "tokensEarned"])}) AS rn
    FROM champion_mastery) WHERE rn = 1
),
dedup_matches AS (
  SELECT matchId, gameMode, gameType, make_timestamp(gameCreation * 1000) AS gameCreation,
    to_seconds(gameDuration) AS gameDuration, gameVersion FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY TRY_CAST(dataVersion AS INTEGER) ASC NULLS LAST,
      gameMode ASC NULLS FIRST, gameType ASC NULLS FIRST, gameCreation ASC NULLS FIRST,
      gameDuration ASC NULLS FIRST, gameVersion ASC NULLS FIRST) AS rn
    FROM general_match) WHERE rn = 1
),
champions AS (SELECT * FROM champion_info WHERE version = '13.7.1'),
items AS (SELECT * FROM item_info WHERE version = '13.7.1'),
runes AS (SELECT * FROM rune_info WHERE version = '13.7.1')
"""


def with_staging(select: str) -> str:
    """A full statement: the staging chain followed by ``select``."""
    return "WITH " + STAGING_CTES_SQL + select


DEDUP_ACCOUNTS_SQL = with_staging("SELECT * FROM dedup_accounts")
DEDUP_LEAGUES_SQL = with_staging("SELECT * FROM dedup_leagues")
DEDUP_MASTERY_SQL = with_staging("SELECT * FROM dedup_mastery")
DEDUP_MATCHES_SQL = with_staging("SELECT * FROM dedup_matches")
DEDUP_TEAMS_SQL = with_staging("SELECT * FROM dedup_teams")
RANKED_ACCOUNTS_SQL = with_staging("SELECT * FROM ranked_accounts")
RANKED_PARTICIPANTS_SQL = with_staging("SELECT * FROM ranked_participants")
MATCH_RANK_SQL = with_staging("SELECT * FROM match_rank")

