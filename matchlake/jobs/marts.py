"""Dashboard marts as jobs over a folder of lake tables, with SQL statements.

Marts with one column per catalog champion (picks, bans, pick counts and the
mastery matrices) take their column list from the catalog at run time, so
they have no fixed SQL statement; the tests check them against the long
forms instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import common
from matchlake.jobs.staging import STAGING_CTES_SQL
from matchlake.operators import marts, staging
from matchlake.operators.marts import RUNE_SLOT_LABELS
from matchlake.operators.staging import BAN_TURNS, ITEM_SLOTS
from matchlake.sources.tables import read_table


def champion_picks_bans(spark: SparkSession, root: str) -> DataFrame:
    """Champions picked or banned in each match, with the match's rank."""
    players = common.staged_players(spark, root, ["championId"])
    return marts.champion_picks_bans(
        players, common.staged_teams(spark, root), common.champions(spark, root), common.match_rank(spark, root)
    )


def champion_picks(spark: SparkSession, root: str) -> DataFrame:
    """Per match: rank and a 0/1 picked flag per catalog champion."""
    champs = common.champions(spark, root)
    players = common.staged_players(spark, root, ["championId"])
    return marts.champion_picks(players, champs, common.match_rank(spark, root), marts.catalog_keys(champs))


def champion_bans(spark: SparkSession, root: str) -> DataFrame:
    """Per match: rank and a 0/1 banned flag per catalog champion."""
    champs = common.champions(spark, root)
    return marts.champion_bans(common.staged_teams(spark, root), common.match_rank(spark, root), marts.catalog_keys(champs))


def champion_pick_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: matches each catalog champion was picked in."""
    champs = common.champions(spark, root)
    players = common.staged_players(spark, root, ["championId"])
    return marts.champion_pick_counts(players, champs, marts.catalog_keys(champs))


def champion_pick_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of staged matches in which each catalog champion was picked."""
    players = common.staged_players(spark, root, ["championId"])
    # Deduplication keeps one row per match id, so the distinct ids of the raw
    # rows are the staged matches; counting them skips the ranking step.
    matches = read_table(spark, root, "general_match").select("matchId")
    return marts.champion_pick_rate(players, matches, common.champions(spark, root))


def player_champion_mastery(spark: SparkSession, root: str) -> DataFrame:
    """Staged mastery with the player's rank and champion details."""

    mastery = staging.dedup_mastery(read_table(spark, root, "champion_mastery"))
    return marts.player_champion_mastery(mastery, common.ranked_accounts(spark, root), common.champions(spark, root))


def champion_item_picks(spark: SparkSession, root: str) -> DataFrame:
    """Seven item-slot rows per staged participant."""

    players = common.staged_players(spark, root, ["championId", *ITEM_SLOTS])
    return marts.champion_item_picks(
        players, common.items(spark, root), common.champions(spark, root), common.match_rank(spark, root)
    )


def champion_rune_picks(spark: SparkSession, root: str) -> DataFrame:
    """Nine labelled rune rows per staged participant."""

    players = common.staged_players(spark, root, ["championId", *[c for c, _ in RUNE_SLOT_LABELS]])
    return marts.champion_rune_picks(
        players, common.runes(spark, root), common.champions(spark, root), common.match_rank(spark, root)
    )


def mastery_level_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per player, summed mastery level per catalog champion."""
    mastery = staging.dedup_mastery(read_table(spark, root, "champion_mastery"))
    return marts.mastery_level_matrix(mastery, marts.catalog_keys(common.champions(spark, root)))


def mastery_points_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per player, summed mastery points per catalog champion."""
    mastery = staging.dedup_mastery(read_table(spark, root, "champion_mastery"))
    return marts.mastery_points_matrix(mastery, marts.catalog_keys(common.champions(spark, root)))


def player_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Win percentage of each ranked account."""
    return marts.player_win_rates(common.ranked_accounts(spark, root))


_BAN_LIST = "[" + ", ".join(BAN_TURNS) + "]"
_ITEM_LIST = "[" + ", ".join(ITEM_SLOTS) + "]"
_RUNE_VALUES = "[" + ", ".join(c for c, _ in RUNE_SLOT_LABELS) + "]"
_RUNE_LABELS = "[" + ", ".join(f"'{label}'" for _, label in RUNE_SLOT_LABELS) + "]"

MART_CTES_SQL = f"""
pick_ban_events AS (
  SELECT DISTINCT matchId, championId, 'pick' AS type FROM dedup_players
  UNION ALL
  SELECT DISTINCT matchId, b AS championId, 'ban' AS type
  FROM (SELECT matchId, unnest({_BAN_LIST}) AS b FROM dedup_teams) WHERE b IS NOT NULL AND b <> -1
),
champion_picks_bans AS (
  SELECT e.matchId, r.tier, r.division, c.id AS championId, e.type, c.name AS champion_name, c.title AS champion_title
  FROM pick_ban_events e JOIN champions c ON c.key = e.championId
  LEFT JOIN match_rank r ON r.matchId = e.matchId
),
player_champion_mastery AS (
  SELECT m.summonerName, m.region, a.queue, a.tier, a.division, c.id, c.key AS champion_id, c.name AS champion_name,
    c.primary_class AS champion_primary_class, c.secondary_class AS champion_secondary_class,
    m.championLevel, m.championPoints
  FROM dedup_mastery m
  LEFT JOIN ranked_accounts a ON a.name = m.summonerName AND a.region = m.region
  LEFT JOIN champions c ON c.key = m.championId
),
item_slots AS (
  SELECT matchId, championId, CAST(unnest(range(7)) AS INTEGER) AS itemBuyOrder, unnest({_ITEM_LIST}) AS itemId
  FROM dedup_players
),
champion_item_picks AS (
  SELECT s.matchId, r.tier, r.division, s.championId, c.id, c.name AS champion_name, c.title AS champion_title,
    c.primary_class, c.secondary_class, s.itemBuyOrder, s.itemId, i.depth AS item_tier, i.name,
    i.itemIsTrinket, i.itemIsVision, i.itemIsBoots
  FROM item_slots s
  LEFT JOIN match_rank r ON r.matchId = s.matchId
  LEFT JOIN champions c ON c.key = s.championId
  LEFT JOIN items i ON i.id = s.itemId
),
rune_slots AS (
  SELECT matchId, championId, unnest({_RUNE_LABELS}) AS rune_detail, unnest({_RUNE_VALUES}) AS runeId
  FROM dedup_players
),
champion_rune_picks AS (
  SELECT s.matchId, r.tier, r.division, c.id, c.name AS champion_name, c.title AS champion_title,
    c.primary_class AS champion_primary_class, c.secondary_class AS champion_secondary_class,
    s.rune_detail, ru.icon AS rune_icon, rp.rune_path_icon, ru.name AS rune_name, ru.rune_path
  FROM rune_slots s
  LEFT JOIN runes ru ON ru.id = s.runeId
  LEFT JOIN runes rp ON rp.name = ru.rune_path
  LEFT JOIN champions c ON c.key = s.championId
  LEFT JOIN match_rank r ON r.matchId = s.matchId
)
"""


def with_marts(select: str, ctes: str = "") -> str:
    """A full statement: staging and mart chains, optional extra ``ctes``, then ``select``."""
    extra = "," + ctes if ctes else ""
    return "WITH " + STAGING_CTES_SQL + "," + MART_CTES_SQL + extra + select


CHAMPION_PICKS_BANS_SQL = with_marts("SELECT * FROM champion_picks_bans")
PLAYER_CHAMPION_MASTERY_SQL = with_marts("SELECT * FROM player_champion_mastery")
CHAMPION_ITEM_PICKS_SQL = with_marts("SELECT * FROM champion_item_picks")
CHAMPION_RUNE_PICKS_SQL = with_marts("SELECT * FROM champion_rune_picks")
CHAMPION_PICK_RATE_SQL = with_marts(
    """
SELECT CAST(c.key AS VARCHAR) AS key, c.name,
  coalesce(p.picks, 0) / nullif((SELECT count(DISTINCT matchId) FROM dedup_matches), 0) * 100 AS pick_rate
FROM champions c
LEFT JOIN (SELECT championId, count(*) AS picks FROM (SELECT DISTINCT matchId, championId FROM dedup_players)
           GROUP BY championId) p ON p.championId = c.key
"""
)
PLAYER_WIN_RATES_SQL = with_marts(
    """
SELECT name, region, wins / nullif(wins + losses, 0) * 100 AS win_rate_pcnt, queue, tier, division
FROM ranked_accounts
"""
)
