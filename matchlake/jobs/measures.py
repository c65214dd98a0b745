"""Dashboard measures and small lookups as jobs, with SQL statements of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import ranks as ladder
from matchlake.functions.ranks import RANK_LADDER
from matchlake.jobs import common
from matchlake.jobs import marts as mart_jobs
from matchlake.jobs.marts import with_marts
from matchlake.jobs.staging import DEDUP_MASTERY_SQL, DEDUP_TEAMS_SQL, MATCH_RANK_SQL
from matchlake.operators import marts, measures, staging
from matchlake.operators.staging import TEAM_OBJECTIVES
from matchlake.sources.tables import DEFAULT_PATCH, read_catalog, read_table

# Champion used by the single-champion measures when none is given: the one
# with the most participant rows in the sample tables.
DEFAULT_CHAMPION_ID = "Soltallor"
DEFAULT_CHAMPION_KEY = 586
# Image host the asset links point at when no base is given.
DEFAULT_ASSET_BASE = "https://assets.example.com/cdn"


def _events(spark: SparkSession, root: str) -> DataFrame:
    players = common.staged_players(spark, root, ["championId"])
    return marts.pick_ban_events(players, common.staged_teams(spark, root), common.champions(spark, root))


def pick_ban_rates_by_rank(spark: SparkSession, root: str, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Pick rate, ban rate and their difference per champion and match rank."""
    rates = measures.pick_ban_rates_by_rank(common.ranked_participants(spark, root), _events(spark, root))
    return measures.chosen(rates, champion, tier, "championId")


def pick_ban_rates_overall(spark: SparkSession, root: str) -> DataFrame:
    """Pick and ban rate of each champion over all matches."""
    return measures.pick_ban_rates_overall(_events(spark, root), read_table(spark, root, "players_match"))


def banned_match_count(spark: SparkSession, root: str, champion_id: str = DEFAULT_CHAMPION_ID) -> DataFrame:
    """Distinct matches in which one champion was banned (the match rank is not needed)."""
    return measures.banned_match_count(_events(spark, root), champion_id)


def champion_win_rates_by_rank(spark: SparkSession, root: str, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Games, wins and win rate of each champion per match rank."""
    players = common.staged_players(spark, root, ["championId", "win"])
    rates = measures.champion_win_rates_by_rank(players, common.match_rank(spark, root), common.champions(spark, root))
    return measures.chosen(rates, champion, tier)


def first_objective_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often the side that takes an objective first wins, per objective and match tier."""
    return measures.first_objective_win_rates(common.staged_teams(spark, root), common.match_rank(spark, root))


def matches_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of matches at each estimated rank."""
    return measures.matches_by_rank(common.match_rank(spark, root))


def top_items(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Most-picked boots, vision and mythic or legendary items per champion and rank."""
    return measures.top_items(mart_jobs.champion_item_picks(spark, root), k)


def mastery_level_share(spark: SparkSession, root: str, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Percentage of a champion's players at each mastery level."""
    return measures.mastery_level_share(measures.chosen(mart_jobs.player_champion_mastery(spark, root), champion, tier))


def mastery_points_histogram(spark: SparkSession, root: str, width: int = 2500, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Players per champion and mastery-points bin."""
    return measures.mastery_points_histogram(measures.chosen(mart_jobs.player_champion_mastery(spark, root), champion, tier), width)


def top_mastery_players(spark: SparkSession, root: str, k: int = 10, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Players with the most mastery points on each champion."""
    return measures.top_mastery_players(measures.chosen(mart_jobs.player_champion_mastery(spark, root), champion, tier), k)


def top_mastery_players_overall(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Players with the most mastery points over all champions."""
    return measures.top_mastery_players_overall(staging.dedup_mastery(read_table(spark, root, "champion_mastery")), k)


def approx_mastery_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of mastery points per champion."""
    return measures.approx_mastery_points_quantiles(mart_jobs.player_champion_mastery(spark, root))


def top_runes(spark: SparkSession, root: str, k: int = 3, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Most-picked keystone, primary and secondary runes per champion."""
    return measures.top_runes(measures.chosen(mart_jobs.champion_rune_picks(spark, root), champion, tier), k)


def top_rune_path(spark: SparkSession, root: str, champion: str | None = None, tier: str | None = None) -> DataFrame:
    """Most popular primary rune path per champion."""
    return measures.top_rune_path(measures.chosen(mart_jobs.champion_rune_picks(spark, root), champion, tier))


def asset_urls(spark: SparkSession, root: str, base: str = DEFAULT_ASSET_BASE, version: str = DEFAULT_PATCH) -> DataFrame:
    """Image links for the champions and items of one patch."""
    champs = read_catalog(spark, root, "champion_info", ["id", "image"], version)
    its = read_catalog(spark, root, "item_info", ["id"], version)
    return measures.asset_urls(champs, its, base, version)


def approx_distinct_players_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct participant names per match region."""
    return measures.approx_distinct_players_by_region(read_table(spark, root, "players_match"))


def rank_to_points(spark: SparkSession, root: str) -> DataFrame:
    """Ladder point of every league snapshot's tier and division."""
    return measures.rank_points(read_table(spark, root, "leagues"))


def points_to_rank(spark: SparkSession, root: str) -> DataFrame:
    """Tier and division of the ladder points found in the league snapshots.

    The decoded values are the distinct points of ``rank_to_points`` plus
    three values outside the ladder (0, 28 and 12.5), which decode to NULL.
    """
    found = rank_to_points(spark, root).where(F.col("points").isNotNull()).select(F.col("points").cast("double").alias("p"))
    probes = spark.createDataFrame([(0.0,), (28.0,), (12.5,)], "p double")
    values = found.unionByName(probes).distinct()
    rank = ladder.points_to_rank(F.col("p"))
    return values.select("p", rank["tier"].alias("tier"), rank["division"].alias("division"))


def picks_by_champion(spark: SparkSession, root: str) -> DataFrame:
    """Match and champion of every participant row, champion descending."""
    return measures.picks_by_champion(read_table(spark, root, "players_match"))


def item_picks_for_champion(spark: SparkSession, root: str, champion_key: int = DEFAULT_CHAMPION_KEY) -> DataFrame:
    """Item-slot rows of one champion, sorted by match.

    The champion filter is applied to the staged participants before the
    seven-way unpivot, so only that champion's rows are expanded.
    """
    players = common.staged_players(spark, root, ["championId", *staging.ITEM_SLOTS])
    picks = marts.champion_item_picks(
        players.where(F.col("championId") == F.lit(champion_key)),
        common.items(spark, root),
        common.champions(spark, root),
        common.match_rank(spark, root),
    )
    return measures.item_picks_for_champion(picks, champion_key)


def project_primary_runes(spark: SparkSession, root: str) -> DataFrame:
    """The four primary rune ids of every participant row."""
    return measures.project_primary_runes(read_table(spark, root, "players_match"))


def ladder_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One representative league row per tier and division."""
    return measures.ladder_coverage(read_table(spark, root, "leagues"))


def _ladder_values() -> str:
    return ", ".join(f"('{t}', '{d}', {p})" for t, d, p in RANK_LADDER)


PICK_BAN_RATES_BY_RANK_SQL = with_marts(
    """
SELECT e.championId, e.champion_name, e.tier, e.division, e.picks, e.bans, coalesce(t.matches, 0) AS matches,
  e.picks * 100 / nullif(t.matches, 0) AS pick_rate, e.bans * 100 / nullif(t.matches, 0) AS ban_rate,
  e.picks * 100 / nullif(t.matches, 0) - e.bans * 100 / nullif(t.matches, 0) AS pick_ban_diff
FROM ev e LEFT JOIN tot t ON e.tier IS NOT DISTINCT FROM t.tier AND e.division IS NOT DISTINCT FROM t.division
""",
    """
ev AS (
  SELECT championId, champion_name, coalesce(tier, 'UNRANKED') AS tier, division,
    count(*) FILTER (WHERE type = 'pick') AS picks, count(*) FILTER (WHERE type = 'ban') AS bans
  FROM champion_picks_bans GROUP BY ALL
), tot AS (
  SELECT coalesce(tier, 'UNRANKED') AS tier, division, count(*) AS matches FROM match_rank GROUP BY ALL
)
""",
)

PICK_BAN_RATES_OVERALL_SQL = with_marts(
    """
SELECT championId, champion_name, picks, bans, m AS matches, picks * 100 / nullif(m, 0) AS pick_rate,
  bans * 100 / nullif(m, 0) AS ban_rate, picks * 100 / nullif(m, 0) - bans * 100 / nullif(m, 0) AS pick_ban_diff
FROM ev, (SELECT count(*) AS m FROM match_rank)
""",
    """
ev AS (
  SELECT championId, champion_name, count(*) FILTER (WHERE type = 'pick') AS picks,
    count(*) FILTER (WHERE type = 'ban') AS bans
  FROM champion_picks_bans GROUP BY ALL
)
""",
)

BANNED_MATCH_COUNT_SQL = with_marts(
    f"""
SELECT count(DISTINCT matchId) AS banned_matches FROM champion_picks_bans
WHERE championId = '{DEFAULT_CHAMPION_ID}' AND type = 'ban'
"""
)

CHAMPION_WIN_RATES_BY_RANK_SQL = with_marts(
    """
SELECT c.id, coalesce(r.tier, 'UNRANKED') AS tier, r.division, count(*) AS games,
  count(*) FILTER (WHERE p.win) AS wins, count(*) FILTER (WHERE p.win) * 100 / count(*) AS win_rate
FROM dedup_players p LEFT JOIN match_rank r ON r.matchId = p.matchId JOIN champions c ON c.key = p.championId
GROUP BY c.id, coalesce(r.tier, 'UNRANKED'), r.division
"""
)

MATCHES_BY_RANK_SQL = with_marts(
    """
SELECT coalesce(m.tier, 'UNRANKED') AS tier, m.division, l.points, count(*) AS matches,
  count(*) * 100 / (SELECT count(*) FROM match_rank) AS share_pcnt
FROM match_rank m LEFT JOIN ladder l ON l.tier = m.tier AND l.division = m.division
GROUP BY coalesce(m.tier, 'UNRANKED'), m.division, l.points
"""
)

TOP_ITEMS_SQL = with_marts(
    """
SELECT championId, tier, division, item_class, item_rank, itemId, name, picks FROM (
  SELECT *, row_number() OVER (PARTITION BY championId, tier, division, item_class
    ORDER BY picks DESC, name ASC NULLS FIRST, itemId ASC NULLS FIRST) AS item_rank
  FROM counted) WHERE item_rank <= 5
""",
    """
classed AS (
  SELECT *, CASE WHEN itemIsBoots THEN 'boots' WHEN itemIsVision OR itemIsTrinket THEN 'vision'
    WHEN item_tier >= 3 THEN 'mythic_legendary' END AS item_class
  FROM champion_item_picks WHERE name IS NOT NULL
),
counted AS (
  SELECT championId, tier, division, item_class, itemId, name, count(*) AS picks
  FROM classed WHERE item_class IS NOT NULL GROUP BY ALL
)
""",
)

MASTERY_LEVEL_SHARE_SQL = with_marts(
    """
SELECT id, championLevel, count(*) AS players,
  count(*) * 100 / sum(count(*)) OVER (PARTITION BY id) AS share_pcnt
FROM player_champion_mastery WHERE champion_id IS NOT NULL GROUP BY id, championLevel
"""
)

MASTERY_POINTS_HISTOGRAM_SQL = with_marts(
    """
SELECT id, CAST(floor(championPoints / 2500) * 2500 AS BIGINT) AS bin_start, count(*) AS players
FROM player_champion_mastery WHERE champion_id IS NOT NULL AND championPoints IS NOT NULL GROUP BY ALL
"""
)

TOP_MASTERY_PLAYERS_SQL = with_marts(
    """
SELECT id, rank, summonerName, region, tier, division, championLevel, championPoints FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY championPoints DESC NULLS LAST,
    summonerName ASC NULLS FIRST, region ASC NULLS FIRST) AS rank
  FROM player_champion_mastery WHERE champion_id IS NOT NULL) WHERE rank <= 10
"""
)

TOP_RUNES_SQL = with_marts(
    """
SELECT id, category, rune_rank, rune_name, rune_path, picks FROM (
  SELECT *, row_number() OVER (PARTITION BY id, category ORDER BY picks DESC, rune_name ASC NULLS FIRST) AS rune_rank
  FROM counted) WHERE rune_rank <= 3
""",
    """
categorised AS (
  SELECT *, CASE rune_detail WHEN 'Keystone' THEN 'keystone'
    WHEN 'Primary Slot 1' THEN 'primary' WHEN 'Primary Slot 2' THEN 'primary' WHEN 'Primary Slot 3' THEN 'primary'
    WHEN 'Secondary Slot 1' THEN 'secondary' WHEN 'Secondary Slot 2' THEN 'secondary' END AS category
  FROM champion_rune_picks WHERE id IS NOT NULL AND rune_name IS NOT NULL
),
counted AS (
  SELECT id, category, rune_name, count(*) AS picks, min(rune_path) AS rune_path
  FROM categorised WHERE category IS NOT NULL GROUP BY id, category, rune_name
)
""",
)

TOP_RUNE_PATH_SQL = with_marts(
    """
SELECT id, rune_path, picks, total FROM (
  SELECT *, sum(picks) OVER (PARTITION BY id) AS total,
    row_number() OVER (PARTITION BY id ORDER BY picks DESC, rune_path ASC) AS r
  FROM (SELECT id, rune_path, count(*) AS picks FROM champion_rune_picks
        WHERE rune_detail = 'Keystone' AND id IS NOT NULL AND rune_path IS NOT NULL GROUP BY ALL)) WHERE r = 1
"""
)

ASSET_URLS_SQL = f"""
SELECT 'champion' AS kind, id AS asset_id, '{DEFAULT_ASSET_BASE}/13.7.1/img/champion/' || image AS url
FROM champion_info WHERE version = '13.7.1'
UNION ALL
SELECT 'item' AS kind, CAST(id AS VARCHAR) AS asset_id,
  '{DEFAULT_ASSET_BASE}/13.7.1/img/item/' || CAST(id AS VARCHAR) || '.png' AS url
FROM item_info WHERE version = '13.7.1'
"""

RANK_TO_POINTS_SQL = f"""
WITH ladder(tier, division, points) AS (VALUES {_ladder_values()})
SELECT g.leagueId, g.tier, g.division, d.points
FROM leagues g LEFT JOIN ladder d ON d.tier = g.tier AND d.division = g.division
"""

POINTS_TO_RANK_SQL = f"""
WITH ladder(tier, division, points) AS (VALUES {_ladder_values()}),
found AS (SELECT d.points FROM leagues g JOIN ladder d ON d.tier = g.tier AND d.division = g.division),
probes AS (SELECT CAST(points AS DOUBLE) AS p FROM found UNION SELECT * FROM (VALUES (0.0), (28.0), (12.5)) v(p))
SELECT CAST(p AS DOUBLE) AS p, d.tier, d.division FROM probes LEFT JOIN ladder d ON d.points = p
"""

PICKS_BY_CHAMPION_SQL = "SELECT matchId, championId FROM players_match ORDER BY championId DESC"

ITEM_PICKS_FOR_CHAMPION_SQL = with_marts(
    f"SELECT * FROM champion_item_picks WHERE championId = {DEFAULT_CHAMPION_KEY} ORDER BY matchId"
)

PROJECT_PRIMARY_RUNES_SQL = """
SELECT matchId, summonerName, primaryStyle_0_id, primaryStyle_1_id, primaryStyle_2_id, primaryStyle_3_id
FROM players_match
"""

LADDER_COVERAGE_SQL = """
SELECT tier, division, leagueId, queue, name, region, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY tier, division ORDER BY leagueId ASC NULLS FIRST, queue ASC NULLS FIRST,
    name ASC NULLS FIRST, region ASC NULLS FIRST, last_updated ASC NULLS FIRST) AS rn
  FROM leagues) WHERE rn = 1
"""

TOP_MASTERY_PLAYERS_OVERALL_SQL = f"""
SELECT row_number() OVER (ORDER BY points DESC, summonerName NULLS FIRST, region NULLS FIRST) AS rank,
  summonerName, region, champions, points
FROM (
  SELECT summonerName, region, count(*) AS champions, CAST(sum(championPoints) AS BIGINT) AS points
  FROM ({DEDUP_MASTERY_SQL}) WHERE championPoints IS NOT NULL GROUP BY summonerName, region)
ORDER BY rank LIMIT 10
"""

_FIRST_SIDES_SQL = " UNION ALL ".join(
    f"SELECT matchId, '{o}' AS objective, CASE WHEN {side}_{o}_isFirstKill AND NOT coalesce({other}_{o}_isFirstKill, false) THEN {side}_win END AS won FROM teams"
    for o in TEAM_OBJECTIVES
    for side, other in (("blue", "red"), ("red", "blue"))
)
FIRST_OBJECTIVE_WIN_RATES_SQL = f"""
WITH teams AS ({DEDUP_TEAMS_SQL}), ranks AS ({MATCH_RANK_SQL}), games AS ({_FIRST_SIDES_SQL})
SELECT objective, coalesce(tier, 'UNRANKED') AS tier, count(*) AS games, count(*) FILTER (won) AS wins,
  100.0::DOUBLE * count(*) FILTER (won) / count(*) AS win_rate
FROM games LEFT JOIN ranks USING (matchId) WHERE won IS NOT NULL GROUP BY 1, 2
"""
