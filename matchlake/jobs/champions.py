"""Champion comparisons as jobs over a folder of lake tables, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import common
from matchlake.jobs.marts import with_marts
from matchlake.operators import champions, patches, staging
from matchlake.operators.staging import ITEM_SLOTS, PLAYER_MART_COLUMNS
from matchlake.sources.tables import read_table


def champion_pair_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often a champion wins beside each ally and against each opponent."""
    return champions.champion_pair_win_rates(common.staged_players(spark, root, ["championId", "teamId", "win"]), common.champions(spark, root))


def champion_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One card per champion and match tier, and one over all tiers."""
    players = common.staged_players(spark, root, ["championId", "win", *ITEM_SLOTS, "primaryStyle_0_id"])
    return champions.champion_scorecard(
        players, common.staged_teams(spark, root), common.match_rank(spark, root),
        common.champions(spark, root), common.items(spark, root), common.runes(spark, root),
    )


def champion_trend_by_patch(spark: SparkSession, root: str) -> DataFrame:
    """Rates of every champion per game patch, and their change since the patch before."""
    players = common.staged_players(spark, root, ["championId", "win"])
    matches = staging.dedup_matches(read_table(spark, root, "general_match"))
    return champions.champion_trend_by_patch(players, common.staged_teams(spark, root), matches, common.champions(spark, root))


def core_build_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each champion wins with each core of three completed items."""
    players = common.staged_players(spark, root, ["championId", "win", *ITEM_SLOTS])
    return champions.core_build_win_rates(players, common.champions(spark, root), common.items(spark, root))


def patch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of champions and items that differ from the patch before."""
    return patches.patch_changes(read_table(spark, root, "champion_info"), read_table(spark, root, "item_info"))


CHAMPION_PAIR_WIN_RATES_SQL = with_marts(
    """
SELECT a.id, b.id AS other_id, CASE WHEN a.teamId = b.teamId THEN 'ally' ELSE 'enemy' END AS relation, count(*) AS games,
  count(*) FILTER (WHERE a.win) AS wins, count(*) FILTER (WHERE a.win) * 100 / count(*) AS win_rate
FROM sided a JOIN sided b ON a.matchId = b.matchId AND a.summonerName IS DISTINCT FROM b.summonerName
GROUP BY ALL
""",
    f"""
sided AS (
  SELECT c.id, p.* FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId, summonerName
      ORDER BY last_update ASC NULLS LAST, {", ".join(f'"{c}" ASC NULLS FIRST' for c in PLAYER_MART_COLUMNS)}, teamId) AS rn
    FROM players_match) p
  JOIN champions c ON c.key = p.championId WHERE rn = 1)
""",
)

CHAMPION_SCORECARD_SQL = with_marts(
    """
SELECT c.id, t.choice AS tier, t.matches,
  coalesce(e.picks, 0) AS picks, coalesce(e.bans, 0) AS bans,
  coalesce(e.picks, 0) * 100 / nullif(t.matches, 0) AS pick_rate, coalesce(e.bans, 0) * 100 / nullif(t.matches, 0) AS ban_rate,
  coalesce(g.games, 0) AS games, coalesce(g.wins, 0) AS wins, g.wins * 100 / g.games AS win_rate,
  i.itemId AS top_item, k.rune_name AS top_keystone
FROM champions c CROSS JOIN (SELECT choice, count(*) AS matches FROM choices GROUP BY choice) t
LEFT JOIN (SELECT championId AS id, choice, count(*) FILTER (WHERE type = 'pick') AS picks, count(*) FILTER (WHERE type = 'ban') AS bans
  FROM champion_picks_bans JOIN choices USING (matchId) GROUP BY ALL) e ON e.id = c.id AND e.choice = t.choice
LEFT JOIN (SELECT championId, choice, count(*) AS games, count(*) FILTER (WHERE win) AS wins
  FROM dedup_players JOIN choices USING (matchId) GROUP BY ALL) g ON g.championId = c.key AND g.choice = t.choice
LEFT JOIN (SELECT id, choice, itemId, row_number() OVER (PARTITION BY id, choice ORDER BY count(*) DESC, itemId) AS place
  FROM champion_item_picks JOIN choices USING (matchId) WHERE item_tier >= 3 GROUP BY id, choice, itemId) i ON i.id = c.id AND i.choice = t.choice AND i.place = 1
LEFT JOIN (SELECT id, choice, rune_name, row_number() OVER (PARTITION BY id, choice ORDER BY count(*) DESC, rune_name) AS place
  FROM champion_rune_picks JOIN choices USING (matchId) WHERE rune_detail = 'Keystone' AND rune_name IS NOT NULL GROUP BY id, choice, rune_name) k
  ON k.id = c.id AND k.choice = t.choice AND k.place = 1
""",
    """
choices AS (
  SELECT matchId, 'ALL' AS choice FROM match_rank UNION ALL SELECT matchId, coalesce(tier, 'UNRANKED') FROM match_rank)
""",
)

CHAMPION_TREND_BY_PATCH_SQL = with_marts(
    """
SELECT id, patch, matches, picks, bans, pick_rate, ban_rate, win_rate,
  pick_rate - lag(pick_rate) OVER before AS pick_rate_change, ban_rate - lag(ban_rate) OVER before AS ban_rate_change,
  win_rate - lag(win_rate) OVER before AS win_rate_change
FROM (
  SELECT c.id, t.patch, t.matches, coalesce(e.picks, 0) AS picks, coalesce(e.bans, 0) AS bans,
    coalesce(e.picks, 0) * 100 / t.matches AS pick_rate, coalesce(e.bans, 0) * 100 / t.matches AS ban_rate, g.win_rate
  FROM champions c CROSS JOIN (SELECT patch, count(*) AS matches FROM patches GROUP BY patch) t
  LEFT JOIN (SELECT championId AS id, patch, count(*) FILTER (WHERE type = 'pick') AS picks, count(*) FILTER (WHERE type = 'ban') AS bans
    FROM champion_picks_bans JOIN patches USING (matchId) GROUP BY ALL) e ON e.id = c.id AND e.patch = t.patch
  LEFT JOIN (SELECT championId, patch, count(*) FILTER (WHERE win) * 100 / count(*) AS win_rate
    FROM dedup_players JOIN patches USING (matchId) GROUP BY ALL) g ON g.championId = c.key AND g.patch = t.patch)
WINDOW before AS (PARTITION BY id ORDER BY CAST(split_part(patch, '.', 1) AS INTEGER), CAST(split_part(patch, '.', 2) AS INTEGER))
""",
    """
patches AS (
  SELECT matchId, regexp_extract(gameVersion, '^([0-9]+[.][0-9]+)([.]|$)', 1) AS patch FROM dedup_matches
  WHERE regexp_matches(gameVersion, '^[0-9]+[.][0-9]+([.]|$)'))
""",
)

CORE_BUILD_WIN_RATES_SQL = with_marts(
    """
SELECT a.id, a.item AS item_1, b.item AS item_2, c.item AS item_3, count(*) AS games, count(*) FILTER (WHERE a.win) AS wins,
  count(*) FILTER (WHERE a.win) * 100 / count(*) AS win_rate
FROM held a JOIN held b ON a.participant = b.participant AND a.item < b.item JOIN held c ON b.participant = c.participant AND b.item < c.item
GROUP BY ALL
""",
    f"""
numbered AS (SELECT *, row_number() OVER () AS participant FROM dedup_players),
held AS (
  SELECT DISTINCT s.participant, c.id, s.win, s.item
  FROM (SELECT participant, championId, win, unnest([{", ".join(ITEM_SLOTS)}]) AS item FROM numbered) s
  JOIN champions c ON c.key = s.championId JOIN items i ON i.id = s.item WHERE i.depth >= 3 AND i.id <> 0)
""",
)


def _changes_sql(kind: str, table: str, key: str, fields: list[str]) -> tuple[str, str]:
    """Changes of one catalog table, by looking up every entry in the version before: the statement and its tables."""
    values = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in fields)
    return f"""
SELECT '{kind}' AS kind, coalesce(n.id, o.id) AS id, coalesce(n.version, o.next) AS version, coalesce(n.field, o.field) AS field,
  coalesce(n.previous, o.version) AS previous_version, coalesce(n.name, o.name) AS name, o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM {kind}_values WHERE previous IS NOT NULL) n
FULL JOIN (SELECT * FROM {kind}_values WHERE next IS NOT NULL) o ON o.id = n.id AND o.field = n.field AND o.next = n.version
WHERE o.value IS DISTINCT FROM n.value
""", f"""
{kind}_order AS (
  SELECT version, lag(version) OVER w AS previous, lead(version) OVER w AS next FROM (SELECT DISTINCT version FROM {table})
  WINDOW w AS (ORDER BY CAST(string_split(version, '.') AS INTEGER[]))),
{kind}_values AS (
  SELECT id, version, previous, next, name, field, value FROM (
    SELECT {key} AS id, version, previous, next, name, unnest([{", ".join(f"'{f}'" for f in fields)}]) AS field, unnest([{", ".join(fields)}]) AS value
    FROM (SELECT DISTINCT {key}, version, name, {values} FROM {table}) JOIN {kind}_order USING (version)))"""


_STATS = ["hp", "mp", "movespeed", "armor", "spellblock", "attackrange", "hpregen", "mpregen", "crit", "attackdamage", "attackspeed"]
_CHAMPION_FIELDS = ["attack_stat", "defense_stat", "magic_stat", "difficulty_stat", *[f"base_{s}" for s in _STATS], *[f"{s}perlevel" for s in _STATS]]
_ITEM_FIELDS = [
    "baseGold", "sellGold", "totalGold", "depth", "itemRuneTier", "maximumStacks",
    "stat_FlatHealth", "stat_FlatAttack", "stat_FlatMagic", "stat_FlatArmor", "stat_PercentSpeed", "stat_PercentCrit",
]
_PARTS = [_changes_sql("champion", "champion_info", "key", _CHAMPION_FIELDS), _changes_sql("item", "item_info", "id", _ITEM_FIELDS)]
PATCH_CHANGES_SQL = "WITH " + ",".join(ctes for _, ctes in _PARTS) + "UNION ALL".join(select for select, _ in _PARTS)
