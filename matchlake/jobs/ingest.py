"""Flattening and ingesting crawled responses as jobs, with SQL statements.

Flatteners read the landed ``ladder_payloads`` and ``match_payloads`` tables
with their declared schemas.  The ingestion jobs write lake snapshot tables
under a fresh folder in the shared checkpoint location and report the rows
they wrote, counted from what was written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.regions import REGION_GROUPS
from matchlake.operators import catalog, flatten, sampling
from matchlake.operators.staging import TEAM_OBJECTIVES
from matchlake.plans import ingest as ingest_plans
from matchlake.sources.payloads import scan_payloads
from matchlake.sources.tables import read_table, table_path, work_dir

# Ingestion time stamped on flattened rows when a job is run without one.
DEFAULT_RUN_TS = datetime(2023, 6, 1, tzinfo=timezone.utc)
# Rank whose ladder union_ladders shows when run without parameters.
DEFAULT_LADDER_RANK = ("GOLD", "I")
ALL_REGIONS = [r for regions in REGION_GROUPS.values() for r in regions]
# Sample size per crawl rank and seed of sample_crawl_targets when run without parameters.
DEFAULT_SAMPLE_N = 10
DEFAULT_SAMPLE_SEED = "matchlake"


def _ladders(spark: SparkSession, root: str) -> DataFrame:
    return scan_payloads(spark, table_path(root, "ladder_payloads"), "ladder")


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return scan_payloads(spark, table_path(root, "match_payloads"), "match")


def flatten_apex_leagues(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One league row per non-empty apex ladder document."""
    return flatten.flatten_apex_leagues(_ladders(spark, root), ts)


def flatten_apex_entries(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One entry row per player of each apex ladder document."""
    return flatten.flatten_apex_entries(_ladders(spark, root), ts)


def flatten_paged_entries(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS, max_page: int | None = None) -> DataFrame:
    """One entry row per player of the paged ladder responses."""
    return flatten.flatten_paged_entries(_ladders(spark, root), ts, max_page)


def flatten_paged_leagues(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS, max_page: int | None = None) -> DataFrame:
    """League rows derived from paged entries, one per league per response."""
    return flatten.flatten_paged_leagues(_ladders(spark, root), ts, max_page)


def union_ladders(
    spark: SparkSession,
    root: str,
    tier: str = DEFAULT_LADDER_RANK[0],
    division: str | None = DEFAULT_LADDER_RANK[1],
    regions: list[str] | None = None,
    ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Entry rows of one rank across regions."""
    return flatten.union_ladders(_ladders(spark, root), tier, division, ALL_REGIONS if regions is None else regions, ts)


def flatten_match_general(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One general row per match document."""
    return flatten.flatten_match_general(_matches(spark, root), ts)


def flatten_match_players(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One row per participant of each match document."""
    return flatten.flatten_match_players(_matches(spark, root), ts)


def flatten_match_teams(spark: SparkSession, root: str) -> DataFrame:
    """Both teams of each match document in one row."""
    return flatten.flatten_match_teams(_matches(spark, root))


def flatten_match_challenges(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One challenge row per participant that has a challenges map."""
    return flatten.flatten_match_challenges(_matches(spark, root), ts)


def sample_crawl_targets(
    spark: SparkSession, root: str, n: int | None = DEFAULT_SAMPLE_N, seed: str = DEFAULT_SAMPLE_SEED
) -> DataFrame:
    """Seeded sample of at most n distinct match ids per crawl rank."""
    ids = read_table(spark, root, "match_payloads").select("crawl_queue", "crawl_tier", "crawl_division", "match_id")
    return sampling.sample_n(ids.distinct(), ["crawl_queue", "crawl_tier", "crawl_division"], ["match_id"], n, seed)


def ingest_match_payloads(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write one run's four flat match tables and report the rows written."""
    contracts = {t: read_table(spark, root, t).schema for t in ingest_plans.MATCH_TABLES}
    out = work_dir(spark, "match-lake")
    return ingest_plans.ingest_match_payloads(_matches(spark, root), out, ts, contracts)


def ingest_ladder_payloads(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write one run's league and entry tables and report the rows written."""
    out = work_dir(spark, "ladder-lake")
    return ingest_plans.ingest_ladder_payloads(_ladders(spark, root), out, ts)


_TS_SQL = "TIMESTAMP '2023-06-01 00:00:00'"
_ENTRY_COLS = ", ".join(f"e.{f} AS {f}" for f in flatten.ENTRY_FIELDS)

FLATTEN_APEX_LEAGUES_SQL = f"""
SELECT leagueId, region, queue, tier, 'I' AS division, name, {_TS_SQL} AS last_updated
FROM ladder_payloads WHERE page IS NULL AND len(entries) > 0
"""

FLATTEN_APEX_ENTRIES_SQL = f"""
SELECT leagueId, region, {_ENTRY_COLS}, {_TS_SQL} AS last_updated
FROM (SELECT leagueId, region, unnest(entries) AS e FROM ladder_payloads WHERE page IS NULL)
"""

FLATTEN_PAGED_ENTRIES_SQL = f"""
SELECT e.leagueId AS leagueId, region, {_ENTRY_COLS}, {_TS_SQL} AS last_updated
FROM (SELECT region, unnest(entries) AS e FROM ladder_payloads WHERE page IS NOT NULL)
"""

FLATTEN_PAGED_LEAGUES_SQL = f"""
WITH responses AS (SELECT row_number() OVER () AS rid, * FROM ladder_payloads WHERE page IS NOT NULL),
entries AS (
  SELECT rid, region, queue, unnest(entries) AS e, unnest(generate_series(1, len(entries))) AS pos FROM responses
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY rid, e.leagueId ORDER BY pos) AS rn FROM entries
)
SELECT e.leagueId AS leagueId, region, queue, e.tier AS tier, e.rank AS division, CAST(NULL AS VARCHAR) AS name,
  {_TS_SQL} AS last_updated
FROM firsts WHERE rn = 1
"""

UNION_LADDERS_SQL = f"""
SELECT e.leagueId AS leagueId, region, {_ENTRY_COLS}, {_TS_SQL} AS last_updated
FROM (SELECT region, unnest(entries) AS e FROM ladder_payloads
      WHERE page IS NOT NULL AND tier = '{DEFAULT_LADDER_RANK[0]}' AND division = '{DEFAULT_LADDER_RANK[1]}'
        AND region IN ({", ".join(repr(r) for r in ALL_REGIONS)}))
"""

FLATTEN_MATCH_GENERAL_SQL = f"""
SELECT metadata.matchId AS matchId, metadata.dataVersion AS dataVersion, info.gameCreation AS gameCreation,
  info.gameDuration AS gameDuration, info.gameEndTimestamp AS gameEndTimestamp, info.gameId AS gameId,
  info.gameMode AS gameMode, info.gameName AS gameName, info.gameStartTimestamp AS gameStartTimestamp,
  info.gameType AS gameType, info.gameVersion AS gameVersion, info.mapId AS mapId, info.platformId AS platformId,
  info.queueId AS queueId, info.tournamentCode AS tournamentCode, {_TS_SQL} AS last_update
FROM match_payloads
"""

_PLAYER_SCALARS = [
    "puuid", "summonerId", "summonerName", "participantId", "teamId", "championId", "championName", "win",
    "kills", "deaths", "assists", "champLevel", "goldEarned", "totalMinionsKilled", "visionScore", "timePlayed",
    "item0", "item1", "item2", "item3", "item4", "item5", "item6", "summoner1Id", "summoner2Id",
    "individualPosition", "teamPosition",
]


def _style_cols(description: str, count: int) -> str:
    style = f"list_filter(p.perks.styles, lambda s: s.description = '{description}')[1]"
    cols = [f"{style}.style AS {description}_id"]
    for i in range(count):
        for name, src in flatten.PERK_SELECTION_FIELDS:
            cols.append(f"{style}.selections[{i + 1}].{src} AS {description}_{i}_{name}")
    return ", ".join(cols)


FLATTEN_MATCH_PLAYERS_SQL = f"""
SELECT matchId, {", ".join(f"p.{c} AS {c}" for c in _PLAYER_SCALARS)},
  p.perks.statPerks.defense AS statPerks_defense, p.perks.statPerks.flex AS statPerks_flex,
  p.perks.statPerks.offense AS statPerks_offense,
  {", ".join(_style_cols(d, n) for d, n in flatten.PERK_STYLES)},
  {_TS_SQL} AS last_update
FROM (SELECT metadata.matchId AS matchId, unnest(info.participants) AS p FROM match_payloads)
"""


def _team_cols() -> str:
    cols = []
    for t in range(1, 11):
        cols.append(f"list_filter(bans, lambda b: b.pickTurn = {t})[-1].championId AS bans_turn_{t}")
    for side, pick in (("blue", "t.teamId = 100"), ("red", "(t.teamId = 100) IS NOT TRUE")):
        team = f"list_filter(info.teams, lambda t: {pick})[-1]"
        for obj in TEAM_OBJECTIVES:
            cols.append(f"element_at({team}.objectives, '{obj}')[1].first AS {side}_{obj}_isFirstKill")
            cols.append(f"element_at({team}.objectives, '{obj}')[1].kills AS {side}_{obj}_kills")
        cols.append(f"{team}.win AS {side}_win")
    return ", ".join(cols)


FLATTEN_MATCH_TEAMS_SQL = f"""
SELECT matchId, {_team_cols()}
FROM (SELECT metadata.matchId AS matchId, info,
        flatten(list_transform(info.teams, lambda t: coalesce(t.bans, []))) AS bans FROM match_payloads)
"""

SAMPLE_CRAWL_TARGETS_SQL = f"""
SELECT crawl_queue, crawl_tier, crawl_division, match_id FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_queue, crawl_tier, crawl_division
    ORDER BY md5('{DEFAULT_SAMPLE_SEED}' || ':' || match_id), match_id) AS rn
  FROM (SELECT DISTINCT crawl_queue, crawl_tier, crawl_division, match_id FROM match_payloads))
WHERE rn <= {DEFAULT_SAMPLE_N}
"""


def _challenge_cols() -> str:
    cols = []
    for m in flatten.CHALLENGE_METRICS:
        key = flatten.CHALLENGE_KEY_RENAMES.get(m, m)
        cols.append(f"CAST(element_at(p.challenges, '{key}')[1] AS DOUBLE) AS {m}")
    return ", ".join(cols)


FLATTEN_MATCH_CHALLENGES_SQL = f"""
SELECT p.summonerName AS summonerName, matchId, {_TS_SQL} AS last_update, {_challenge_cols()}
FROM (SELECT metadata.matchId AS matchId, unnest(info.participants) AS p FROM match_payloads)
WHERE p.challenges IS NOT NULL
"""

INGEST_MATCH_PAYLOADS_SQL = """
SELECT 'general_match' AS table_name, count(*) AS rows FROM match_payloads
UNION ALL SELECT 'players_match', sum(len(info.participants)) FROM match_payloads
UNION ALL SELECT 'teams_match', count(*) FROM match_payloads
UNION ALL SELECT 'player_challenges_match',
  sum(len(list_filter(info.participants, lambda p: p.challenges IS NOT NULL))) FROM match_payloads
"""

INGEST_LADDER_PAYLOADS_SQL = f"""
WITH apex_leagues AS ({FLATTEN_APEX_LEAGUES_SQL}),
paged_leagues AS ({FLATTEN_PAGED_LEAGUES_SQL.replace("WITH responses AS", "SELECT * FROM (WITH responses AS", 1)}))
SELECT 'leagues' AS table_name, (SELECT count(*) FROM apex_leagues) + (SELECT count(*) FROM paged_leagues) AS rows
UNION ALL SELECT 'entries', sum(len(entries)) FROM ladder_payloads
"""


def rune_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rune paths and runes of every landed catalog document, for each patch and language."""
    docs = read_table(spark, root, "catalog_payloads")
    return catalog.rune_catalog(docs.select("version", "language", F.inline("paths")), F.col("version"))


RUNE_CATALOG_SQL = """
WITH found AS (SELECT version, language, unnest(paths) AS p FROM catalog_payloads),
levels AS (
  SELECT version, language, p.key AS rune_path, unnest(p.slots) AS slot, generate_subscripts(p.slots, 1) AS rune_level
  FROM found),
runes AS (SELECT version, language, rune_path, rune_level, unnest(slot.runes) AS r FROM levels)
SELECT version, language, CAST(p.id AS INTEGER) AS id, p.key AS key, p.name AS name, p.key AS rune_path,
  p.icon AS rune_path_icon, CAST(NULL AS VARCHAR) AS icon, CAST(NULL AS VARCHAR) AS shortDesc,
  CAST(NULL AS VARCHAR) AS longDesc, CAST(NULL AS INTEGER) AS rune_level
FROM found
UNION ALL
SELECT version, language, CAST(r.id AS INTEGER), r.key, r.name, rune_path, NULL, r.icon, r.shortDesc, r.longDesc,
  CAST(rune_level AS INTEGER)
FROM runes
"""
