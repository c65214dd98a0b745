"""Account, mastery and match rows of a crawl run, from its raw responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.keys import desc, first_per_key, tie_break
from matchlake.functions.regions import REGION_GROUPS, match_region, region_group
from matchlake.jobs import common
from matchlake.jobs.ingest import DEFAULT_RUN_TS, FLATTEN_MATCH_TEAMS_SQL
from matchlake.jobs.measures import PICK_BAN_RATES_BY_RANK_SQL
from matchlake.operators import accounts, flatten
from matchlake.operators.staging import PLAYER_MART_COLUMNS
from matchlake.plans import dashboard
from matchlake.plans import ingest as ingest_plans
from matchlake.sources.payloads import PROFILE_RESPONSE_SCHEMA, scan_payloads
from matchlake.sources.sinks import RUN_COLUMN, read_snapshots, write_snapshot
from matchlake.sources.tables import read_table, table_path, work_dir

PROFILE_COLUMNS = PROFILE_RESPONSE_SCHEMA.names


def _ladders(spark: SparkSession, root: str) -> DataFrame:
    return scan_payloads(spark, table_path(root, "ladder_payloads"), "ladder")


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return scan_payloads(spark, table_path(root, "summoner_payloads"), "profile")


def _mastery_lists(spark: SparkSession, root: str) -> DataFrame:
    return scan_payloads(spark, table_path(root, "mastery_payloads"), "mastery")


def _histories(spark: SparkSession, root: str) -> DataFrame:
    return scan_payloads(spark, table_path(root, "history_payloads"), "history")


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The last fetched profile of every player of a region."""
    return first_per_key(_profiles(spark, root), ["region", "id"], [desc("fetched_at"), *tie_break(PROFILE_COLUMNS[2:-1])])


def build_accounts(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One account row for every profile response, repeats kept, with the ladder entry if there is one."""
    return accounts.build_accounts(_profiles(spark, root), ingest_plans.ladder_tables(_ladders(spark, root), ts)["entries"], ts)


def build_mastery(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched champion mastery with its player's name, NULL for players without a profile."""
    return accounts.build_mastery(_mastery_lists(spark, root), latest_profiles(spark, root))


def explode_match_histories(spark: SparkSession, root: str) -> DataFrame:
    """Every match id of every fetched history, repeats kept."""
    return flatten.explode_match_histories(_histories(spark, root))


def plan_match_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Matches that histories name and no landed response holds, with the group to request them from."""
    named = _histories(spark, root).select("puuid", F.explode("match_ids").alias("match_id")).where(F.col("match_id").isNotNull())
    landed = read_table(spark, root, "match_payloads").select("match_id")
    missing = named.distinct().groupBy("match_id").agg(F.count("puuid").alias("players")).join(landed, "match_id", "left_anti")
    region = match_region("match_id")
    return missing.select("match_id", region.alias("region"), region_group(region).alias("region_group"), "players")


def ingest_player_payloads(spark: SparkSession, root: str, ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Writes the run's account and mastery snapshots and counts their rows; player ids aren't stored."""
    lake = work_dir(spark, "player-lake")
    written = []
    for table, rows in (("accounts", build_accounts(spark, root, ts)), ("champion_mastery", build_mastery(spark, root))):
        snapshots = read_snapshots(spark, write_snapshot(rows.drop("id", "summonerId", "puuid"), lake, table, ts))
        written.append(snapshots.where(F.col(RUN_COLUMN) == F.lit(ts)).agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    return written[0].union(written[1])


def ingest_all_ranks(
    spark: SparkSession,
    root: str,
    ts: datetime = DEFAULT_RUN_TS,
    account_limit: int | None = None,
    match_limit: int | None = None,
    seed: str = "crawl",
) -> DataFrame:
    """Writes the lake tables of a run over all ranks and counts their rows; limits are per rank."""
    contracts = {t: read_table(spark, root, t).schema for t in ingest_plans.ALL_RANK_TABLES if t != "leagues"}
    profiles = latest_profiles(spark, root)
    owners = profiles.select("puuid", "region", F.col("id").alias("summonerId"))
    histories = _histories(spark, root).select("puuid", "match_ids").join(owners, "puuid")
    matches = scan_payloads(spark, table_path(root, "match_payloads"), "match")
    return ingest_plans.ingest_all_ranks(
        _ladders(spark, root), profiles, histories, matches, _mastery_lists(spark, root),
        work_dir(spark, "crawl-lake"), ts, contracts, account_limit, match_limit, seed,
    )


def refresh_dashboard_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Pick and ban rates per rank, straight from all match, ladder and profile responses."""
    matches = scan_payloads(spark, table_path(root, "match_payloads"), "match")
    return dashboard.refresh_dashboard(matches, _ladders(spark, root), _profiles(spark, root), common.champions(spark, root), work_dir(spark, "dashboard-lake"))


EXPLODE_MATCH_HISTORIES_SQL = "SELECT unnest(match_ids) AS match_id FROM history_payloads"

_GROUPS_SQL = ", ".join(f"('{r}', '{group}')" for group, regions in REGION_GROUPS.items() for r in regions)
PLAN_MATCH_CRAWL_SQL = f"""
WITH named AS (SELECT puuid, unnest(match_ids) AS match_id FROM history_payloads),
routes(region, region_group) AS (VALUES {_GROUPS_SQL})
SELECT match_id, lower(split_part(match_id, '_', 1)) AS region, any_value(region_group) AS region_group,
  count(DISTINCT puuid) AS players
FROM named LEFT JOIN routes ON region = lower(split_part(match_id, '_', 1))
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM match_payloads) GROUP BY match_id
"""

_REST_OF_PLAYERS = ", ".join(f"NULL AS {c}" for c in PLAYER_MART_COLUMNS if c != "championId")
REFRESH_DASHBOARD_SQL = f"""
WITH players_match AS (
  SELECT matchId, p.summonerName AS summonerName, p.championId AS championId, {_REST_OF_PLAYERS}, last_update
  FROM (SELECT metadata.matchId AS matchId, fetched_at AS last_update, unnest(info.participants) AS p FROM match_payloads)),
teams_match AS ({FLATTEN_MATCH_TEAMS_SQL}),
listed AS (
  SELECT page IS NULL AS apex, leagueId, region, queue, tier, fetched_at, unnest(entries) AS e, generate_subscripts(entries, 1) AS place,
    row_number() OVER () AS response FROM ladder_payloads),
leagues AS (
  SELECT leagueId, region, queue, tier, 'I' AS division, fetched_at AS last_updated FROM listed WHERE apex
  UNION ALL
  SELECT e.leagueId, region, queue, e.tier, e.rank, fetched_at FROM (
    SELECT * FROM listed WHERE NOT apex QUALIFY row_number() OVER (PARTITION BY response, e.leagueId ORDER BY place) = 1)),
accounts AS (
  SELECT CASE WHEN l.apex THEN l.leagueId ELSE l.e.leagueId END AS leagueId, s.name, s.region, s.summonerLevel, l.e.leaguePoints AS leaguePoints,
    l.e.wins AS wins, l.e.losses AS losses, s.fetched_at AS last_updated
  FROM summoner_payloads s LEFT JOIN listed l ON l.e.summonerId = s.id AND l.region = s.region),
{PICK_BAN_RATES_BY_RANK_SQL.removeprefix("WITH ")}
"""
