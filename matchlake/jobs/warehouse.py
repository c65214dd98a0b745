"""Lake snapshots, warehouse tables and published models as jobs, with SQL statements.

Jobs that write do so under a fresh folder of the shared checkpoint location
(lake snapshots) or into the session's warehouse (tables), then return what
a reader sees.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.jobs import common
from matchlake.jobs.ingest import DEFAULT_RUN_TS
from matchlake.jobs.marts import with_marts
from matchlake.jobs.staging import DEDUP_ACCOUNTS_SQL
from matchlake.operators import marts, staging
from matchlake.plans import refresh, warehouse
from matchlake.sources import sinks
from matchlake.sources.tables import DEFAULT_PATCH, read_table, work_dir

WAREHOUSE_DATABASE = "matchlake_warehouse"
MARTS_DATABASE = "matchlake_marts"


def _database(spark: SparkSession, name: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name + "."


def write_snapshot(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append one run of account snapshots to a lake table and read the table back."""
    out = work_dir(spark, "snapshots")
    path = sinks.write_snapshot(read_table(spark, root, "accounts"), out, "accounts", run_ts)
    return sinks.read_snapshots(spark, path)


def save_table(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the league snapshots as a warehouse table partitioned by tier."""
    prefix = _database(spark, WAREHOUSE_DATABASE)
    return sinks.save_table(read_table(spark, root, "leagues"), prefix + "leagues", ["tier"])


def publish_model(spark: SparkSession, root: str, name: str = "dedup_accounts", kind: str = "view") -> DataFrame:
    """Publish the latest accounts for SQL users and read them back by name."""
    return sinks.publish_model(staging.dedup_accounts(read_table(spark, root, "accounts")), name, kind)


def load_warehouse(spark: SparkSession, root: str, version: str = DEFAULT_PATCH) -> DataFrame:
    """Load every lake table into a typed, partitioned warehouse table; report row counts."""
    prefix = _database(spark, WAREHOUSE_DATABASE)
    sources = {t: read_table(spark, root, t) for t in warehouse.WAREHOUSE_TABLES}
    return warehouse.load_warehouse(sources, version, prefix)


def staging_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine staging models, by name."""
    return {
        "dedup_accounts": staging.dedup_accounts(read_table(spark, root, "accounts")),
        "dedup_leagues": staging.dedup_leagues(read_table(spark, root, "leagues")),
        "dedup_mastery": staging.dedup_mastery(read_table(spark, root, "champion_mastery")),
        "dedup_matches": staging.dedup_matches(read_table(spark, root, "general_match")),
        "dedup_players": staging.dedup_players(read_table(spark, root, "players_match")),
        "dedup_teams": common.staged_teams(spark, root),
        "dedup_challenges": staging.dedup_challenges(read_table(spark, root, "player_challenges_match")),
        "ranked_accounts": common.ranked_accounts(spark, root),
        "ranked_participants": common.ranked_participants(spark, root),
    }


def build_staging_models(spark: SparkSession, root: str) -> DataFrame:
    """Publish the nine staging models as views and report their row counts."""
    return warehouse.build_staging_models(staging_models(spark, root))


def core_mart_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staged inputs shared by several marts, stored once per refresh."""
    return {
        "match_rank": common.match_rank(spark, root),
        "staged_players": common.staged_players(spark, root, staging.PLAYER_MART_COLUMNS),
        "staged_teams": common.staged_teams(spark, root),
        "staged_mastery": staging.dedup_mastery(read_table(spark, root, "champion_mastery")),
        "ranked_accounts": common.ranked_accounts(spark, root),
    }


def core_mart_builders(spark: SparkSession, root: str) -> dict:
    """Every dashboard mart as a function of the stored shared inputs."""
    champs = common.champions(spark, root)
    keys = marts.catalog_keys(champs)
    matches = read_table(spark, root, "general_match").select("matchId")
    items, runes = common.items(spark, root), common.runes(spark, root)
    return {
        "champion_picks": lambda s: marts.champion_picks(s["staged_players"], champs, s["match_rank"], keys),
        "champion_bans": lambda s: marts.champion_bans(s["staged_teams"], s["match_rank"], keys),
        "champion_pick_counts": lambda s: marts.champion_pick_counts(s["staged_players"], champs, keys),
        "champion_pick_rate": lambda s: marts.champion_pick_rate(s["staged_players"], matches, champs),
        "champion_picks_bans": lambda s: marts.champion_picks_bans(
            s["staged_players"], s["staged_teams"], champs, s["match_rank"]
        ),
        "champion_item_picks": lambda s: marts.champion_item_picks(s["staged_players"], items, champs, s["match_rank"]),
        "champion_rune_picks": lambda s: marts.champion_rune_picks(s["staged_players"], runes, champs, s["match_rank"]),
        "player_champion_mastery": lambda s: marts.player_champion_mastery(s["staged_mastery"], s["ranked_accounts"], champs),
        "mastery_level_matrix": lambda s: marts.mastery_level_matrix(s["staged_mastery"], keys),
        "mastery_points_matrix": lambda s: marts.mastery_points_matrix(s["staged_mastery"], keys),
        "player_win_rates": lambda s: marts.player_win_rates(s["ranked_accounts"]),
    }


def build_core_marts(spark: SparkSession, root: str) -> DataFrame:
    """Fully refresh every dashboard mart as a table and report row counts."""
    prefix = _database(spark, MARTS_DATABASE)
    return warehouse.build_core_marts(
        spark, core_mart_inputs(spark, root), core_mart_builders(spark, root), prefix, reported=("match_rank",)
    )


def refresh_marts_incrementally(spark: SparkSession, root: str) -> DataFrame:
    """The win-rate mart, brought up to date by one run for each UTC calendar month of deliveries."""
    day = lambda time: F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    times = {"players_match": "last_update", "accounts": "last_updated", "leagues": "last_updated"}
    rows = {t: read_table(spark, root, t).withColumn("month", F.trunc(day(F.col(time)), "month")) for t, time in times.items()}
    months = functools.reduce(DataFrame.union, [df.select("month") for df in rows.values()]).distinct().orderBy("month").collect()
    tables = refresh.open_win_rates(spark, work_dir(spark, "win-rates"))
    for run in months:
        refresh.refresh_win_rates(tables, *[df.where(F.col("month").eqNullSafe(F.lit(run.month))) for df in rows.values()])
    return refresh.read_win_rates(tables, common.champions(spark, root))


WRITE_SNAPSHOT_SQL = "SELECT *, TIMESTAMP '2023-06-01 00:00:00' AS run_ts FROM accounts"
SAVE_TABLE_SQL = "SELECT * FROM leagues"
PUBLISH_MODEL_SQL = DEDUP_ACCOUNTS_SQL

LOAD_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    + (" WHERE version = '13.7.1'" if t in warehouse.CATALOG_TABLES else "")
    for t in warehouse.WAREHOUSE_TABLES
)

BUILD_STAGING_MODELS_SQL = with_marts(
    """
SELECT 'dedup_accounts' AS table_name, count(*) AS rows FROM dedup_accounts
UNION ALL SELECT 'dedup_leagues', count(*) FROM dedup_leagues
UNION ALL SELECT 'dedup_mastery', count(*) FROM dedup_mastery
UNION ALL SELECT 'dedup_matches', count(*) FROM dedup_matches
UNION ALL SELECT 'dedup_players', count(*) FROM dedup_players
UNION ALL SELECT 'dedup_teams', count(*) FROM dedup_teams
UNION ALL SELECT 'dedup_challenges', count(*) FROM (SELECT DISTINCT summonerName, matchId FROM player_challenges_match)
UNION ALL SELECT 'ranked_accounts', count(*) FROM ranked_accounts
UNION ALL SELECT 'ranked_participants', count(*) FROM ranked_participants
"""
)

BUILD_CORE_MARTS_SQL = with_marts(
    """
SELECT 'match_rank' AS table_name, count(*) AS rows FROM match_rank
UNION ALL SELECT 'champion_picks', count(DISTINCT matchId) FROM dedup_players
UNION ALL SELECT 'champion_bans', count(*) FROM dedup_teams
UNION ALL SELECT 'champion_pick_counts', 1
UNION ALL SELECT 'champion_pick_rate', count(*) FROM champions
UNION ALL SELECT 'champion_picks_bans', count(*) FROM champion_picks_bans
UNION ALL SELECT 'champion_item_picks', count(*) FROM champion_item_picks
UNION ALL SELECT 'champion_rune_picks', count(*) FROM champion_rune_picks
UNION ALL SELECT 'player_champion_mastery', count(*) FROM player_champion_mastery
UNION ALL SELECT 'mastery_level_matrix', count(*) FROM (SELECT DISTINCT summonerName, region FROM dedup_mastery)
UNION ALL SELECT 'mastery_points_matrix', count(*) FROM (SELECT DISTINCT summonerName, region FROM dedup_mastery)
UNION ALL SELECT 'player_win_rates', count(*) FROM ranked_accounts
"""
)
