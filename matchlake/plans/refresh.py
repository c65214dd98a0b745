"""Keeping the win-rate mart current from run to run.

A run brings new participant rows and new snapshots of accounts and leagues.  Only matches
that these can change are counted again: those the run delivers, and those in which a player
has moved to another rank.  What such a match counted before is taken off the mart, what it
counts now is added.  Rows that were delivered before count too, so a row that should have
come earlier replaces the later one, and a run that is applied twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.keys import desc, first_per_key, tie_break
from matchlake.functions.ranks import UNRANKED, rank_to_points
from matchlake.functions.regions import match_region
from matchlake.operators import staging
from matchlake.sources.committed import CommittedTables
from matchlake.sources.tables import stored

PLAYER_COLUMNS = ["matchId", "summonerName", "championId", "win", "last_update"]
ACCOUNT_COLUMNS = [*staging.ACCOUNT_COLUMNS, "last_updated"]
LEAGUE_COLUMNS = [*staging.LEAGUE_COLUMNS, "last_updated"]
COUNT_KEYS = ["championId", "tier", "division"]

SCHEMAS = {
    "players": "matchId string, summonerName string, championId int, win boolean, last_update timestamp",
    "accounts": "leagueId string, name string, region string, summonerLevel int, leaguePoints int, wins int, losses int, last_updated timestamp",
    "leagues": "leagueId string, region string, queue string, tier string, division string, last_updated timestamp",
    "win_counts": "championId int, tier string, division string, games long, wins long",
}


def latest_league_rows(leagues: DataFrame) -> DataFrame:
    """The row of each league that ``dedup_leagues`` keeps, with its time."""
    return first_per_key(leagues, ["leagueId"], [desc("last_updated"), *tie_break(staging.LEAGUE_COLUMNS[1:])])


# How each table is reduced without changing what is counted from it.
REDUCED = {
    "players": lambda rows: staging.dedup_players(rows, PLAYER_COLUMNS[2:]),
    "accounts": staging.latest_account_rows,
    "leagues": latest_league_rows,
}


def open_win_rates(spark: SparkSession, path: str) -> CommittedTables:
    """The stored mart and what it is kept current from, below ``path``."""
    return CommittedTables(spark, path, SCHEMAS)


def win_counts(players: DataFrame, accounts: DataFrame, leagues: DataFrame) -> DataFrame:
    """Games and wins of each champion per match rank, from repeated snapshots."""
    ranked = staging.ranked_accounts(accounts, leagues)
    ranks = staging.match_rank(staging.ranked_participants(players, ranked))
    rows = staging.dedup_players(players, ["championId", "win"]).join(ranks, "matchId", "left")
    return rows.groupBy(*COUNT_KEYS).agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))


def _moved_players(accounts: tuple[DataFrame, DataFrame], leagues: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``name`` and ``region`` of players whose ladder point a run changes.

    Both arguments are the stored rows and the run's.
    """
    in_league = accounts[0].join(leagues[1].select("leagueId").distinct(), "leagueId", "left_semi")
    touched = stored(accounts[1].select("name", "region").union(in_league.select("name", "region")).distinct(), "touched-players")
    point = rank_to_points("tier", "division")

    def points(accounts: DataFrame, leagues: DataFrame, name: str) -> DataFrame:
        chosen = accounts.join(touched, ["name", "region"], "left_semi")
        return staging.ranked_accounts(chosen, leagues).select("name", "region", point.alias(name))

    before = points(accounts[0], leagues[0], "before")
    after = points(accounts[0].unionByName(accounts[1]), leagues[0].unionByName(leagues[1]), "after")
    both = touched.join(before, ["name", "region"], "left").join(after, ["name", "region"], "left")
    return both.where("NOT before <=> after").select("name", "region")


def refresh_win_rates(tables: CommittedTables, players: DataFrame, accounts: DataFrame, leagues: DataFrame) -> int:
    """Takes in one run's rows and brings the mart up to date; returns the new version.

    Runs may come in any order and more than once.  A run that fails halfway has changed
    nothing and can be repeated.
    """
    run = {
        "players": players.select(*PLAYER_COLUMNS),
        "accounts": accounts.select(*ACCOUNT_COLUMNS),
        "leagues": leagues.select(*LEAGUE_COLUMNS),
    }
    run = {name: stored(REDUCED[name](rows), f"run-{name}") for name, rows in run.items()}
    old = {name: tables.read(name) for name in SCHEMAS}
    new = {name: old[name].unionByName(rows) for name, rows in run.items()}

    moved = _moved_players((old["accounts"], run["accounts"]), (old["leagues"], run["leagues"]))
    in_region = old["players"].select("matchId", F.col("summonerName").alias("name"), match_region("matchId").alias("region"))
    matches = in_region.join(moved, ["name", "region"], "left_semi").select("matchId").union(run["players"].select("matchId")).distinct()
    matches = stored(matches, "changed-matches")
    before = stored(old["players"].join(matches, "matchId", "left_semi"), "counted-before")
    after = before.unionByName(run["players"])
    names = stored(after.select(F.col("summonerName").alias("name"), match_region("matchId").alias("region")).distinct(), "their-players")
    known = {when: rows["accounts"].join(names, ["name", "region"], "left_semi") for when, rows in (("old", old), ("new", new))}

    taken_off = win_counts(before, known["old"], old["leagues"]).withColumns({"games": -F.col("games"), "wins": -F.col("wins")})
    counts = old["win_counts"].union(taken_off).union(win_counts(after, known["new"], new["leagues"]))
    counts = counts.groupBy(*COUNT_KEYS).agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")).where("games <> 0")
    return tables.commit(run, {"win_counts": counts}, REDUCED)


def read_win_rates(tables: CommittedTables, champions: DataFrame) -> DataFrame:
    """Games, wins and win rate of each catalog champion per match rank, as of the last run."""
    catalog = champions.select(F.col("key").alias("championId"), "id")
    rate = F.col("wins").cast("double") * 100 / F.col("games")
    return tables.read("win_counts").join(catalog, "championId").select("id", F.coalesce("tier", F.lit(UNRANKED)).alias("tier"), "division", "games", "wins", rate.alias("win_rate"))
