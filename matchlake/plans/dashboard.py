"""From raw responses to the dashboard's rates in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import flatten, marts, measures, staging
from matchlake.plans.ingest import ladder_tables
from matchlake.sources.sinks import write_tables

# Ids of players in the responses; the lake doesn't hold them.
PLAYER_IDS = ["puuid", "summonerId"]


def account_standings(profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """One account row for each profile response and each ladder entry of its player.

    A profile without an entry in its region has one row without league fields.  Name, level
    and time are the profile's.
    """
    standings = entries.select("region", F.col("summonerId").alias("id"), "leagueId", "leaguePoints", "wins", "losses")
    joined = profiles.select("region", "id", "name", "summonerLevel", "fetched_at").join(standings, ["region", "id"], "left")
    return joined.select(*staging.ACCOUNT_COLUMNS, F.col("fetched_at").alias("last_updated"))


def refresh_dashboard(matches: DataFrame, ladders: DataFrame, profiles: DataFrame, champions: DataFrame, lake: str) -> DataFrame:
    """Pick and ban rates of every champion per match rank, from all responses.

    Writes the flat tables ``players_match``, ``teams_match``, ``leagues`` and ``accounts`` to
    new folders below ``lake`` first; the rates are read from them.  Rows carry the fetch time
    of their response, which decides between repeated responses, so their order doesn't matter.
    """
    fetched = F.col("fetched_at")
    ladder = ladder_tables(ladders, fetched)
    flat = write_tables(
        {
            "players_match": flatten.flatten_match_players(matches, fetched).drop(*PLAYER_IDS),
            "teams_match": flatten.flatten_match_teams(matches),
            "leagues": ladder["leagues"],
            "accounts": account_standings(profiles, ladder["entries"]),
        },
        lake,
    )
    players = staging.dedup_players(flat["players_match"], ["championId"])
    ranked = staging.ranked_participants(flat["players_match"], staging.ranked_accounts(flat["accounts"], flat["leagues"]))
    events = marts.pick_ban_events(players, staging.dedup_teams(flat["teams_match"]), champions)
    return measures.pick_ban_rates_by_rank(ranked, events)
