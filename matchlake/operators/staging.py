"""Staging models: one row per entity out of repeated snapshots, plus rank joins.

Lake tables hold one row per entity per crawl run, so every entity repeats.
Each ``dedup_*`` function keeps one row per key under a total order (the
reference column first, then every remaining output column ascending with
NULL lowest), which makes the result independent of input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import desc, first_per_key, spread_null_key, tie_break
from matchlake.functions.ranks import points_to_rank, rank_to_points
from matchlake.functions.regions import match_region

ACCOUNT_COLUMNS = ["leagueId", "name", "region", "summonerLevel", "leaguePoints", "wins", "losses"]
LEAGUE_COLUMNS = ["leagueId", "region", "queue", "tier", "division"]
MASTERY_COLUMNS = [
    "summonerName",
    "region",
    "championId",
    "championLevel",
    "championPoints",
    "chestGranted",
    "tokensEarned",
]
MATCH_COLUMNS = ["matchId", "gameMode", "gameType", "gameCreation", "gameDuration", "gameVersion"]

TEAM_SIDES = ["blue", "red"]
TEAM_OBJECTIVES = ["baron", "champion", "dragon", "inhibitor", "riftHerald", "tower"]
BAN_TURNS = [f"bans_turn_{t}" for t in range(1, 11)]
TEAM_COLUMNS = ["matchId", *BAN_TURNS] + [
    c
    for side in TEAM_SIDES
    for c in [f"{side}_{o}_{m}" for o in TEAM_OBJECTIVES for m in ("isFirstKill", "kills")] + [f"{side}_win"]
]

# Participant columns the marts read.  They lead the tie-break of
# dedup_players, so a narrow projection keeps exactly the rows a full-width
# deduplication keeps.
ITEM_SLOTS = [f"item{k}" for k in range(7)]
RUNE_SLOTS = [
    "primaryStyle_0_id",
    "primaryStyle_1_id",
    "primaryStyle_2_id",
    "primaryStyle_3_id",
    "subStyle_0_id",
    "subStyle_1_id",
    "statPerks_offense",
    "statPerks_defense",
    "statPerks_flex",
]
PLAYER_MART_COLUMNS = ["championId", "win", *ITEM_SLOTS, *RUNE_SLOTS]
# Columns of the raw participant rows that the staged model leaves out.
PLAYER_DROPPED_COLUMNS = ["championName", "last_update", "riotIdName", "riotIdTagline"]


def dedup_accounts(accounts: DataFrame) -> DataFrame:
    """Latest snapshot per player ``(name, region)``."""
    rest = [c for c in ACCOUNT_COLUMNS if c not in ("name", "region")]
    df = accounts.select(*ACCOUNT_COLUMNS, "last_updated")
    out = first_per_key(df, ["name", "region"], [desc("last_updated"), *tie_break(rest)])
    return out.select(*ACCOUNT_COLUMNS)


def latest_account_rows(accounts: DataFrame) -> DataFrame:
    """Latest full snapshot row per player, in the snapshot shape.

    Orders exactly like ``dedup_accounts`` (then by the remaining snapshot
    columns), so projecting it gives ``dedup_accounts``.  Keeping
    ``last_updated`` lets a stored result be merged with later runs.
    """
    rest = [c for c in ACCOUNT_COLUMNS if c not in ("name", "region")]
    others = [c for c in accounts.columns if c not in ACCOUNT_COLUMNS and c != "last_updated"]
    return first_per_key(accounts, ["name", "region"], [desc("last_updated"), *tie_break(rest), *tie_break(others)])


def dedup_leagues(leagues: DataFrame) -> DataFrame:
    """Latest snapshot per ``leagueId``; its division wins even if others differ."""
    df = leagues.select(*LEAGUE_COLUMNS, "last_updated")
    out = first_per_key(df, ["leagueId"], [desc("last_updated"), *tie_break(LEAGUE_COLUMNS[1:])])
    return out.select(*LEAGUE_COLUMNS)


def dedup_mastery(mastery: DataFrame) -> DataFrame:
    """Highest-points row per player and champion, points compared as numbers."""
    df = mastery.select(*MASTERY_COLUMNS).withColumn("championPoints", F.col("championPoints").cast("bigint"))
    keys = ["summonerName", "region", "championId"]
    rest = ["championLevel", "chestGranted", "tokensEarned"]
    return first_per_key(df, keys, [desc("championPoints"), *tie_break(rest)]).select(
        *MASTERY_COLUMNS
    )


def dedup_matches(general: DataFrame) -> DataFrame:
    """One general row per match, keeping the lowest data version.

    Creation time becomes a UTC timestamp and duration an interval.
    """
    df = general.select(
        "matchId",
        "gameMode",
        "gameType",
        F.timestamp_millis(F.col("gameCreation")).alias("gameCreation"),
        F.make_dt_interval(secs=F.col("gameDuration").cast("decimal(18,6)")).alias("gameDuration"),
        "gameVersion",
        F.col("dataVersion").cast("string").try_cast("int").alias("_version"),
    )
    order = ["_version ASC NULLS LAST", *tie_break(MATCH_COLUMNS[1:])]
    return first_per_key(df, ["matchId"], order).select(*MATCH_COLUMNS)


def dedup_players(players: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Earliest row per participant ``(matchId, summonerName)``.

    ``columns`` narrows the result (``matchId`` and ``summonerName`` are
    always kept); by default every participant column but the four the staged
    model drops.  Columns the marts read lead the tie-break, so narrow and
    full results agree on shared columns.  Participants with a NULL name in
    one match collapse to one row, as in the source model.

    The window's own shuffle keeps Spark's partial per-task limit ahead of
    it, so even a match id delivered a huge number of times reaches the
    shuffle as at most one row per task.
    """
    keys = ["matchId", "summonerName"]
    all_cols = [c for c in players.columns if c not in PLAYER_DROPPED_COLUMNS]
    wanted = all_cols if columns is None else [*keys, *[c for c in columns if c not in keys]]
    rest = [c for c in dict.fromkeys([*PLAYER_MART_COLUMNS, *all_cols, *wanted]) if c in players.columns and c not in keys]
    # Rows that tie up to the last wanted column agree in all of them.
    rest = rest[: 1 + max((rest.index(c) for c in wanted if c in rest), default=-1)]
    df = players.select(*dict.fromkeys([*wanted, *rest, "last_update"]))
    order = ["last_update ASC NULLS LAST", *tie_break(rest)]
    return first_per_key(df, ["matchId", "summonerName"], order).select(*wanted)


def dedup_teams(teams: DataFrame) -> DataFrame:
    """One team row per match: the smallest by the remaining columns in order."""
    df = teams.select(*TEAM_COLUMNS)
    return first_per_key(df, ["matchId"], tie_break(TEAM_COLUMNS[1:]))


def dedup_challenges(challenges: DataFrame) -> DataFrame:
    """One challenge row per participant ``(summonerName, matchId)``.

    The source keeps an arbitrary row; here the smallest by the metrics in
    column order.  Output: the two keys and every metric column.
    """
    metrics = [c for c in challenges.columns if c not in ("summonerName", "matchId", "last_update")]
    df = challenges.select("summonerName", "matchId", *metrics)
    return first_per_key(df, ["summonerName", "matchId"], tie_break(metrics))


def ranked_accounts(accounts: DataFrame, leagues: DataFrame) -> DataFrame:
    """Latest accounts with the rank of their league's latest snapshot.

    The division is the league's, not the account's own ``rank``.
    Accounts without a league (a NULL ``leagueId``) cannot match; their join
    key is spread by player so they do not all meet in one shuffle task.
    """
    acc = dedup_accounts(accounts).withColumn("_league_key", spread_null_key("leagueId", "name", "region"))
    lg = dedup_leagues(leagues).select(
        F.col("leagueId").alias("_lg_id"), F.col("region").alias("_lg_region"), "queue", "tier", "division"
    )
    out = acc.join(lg, (acc["_league_key"] == lg["_lg_id"]) & (acc["region"] == lg["_lg_region"]), "left")
    known = F.col("leagueId").isNotNull()
    return out.select(
        "name",
        "region",
        "summonerLevel",
        "leaguePoints",
        "wins",
        "losses",
        *[F.when(known, F.col(c)).alias(c) for c in ("queue", "tier", "division")],
    )


def ranked_participants(participants: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each participant ``(matchId, summonerName)`` with the rank of the matching crawled account.

    ``participants`` may repeat a key (raw participant rows); one row per
    key is returned.  The join is on name and the match's region; repeats are
    removed before it, so that a name with very many matches can be split.
    Participants with a NULL name can never match; their join key is
    replaced by a per-match surrogate so they do not all land in one shuffle
    task, and their rank stays NULL.
    """
    p = (
        participants.select("matchId", "summonerName")
        .distinct()
        .withColumns({"region": match_region("matchId"), "_name_key": spread_null_key("summonerName", "matchId")})
    )
    r = ranked.select(
        F.col("name").alias("_acc_name"),
        F.col("region").alias("_acc_region"),
        "queue",
        "tier",
        "division",
    )
    j = p.join(r, (p["_name_key"] == r["_acc_name"]) & (p["region"] == r["_acc_region"]), "left")
    known = F.col("summonerName").isNotNull()
    return j.select(
        "matchId",
        "summonerName",
        "region",
        *[F.when(known, F.col(c)).alias(c) for c in ("queue", "tier", "division")],
    )


def match_rank(participants: DataFrame) -> DataFrame:
    """Estimated skill bracket of each match from its participants' ranks.

    Known ranks become ladder points; their mean rounds half up (toward the
    worse rank) and decodes back.  A match with no known rank gets NULLs.
    """
    pts = participants.select("matchId", rank_to_points("tier", "division").alias("_pts"))
    agg = pts.groupBy("matchId").agg(F.round(F.avg("_pts"), 0).alias("_mean"))
    rank = points_to_rank(F.col("_mean"))
    return agg.select("matchId", rank["tier"].alias("tier"), rank["division"].alias("division"))
