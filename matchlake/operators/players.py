"""Players over time and against each other: ladder history and mastery ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LADDER_STATE = ["leagueId", "rank", "leaguePoints", "wins", "losses"]
# Points that share a bin while players are ranked; a bin has at most as many different totals.
POINTS_A_BIN = 10_000


def account_history(accounts: DataFrame) -> DataFrame:
    """One row for each period in which a player's ladder standing stayed the same.

    Of several snapshots of one time the smallest standing counts.  ``valid_to`` is the
    start of the player's next period, NULL for the current one.
    """
    snapshots = accounts.groupBy("name", "region", "last_updated").agg(F.min(F.struct(*LADDER_STATE)).alias("state"))
    in_time = Window.partitionBy("name", "region").orderBy("last_updated")
    starts = snapshots.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = starts.withColumn("valid_to", F.lead("last_updated").over(in_time))
    return periods.select(
        "name", "region", "state.*", F.col("last_updated").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def _ranks(players: DataFrame, name: str, within: list[str]) -> DataFrame:
    """The rank of every total, by counting players bin by bin, so no task sorts all players."""
    totals = players.groupBy(*within, "total_points").agg(F.count("*").alias("players"))
    totals = totals.withColumn("bin", F.floor(F.col("total_points") / POINTS_A_BIN))
    higher = lambda keys, by: F.coalesce(F.sum("players").over(Window.partitionBy(*keys).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = totals.groupBy(*within, "bin").agg(F.sum("players").alias("players"))
    bins = bins.select(*within, "bin", higher(within, "bin").alias("above"))
    ranked = totals.withColumn("in_bin", higher([*within, "bin"], "total_points")).join(bins, [*within, "bin"])
    return ranked.select(*within, "total_points", (1 + F.col("above") + F.col("in_bin")).alias(name))


def player_mastery_ranking(mastery: DataFrame) -> DataFrame:
    """Every player's points over all champions, best champion, and rank overall and in the region.

    ``mastery`` holds one row for each player and champion.  Equal totals share a rank.
    """
    best = F.max(F.struct("championPoints", (-F.col("championId")).alias("first"))).alias("best")
    players = mastery.groupBy("summonerName", "region").agg(F.count("*").alias("champions"), F.sum("championPoints").alias("total_points"), best)
    ranked = players.join(_ranks(players, "overall_rank", []), "total_points").join(_ranks(players, "region_rank", ["region"]), ["region", "total_points"])
    return ranked.select(
        "summonerName", "region", "champions", "total_points", (-F.col("best.first")).alias("best_champion"),
        F.col("best.championPoints").alias("best_points"), "overall_rank", "region_rank",
    )
