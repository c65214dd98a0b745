"""Benchmarks of challenge metrics: exact quantiles and means of every metric per match tier.

Quantiles come from counts in two steps: the values of a metric and tier are counted in bins of
equal width, and only the values of a bin that holds a quantile are then counted one by one and
sorted.  So no task sorts all values of a tier, few values are shuffled, and every quantile is a
value that occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from matchlake.functions.ranks import UNRANKED
from matchlake.sources.tables import stored

# Percent of the values that a quantile column's value is not exceeded by.
QUANTILES = {"median": 50, "p90": 90}
# Bins for the values of one metric and tier.
BINS = 10_000


def _running(keys: list[str], by: str):
    return F.sum("n").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _metrics(challenges: DataFrame) -> list[str]:
    return [f.name for f in challenges.schema if isinstance(f.dataType, DoubleType)]


def challenge_values(challenges: DataFrame, players: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every value of every metric, with its match tier and whether the participant won (NULL if not known).

    ``metric`` is the metric's place among the metrics of ``challenges``.  The match tier comes with
    a participant's result, so the wide rows of metrics stay where they are.  Only rows without a
    participant look up the tier of their match.
    """
    tier = F.coalesce("tier", F.lit(UNRANKED)).alias("tier")
    # Matches grow with the data, and their file is much smaller than they are in memory: no broadcast.
    tiers = stored(ranks.select("matchId", tier), "match-tiers").hint("merge")
    results = players.join(tiers, "matchId", "left").select("matchId", "summonerName", "win", tier)
    known = challenges.join(results, ["matchId", "summonerName"], "left")
    rows = stored(known.select("matchId", "tier", "win", F.array(*_metrics(challenges)).alias("values")), "challenge-rows")
    others = rows.where("tier IS NULL").drop("tier").join(tiers, "matchId", "left").select(tier, "win", "values")
    placed = rows.where("tier IS NOT NULL").select("tier", "win", "values").union(stored(others, "other-challenge-rows"))
    return placed.select("tier", "win", F.posexplode("values").alias("metric", "value")).where("value IS NOT NULL")


def challenge_benchmarks(challenges: DataFrame, players: DataFrame, ranks: DataFrame) -> DataFrame:
    """Median, 90 percent quantile and the means of winners and losers, of every metric and match tier.

    All inputs hold one row for each participant or match.  NULL values are left out, zeros count.
    A mean is NULL if no winner or loser is known; a tier without values of a metric has no row.
    """
    group = ["metric", "tier"]
    values = challenge_values(challenges, players, ranks)
    mean = lambda of, name: F.avg(F.when(of, F.col("value"))).alias(name)
    totals = values.groupBy(*group).agg(
        F.count("*").alias("participants"), F.min("value").alias("low"), F.max("value").alias("high"),
        mean(F.col("win"), "won_mean"), mean(~F.col("win"), "lost_mean"),
    )
    # One row for each metric and tier, however many participants there are.
    totals = stored(totals, "challenge-totals")

    # One value alone, or an infinite one, leaves all values in the bin 0.
    place = F.coalesce(F.width_bucket("value", "low", "high", F.lit(BINS)), F.lit(0)).alias("bin")
    reached = lambda count, share: count * 100 >= F.col("participants") * share
    bins = values.join(totals, group).groupBy(*group, "participants", place).agg(F.count("*").alias("n")).withColumn("up_to", _running(group, "bin"))
    first = lambda share: F.min(F.when(reached(F.col("up_to"), share), F.struct("bin", (F.col("up_to") - F.col("n")).alias("before"))))
    hit = bins.groupBy(*group).agg(*[first(share).alias(name) for name, share in QUANTILES.items()])
    hit = stored(totals.join(hit, group), "challenge-quantile-bins")

    in_bin = values.join(hit, group).select(*group, "value", place, *QUANTILES).where(F.col("bin").isin(*[F.col(name)["bin"] for name in QUANTILES]))
    counted = in_bin.groupBy(*group, "bin", "value").agg(F.count("*").alias("n")).withColumn("up_to", _running([*group, "bin"], "value"))
    here = lambda name, share: (F.col("bin") == F.col(name)["bin"]) & reached(F.col(name)["before"] + F.col("up_to"), share)
    found = counted.join(hit, group).groupBy(*group).agg(*[F.min(F.when(here(name, share), F.col("value"))).alias(name) for name, share in QUANTILES.items()])
    metric = F.array(*map(F.lit, _metrics(challenges)))[F.col("metric")].alias("metric")
    return totals.join(found, group).select(metric, "tier", "participants", *QUANTILES, "won_mean", "lost_mean")
