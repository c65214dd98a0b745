"""Recommending champions that players with similar champions play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.sources.tables import stored


def champion_similarities(pools: DataFrame, champions: DataFrame) -> DataFrame:
    """For every catalog champion ``key``: its similarity to each champion, as a map by key.

    The similarity of two champions is the number of players who play both, divided by those
    who play at least one.  ``pools`` has the array ``played`` of each player.  Pairs are
    counted within each task first, so at most one row per task and pair is shuffled.
    """
    both = pools.select(F.explode("played").alias("key"), "played").select("key", F.explode("played").alias("other"))
    both = both.groupBy("key", "other").agg(F.count("*").alias("both"))
    # A champion paired with itself counts its players.
    players = lambda of: F.max(F.when(F.col("key") == F.col("other"), F.col("both"))).over(Window.partitionBy(of))
    pairs = both.withColumns({"own": players("key"), "others": players("other")}).where("key <> other")
    similarity = F.col("both") / (F.col("own") + F.col("others") - F.col("both"))
    near = pairs.select("key", F.struct("other", similarity.alias("similarity")).alias("near")).groupBy("key").agg(F.map_from_entries(F.collect_list("near")).alias("near"))
    return champions.select("key", "id").join(near, "key")


def recommend_champions(mastery: DataFrame, champions: DataFrame, k: int = 5) -> DataFrame:
    """For each player the ``k`` champions most similar to those they play, without these.

    A champion's score is the sum of its similarities to all champions the player plays,
    rounded to six decimals; ties go to the text id that comes first, and a score of 0 is left
    out.  Similarities are one row for each champion, so every player is scored in place.  The
    mastery table is read once; each player's champions are stored.
    """
    catalog = champions.select("key", "id").distinct()
    known = mastery.join(catalog.select(F.col("key").alias("championId")), "championId")
    pools = stored(known.groupBy("summonerName", "region").agg(F.sort_array(F.collect_set("championId")).alias("played")), "champion-pools")
    listed = champion_similarities(pools, catalog).agg(F.collect_list(F.struct("key", "id", "near"))).scalar()
    score = lambda c: F.round(F.aggregate("played", F.lit(0.0), lambda total, p: total + F.coalesce(F.try_element_at(c["near"], p), F.lit(0.0))), 6)
    others = F.filter("catalog", lambda c: ~F.array_contains("played", c["key"]))
    scored = F.filter(F.transform(others, lambda c: F.struct((-score(c)).alias("order"), c["id"].alias("id"))), lambda s: s["order"] < 0)
    best = pools.withColumn("catalog", listed).select("summonerName", "region", F.posexplode(F.slice(F.sort_array(scored), 1, k)).alias("place", "best"))
    return best.select("summonerName", "region", (F.col("place") + 1).alias("rank"), F.col("best.id").alias("id"), (-F.col("best.order")).alias("score"))
