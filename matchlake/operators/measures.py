"""Dashboard measures: rates, shares, histograms and top-k lists over the marts.

Top-k lists rank with ``row_number`` over a per-group window; Spark plans a
partial WindowGroupLimit before the shuffle, so each map task forwards at
most k rows per group and a hot champion never floods one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.ranks import UNRANKED, points_to_rank, rank_to_points
from matchlake.operators.staging import TEAM_OBJECTIVES


def _show_unranked(df: DataFrame) -> DataFrame:
    """Replace a NULL tier by 'UNRANKED' (the division stays as it is)."""
    return df.withColumn("tier", F.coalesce(F.col("tier"), F.lit(UNRANKED)))


def chosen(df: DataFrame, champion: str | int | None = None, tier: str | None = None, champion_column: str = "id") -> DataFrame:
    """Rows of one champion, one tier, or both; None keeps all.

    Filter a measure's input by tier and its result by champion: totals such as the
    number of matches then stay those of all champions.
    """
    if champion is not None:
        df = df.where(F.col(champion_column) == F.lit(champion))
    return df if tier is None else df.where(F.col("tier") == F.lit(tier))


def _rate(count: str, total: str):
    return F.try_divide(F.col(count).cast("double") * 100, F.col(total).cast("double"))


def pick_ban_rates_overall(picks_bans: DataFrame, participants: DataFrame) -> DataFrame:
    """Pick and ban rate of each champion over all matches that have participants; no rank is needed."""
    matches = participants.select("matchId").distinct().select(F.count("*")).scalar()
    events = picks_bans.groupBy("championId", "champion_name").agg(
        F.count_if(F.col("type") == "pick").alias("picks"),
        F.count_if(F.col("type") == "ban").alias("bans"),
    )
    out = events.withColumn("matches", matches)
    return out.select(
        "championId",
        "champion_name",
        "picks",
        "bans",
        "matches",
        _rate("picks", "matches").alias("pick_rate"),
        _rate("bans", "matches").alias("ban_rate"),
    ).withColumn("pick_ban_diff", F.col("pick_rate") - F.col("ban_rate"))


def ranked_match_events(participants: DataFrame, events: DataFrame) -> DataFrame:
    """Per match: estimated rank, whether it has a rank row, and its events, in one pass.

    ``participants`` are ranked participant rows (matchId, tier, division);
    ``events`` are pick/ban events (matchId, championId, champion_name,
    type).  Both are keyed by match, so they are unioned and aggregated once
    by match: the mean ladder point gives the rank (half rounded toward the
    worse rank) and the match's distinct events are gathered (at most two
    per champion).  The rank estimate is therefore computed once even when
    both per-champion counts and per-rank match totals are needed, and a
    match delivered many times is reduced map-side by the partial aggregate.

    Output, one row per event (or one row with NULL event for a match with
    none): tier, division, championId, champion_name, type, and
    ``_match_once`` (1 on exactly one row of each match that has rank rows).
    """
    ev = F.struct("championId", "champion_name", "type")
    event_type = events.select(ev.alias("e")).schema["e"].dataType
    rank_rows = participants.select(
        "matchId",
        rank_to_points("tier", "division").alias("_pts"),
        F.lit(True).alias("_is_rank"),
        F.lit(None).cast(event_type).alias("e"),
    )
    event_rows = events.select("matchId", F.lit(None).cast("int").alias("_pts"), F.lit(False).alias("_is_rank"), ev.alias("e"))
    per_match = rank_rows.unionByName(event_rows).groupBy("matchId").agg(
        F.round(F.avg("_pts"), 0).alias("_mean"),
        F.max("_is_rank").alias("_has_rank"),
        F.collect_set("e").alias("_events"),
    )
    rank = points_to_rank(F.col("_mean"))
    rows = per_match.select(
        rank["tier"].alias("tier"),
        rank["division"].alias("division"),
        "_has_rank",
        F.posexplode_outer("_events").alias("_pos", "e"),
    )
    first = F.col("_has_rank") & (F.col("_pos").isNull() | (F.col("_pos") == 0))
    return rows.select(
        "tier",
        "division",
        F.col("e.championId").alias("championId"),
        F.col("e.champion_name").alias("champion_name"),
        F.col("e.type").alias("type"),
        first.cast("int").alias("_match_once"),
    )


def _rates(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("picks", "bans", "matches")],
        "picks",
        "bans",
        "matches",
        _rate("picks", "matches").alias("pick_rate"),
        _rate("bans", "matches").alias("ban_rate"),
    ).withColumn("pick_ban_diff", F.col("pick_rate") - F.col("ban_rate"))


def pick_ban_rates_by_rank(participants: DataFrame, events: DataFrame) -> DataFrame:
    """Pick rate, ban rate and their difference per champion and match rank, estimating ranks once.

    Counts are aggregated per (champion, rank) together with the number of
    ranked matches whose first row falls in each group; the per-rank match
    totals are then a window sum over that small aggregate (at most one row
    per champion and rank), so no second pass over matches is needed.
    """
    rows = _show_unranked(ranked_match_events(participants, events))
    agg = rows.groupBy("championId", "champion_name", "tier", "division").agg(
        F.count_if(F.col("type") == "pick").alias("picks"),
        F.count_if(F.col("type") == "ban").alias("bans"),
        F.sum("_match_once").alias("_m"),
    )
    totals = F.sum("_m").over(Window.partitionBy("tier", "division"))
    out = agg.withColumn("matches", F.coalesce(totals, F.lit(0)).cast("bigint")).where(F.col("championId").isNotNull())
    return _rates(out.select("championId", "champion_name", "tier", "division", "picks", "bans", "matches"))


def banned_match_count(picks_bans: DataFrame, champion_id: str) -> DataFrame:
    """Distinct matches in which one champion (text id, exact) was banned."""
    hits = picks_bans.where((F.col("championId") == F.lit(champion_id)) & (F.col("type") == "ban"))
    return hits.agg(F.count_distinct("matchId").alias("banned_matches"))


def champion_win_rates_by_rank(players: DataFrame, ranks: DataFrame, champions: DataFrame) -> DataFrame:
    """Games, wins and win rate of each catalog champion per match rank.

    A NULL ``win`` counts as a game but not a win.
    """
    champs = champions.select(F.col("key").alias("championId"), "id")
    rows = players.select("matchId", "championId", "win").join(ranks, "matchId", "left").join(champs, "championId", "inner")
    agg = _show_unranked(rows).groupBy("id", "tier", "division").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("win")).alias("wins"),
    )
    return agg.select("id", "tier", "division", "games", "wins", _rate("wins", "games").alias("win_rate"))


def first_objective_win_rates(teams: DataFrame, ranks: DataFrame) -> DataFrame:
    """How often the side that takes an objective first wins, per objective and match tier.

    A match counts where exactly one side was first and that side's result is known.
    """
    first = lambda side, o: F.coalesce(F.col(f"{side}_{o}_isFirstKill"), F.lit(False))
    won = lambda o: F.when(first("blue", o) & ~first("red", o), F.col("blue_win")).when(first("red", o) & ~first("blue", o), F.col("red_win"))
    each = F.array(*[F.struct(F.lit(o).alias("objective"), won(o).alias("won")) for o in TEAM_OBJECTIVES])
    games = teams.select("matchId", F.inline(each)).where(F.col("won").isNotNull())
    agg = _show_unranked(games.join(ranks, "matchId", "left")).groupBy("objective", "tier").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins")
    )
    return agg.select("*", _rate("wins", "games").alias("win_rate"))


def matches_by_rank(ranks: DataFrame) -> DataFrame:
    """Number and share of matches at each estimated rank, unranked included."""
    total = ranks.select(F.count("*")).scalar()
    agg = ranks.groupBy("tier", "division").agg(F.count("*").alias("matches"))
    return agg.select(
        F.coalesce(F.col("tier"), F.lit(UNRANKED)).alias("tier"),
        "division",
        rank_to_points("tier", "division").alias("points"),
        "matches",
        F.try_divide(F.col("matches").cast("double") * 100, total.cast("double")).alias("share_pcnt"),
    )


def _top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_items(item_picks: DataFrame, k: int = 5) -> DataFrame:
    """Most-picked boots, vision and mythic or legendary items per champion and rank.

    First matching class wins: boots, then vision (vision or trinket tag),
    then mythic/legendary (item tier 3 or more); other items are left out.
    Ties break by item name, then id.
    """
    item_class = (
        F.when(F.col("itemIsBoots"), F.lit("boots"))
        .when(F.col("itemIsVision") | F.col("itemIsTrinket"), F.lit("vision"))
        .when(F.col("item_tier") >= 3, F.lit("mythic_legendary"))
    )
    known = item_picks.where(F.col("name").isNotNull()).withColumn("item_class", item_class)
    counted = known.where(F.col("item_class").isNotNull()).groupBy(
        "championId", "tier", "division", "item_class", "itemId", "name"
    ).agg(F.count("*").alias("picks"))
    order = [F.col("picks").desc(), F.col("name").asc_nulls_first(), F.col("itemId").asc_nulls_first()]
    top = _top_k(counted, ["championId", "tier", "division", "item_class"], order, k, "item_rank")
    return top.select("championId", "tier", "division", "item_class", "item_rank", "itemId", "name", "picks")


def _known_champion(mastery_rows: DataFrame) -> DataFrame:
    return mastery_rows.where(F.col("champion_id").isNotNull())


def mastery_level_share(mastery_rows: DataFrame) -> DataFrame:
    """Percentage of a champion's players at each mastery level.

    Counts are per (champion, level); the champion total is a window sum
    over those few rows, not over the players.
    """
    counts = _known_champion(mastery_rows).groupBy("id", "championLevel").agg(F.count("*").alias("players"))
    total = F.sum("players").over(Window.partitionBy("id"))
    return counts.select("id", "championLevel", "players", (F.col("players").cast("double") * 100 / total).alias("share_pcnt"))


def mastery_points_histogram(mastery_rows: DataFrame, width: int = 2500) -> DataFrame:
    """Players per champion and points bin ``[b, b + width)``."""
    rows = _known_champion(mastery_rows).where(F.col("championPoints").isNotNull())
    bin_start = (F.floor(F.col("championPoints") / F.lit(width)) * F.lit(width)).cast("bigint")
    return rows.groupBy("id", bin_start.alias("bin_start")).agg(F.count("*").alias("players"))


def top_mastery_players(mastery_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the most mastery points on each champion."""
    order = [
        F.col("championPoints").desc_nulls_last(),
        F.col("summonerName").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
    ]
    top = _top_k(_known_champion(mastery_rows), ["id"], order, k, "rank")
    return top.select("id", "rank", "summonerName", "region", "tier", "division", "championLevel", "championPoints")


def top_mastery_players_overall(mastery_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the most mastery points summed over all champions."""
    points = mastery_rows.where(F.col("championPoints").isNotNull()).groupBy("summonerName", "region").agg(
        F.sum("championPoints").alias("points"), F.count("*").alias("champions")
    )
    order = [F.col("points").desc(), F.col("summonerName").asc_nulls_first(), F.col("region").asc_nulls_first()]
    # The window only sees the k rows that the limit leaves.
    top = points.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("rank", "summonerName", "region", "champions", "points")


def approx_mastery_points_quantiles(mastery_rows: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per champion.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks, so no group is ever gathered whole.
    """
    rows = _known_champion(mastery_rows).where(F.col("championPoints").isNotNull())
    agg = rows.groupBy("id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("championPoints", [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    return agg.select(
        "id",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


RUNE_CATEGORIES = {
    "Keystone": "keystone",
    "Primary Slot 1": "primary",
    "Primary Slot 2": "primary",
    "Primary Slot 3": "primary",
    "Secondary Slot 1": "secondary",
    "Secondary Slot 2": "secondary",
}


def top_runes(rune_picks: DataFrame, k: int = 3) -> DataFrame:
    """Most-picked keystone, primary and secondary runes per champion."""
    pairs = []
    for label, cat in RUNE_CATEGORIES.items():
        pairs += [F.lit(label), F.lit(cat)]
    category = F.try_element_at(F.create_map(*pairs), F.col("rune_detail"))
    rows = rune_picks.where(F.col("id").isNotNull() & F.col("rune_name").isNotNull()).withColumn("category", category)
    counted = rows.where(F.col("category").isNotNull()).groupBy("id", "category", "rune_name").agg(
        F.count("*").alias("picks"),
        F.min("rune_path").alias("rune_path"),
    )
    order = [F.col("picks").desc(), F.col("rune_name").asc_nulls_first()]
    top = _top_k(counted, ["id", "category"], order, k, "rune_rank")
    return top.select("id", "category", "rune_rank", "rune_name", "rune_path", "picks")


def top_rune_path(rune_picks: DataFrame) -> DataFrame:
    """Most popular primary rune path per champion (one keystone vote per participant)."""
    rows = rune_picks.where(
        (F.col("rune_detail") == "Keystone") & F.col("id").isNotNull() & F.col("rune_path").isNotNull()
    )
    counted = rows.groupBy("id", "rune_path").agg(F.count("*").alias("picks"))
    total = F.sum("picks").over(Window.partitionBy("id"))
    order = [F.col("picks").desc(), F.col("rune_path").asc()]
    top = _top_k(counted.withColumn("total", total), ["id"], order, 1, "_r")
    return top.select("id", "rune_path", "picks", "total")


def asset_urls(champions: DataFrame, items: DataFrame, base: str, version: str) -> DataFrame:
    """Image links for the champions and items of one patch.

    ``url = base/version/img/kind/file`` where file is the champion's image
    or ``<item id>.png``.
    """
    prefix = F.lit(f"{base}/{version}/img/")
    champ = champions.select(
        F.lit("champion").alias("kind"),
        F.col("id").alias("asset_id"),
        F.concat(prefix, F.lit("champion/"), F.col("image")).alias("url"),
    )
    item = items.select(
        F.lit("item").alias("kind"),
        F.col("id").cast("string").alias("asset_id"),
        F.concat(prefix, F.lit("item/"), F.col("id").cast("string"), F.lit(".png")).alias("url"),
    )
    return champ.unionByName(item)


def approx_distinct_players_by_region(players: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct participant names per match region.

    HyperLogLog++ sketches merge across tasks; ``relative_error`` is the
    sketch's target standard deviation.
    """
    from matchlake.functions.regions import match_region

    rows = players.select(match_region("matchId").alias("region"), "summonerName")
    agg = rows.groupBy("region").agg(F.approx_count_distinct("summonerName", relative_error).alias("_n"))
    return agg.select("region", F.col("_n").cast("double").alias("players_approx"))


def rank_points(leagues: DataFrame) -> DataFrame:
    """Ladder point of every league snapshot's tier and division."""
    return leagues.select("leagueId", "tier", "division", rank_to_points("tier", "division").alias("points"))


def picks_by_champion(players: DataFrame) -> DataFrame:
    """Match and champion of every participant row, champion descending."""
    return players.select("matchId", "championId").orderBy(F.col("championId").desc())


def item_picks_for_champion(item_picks: DataFrame, champion_key: int) -> DataFrame:
    """Item-slot rows of one champion, sorted by match."""
    return item_picks.where(F.col("championId") == F.lit(champion_key)).orderBy("matchId")


def project_primary_runes(players: DataFrame) -> DataFrame:
    """The four primary rune ids of every participant row."""
    return players.select(
        "matchId", "summonerName", "primaryStyle_0_id", "primaryStyle_1_id", "primaryStyle_2_id", "primaryStyle_3_id"
    )


def ladder_coverage(leagues: DataFrame) -> DataFrame:
    """One representative league row per (tier, division) present.

    The representative is the smallest row by (leagueId, queue, name,
    region, last_updated); a struct minimum is an ordinary aggregate with a
    map-side partial step.
    """
    rep = F.min(F.struct("leagueId", "queue", "name", "region", "last_updated")).alias("_r")
    agg = leagues.groupBy("tier", "division").agg(rep)
    return agg.select("tier", "division", "_r.leagueId", "_r.queue", "_r.name", "_r.region", "_r.last_updated")
