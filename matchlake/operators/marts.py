"""Dashboard marts built from the staging models and the pinned catalogs.

Conventions: ``players`` is a staged participant frame (``dedup_players``),
``teams`` a staged team frame (``dedup_teams``), ``ranks`` the output of
``match_rank`` and ``champions``/``items``/``runes`` catalogs at one patch.
Catalogs join by broadcast (their size is checked where they are read);
everything keyed by match joins on ``matchId`` after per-match reduction, so
the shuffles before those joins carry distinct pairs, not raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.keys import quote
from matchlake.operators.staging import BAN_TURNS, ITEM_SLOTS

# Label of each rune slot of a participant, in slot order (spelling as shown
# on the dashboard, including "Park").
RUNE_SLOT_LABELS: list[tuple[str, str]] = [
    ("primaryStyle_0_id", "Keystone"),
    ("primaryStyle_1_id", "Primary Slot 1"),
    ("primaryStyle_2_id", "Primary Slot 2"),
    ("primaryStyle_3_id", "Primary Slot 3"),
    ("subStyle_0_id", "Secondary Slot 1"),
    ("subStyle_1_id", "Secondary Slot 2"),
    ("statPerks_offense", "Offense Park"),
    ("statPerks_defense", "Defense Park"),
    ("statPerks_flex", "Flex Park"),
]


def catalog_keys(champions: DataFrame) -> list[tuple[int, str]]:
    """Sorted ``(key, id)`` pairs of a pinned champion catalog.

    Only this bounded metadata reaches the driver; it names the columns of
    the one-column-per-champion marts.  Names differing only in case would
    clash as columns, so they are rejected.
    """
    rows = champions.select("key", "id").distinct().orderBy("key").collect()
    pairs = [(int(r["key"]), str(r["id"])) for r in rows if r["key"] is not None]
    lowered = [i.lower() for _, i in pairs]
    if len(set(lowered)) != len(lowered):
        raise ValueError("champion ids that differ only in case cannot become columns")
    return pairs


def with_match_rank(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Left-join the estimated rank of each row's match (NULL when absent)."""
    return df.join(ranks.select("matchId", "tier", "division"), "matchId", "left")


def pick_ban_events(players: DataFrame, teams: DataFrame, champions: DataFrame) -> DataFrame:
    """Distinct (match, champion, type) picks and bans of catalog champions.

    Picks are distinct (match, champion) pairs of participants; bans are
    distinct non-NULL values of the ten ban turns other than -1.  Only ids
    equal to a catalog key remain; ``championId`` is then the catalog's text
    id.  Columns: matchId, championId, type, champion_name, champion_title.
    """
    picks = players.select("matchId", "championId").distinct().withColumn("type", F.lit("pick"))
    bans = (
        teams.select("matchId", F.explode(F.array(*BAN_TURNS)).alias("championId"))
        .where(F.col("championId").isNotNull() & (F.col("championId") != -1))
        .distinct()
        .withColumn("type", F.lit("ban"))
    )
    events = picks.unionByName(bans)
    champs = champions.select(
        F.col("key").alias("_key"),
        F.col("id").alias("_text_id"),
        F.col("name").alias("champion_name"),
        F.col("title").alias("champion_title"),
    )
    named = events.join(champs, events["championId"] == champs["_key"], "inner")
    return named.select("matchId", F.col("_text_id").alias("championId"), "type", "champion_name", "champion_title")


def champion_picks_bans(players: DataFrame, teams: DataFrame, champions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Long list of champions picked or banned in each match, with match rank.

    One row per (match, champion, type) of ``pick_ban_events``; the rank is
    the match's estimated rank (NULL when the match has none).
    """
    out = with_match_rank(pick_ban_events(players, teams, champions), ranks)
    return out.select("matchId", "tier", "division", "championId", "type", "champion_name", "champion_title")


def champion_picks(players: DataFrame, champions: DataFrame, ranks: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """Per match: rank and a 0/1 column per catalog champion (named by text id).

    A champion picked twice in one match is still 1.  The set of picked ids
    per match is gathered once; each flag is a membership test on it.
    """
    per_match = players.groupBy("matchId").agg(F.collect_set("championId").alias("_picked"))
    ranked = with_match_rank(per_match, ranks)
    flags = [f"CAST(array_contains(_picked, {k}) AS INT) AS {quote(i)}" for k, i in keys]
    return ranked.selectExpr("matchId", "tier", "division", *flags)


def champion_bans(teams: DataFrame, ranks: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """Per staged team row: rank and a 0/1 column per catalog champion banned.

    1 if any of the ten ban turns equals the key; 0 otherwise, including
    when every ban turn is NULL.
    """
    bans = teams.select("matchId", F.array(*BAN_TURNS).alias("_bans"))
    ranked = with_match_rank(bans, ranks)
    flags = [f"CAST(coalesce(array_contains(_bans, {k}), false) AS INT) AS {quote(i)}" for k, i in keys]
    return ranked.selectExpr("matchId", "tier", "division", *flags)


def _picked_matches(players: DataFrame, champions: DataFrame) -> DataFrame:
    """``(championId, picks)``: matches each catalog champion was picked in."""
    pairs = players.select("matchId", "championId").distinct()
    known = pairs.join(champions.select(F.col("key").alias("championId")), "championId", "left_semi")
    return known.groupBy("championId").agg(F.count("*").alias("picks"))


def champion_pick_counts(players: DataFrame, champions: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """One row with a ``{key}_champion`` column per catalog champion: matches picked in.

    Counting happens in long form (one row per champion, bounded by the
    catalog); only that small result is pivoted.
    """
    counts = _picked_matches(players, champions)
    pivoted = counts.groupBy().pivot("championId", [k for k, _ in keys]).agg(F.first("picks"))
    return pivoted.selectExpr(*[f"CAST(coalesce({quote(str(k))}, 0) AS BIGINT) AS {quote(f'{k}_champion')}" for k, _ in keys])


def champion_pick_rate(players: DataFrame, matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Share of staged matches in which each catalog champion was picked.

    ``pick_rate = 100 * picks / total`` where ``total`` counts distinct
    matches of ``dedup_matches``; 0 for champions never picked, NULL when
    there are no matches.  The total is a scalar subquery, not a join.
    """
    total = matches.select(F.count_distinct("matchId")).scalar()
    counts = _picked_matches(players, champions)
    cat = champions.select(F.col("key").alias("championId"), "name")
    joined = cat.join(counts, "championId", "left")
    rate = F.try_divide(F.coalesce(F.col("picks"), F.lit(0)).cast("double"), total.cast("double")) * 100
    return joined.select(F.col("championId").cast("string").alias("key"), "name", rate.alias("pick_rate"))


def player_champion_mastery(mastery: DataFrame, ranked: DataFrame, champions: DataFrame) -> DataFrame:
    """Each staged mastery row with the player's rank and champion details."""
    acc = ranked.select(
        F.col("name").alias("summonerName"),
        "region",
        "queue",
        "tier",
        "division",
    )
    champs = champions.select(
        F.col("key").alias("championId"),
        "id",
        F.col("key").alias("champion_id"),
        F.col("name").alias("champion_name"),
        F.col("primary_class").alias("champion_primary_class"),
        F.col("secondary_class").alias("champion_secondary_class"),
    )
    out = mastery.join(acc, ["summonerName", "region"], "left").join(champs, "championId", "left")
    return out.select(
        "summonerName",
        "region",
        "queue",
        "tier",
        "division",
        "id",
        "champion_id",
        "champion_name",
        "champion_primary_class",
        "champion_secondary_class",
        "championLevel",
        "championPoints",
    )


def champion_item_picks(players: DataFrame, items: DataFrame, champions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Seven item-slot rows per staged participant, empty slots included.

    The match rank joins at participant grain (before the 7x unpivot), and
    the two catalogs join by broadcast after it, so the widest step never
    shuffles.
    """
    base = with_match_rank(players.select("matchId", "championId", *ITEM_SLOTS), ranks)
    slots = base.select(
        "matchId",
        "tier",
        "division",
        "championId",
        F.posexplode(F.array(*ITEM_SLOTS)).alias("itemBuyOrder", "itemId"),
    )
    champs = champions.select(
        F.col("key").alias("_ckey"),
        "id",
        F.col("name").alias("champion_name"),
        F.col("title").alias("champion_title"),
        "primary_class",
        "secondary_class",
    )
    its = items.select(
        F.col("id").alias("_iid"),
        F.col("depth").alias("item_tier"),
        "name",
        "itemIsTrinket",
        "itemIsVision",
        "itemIsBoots",
    )
    out = slots.join(champs, slots["championId"] == champs["_ckey"], "left").join(
        its, F.col("itemId") == its["_iid"], "left"
    )
    return out.select(
        "matchId",
        "tier",
        "division",
        "championId",
        "id",
        "champion_name",
        "champion_title",
        "primary_class",
        "secondary_class",
        F.col("itemBuyOrder").cast("int").alias("itemBuyOrder"),
        "itemId",
        "item_tier",
        "name",
        "itemIsTrinket",
        "itemIsVision",
        "itemIsBoots",
    )


def rune_lookup(runes: DataFrame) -> DataFrame:
    """Runes by id with their path's icon: ``(_rid, rune_icon, rune_name, rune_path, rune_path_icon)``.

    The path icon comes from the catalog row whose name equals the rune's
    path.  The self-join runs once on the catalog; whether its result is
    broadcast is left to the planner, which sees its actual size.
    """
    r = runes.select(
        F.col("id").alias("_rid"),
        F.col("icon").alias("rune_icon"),
        F.col("name").alias("rune_name"),
        "rune_path",
    )
    paths = runes.select(F.col("name").alias("_path_name"), F.col("rune_path_icon").alias("rune_path_icon"))
    return r.join(paths, r["rune_path"] == paths["_path_name"], "left").drop("_path_name")


def champion_rune_picks(players: DataFrame, runes: DataFrame, champions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Nine labelled rune rows per staged participant with rune and champion details."""
    cols = [c for c, _ in RUNE_SLOT_LABELS]
    base = with_match_rank(players.select("matchId", "championId", *cols), ranks)
    labels = F.array(*[F.struct(F.lit(label).alias("d"), F.col(c).alias("r")) for c, label in RUNE_SLOT_LABELS])
    slots = base.select("matchId", "tier", "division", "championId", F.inline(labels))
    champs = champions.select(
        F.col("key").alias("_ckey"),
        "id",
        F.col("name").alias("champion_name"),
        F.col("title").alias("champion_title"),
        F.col("primary_class").alias("champion_primary_class"),
        F.col("secondary_class").alias("champion_secondary_class"),
    )
    look = rune_lookup(runes)
    out = slots.join(look, slots["r"] == look["_rid"], "left").join(champs, slots["championId"] == champs["_ckey"], "left")
    return out.select(
        "matchId",
        "tier",
        "division",
        "id",
        "champion_name",
        "champion_title",
        "champion_primary_class",
        "champion_secondary_class",
        F.col("d").alias("rune_detail"),
        "rune_icon",
        "rune_path_icon",
        "rune_name",
        "rune_path",
    )


def _mastery_matrix(mastery: DataFrame, value: str, keys: list[tuple[int, str]]) -> DataFrame:
    pivoted = (
        mastery.groupBy("summonerName", "region")
        .pivot("championId", [k for k, _ in keys])
        .agg(F.sum(value))
    )
    return pivoted.selectExpr("summonerName", "region", *[f"coalesce({quote(str(k))}, 0) AS {quote(str(k))}" for k, _ in keys])


def mastery_level_matrix(mastery: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """Per player, one column per catalog champion key: summed mastery level, 0 if absent."""
    return _mastery_matrix(mastery, "championLevel", keys)


def mastery_points_matrix(mastery: DataFrame, keys: list[tuple[int, str]]) -> DataFrame:
    """Per player, one column per catalog champion key: summed mastery points, 0 if absent."""
    return _mastery_matrix(mastery, "championPoints", keys)


def win_rate(wins: Column, losses: Column) -> Column:
    """Percentage of games won; NULL without games or with a NULL count."""
    return F.try_divide(wins.cast("double"), (wins + losses).cast("double")) * 100


def player_win_rates(ranked: DataFrame) -> DataFrame:
    """Win percentage of each ranked account, unrounded, with its rank."""
    return ranked.select(
        "name",
        "region",
        win_rate(F.col("wins"), F.col("losses")).alias("win_rate_pcnt"),
        "queue",
        "tier",
        "division",
    )
