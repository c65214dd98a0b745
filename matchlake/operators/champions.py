"""Comparing champions: with whom and against whom they win, by tier, and from patch to patch.

What a champion did is counted once per champion and group, on the rows as they are; totals
over all groups, favourites and changes are then worked out on these few counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.ranks import UNRANKED
from matchlake.operators.marts import pick_ban_events
from matchlake.operators.staging import ITEM_SLOTS
from matchlake.sources.tables import stored

# Tier choice that stands for all matches.
ALL_TIERS = "ALL"
# Depth in the item catalog from which an item is completed.
COMPLETED_DEPTH = 3


def _rate(count: Column | str, total: Column | str) -> Column:
    count, total = (F.col(c) if isinstance(c, str) else c for c in (count, total))
    return F.try_divide(count.cast("double") * 100, total.cast("double"))


def champion_pair_win_rates(players: DataFrame, champions: DataFrame) -> DataFrame:
    """How often a champion wins beside each ally and against each opponent.

    A match's participants are counted by champion and team and gathered in one array, from
    which every champion meets every other.  Equal champions of a team meet as often as they
    can be paired without pairing one with itself, so a match id that holds very many rows
    costs no more than one with each champion once.
    """
    catalog = champions.select(F.col("key").alias("championId"), "id")
    sides = players.join(catalog, "championId").groupBy("matchId", "teamId", "id").agg(F.count("*").alias("n"), F.count_if("win").alias("won"))
    gathered = sides.groupBy("matchId").agg(F.collect_list(F.struct("id", "teamId", "n", "won")).alias("sides"))
    met = gathered.select(F.explode("sides").alias("own"), "sides").select("own", F.explode("sides").alias("other"))
    allied = F.col("own.teamId").eqNullSafe(F.col("other.teamId"))
    others = F.col("other.n") - F.when(allied & (F.col("own.id") == F.col("other.id")), 1).otherwise(0)
    pairs = met.select(
        F.col("own.id").alias("id"),
        F.col("other.id").alias("other_id"),
        F.when(allied, "ally").otherwise("enemy").alias("relation"),
        (F.col("own.n") * others).alias("n"),
        (F.col("own.won") * others).alias("won"),
    ).where("n > 0")
    counted = pairs.groupBy("id", "other_id", "relation").agg(F.sum("n").alias("games"), F.sum("won").alias("wins"))
    return counted.withColumn("win_rate", _rate("wins", "games"))


def core_build_win_rates(players: DataFrame, champions: DataFrame, items: DataFrame) -> DataFrame:
    """Games and wins of each champion with every three completed items that were held together.

    The completed items are few, so a participant's slots are compared with all of them in
    place; up to 35 cores of a row are counted within their task before the shuffle.
    """
    completed = items.where((F.col("depth") >= COMPLETED_DEPTH) & (F.col("id") != 0)).agg(F.collect_set("id")).scalar()
    held = F.sort_array(F.array_intersect(F.array(*ITEM_SLOTS), completed))
    catalog = champions.select(F.col("key").alias("championId"), "id")
    builds = players.join(catalog, "championId").select("id", "win", held.alias("later")).where(F.size("later") >= 3)
    later = F.slice("later", F.col("place") + 2, F.size("later")).alias("later")
    ones = builds.select("id", "win", "later", F.posexplode("later").alias("place", "item_1")).select("id", "win", "item_1", later)
    twos = ones.select("id", "win", "item_1", "later", F.posexplode("later").alias("place", "item_2")).select("id", "win", "item_1", "item_2", later)
    cores = twos.select("id", "win", "item_1", "item_2", F.explode("later").alias("item_3"))
    counted = cores.groupBy("id", "item_1", "item_2", "item_3").agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    return counted.withColumn("win_rate", _rate("wins", "games"))


def _results(players: DataFrame, champions: DataFrame, *columns: str) -> DataFrame:
    """Participants of catalog champions as events of the type 'game'."""
    catalog = champions.select(F.col("key").alias("championId"), "id")
    return players.join(catalog, "championId").select("matchId", "id", F.lit("game").alias("type"), "win", *columns)


def _for_each(champions: DataFrame, choices: DataFrame) -> DataFrame:
    """Every champion of the catalog with every row of ``choices``, of which there are few."""
    listed = choices.agg(F.collect_list(F.struct("*"))).scalar()
    return champions.select("id", F.inline(listed))


def champion_scorecard(players: DataFrame, teams: DataFrame, ranks: DataFrame, champions: DataFrame, items: DataFrame, runes: DataFrame) -> DataFrame:
    """Picks, bans, wins, favourite item and keystone of every champion, per match tier and over all.

    ``players`` has championId, win, the item slots and the keystone.  Players and ranks are read
    several times, so they are written once.  Items and runes are counted by their ids first and
    looked up in the catalogs after that; slots without a completed item are emptied before any
    row is shuffled.  Ties go to the smaller item id and to the keystone whose name comes first.
    """
    tier = F.coalesce("tier", F.lit(UNRANKED)).alias("tier")
    ranks = stored(ranks.select("matchId", tier), "match-tiers")
    # Matches grow with the data, and their file is much smaller than they are in memory: no broadcast.
    by_match = ranks.hint("merge")
    listed = items.where(F.col("depth") >= COMPLETED_DEPTH).agg(F.collect_set("id")).scalar()
    slots = [F.when(F.array_contains(listed, F.col(c)), F.col(c)).alias(c) for c in ITEM_SLOTS]
    players = stored(players.select("matchId", "championId", "win", *slots, "primaryStyle_0_id"), "champion-players")
    used = F.filter(F.array(*[F.struct(F.lit("item").alias("type"), F.col(c).alias("used")) for c in ITEM_SLOTS], F.struct(F.lit("keystone").alias("type"), F.col("primaryStyle_0_id").alias("used"))), lambda u: u["used"] != 0)
    played = F.struct(F.lit("game").alias("type"), F.lit(None).cast("int").alias("used"))
    won = F.when(F.col("win"), F.array(F.struct(F.lit("win").alias("type"), F.lit(None).cast("int").alias("used")))).otherwise(F.array())
    results = _results(players, champions, *ITEM_SLOTS, "primaryStyle_0_id").join(by_match, "matchId").select("id", "tier", F.inline(F.concat(F.array(played), won, used)))
    events = pick_ban_events(players, teams, champions).join(by_match, "matchId").select(F.col("championId").alias("id"), "tier", "type", F.lit(None).cast("int").alias("used"))

    by_tier = results.union(events).groupBy("id", "tier", "type", "used").agg(F.count("*").alias("n"))
    choices = F.explode(F.array(F.lit(ALL_TIERS), "tier")).alias("tier")
    counts = by_tier.select("id", choices, "type", "used", "n").groupBy("id", "tier", "type", "used").agg(F.sum("n").alias("n"))
    completed = items.where(F.col("depth") >= COMPLETED_DEPTH).select(F.lit("item").alias("type"), F.col("id").alias("used"), F.lit(None).cast("string").alias("name"))
    named = runes.where("name IS NOT NULL").select(F.lit("keystone").alias("type"), F.col("id").alias("used"), "name")
    things = counts.join(completed.union(named), ["type", "used"]).withColumn("used", F.when(F.col("type") == "item", F.col("used")))
    things = things.groupBy("id", "tier", "type", "used", "name").agg(F.sum("n").alias("n"))
    rows = counts.where("type NOT IN ('item', 'keystone')").withColumn("name", F.lit(None).cast("string")).unionByName(things)

    of = lambda kind: F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("n"))), F.lit(0))
    favourite = lambda kind, what: F.min(F.when(F.col("type") == kind, F.struct(-F.col("n"), what)))[what]
    scores = rows.groupBy("id", "tier").agg(
        *[of(kind).alias(name) for kind, name in (("pick", "picks"), ("ban", "bans"), ("game", "games"), ("win", "wins"))],
        favourite("item", "used").alias("top_item"),
        favourite("keystone", "name").alias("top_keystone"),
    )
    matches = ranks.select(F.explode(F.array(F.lit(ALL_TIERS), "tier")).alias("tier")).groupBy("tier").agg(F.count("*").alias("matches"))
    # An empty lake still has a card for all matches.
    matches = matches.union(matches.agg(F.lit(ALL_TIERS), F.lit(0).cast("long"))).groupBy("tier").agg(F.max("matches").alias("matches"))
    cards = _for_each(champions, matches).join(scores, ["id", "tier"], "left").fillna(0, ["picks", "bans", "games", "wins"])
    return cards.select(
        "id", "tier", "matches", "picks", "bans", _rate("picks", "matches").alias("pick_rate"), _rate("bans", "matches").alias("ban_rate"),
        "games", "wins", _rate("wins", "games").alias("win_rate"), "top_item", "top_keystone",
    )


def match_patches(matches: DataFrame) -> DataFrame:
    """``matchId`` and ``patch`` (its first two numbers, '13.7') of matches whose game version has them."""
    patch = F.regexp_extract("gameVersion", r"^([0-9]+\.[0-9]+)(?:\.|$)", 1)
    return matches.select("matchId", patch.alias("patch")).where("patch <> ''")


def champion_trend_by_patch(players: DataFrame, teams: DataFrame, matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Pick, ban and win rate of every champion per patch, and their change since the patch before.

    Patches are ordered as numbers, so 13.9 comes before 13.10.
    """
    patches = match_patches(matches)
    events = pick_ban_events(players, teams, champions).select("matchId", F.col("championId").alias("id"), "type", F.lit(None).cast("boolean").alias("win"))
    of = lambda kind: F.count_if(F.col("type") == kind)
    counts = events.union(_results(players, champions)).join(patches, "matchId").groupBy("id", "patch").agg(
        of("pick").alias("picks"), of("ban").alias("bans"), of("game").alias("games"), F.count_if("win").alias("wins")
    )
    per_patch = patches.groupBy("patch").agg(F.count("*").alias("matches"))
    whole = _for_each(champions, per_patch).join(counts, ["id", "patch"], "left").fillna(0, ["picks", "bans", "games", "wins"])
    rates = {"pick_rate": _rate("picks", "matches"), "ban_rate": _rate("bans", "matches"), "win_rate": _rate("wins", "games")}
    number = lambda part: F.split_part("patch", F.lit("."), F.lit(part)).cast("decimal(38,0)")
    before = Window.partitionBy("id").orderBy(number(1), number(2), "patch")
    changes = [(F.col(rate) - F.lag(rate).over(before)).alias(f"{rate}_change") for rate in rates]
    return whole.withColumns(rates).select("id", "patch", "matches", "picks", "bans", *rates, *changes)
