"""Hand-built cases for the operators, with odd rows: NULLs, repeats, unknown ids and ties."""

from __future__ import annotations

from datetime import datetime, timezone


from compare import sorted_rows
from matchlake.functions.ranks import RANK_LADDER, points_to_rank, rank_to_points
from matchlake.functions.regions import match_region, region_group
from matchlake.operators import marts, measures, staging

T0 = datetime(2023, 5, 1, tzinfo=timezone.utc)
T1 = datetime(2023, 5, 2, tzinfo=timezone.utc)


def _ranks(spark, rows):
    return spark.createDataFrame(rows, "matchId string, summonerName string, region string, queue string, tier string, division string")


def test_match_rank_rounds_half_toward_worse_rank(spark):
    rows = [("M1", "a", "euw1", "Q", "GOLD", "I"), ("M1", "b", "euw1", "Q", "GOLD", "II")]
    rows += [("M1", f"u{i}", "euw1", None, None, None) for i in range(8)]
    rows += [("M2", f"u{i}", "euw1", None, None, None) for i in range(10)]
    rows += [("M3", "c", "euw1", "Q", "Gold", "I"), ("M3", "d", "euw1", "Q", "MASTER", "II")]
    out = {r.matchId: (r.tier, r.division) for r in staging.match_rank(_ranks(spark, rows)).collect()}
    assert out == {"M1": ("GOLD", "II"), "M2": (None, None), "M3": (None, None)}


def test_points_invert_ranks(spark):
    df = spark.createDataFrame([(t, d) for t, d, _ in RANK_LADDER], "tier string, division string")
    back = df.select("tier", "division", points_to_rank(rank_to_points("tier", "division")).alias("r")).collect()
    assert all((r.tier, r.division) == (r.r.tier, r.r.division) for r in back)
    odd = spark.createDataFrame([(0.0,), (28.0,), (12.5,), (None,), (float("nan"),)], "p double")
    assert all(r.r.tier is None for r in odd.select(points_to_rank("p").alias("r")).collect())


def test_region_helpers(spark):
    df = spark.createDataFrame([("EUW1_1",), ("KR_2",), ("XX9_3",), (None,), ("noprefix",)], "m string")
    got = [(r.region, r.g) for r in df.select(match_region("m").alias("region"), region_group(match_region("m")).alias("g")).collect()]
    assert got == [("euw1", "europe"), ("kr", "asia"), ("xx9", None), (None, None), ("noprefix", None)]


def test_dedup_mastery_compares_points_as_numbers_and_is_order_free(spark):
    schema = "summonerName string, region string, championId int, championLevel int, championPoints bigint, chestGranted boolean, tokensEarned int"
    rows = [("a", "kr", 1, 5, 9000, True, 0), ("a", "kr", 1, 7, 100000, False, 1), ("a", "kr", 1, 7, 100000, False, 1), (None, "kr", 2, 1, 10, None, 0)]
    one = staging.dedup_mastery(spark.createDataFrame(rows, schema))
    two = staging.dedup_mastery(spark.createDataFrame(list(reversed(rows)), schema))
    assert sorted_rows(one) == sorted_rows(two)
    assert {r.summonerName: r.championPoints for r in one.collect()} == {"a": 100000, None: 10}
    assert sorted_rows(staging.dedup_mastery(one)) == sorted_rows(one)


def test_dedup_players_keeps_earliest_and_collapses_null_names(spark):
    cols = "matchId string, summonerName string, championName string, riotIdName string, riotIdTagline string, championId int, win boolean, last_update timestamp"
    rows = [("M", "a", "X", "r", "t", 7, True, T1), ("M", "a", "Y", "r", "t", 9, False, T0), ("M", None, "Z", "r", "t", 3, True, T0), ("M", None, "Z", "r", "t", 2, True, T1)]
    out = {r.summonerName: r.championId for r in staging.dedup_players(spark.createDataFrame(rows, cols)).collect()}
    assert out == {"a": 9, None: 3}


def test_ranked_accounts_keep_accounts_without_league(spark):
    acc = spark.createDataFrame(
        [("L1", "a", "kr", 30, 10, 3, 1, T0), (None, "b", "kr", 30, 0, 0, 0, T0), ("L9", "c", "kr", 30, 0, 0, 0, T0)],
        "leagueId string, name string, region string, summonerLevel int, leaguePoints int, wins int, losses int, last_updated timestamp",
    )
    lg = spark.createDataFrame(
        [("L1", "kr", "Q", "GOLD", "IV", T0), ("L1", "kr", "Q", "GOLD", "II", T1)],
        "leagueId string, region string, queue string, tier string, division string, last_updated timestamp",
    )
    out = {r.name: (r.tier, r.division) for r in staging.ranked_accounts(acc, lg).collect()}
    assert out == {"a": ("GOLD", "II"), "b": (None, None), "c": (None, None)}
    rates = {r.name: r.win_rate_pcnt for r in marts.player_win_rates(staging.ranked_accounts(acc, lg)).collect()}
    assert rates == {"a": 75.0, "b": None, "c": None}


def _champions(spark):
    return spark.createDataFrame(
        [(1, "One", "Uno", "t1", "img1", "Mage", None), (2, "Two", "Dos", "t2", "img2", "Tank", "Mage"), (40, "Forty", "Cuarenta", "t40", "img40", "Mage", None)],
        "key int, id string, name string, title string, image string, primary_class string, secondary_class string",
    )


def _players(spark):
    rows = [
        ("M1", "a", 1, True, 0, 1001, 0, 0, 0, 0, 3340, 8005, 9111, 9104, 8299, 8226, 8237, 5008, 5002, 5001),
        ("M1", "b", 1, False, 1002, 0, 0, 0, 0, 0, 0, 8005, 9111, 9104, 8299, 8226, 8237, 5008, 5002, 5001),
        ("M1", "c", 999, True, 1001, 0, 0, 0, 0, 0, 0, 8005, 9111, 9104, 8299, 8226, 8237, 5008, 5002, 5001),
        ("M2", "a", 2, False, 0, 0, 0, 0, 0, 0, 0, 8005, 9111, 9104, 8299, 8226, 8237, 5008, 5002, 5001),
    ]
    cols = ["matchId", "summonerName", "championId", "win", *[f"item{k}" for k in range(7)], *[c for c, _ in marts.RUNE_SLOT_LABELS]]
    return spark.createDataFrame(rows, cols)


def _teams(spark):
    cols = ["matchId", *staging.BAN_TURNS]
    return spark.createDataFrame(
        [("M1", 2, 2, -1, None, None, None, None, None, None, 77), ("M2", None, None, None, None, None, None, None, None, None, None)],
        "matchId string, " + ", ".join(f"{c} int" for c in cols[1:]),
    )


def test_picks_and_bans_long_and_wide_forms_agree(spark):
    players, teams, champs = _players(spark), _teams(spark), _champions(spark)
    ranks = spark.createDataFrame([("M1", "GOLD", "I")], "matchId string, tier string, division string")
    long = marts.champion_picks_bans(players, teams, champs, ranks)
    got = sorted((r.matchId, r.championId, r.type, r.tier) for r in long.collect())
    assert got == [("M1", "One", "pick", "GOLD"), ("M1", "Two", "ban", "GOLD"), ("M2", "Two", "pick", None)]
    keys = marts.catalog_keys(champs)
    picks = {r.matchId: (r.One, r.Two, r.Forty) for r in marts.champion_picks(players, champs, ranks, keys).collect()}
    bans = {r.matchId: (r.One, r.Two, r.Forty) for r in marts.champion_bans(teams, ranks, keys).collect()}
    assert picks == {"M1": (1, 0, 0), "M2": (0, 1, 0)}
    assert bans == {"M1": (0, 1, 0), "M2": (0, 0, 0)}
    counts = marts.champion_pick_counts(players, champs, keys).collect()[0].asDict()
    assert counts == {"1_champion": 1, "2_champion": 1, "40_champion": 0}


def test_pick_rate_counts_a_champion_once_per_match(spark):
    players = spark.createDataFrame([("M1", 1), ("M1", 1), ("M2", 2), ("M3", 999)], "matchId string, championId int")
    matches = spark.createDataFrame([("M1",), ("M2",), ("M3",), ("M4",)], "matchId string")
    rates = {r.key: r.pick_rate for r in marts.champion_pick_rate(players, matches, _champions(spark)).collect()}
    assert rates == {"1": 25.0, "2": 25.0, "40": 0.0}


def test_item_and_rune_slots_keep_every_row(spark):
    players, champs = _players(spark), _champions(spark)
    ranks = spark.createDataFrame([("M1", "GOLD", "I")], "matchId string, tier string, division string")
    items = spark.createDataFrame(
        [(1001, "Boots", None, False, False, True), (3340, "Ward", 1, True, True, False)],
        "id int, name string, depth int, itemIsTrinket boolean, itemIsVision boolean, itemIsBoots boolean",
    )
    slots = marts.champion_item_picks(players, items, champs, ranks)
    assert slots.count() == 7 * players.count()
    slot6 = [r for r in slots.collect() if r.itemBuyOrder == 6 and r.itemId == 0]
    assert slot6 and all(r.name is None for r in slot6)
    runes = spark.createDataFrame(
        [(8000, "Precision", "Precision", None, "p.png", None), (8005, "PressTheAttack", "Press", "Precision", None, "i.png")],
        "id int, key string, name string, rune_path string, rune_path_icon string, icon string",
    )
    rune_rows = marts.champion_rune_picks(players, runes, champs, ranks)
    assert rune_rows.count() == 9 * players.count()
    labels = {r.rune_detail for r in rune_rows.collect()}
    assert {"Keystone", "Offense Park", "Defense Park", "Flex Park", "Secondary Slot 2"} <= labels
    keystone = [r for r in rune_rows.collect() if r.rune_detail == "Keystone"][0]
    assert (keystone.rune_name, keystone.rune_path_icon) == ("Press", "p.png")
    assert all(r.rune_name is None for r in rune_rows.collect() if r.rune_detail == "Flex Park")


def test_mastery_matrix_fills_absent_champions_with_zero(spark):
    mastery = spark.createDataFrame([("a", "kr", 1, 5, 100), ("b", "kr", 999, 3, 50)], "summonerName string, region string, championId int, championLevel int, championPoints bigint")
    keys = marts.catalog_keys(_champions(spark))
    levels = {r.summonerName: (r["1"], r["2"], r["40"]) for r in marts.mastery_level_matrix(mastery, keys).collect()}
    assert levels == {"a": (5, 0, 0), "b": (0, 0, 0)}


def test_histogram_bins_are_closed_on_the_left(spark):
    rows = spark.createDataFrame([("x", 1, 2499), ("x", 1, 2500), ("x", 1, None), ("y", None, 10)], "id string, champion_id int, championPoints bigint")
    got = sorted((r.id, r.bin_start, r.players) for r in measures.mastery_points_histogram(rows, 2500).collect())
    assert got == [("x", 0, 1), ("x", 2500, 1)]


def test_top_k_breaks_ties_by_name(spark):
    rows = spark.createDataFrame(
        [("x", 1, "b", "kr", None, None, 5, 100), ("x", 1, "a", "kr", None, None, 5, 100), ("x", 1, "c", "kr", None, None, 5, 50)],
        "id string, champion_id int, summonerName string, region string, tier string, division string, championLevel int, championPoints bigint",
    )
    top = [(r.rank, r.summonerName) for r in measures.top_mastery_players(rows, 2).orderBy("rank").collect()]
    assert top == [(1, "a"), (2, "b")]


def test_hot_champion_top_items_stays_exact(spark):
    # one champion holds most rows; the per-task partial limit must not change the answer
    rows = [("M%d" % i, None, None, 1, 1001 + (i % 3), 3, f"I{1001 + (i % 3)}", False, False, False) for i in range(300)]
    rows += [("Z", None, None, 2, 1001, 3, "I1001", False, False, False)]
    df = spark.createDataFrame(rows, "matchId string, tier string, division string, championId int, itemId int, item_tier int, name string, itemIsTrinket boolean, itemIsVision boolean, itemIsBoots boolean").repartition(8)
    top = sorted((r.championId, r.item_rank, r.itemId, r.picks) for r in measures.top_items(df, 2).collect())
    assert top == [(1, 1, 1001, 100), (1, 2, 1002, 100), (2, 1, 1001, 1)]
