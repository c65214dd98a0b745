"""Champion comparisons against their SQL statements and on hand-built matches."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from matchlake.jobs import champions as champion_jobs
from matchlake.operators import champions, patches
from matchlake.operators.staging import BAN_TURNS

CASES = [
    (champion_jobs.champion_pair_win_rates, champion_jobs.CHAMPION_PAIR_WIN_RATES_SQL),
    (champion_jobs.champion_scorecard, champion_jobs.CHAMPION_SCORECARD_SQL),
    (champion_jobs.champion_trend_by_patch, champion_jobs.CHAMPION_TREND_BY_PATCH_SQL),
    (champion_jobs.core_build_win_rates, champion_jobs.CORE_BUILD_WIN_RATES_SQL),
    (champion_jobs.patch_changes, champion_jobs.PATCH_CHANGES_SQL),
]
CATALOG = "VALUES (1, 'Ann'), (2, 'Bo'), (3, 'Cy') AS t(key, id)"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_swapping_two_champions_leaves_games_unchanged(spark, odd):
    games = {(r.id, r.other_id, r.relation): r.games for r in champion_jobs.champion_pair_win_rates(spark, odd).collect()}
    assert games and all(games[other, own, relation] == n for (own, other, relation), n in games.items())


def test_equal_champions_meet_but_none_meets_itself(spark):
    catalog = spark.sql(f"SELECT * FROM {CATALOG}")
    players = spark.createDataFrame([("m", 1, 100, True), ("m", 1, 100, None), ("m", 1, 200, False), ("m", 9, 200, False), ("n", 2, 100, True)], "matchId string, championId int, teamId int, win boolean")
    got = {tuple(r)[:5] for r in champions.champion_pair_win_rates(players, catalog).collect()}
    assert got == {("Ann", "Ann", "ally", 2, 1), ("Ann", "Ann", "enemy", 4, 1)}
    # A match id that holds very many rows is counted, not paired row by row.
    hot = spark.range(40_000).select(F.lit("m").alias("matchId"), (F.col("id") % 2 + 1).alias("championId"), F.lit(100).alias("teamId"), F.lit(True).alias("win"))
    assert {r.games for r in champions.champion_pair_win_rates(hot, catalog).collect()} == {20_000 * 20_000, 20_000 * 19_999}


def test_patches_are_ordered_as_numbers(spark):
    catalog = spark.sql(f"SELECT *, id AS name, id AS title FROM {CATALOG}")
    matches = spark.createDataFrame([("a", "13.10.1"), ("b", "13.9.4"), ("c", "13.9.5"), ("d", "14.1"), ("e", "13"), ("f", "13.x.1"), ("g", None)], "matchId string, gameVersion string")
    players = spark.createDataFrame([(m, 1, m != "a") for m in "abde"], "matchId string, championId int, win boolean")
    teams = spark.createDataFrame([("b", *[2] * 10)], "matchId string, " + ", ".join(f"bans_turn_{i} int" for i in range(1, 11)))
    got = {(r.id, r.patch): tuple(r)[2:] for r in champions.champion_trend_by_patch(players, teams, matches, catalog).collect()}
    assert len(got) == 9
    assert got["Ann", "13.9"] == (2, 1, 0, 50.0, 0.0, 100.0, None, None, None)
    assert got["Ann", "13.10"] == (1, 1, 0, 100.0, 0.0, 0.0, 50.0, 0.0, -100.0)
    assert got["Bo", "13.10"] == (1, 0, 0, 0.0, 0.0, None, 0.0, -50.0, None)
    assert got["Ann", "14.1"][-3:] == (0.0, 0.0, 100.0)


def test_an_empty_lake_has_cards_without_matches(spark, odd):
    from matchlake.jobs import common

    none = common.staged_players(spark, odd).limit(0)
    ranks = spark.createDataFrame([], "matchId string, tier string, division string")
    cards = champions.champion_scorecard(none, common.staged_teams(spark, odd), ranks, common.champions(spark, odd), common.items(spark, odd), common.runes(spark, odd))
    assert {(r.tier, r.matches, r.picks, r.bans, r.pick_rate, r.win_rate, r.top_item) for r in cards.collect()} == {("ALL", 0, 0, 0, None, None, None)}


def test_scorecard_works_out_players_and_ranks_once(spark, odd):
    cards = champion_jobs.champion_scorecard(spark, odd)
    assert not [f for f in cards.inputFiles() if re.search("accounts|leagues|players_match", f)]


def test_favourite_item_is_a_completed_one(spark):
    slots = ", ".join(f"item{k} int" for k in range(7))
    rows = [("m", "p", 1, True, 1, 1, 1, 0, 0, None, 4, 8), ("n", None, 1, None, 3, 2, 0, 0, 99, None, 4, 9), (None, "q", 1, True, 3, 3, 3, 3, 3, 3, 3, 8)]
    players = spark.createDataFrame(rows, f"matchId string, summonerName string, championId int, win boolean, {slots}, primaryStyle_0_id int")
    teams = spark.createDataFrame([], "matchId string, " + ", ".join(f"{c} int" for c in BAN_TURNS))
    ranks = spark.createDataFrame([("m", "GOLD"), ("n", None)], "matchId string, tier string")
    catalog = spark.sql("SELECT *, id AS name, id AS title FROM VALUES (1, 'Ann') AS t(key, id)")
    items = spark.createDataFrame([(0, 3), (1, 2), (2, 3), (3, 3), (4, None)], "id int, depth int")
    runes = spark.createDataFrame([(8, "Dash"), (9, "Bolt")], "id int, name string")
    card = lambda items: {r.tier: (r.games, r.wins, r.top_item, r.top_keystone) for r in champions.champion_scorecard(players, teams, ranks, catalog, items, runes).collect()}
    assert card(items) == {"ALL": (2, 1, 2, "Bolt"), "GOLD": (1, 1, None, "Dash"), "UNRANKED": (1, 0, 2, "Bolt")}
    assert card(items.limit(0)) == {"ALL": (2, 1, None, "Bolt"), "GOLD": (1, 1, None, "Dash"), "UNRANKED": (1, 0, None, "Bolt")}


def test_cores_ignore_slot_order_and_repeated_items(spark):
    catalog = spark.sql(f"SELECT * FROM {CATALOG}")
    items = spark.createDataFrame([(0, 3), (1, 3), (2, 3), (3, 4), (4, 3), (5, 2), (6, None)], "id int, depth int")
    slots = ", ".join(f"item{k} int" for k in range(7))
    rows = [(1, True, 3, 0, 1, 2, 2, 5, 6), (1, None, 1, 2, 3, 4, 0, 0, None), (1, True, 1, 2, 2, 1, 5, 0, 99), (9, True, 1, 2, 3, 4, 0, 0, 0)]
    players = spark.createDataFrame(rows, f"championId int, win boolean, {slots}")
    got = {tuple(r)[1:6] for r in champions.core_build_win_rates(players, catalog, items).collect()}
    assert got == {(1, 2, 3, 2, 1), (1, 2, 4, 1, 0), (1, 3, 4, 1, 0), (2, 3, 4, 1, 0)}
    assert champions.core_build_win_rates(players, catalog, items.limit(0)).isEmpty()


def test_patch_changes_follow_the_order_of_versions(spark):
    champs = spark.createDataFrame(
        [("13.10.1", 1, "Ann", 5.0, None), ("13.9.1", 1, "Anne", 4.0, None), ("13.8.1", 1, "Ann", 4.0, 1), ("13.9.1", 2, "Bo", 7.0, None), ("13.9.1", 2, "Bo", 7.0, None)],
        "version string, key int, name string, hp double, armor int",
    )
    items = spark.createDataFrame([("13.8.1", 7, "Bow", 3, 300)], "version string, id int, name string, specialRecipe int, gold int")
    got = {tuple(r) for r in patches.patch_changes(champs, items).collect()}
    assert got == {
        ("champion", 1, "13.9.1", "armor", "13.8.1", "Anne", 1.0, None),
        ("champion", 2, "13.9.1", "hp", "13.8.1", "Bo", None, 7.0),
        ("champion", 1, "13.10.1", "hp", "13.9.1", "Ann", 4.0, 5.0),
        ("champion", 2, "13.10.1", "hp", "13.9.1", "Bo", 7.0, None),
    }
