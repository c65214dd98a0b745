"""Players' history, ranking, benchmarks and recommendations, first objectives and the crawl plan against SQL."""

from __future__ import annotations

import re

import pytest

from compare import assert_same_rows, duck
from matchlake.jobs import crawl, measures, players
from matchlake.operators import benchmarks, recommend
from matchlake.sources.tables import stored

CASES = [
    (players.account_history, players.ACCOUNT_HISTORY_SQL),
    (players.player_mastery_ranking, players.PLAYER_MASTERY_RANKING_SQL),
    (players.challenge_benchmarks, players.CHALLENGE_BENCHMARKS_SQL),
    (players.recommend_champions, players.RECOMMEND_CHAMPIONS_SQL),
    (measures.first_objective_win_rates, measures.FIRST_OBJECTIVE_WIN_RATES_SQL),
    (crawl.plan_match_crawl, crawl.PLAN_MATCH_CRAWL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_player_snapshots_hold_every_row_of_the_run(spark, odd):
    rows = {r.table_name: r.rows for r in crawl.ingest_player_payloads(spark, odd).collect()}
    assert rows == {"accounts": crawl.build_accounts(spark, odd).count(), "champion_mastery": crawl.build_mastery(spark, odd).count()}


def test_quantiles_are_exact_whatever_the_values(spark):
    inf = float("inf")
    columns = {"near": [1e9 + i / 7 for i in range(101)], "one": [0.0] * 101, "wide": [-inf, *map(float, range(99)), inf], "rare": [None] * 100 + [3.0]}
    rows = [("m", f"p{i}", *[values[i] for values in columns.values()]) for i in range(101)]
    challenges = spark.createDataFrame(rows, "matchId string, summonerName string, " + ", ".join(f"{c} double" for c in columns))
    players = spark.createDataFrame([("m", "p0", True), ("m", "p1", True), ("m", "p2", False), ("m", "p3", None)], "matchId string, summonerName string, win boolean")
    none = spark.createDataFrame([], "matchId string, tier string")
    got = {r.metric: r for r in benchmarks.challenge_benchmarks(challenges, players, none).collect()}
    assert {r.tier for r in got.values()} == {"UNRANKED"}
    for metric, values in columns.items():
        held = sorted(v for v in values if v is not None)
        place = lambda percent: held[-(-len(held) * percent // 100) - 1]
        assert (got[metric].participants, got[metric].median, got[metric].p90) == (len(held), place(50), place(90)), metric
    assert (got["wide"].lost_mean, got["one"].won_mean, got["rare"].won_mean, got["rare"].lost_mean) == (1.0, 0.0, None, None)


def test_challenges_without_a_participant_take_the_tier_of_their_match(spark):
    rows = [("m", "p", 1.0), ("m", "q", 2.0), ("m", None, 3.0), ("n", "p", 4.0), (None, None, 5.0)]
    challenges = spark.createDataFrame(rows, "matchId string, summonerName string, kills double")
    players = spark.createDataFrame([("m", "p", True), ("m", None, False)], "matchId string, summonerName string, win boolean")
    ranks = spark.createDataFrame([("m", "GOLD")], "matchId string, tier string")
    got = {r.tier: r for r in benchmarks.challenge_benchmarks(challenges, players, ranks).collect()}
    assert {t: (r.participants, r.median, r.p90, r.won_mean, r.lost_mean) for t, r in got.items()} == {"GOLD": (3, 2.0, 3.0, 1.0, None), "UNRANKED": (2, 4.0, 5.0, None, None)}


def test_rows_of_metrics_are_shuffled_once(spark, odd, monkeypatch, capsys):
    frames = []
    monkeypatch.setattr(benchmarks, "stored", lambda df, purpose: frames.append(df) or stored(df, purpose))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        players.challenge_benchmarks(spark, odd)
        capsys.readouterr()
        for df in frames:
            df.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    widths = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)]
    assert len([n for n in widths if n > 100]) == 1


def test_players_get_champions_of_players_like_them(spark):
    catalog = spark.sql("VALUES (1, 'Ann'), (2, 'Bo'), (3, 'Cy'), (4, 'Di') AS t(key, id)")
    pools = {"a": [1, 2], "b": [1, 2, 3, 3], "c": [1], "d": [4, 99], "e": [99], None: [2]}
    mastery = spark.createDataFrame([(name, "kr", c) for name, played in pools.items() for c in played], "summonerName string, region string, championId int")
    got = {(r.summonerName, r["rank"]): (r.id, r.score) for r in recommend.recommend_champions(mastery, catalog).collect()}
    # 1 and 2 share two of four players, 1 and 3 one of three, 2 and 3 one of three.
    assert got == {("a", 1): ("Cy", 0.666667), ("c", 1): ("Bo", 0.5), ("c", 2): ("Cy", 0.333333), (None, 1): ("Ann", 0.5), (None, 2): ("Cy", 0.333333)}
    assert recommend.recommend_champions(mastery.limit(0), catalog).isEmpty()
