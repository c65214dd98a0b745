"""Flatteners, sampling and ingestion of crawled responses."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from compare import assert_same_rows, duck
from matchlake.jobs import ingest as ingest_jobs
from matchlake.operators import flatten
from matchlake.sources.payloads import LADDER_RESPONSE_SCHEMA, MATCH_RESPONSE_SCHEMA

TS = datetime(2023, 6, 1, tzinfo=timezone.utc)

CASES = [
    (ingest_jobs.flatten_apex_leagues, ingest_jobs.FLATTEN_APEX_LEAGUES_SQL),
    (ingest_jobs.flatten_apex_entries, ingest_jobs.FLATTEN_APEX_ENTRIES_SQL),
    (ingest_jobs.flatten_paged_entries, ingest_jobs.FLATTEN_PAGED_ENTRIES_SQL),
    (ingest_jobs.flatten_paged_leagues, ingest_jobs.FLATTEN_PAGED_LEAGUES_SQL),
    (ingest_jobs.union_ladders, ingest_jobs.UNION_LADDERS_SQL),
    (ingest_jobs.flatten_match_general, ingest_jobs.FLATTEN_MATCH_GENERAL_SQL),
    (ingest_jobs.flatten_match_players, ingest_jobs.FLATTEN_MATCH_PLAYERS_SQL),
    (ingest_jobs.flatten_match_teams, ingest_jobs.FLATTEN_MATCH_TEAMS_SQL),
    (ingest_jobs.sample_crawl_targets, ingest_jobs.SAMPLE_CRAWL_TARGETS_SQL),
    (ingest_jobs.rune_catalog, ingest_jobs.RUNE_CATALOG_SQL),
    (ingest_jobs.flatten_match_challenges, ingest_jobs.FLATTEN_MATCH_CHALLENGES_SQL),
    (ingest_jobs.ingest_match_payloads, ingest_jobs.INGEST_MATCH_PAYLOADS_SQL),
    (ingest_jobs.ingest_ladder_payloads, ingest_jobs.INGEST_LADDER_PAYLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert_same_rows(job(spark, odd), duck(odd), sql)


def _entry(name, league, rank="II", tier="GOLD"):
    return (f"id-{name}", name, 10, rank, 1, 2, False, False, False, False, league, tier, "RANKED_SOLO_5x5")


def test_paged_ladder_empty_page_keeps_earlier_pages(spark):
    rows = [
        ("euw1", "RANKED_SOLO_5x5", "GOLD", "II", 1, TS, None, None, [_entry("a", "L1"), _entry("b", "L2", "III"), _entry("c", "L1", "IV")]),
        ("euw1", "RANKED_SOLO_5x5", "GOLD", "II", 2, TS, None, None, []),
    ]
    df = spark.createDataFrame(rows, LADDER_RESPONSE_SCHEMA)
    entries = flatten.flatten_paged_entries(df, TS)
    assert entries.count() == 3
    leagues = {(r.leagueId, r.division) for r in flatten.flatten_paged_leagues(df, TS).collect()}
    assert leagues == {("L1", "II"), ("L2", "III")}
    assert flatten.flatten_paged_entries(df, TS, max_page=0).count() == 0


def test_union_ladders_requires_division_below_apex(spark):
    df = spark.createDataFrame([], LADDER_RESPONSE_SCHEMA)
    with pytest.raises(ValueError):
        flatten.union_ladders(df, "GOLD", None, ["euw1"], TS)
    assert flatten.union_ladders(df, "MASTER", None, ["euw1"], TS).count() == 0


def _participant(name, challenges, styles):
    perks = ((5001, 5002, 5003), styles)
    return ("puuid", "sid", name, 1, 100, 7, "Champ7", True, 1, 2, 3, 10, 100, 50, 5, 900, 1, 2, 3, 4, 5, 6, 7, 4, 14, "TOP", "TOP", challenges, perks)


def _match(participants, teams):
    info = (0, 1200, 1, 1, "CLASSIC", "g", 0, "MATCHED_GAME", "13.7.1.1", 11, "EUW1", 420, None, participants, teams)
    return ("EUW1_1", "euw1", "RANKED_SOLO_5x5", "GOLD", "I", TS, ("EUW1_1", "2"), info)


def test_match_documents_flatten_by_style_description_and_last_turn(spark):
    primary = ("primaryStyle", 8000, [(8005, 1, 2, 3), (8009, 0, 0, 0), (8014, 0, 0, 0), (8017, 0, 0, 0)])
    sub = ("subStyle", 8200, [(8226, 0, 0, 0), (8237, 0, 0, 0)])
    players = [
        _participant("a", {"kda": 2.0, "12AssistStreakCount": 1.0}, [sub, primary]),
        _participant("b", None, [primary, sub]),
        _participant("c", {}, [primary]),
    ]
    teams = [
        (100, True, [(11, 1), (12, 2)], {"baron": (True, 1)}),
        (200, False, [(21, 1), (-1, 3)], {"baron": (False, 0)}),
    ]
    df = spark.createDataFrame([_match(players, teams)], MATCH_RESPONSE_SCHEMA)
    p = {r.summonerName: r for r in flatten.flatten_match_players(df, TS).collect()}
    assert p["a"].primaryStyle_id == 8000 and p["a"].primaryStyle_0_id == 8005 and p["a"].primaryStyle_0_var1 == 1
    assert p["a"].subStyle_1_id == 8237
    assert p["c"].subStyle_id is None and p["c"].subStyle_0_id is None
    t = flatten.flatten_match_teams(df).collect()[0]
    assert t.bans_turn_1 == 21 and t.bans_turn_2 == 12 and t.bans_turn_3 == -1 and t.bans_turn_4 is None
    assert t.blue_baron_isFirstKill is True and t.red_baron_kills == 0 and t.blue_win is True and t.red_win is False
    ch = {r.summonerName: r for r in flatten.flatten_match_challenges(df, TS).collect()}
    assert set(ch) == {"a", "c"}
    assert ch["a"].kda == 2.0 and ch["a"].twelveAssistStreakCount == 1.0
    assert ch["c"].kda is None


def test_ingest_reports_rows_written_and_reruns_in_place(spark, odd):
    first = {r.table_name: r.rows for r in ingest_jobs.ingest_match_payloads(spark, odd).collect()}
    con = duck(odd)
    payloads, participants, with_challenges = con.execute(
        "SELECT count(*), sum(len(info.participants)), "
        "sum(len(list_filter(info.participants, lambda p: p.challenges IS NOT NULL))) FROM match_payloads"
    ).fetchone()
    assert first == {
        "general_match": payloads,
        "players_match": participants,
        "teams_match": payloads,
        "player_challenges_match": with_challenges,
    }
    ladders = {r.table_name: r.rows for r in ingest_jobs.ingest_ladder_payloads(spark, odd).collect()}
    entries = con.execute("SELECT sum(len(entries)) FROM ladder_payloads").fetchone()[0]
    assert ladders["entries"] == entries


def test_sampling_is_repeatable_and_whole_when_n_is_large(spark):
    from matchlake.operators.sampling import sample_n

    rows = [("Q", "GOLD", "I", f"EUW1_{i}") for i in range(50)] + [("Q", "IRON", "II", f"KR_{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "crawl_queue string, crawl_tier string, crawl_division string, match_id string")
    groups, keys = ["crawl_queue", "crawl_tier", "crawl_division"], ["match_id"]
    first = sorted(r.match_id for r in sample_n(df, groups, keys, 5, "s1").collect())
    again = sorted(r.match_id for r in sample_n(df.repartition(7), groups, keys, 5, "s1").collect())
    other = sorted(r.match_id for r in sample_n(df, groups, keys, 5, "s2").collect())
    assert first == again and len(first) == 8 and first != other
    assert sample_n(df, groups, keys, 1000, "s1").count() == 53
    assert sample_n(df, groups, keys, None, "s1").count() == 53
