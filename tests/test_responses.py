"""Reading landed JSON responses, written here by hand."""

from __future__ import annotations

import os
import tempfile

from matchlake.sources.responses import load_responses, place_in_file, read_responses


def land(root: str, folder: str, *bodies: str) -> None:
    os.makedirs(os.path.join(root, folder))
    with open(os.path.join(root, folder, "part-0.txt"), "w", encoding="utf-8") as file:
        file.write("\n".join(bodies))


def test_responses_that_share_a_file(spark):
    # Made-up players.  Places may be split between folders and lines, and hold any text.
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "responses")
    asked = spark.createDataFrame([("한 +%2B/=\t\\", "2023-05-01 12:00:00.000001"), ("", None), (None, None)], "summonerId string, fetched_at string")
    places = [r.place for r in asked.select(place_in_file(asked.columns).alias("place")).collect()]
    land(root, "mastery/region=kr", *[f'{place}\t[{{"championId": {n}}}]' for n, place in enumerate(places)], "\t[]")
    got = read_responses(spark, root, "mastery").selectExpr("region", "summonerId", "cast(fetched_at AS string)", "masteries.championId")
    assert [tuple(r) for r in got.collect()] == [
        ("kr", "한 +%2B/=\t\\", "2023-05-01 12:00:00.000001", [0]),
        ("kr", "", None, [1]),
        ("kr", None, None, [2]),
        ("kr", None, None, []),
    ]


def test_kind_without_responses(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "responses")
    os.makedirs(os.path.join(root, "apex_league"))
    assert read_responses(spark, root, "apex_league").collect() == []


def test_responses_of_all_kinds(spark):
    # Made-up players and matches.
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "responses")
    when = "fetched_at=2023-05-01 12%3A00%3A00.000001"
    rank = "region=kr/queue=RANKED_SOLO_5x5"
    land(root, f"apex_league/{rank}/tier=MASTER/division=I/{when}", '{"leagueId": "l", "name": "Ahri\'s, \\"한\\"\\n", "entries": [{"summonerId": "a", "wins": 3}, {}], "unknown": 1}')
    land(root, f"league_page/{rank}/tier=GOLD/division=II/page=2/{when}", '[{"summonerId": "b", "rank": "II"}]', "[]", "null")
    land(root, f"profile/region=kr/{when}", '{"id": "a", "name": " é ", "summonerLevel": 30}', "no JSON")
    land(root, f"history/region_group=asia/puuid=007/{when}", '["KR_2", "KR_1", "KR_2"]')
    land(root, f"match/region=kr/crawl_queue=q/crawl_tier=t/crawl_division=I/match_id=KR_1/{when}", '{"metadata": {"matchId": "KR_1"}, "info": {"participants": [{"championId": 1, "challenges": {"kda": 1.5}}]}}')
    land(root, f"mastery/region=kr/summonerId=a/{when}", '[{"championId": 1, "championPoints": 5000000000}]')

    (league,) = read_responses(spark, root, "apex_league").collect()
    assert (league.region, league.division, league.fetched_at.microsecond, league.name) == ("kr", "I", 1, 'Ahri\'s, "한"\n')
    assert [(e.summonerId, e.wins) for e in league.entries] == [("a", 3), (None, None)]
    assert [(r.page, r.entries and r.entries[0].rank) for r in read_responses(spark, root, "league_page").collect()] == [(2, "II"), (2, []), (2, None)]
    assert [(r.region, r.name, r.summonerLevel) for r in read_responses(spark, root, "profile").collect()] == [("kr", " é ", 30), ("kr", None, None)]
    assert read_responses(spark, root, "history").first().puuid == "007"
    assert read_responses(spark, root, "match").first().info.participants[0].challenges == {"kda": 1.5}

    counts = {r.kind: (r.responses, r.elements) for r in load_responses(spark, root, os.path.join(root, "tables")).collect()}
    assert counts == {"apex_league": (1, 2), "league_page": (3, 1), "profile": (2, 2), "history": (1, 3), "match": (1, 1), "mastery": (1, 1)}
