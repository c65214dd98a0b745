"""Physical plans: no Python UDFs, no Cartesian products, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from matchlake.jobs import conform, ingest, marts, measures, quality, staging

JOBS = [
    staging.dedup_accounts, staging.ranked_participants, staging.match_rank, staging.dedup_players,
    marts.champion_picks_bans, marts.champion_picks, marts.champion_bans, marts.champion_pick_counts,
    marts.champion_pick_rate, marts.player_champion_mastery, marts.champion_item_picks, marts.champion_rune_picks,
    marts.mastery_level_matrix, marts.player_win_rates,
    measures.pick_ban_rates_by_rank, measures.pick_ban_rates_overall, measures.champion_win_rates_by_rank,
    measures.matches_by_rank, measures.top_items, measures.top_runes, measures.top_rune_path,
    measures.top_mastery_players, measures.mastery_level_share, measures.approx_mastery_points_quantiles,
    measures.approx_distinct_players_by_region, measures.ladder_coverage,
    quality.quality_report, conform.route_matches, ingest.flatten_match_players, ingest.flatten_match_teams,
    ingest.flatten_paged_leagues, ingest.sample_crawl_targets,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_operators(spark, sf0001, job, capsys):
    plan = plan_of(job(spark, sf0001), capsys)
    for name in FORBIDDEN:
        assert name not in plan, (job.__name__, name)


def test_rank_lookup_reads_only_key_columns(spark, sf0001, capsys):
    plan = plan_of(staging.match_rank(spark, sf0001), capsys)
    assert "ReadSchema: struct<matchId:string,summonerName:string>" in plan


def test_catalog_filter_reaches_the_scan(spark, sf0001, capsys):
    plan = plan_of(marts.champion_picks_bans(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(version), EqualTo(version,13.7.1)" in plan
    assert "BroadcastExchange" in plan


def test_first_row_per_key_uses_group_limit(spark, sf0001, capsys):
    plan = plan_of(staging.dedup_accounts(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan


def test_hot_keys_are_cut_before_the_shuffle(spark, sf0001, capsys):
    plan = plan_of(staging.dedup_players(spark, sf0001), capsys)
    body = plan.split("\n\n")[0]
    lines = [ln for ln in body.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    kinds = [("limit" if "WindowGroupLimit" in ln else "exchange") for ln in lines]
    assert kinds.count("limit") == 2
    assert kinds.index("exchange") < len(kinds) - 1 and kinds[-1] == "limit"


def test_hot_match_deduplicates_exactly(spark):
    from matchlake.operators.staging import dedup_players

    # made-up rows for the test: one match delivered hundreds of times
    rows = [("HOT_1", f"p{i % 10}", i % 7, None, None, None, None, None) for i in range(2000)]
    rows += [("EUW1_2", "x", 3, None, None, None, None, None)]
    df = spark.createDataFrame(
        rows, "matchId string, summonerName string, championId int, championName string, riotIdName string, "
        "riotIdTagline string, win boolean, last_update timestamp"
    ).repartition(8)
    out = {(r.matchId, r.summonerName): r.championId for r in dedup_players(df).collect()}
    assert len(out) == 11
    assert all(v == 0 for (m, _), v in out.items() if m == "HOT_1")
