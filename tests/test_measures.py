"""Measures against their SQL statements, and the approximate measures against exact counts."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from matchlake.jobs import marts as mart_jobs
from matchlake.jobs import measures as measure_jobs

CASES = [
    (measure_jobs.pick_ban_rates_overall, measure_jobs.PICK_BAN_RATES_OVERALL_SQL),
    (measure_jobs.banned_match_count, measure_jobs.BANNED_MATCH_COUNT_SQL),
    (measure_jobs.champion_win_rates_by_rank, measure_jobs.CHAMPION_WIN_RATES_BY_RANK_SQL),
    (measure_jobs.matches_by_rank, measure_jobs.MATCHES_BY_RANK_SQL),
    (measure_jobs.top_items, measure_jobs.TOP_ITEMS_SQL),
    (measure_jobs.mastery_level_share, measure_jobs.MASTERY_LEVEL_SHARE_SQL),
    (measure_jobs.mastery_points_histogram, measure_jobs.MASTERY_POINTS_HISTOGRAM_SQL),
    (measure_jobs.top_mastery_players, measure_jobs.TOP_MASTERY_PLAYERS_SQL),
    (measure_jobs.top_mastery_players_overall, measure_jobs.TOP_MASTERY_PLAYERS_OVERALL_SQL),
    (measure_jobs.top_runes, measure_jobs.TOP_RUNES_SQL),
    (measure_jobs.top_rune_path, measure_jobs.TOP_RUNE_PATH_SQL),
    (measure_jobs.asset_urls, measure_jobs.ASSET_URLS_SQL),
    (measure_jobs.rank_to_points, measure_jobs.RANK_TO_POINTS_SQL),
    (measure_jobs.points_to_rank, measure_jobs.POINTS_TO_RANK_SQL),
    (measure_jobs.picks_by_champion, measure_jobs.PICKS_BY_CHAMPION_SQL),
    (measure_jobs.item_picks_for_champion, measure_jobs.ITEM_PICKS_FOR_CHAMPION_SQL),
    (measure_jobs.project_primary_runes, measure_jobs.PROJECT_PRIMARY_RUNES_SQL),
    (measure_jobs.ladder_coverage, measure_jobs.LADDER_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_approx_distinct_players_within_five_percent(spark, sf001):
    got = {r.region: r.players_approx for r in measure_jobs.approx_distinct_players_by_region(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute("SELECT lower(split_part(matchId, '_', 1)), count(DISTINCT summonerName) FROM players_match GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


def test_approx_quantiles_are_actual_values_near_their_rank(spark, sf001):
    mastery = mart_jobs.player_champion_mastery(spark, sf001)
    points: dict[str, list[int]] = {}
    for r in mastery.where("champion_id IS NOT NULL AND championPoints IS NOT NULL").select("id", "championPoints").collect():
        points.setdefault(r.id, []).append(r.championPoints)
    rows = measure_jobs.approx_mastery_points_quantiles(spark, sf001).collect()
    assert {r.id for r in rows} == set(points)
    for r in rows:
        values = sorted(points[r.id])
        n = len(values)
        assert r.n == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.id, q, v)
            assert min(abs(k - q * n) for k in ranks) <= slack + 1


def test_a_champion_filter_keeps_its_rates(spark, odd):
    for job, column in ((measure_jobs.pick_ban_rates_by_rank, "championId"), (measure_jobs.mastery_level_share, "id")):
        rows = sorted(job(spark, odd).collect(), key=str)
        champion = rows[0][column]
        assert sorted(job(spark, odd, champion=champion).collect(), key=str) == [r for r in rows if r[column] == champion]


def test_a_tier_filter_counts_only_that_tier(spark, odd):
    rates = measure_jobs.champion_win_rates_by_rank(spark, odd).collect()
    tier = next(r.tier for r in rates if r.tier != "UNRANKED")
    assert sorted(measure_jobs.champion_win_rates_by_rank(spark, odd, tier=tier).collect()) == sorted(r for r in rates if r.tier == tier)
    mastery = mart_jobs.player_champion_mastery(spark, odd).where(f"tier = '{tier}' AND champion_id IS NOT NULL")
    assert sum(r.players for r in measure_jobs.mastery_level_share(spark, odd, tier=tier).collect()) == mastery.count()
