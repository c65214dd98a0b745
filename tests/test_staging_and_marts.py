"""Staging models, marts and measures against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from matchlake.jobs import marts as mart_jobs
from matchlake.jobs import measures as measure_jobs
from matchlake.jobs import staging as staging_jobs

CASES = [
    (staging_jobs.dedup_accounts, staging_jobs.DEDUP_ACCOUNTS_SQL),
    (staging_jobs.dedup_leagues, staging_jobs.DEDUP_LEAGUES_SQL),
    (staging_jobs.dedup_mastery, staging_jobs.DEDUP_MASTERY_SQL),
    (staging_jobs.dedup_matches, staging_jobs.DEDUP_MATCHES_SQL),
    (staging_jobs.dedup_teams, staging_jobs.DEDUP_TEAMS_SQL),
    (staging_jobs.ranked_accounts, staging_jobs.RANKED_ACCOUNTS_SQL),
    (staging_jobs.ranked_participants, staging_jobs.RANKED_PARTICIPANTS_SQL),
    (staging_jobs.match_rank, staging_jobs.MATCH_RANK_SQL),
    (mart_jobs.champion_picks_bans, mart_jobs.CHAMPION_PICKS_BANS_SQL),
    (mart_jobs.player_champion_mastery, mart_jobs.PLAYER_CHAMPION_MASTERY_SQL),
    (mart_jobs.champion_item_picks, mart_jobs.CHAMPION_ITEM_PICKS_SQL),
    (mart_jobs.champion_rune_picks, mart_jobs.CHAMPION_RUNE_PICKS_SQL),
    (mart_jobs.champion_pick_rate, mart_jobs.CHAMPION_PICK_RATE_SQL),
    (mart_jobs.player_win_rates, mart_jobs.PLAYER_WIN_RATES_SQL),
    (measure_jobs.pick_ban_rates_by_rank, measure_jobs.PICK_BAN_RATES_BY_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
