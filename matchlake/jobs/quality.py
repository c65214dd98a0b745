"""Data-quality checks and the quality report as jobs, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import common
from matchlake.jobs.staging import with_staging
from matchlake.operators import quality, staging
from matchlake.operators.quality import STAGING_RULES
from matchlake.sources.tables import read_table


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Ranked accounts without a tier (no league, or a league without a tier)."""
    return quality.check_not_null(common.ranked_accounts(spark, root), "tier")


def challenge_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(summonerName, matchId)`` of the challenge rows.

    Deduplicating challenge rows keeps exactly one row per such key, so
    checks on the keys of ``dedup_challenges`` read this aggregate instead
    of ranking all 112 metric columns.
    """
    return read_table(spark, root, "player_challenges_match").select("summonerName", "matchId").distinct()


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Match ids repeated in the staged challenge rows (about ten per match)."""
    return quality.check_unique(challenge_keys(spark, root), "matchId")


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """(summonerName, region) pairs occurring on several ranked participant rows."""
    rp = common.ranked_participants(spark, root)
    return quality.check_unique_combination(rp, ["summonerName", "region"])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen declared checks with failure counts and pass, warn or error.

    Models whose rules only look at their keys are represented by their
    distinct keys, which deduplication leaves unchanged.
    """
    models = {
        "dedup_accounts": staging.dedup_accounts(read_table(spark, root, "accounts")),
        "dedup_leagues": staging.dedup_leagues(read_table(spark, root, "leagues")),
        "ranked_accounts": common.ranked_accounts(spark, root),
        "dedup_mastery": read_table(spark, root, "champion_mastery").select("summonerName", "region", "championId").distinct(),
        "dedup_matches": read_table(spark, root, "general_match").select("matchId").distinct(),
        "dedup_players": common.participant_keys(spark, root),
        "dedup_teams": read_table(spark, root, "teams_match").select("matchId").distinct(),
        "dedup_challenges": challenge_keys(spark, root),
        "ranked_participants": common.ranked_participants(spark, root),
    }
    return quality.quality_report(models, STAGING_RULES)


CHECK_NOT_NULL_SQL = with_staging("SELECT * FROM ranked_accounts WHERE tier IS NULL")
CHECK_UNIQUE_SQL = with_staging(
    """
SELECT matchId, count(*) AS count
FROM (SELECT DISTINCT summonerName, matchId FROM player_challenges_match)
WHERE matchId IS NOT NULL GROUP BY matchId HAVING count(*) > 1
"""
)
CHECK_UNIQUE_COMBINATION_SQL = with_staging(
    """
SELECT summonerName, region, count(*) AS count FROM ranked_participants
GROUP BY summonerName, region HAVING count(*) > 1
"""
)

_MODEL_SQL = {
    "dedup_accounts": "dedup_accounts",
    "dedup_leagues": "dedup_leagues",
    "ranked_accounts": "ranked_accounts",
    "dedup_mastery": "dedup_mastery",
    "dedup_matches": "dedup_matches",
    "dedup_players": "(SELECT DISTINCT matchId, summonerName FROM players_match)",
    "dedup_teams": "dedup_teams",
    "dedup_challenges": "(SELECT DISTINCT summonerName, matchId FROM player_challenges_match)",
    "ranked_participants": "ranked_participants",
}


def _rule_sql(r: quality.Rule) -> str:
    src = _MODEL_SQL[r.model]
    cols = ", ".join(r.columns)
    bad = "'warn'" if r.warn_only else "'error'"
    if r.rule == "not_null":
        n = f"(SELECT count(*) FROM {src} WHERE {r.columns[0]} IS NULL)"
    else:
        n = f"(SELECT count(*) FROM (SELECT {cols} FROM {src} GROUP BY {cols} HAVING count(*) > 1))"
    return (
        f"SELECT '{r.model}' AS model, '{r.rule}' AS rule, '{','.join(r.columns)}' AS columns_checked, "
        f"CAST({n} AS BIGINT) AS failures, CASE WHEN {n} = 0 THEN 'pass' ELSE {bad} END AS status"
    )


QUALITY_REPORT_SQL = with_staging("\nUNION ALL\n".join(_rule_sql(r) for r in STAGING_RULES))
