"""Typing, routing and data-quality jobs against their SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from matchlake.jobs import conform as conform_jobs
from matchlake.jobs import quality as quality_jobs
from matchlake.operators import quality

CASES = [
    (conform_jobs.type_accounts, conform_jobs.TYPE_ACCOUNTS_SQL),
    (conform_jobs.type_mastery, conform_jobs.TYPE_MASTERY_SQL),
    (conform_jobs.type_matches, conform_jobs.TYPE_MATCHES_SQL),
    (conform_jobs.type_catalogs, conform_jobs.TYPE_CATALOGS_SQL),
    (conform_jobs.catalog_at_patch, conform_jobs.CATALOG_AT_PATCH_SQL),
    (conform_jobs.route_matches, conform_jobs.ROUTE_MATCHES_SQL),
    (quality_jobs.check_not_null, quality_jobs.CHECK_NOT_NULL_SQL),
    (quality_jobs.check_unique, quality_jobs.CHECK_UNIQUE_SQL),
    (quality_jobs.check_unique_combination, quality_jobs.CHECK_UNIQUE_COMBINATION_SQL),
    (quality_jobs.quality_report, quality_jobs.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_report_statuses(spark):
    # one match with ten challenge rows and one player seen in two matches
    ch = spark.createDataFrame([(f"p{i}", "M_1") for i in range(10)], "summonerName string, matchId string")
    rp = spark.createDataFrame([("a", "euw1"), ("a", "euw1")], "summonerName string, region string")
    rules = [
        quality.Rule("dedup_challenges", "unique", ("matchId",)),
        quality.Rule("ranked_participants", "unique", ("summonerName", "region"), warn_only=True),
        quality.Rule("dedup_challenges", "not_null", ("matchId",)),
    ]
    rows = {(r.model, r.rule): (r.failures, r.status) for r in quality.quality_report({"dedup_challenges": ch, "ranked_participants": rp}, rules).collect()}
    assert rows[("dedup_challenges", "unique")] == (1, "error")
    assert rows[("ranked_participants", "unique")] == (1, "warn")
    assert rows[("dedup_challenges", "not_null")] == (0, "pass")
