"""Snapshots, warehouse tables, published models and merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, sorted_rows
from matchlake.jobs import warehouse as warehouse_jobs
from matchlake.operators import staging
from matchlake.plans.upsert import merge_latest
from matchlake.sources.tables import read_table

CASES = [
    (warehouse_jobs.write_snapshot, warehouse_jobs.WRITE_SNAPSHOT_SQL),
    (warehouse_jobs.save_table, warehouse_jobs.SAVE_TABLE_SQL),
    (warehouse_jobs.publish_model, warehouse_jobs.PUBLISH_MODEL_SQL),
    (warehouse_jobs.load_warehouse, warehouse_jobs.LOAD_WAREHOUSE_SQL),
    (warehouse_jobs.build_staging_models, warehouse_jobs.BUILD_STAGING_MODELS_SQL),
    (warehouse_jobs.build_core_marts, warehouse_jobs.BUILD_CORE_MARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_merging_runs_in_any_order_gives_latest_accounts(spark, odd):
    accounts = read_table(spark, odd, "accounts")
    week = F.date_trunc("week", "last_updated")
    weeks = sorted(r.w for r in accounts.select(week.alias("w")).distinct().collect())
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "accounts")
    order = weeks[::2] + weeks[1::2]
    for w in order + order[:2]:
        merge_latest(spark, path, accounts.where(week == F.lit(w)), ["name", "region"], staging.latest_account_rows, 4)
    merged = spark.read.parquet(path).select(*staging.ACCOUNT_COLUMNS)
    expected = staging.dedup_accounts(accounts)
    assert sorted_rows(merged) == sorted_rows(expected)


def test_waiting_runs_are_merged_together(spark, odd):
    accounts = read_table(spark, odd, "accounts")
    third = F.pmod(F.xxhash64(*accounts.columns), F.lit(3))
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "accounts")
    keys, latest = ["name", "region"], staging.latest_account_rows

    def files() -> set[str]:
        return set(spark.read.parquet(path).inputFiles())

    merge_latest(spark, path, accounts.where(third == 0), keys, latest, 4)
    before = files()
    assert len(before) <= 4
    for n in (1, 2, 1):
        table = merge_latest(spark, path, accounts.where(third == n), keys, latest, most_waiting=100)
    expected = sorted_rows(staging.dedup_accounts(accounts))
    assert files() == before
    assert sorted_rows(table.select(*staging.ACCOUNT_COLUMNS)) == expected
    merge_latest(spark, path, accounts.where(third == 0), keys, latest)
    assert len(files()) <= 4 and not files() & before
    assert sorted_rows(spark.read.parquet(path).select(*staging.ACCOUNT_COLUMNS)) == expected
