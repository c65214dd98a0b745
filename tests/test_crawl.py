"""Rows of a crawl run, stored data that outlives settings, and snapshots that arrive later."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, sorted_rows
from matchlake.jobs import crawl, staging
from matchlake.operators.staging import ACCOUNT_COLUMNS, dedup_accounts, latest_account_rows
from matchlake.plans import dashboard
from matchlake.plans.upsert import merge_latest
from matchlake.sources.tables import read_table


def test_every_profile_response_gives_an_account(spark, odd):
    profiles = read_table(spark, odd, "summoner_payloads").select("region", "id", "name", "summonerLevel").collect()
    entries = read_table(spark, odd, "ladder_payloads").select("region", F.explode("entries.summonerId").alias("id")).distinct()
    on_ladder = {(r.region, r.id) for r in entries.collect()}
    rows = crawl.build_accounts(spark, odd).collect()
    got = sorted(str((r.region, r.name, r.summonerLevel, r.wins is not None)) for r in rows)
    want = sorted(str((p.region, p.name, p.summonerLevel, p.region is not None and (p.region, p.id) in on_ladder)) for p in profiles)
    assert got == want


def test_every_response_of_a_run_is_written(spark, sf001, odd):
    for root in (sf001, odd):
        written = {r.table_name: r.rows for r in crawl.ingest_player_payloads(spark, root).collect()}
        masteries = read_table(spark, root, "mastery_payloads").agg(F.sum(F.greatest(F.size("masteries"), F.lit(0)))).first()[0]
        assert written == {"accounts": read_table(spark, root, "summoner_payloads").count(), "champion_mastery": masteries}


def test_masteries_carry_their_players_names(spark, odd):
    rows = crawl.build_mastery(spark, odd)
    masteries = read_table(spark, odd, "mastery_payloads").select("region", "summonerId", F.explode("masteries").alias("m"))
    assert rows.count() == masteries.count()
    names = {(r.region, r.id): r.name for r in crawl.latest_profiles(spark, odd).collect()}
    want = sorted(str((names.get((r.region, r.summonerId)), r.m.championId)) for r in masteries.collect())
    assert sorted(str((r.summonerName, r.championId)) for r in rows.collect()) == want


def test_histories(spark, odd):
    assert_same_rows(crawl.explode_match_histories(spark, odd), duck(odd), crawl.EXPLODE_MATCH_HISTORIES_SQL)


def test_dashboard_from_responses(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(crawl.refresh_dashboard_from_responses(spark, root), duck(root), crawl.REFRESH_DASHBOARD_SQL)


def test_dashboard_lake_holds_no_player_ids(spark, sf0001, tmp_path):
    tables = [read_table(spark, sf0001, name) for name in ("match_payloads", "ladder_payloads", "summoner_payloads", "champion_info")]
    rates = dashboard.refresh_dashboard(*tables, str(tmp_path))
    stored = {name: set(spark.read.parquet(str(tmp_path / name)).columns) for name in os.listdir(tmp_path)}
    assert set(stored) == {"players_match", "teams_match", "leagues", "accounts"}
    assert not any(columns & {"puuid", "summonerId", "id"} for columns in stored.values())
    assert not rates.isEmpty()


def test_limits_hold_per_rank(spark, sf0001):
    free = {r.table_name: r.rows for r in crawl.ingest_all_ranks(spark, sf0001).collect()}
    few = {r.table_name: r.rows for r in crawl.ingest_all_ranks(spark, sf0001, account_limit=1, match_limit=1).collect()}
    assert 0 < few["accounts"] < free["accounts"]
    assert free["players_match"] > 0


def test_merges_keep_rows_when_the_partition_setting_changes(spark, odd):
    accounts = read_table(spark, odd, "accounts").where("name IS NOT NULL")
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "accounts")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, half in (("4", 0), ("7", 1)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            merge_latest(spark, path, accounts.where(F.pmod(F.hash("name"), F.lit(2)) == half), ["name", "region"], latest_account_rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted_rows(spark.read.parquet(path).select(*ACCOUNT_COLUMNS)) == sorted_rows(dedup_accounts(accounts))


def test_new_snapshots_are_seen(spark, sf0001):
    root = tempfile.mkdtemp(prefix="lake-")
    leagues = read_table(spark, sf0001, "leagues")
    path = os.path.join(root, "leagues.parquet")
    leagues.limit(1).write.parquet(path)
    assert staging.dedup_leagues(spark, root).count() == 1
    leagues.write.mode("append").parquet(path)
    assert staging.dedup_leagues(spark, root).count() == staging.dedup_leagues(spark, sf0001).count()
