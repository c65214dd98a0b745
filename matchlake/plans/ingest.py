"""Ingestion plans: crawled responses to lake snapshot tables.

Each plan flattens one run's responses, conforms the rows to the lake
tables' column contracts, writes them partitioned by run time (rerunning a
run replaces only its own partition) and returns the row counts read back
from what was written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.operators import accounts, flatten, sampling
from matchlake.operators.conform import conform_columns
from matchlake.sources.sinks import RUN_COLUMN, write_snapshot

MATCH_TABLES = ["general_match", "players_match", "teams_match", "player_challenges_match"]
LADDER_TABLES = ["leagues", "entries"]
# Column order of the league lake table.
LEAGUE_LAKE_COLUMNS = ["leagueId", "tier", "queue", "name", "region", "division", "last_updated"]


def _contract(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def written_counts(spark, out: str, tables: list[str], run_ts: datetime) -> DataFrame:
    """``(table_name, rows)`` of one run, counted from the written snapshots."""
    parts = []
    for t in tables:
        df = spark.read.parquet(f"{out}/{t}").where(F.col(RUN_COLUMN).cast("timestamp") == F.lit(run_ts).cast("timestamp"))
        parts.append(df.agg(F.count("*").cast("bigint").alias("rows")).select(F.lit(t).alias("table_name"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ingest_match_payloads(payloads: DataFrame, out: str, ts: datetime, contracts: dict[str, StructType]) -> DataFrame:
    """General, player, team and challenge tables of one run of match responses.

    Repeated fetches are kept (deduplication happens in staging).  Player
    ids and any field outside a table's contract are dropped.
    """
    spark = payloads.sparkSession
    flat = {
        "general_match": flatten.flatten_match_general(payloads, ts),
        "players_match": flatten.flatten_match_players(payloads, ts),
        "teams_match": flatten.flatten_match_teams(payloads),
        "player_challenges_match": flatten.flatten_match_challenges(payloads, ts),
    }
    for table, df in flat.items():
        write_snapshot(conform_columns(df, _contract(contracts[table])), out, table, ts)
    return written_counts(spark, out, MATCH_TABLES, ts)


def ladder_tables(responses: DataFrame, ts: datetime) -> dict[str, DataFrame]:
    """League and entry rows of one run: apex documents and paged responses concatenated."""
    leagues = flatten.flatten_apex_leagues(responses, ts).unionByName(flatten.flatten_paged_leagues(responses, ts))
    entries = flatten.flatten_apex_entries(responses, ts).unionByName(flatten.flatten_paged_entries(responses, ts))
    return {"leagues": leagues.select(*LEAGUE_LAKE_COLUMNS), "entries": entries}


def ingest_ladder_payloads(responses: DataFrame, out: str, ts: datetime) -> DataFrame:
    """League and entry tables of one run of ladder responses, with counts."""
    for table, df in ladder_tables(responses, ts).items():
        write_snapshot(df, out, table, ts)
    return written_counts(responses.sparkSession, out, LADDER_TABLES, ts)


RANK_KEYS = ["queue", "tier", "division"]
ALL_RANK_TABLES = ["leagues", "accounts", "champion_mastery", *MATCH_TABLES]


def ranked_entries(responses: DataFrame) -> DataFrame:
    """Every ladder entry with the rank it was requested under (queue, tier, division)."""
    rows = responses.select(*RANK_KEYS, "region", F.explode("entries").alias("e"))
    return rows.select(*RANK_KEYS, "region", F.col("e.summonerId").alias("summonerId"))


def ingest_all_ranks(
    responses: DataFrame,
    summoners: DataFrame,
    histories: DataFrame,
    matches: DataFrame,
    mastery_lists: DataFrame,
    out: str,
    ts: datetime,
    contracts: dict[str, StructType],
    account_limit: int | None = None,
    match_limit: int | None = None,
    seed: str = "crawl",
) -> DataFrame:
    """One crawl run over all ranks: ladder, profiles, histories, matches and mastery.

    Every rank is handled in the same scans; the per-rank limits are seeded
    samples (``account_limit`` players and ``match_limit`` distinct matches
    per rank), so a rerun with the same seed picks the same targets.  Writes
    the seven lake tables partitioned by run time and returns their counts.
    """
    spark = responses.sparkSession
    ladder = ladder_tables(responses, ts)
    targets = sampling.sample_n(ranked_entries(responses).distinct(), RANK_KEYS, ["region", "summonerId"], account_limit, seed)
    profiles = summoners.join(
        targets.select(F.col("region"), F.col("summonerId").alias("id")).distinct(), ["region", "id"], "left_semi"
    )
    account_rows = accounts.build_accounts(profiles, ladder["entries"], ts)
    crawled = histories.join(targets, ["region", "summonerId"], "inner").select(*RANK_KEYS, F.explode("match_ids").alias("match_id"))
    chosen = sampling.sample_n(crawled.distinct(), RANK_KEYS, ["match_id"], match_limit, seed).select("match_id").distinct()
    docs = matches.join(chosen, "match_id", "left_semi")
    lists = mastery_lists.join(targets.select("region", "summonerId").distinct(), ["region", "summonerId"], "left_semi")
    mastery_rows = accounts.build_mastery(lists, profiles)
    flat = {
        "leagues": ladder["leagues"],
        "accounts": account_rows,
        "champion_mastery": mastery_rows,
        "general_match": flatten.flatten_match_general(docs, ts),
        "players_match": flatten.flatten_match_players(docs, ts),
        "teams_match": flatten.flatten_match_teams(docs),
        "player_challenges_match": flatten.flatten_match_challenges(docs, ts),
    }
    for table, df in flat.items():
        if table in contracts:
            df = conform_columns(df, _contract(contracts[table]))
        write_snapshot(df, out, table, ts)
    return written_counts(spark, out, ALL_RANK_TABLES, ts)
