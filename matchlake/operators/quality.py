"""Data-quality checks on staging models and a report over all declared rules.

Each check returns its violating rows; the report turns every rule into one
row with a failure count and a status, and a failing rule never stops the
build.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring on more than one row, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once; NULLs group together."""
    return df.groupBy(*columns).agg(F.count("*").alias("count")).where(F.col("count") > 1)


@dataclass(frozen=True)
class Rule:
    """One declared check: a model, a rule kind, its columns and its severity."""

    model: str
    rule: str
    columns: tuple[str, ...]
    warn_only: bool = False


# The declared checks on the staging models.
STAGING_RULES: list[Rule] = [
    Rule("dedup_accounts", "not_null", ("leagueId",)),
    Rule("dedup_accounts", "unique", ("name", "region")),
    Rule("dedup_leagues", "not_null", ("leagueId",)),
    Rule("ranked_accounts", "not_null", ("name",)),
    Rule("ranked_accounts", "not_null", ("region",)),
    Rule("ranked_accounts", "not_null", ("queue",)),
    Rule("ranked_accounts", "not_null", ("tier",)),
    Rule("ranked_accounts", "not_null", ("division",)),
    Rule("ranked_accounts", "unique", ("name", "region")),
    Rule("dedup_mastery", "not_null", ("summonerName",)),
    Rule("dedup_mastery", "not_null", ("region",)),
    Rule("dedup_mastery", "not_null", ("championId",)),
    Rule("dedup_matches", "not_null", ("matchId",)),
    Rule("dedup_players", "not_null", ("matchId",)),
    Rule("dedup_teams", "not_null", ("matchId",)),
    Rule("dedup_challenges", "not_null", ("matchId",)),
    Rule("dedup_challenges", "unique", ("matchId",)),
    Rule("ranked_participants", "unique", ("summonerName", "region"), warn_only=True),
]

REPORT_SCHEMA = "model string, rule string, columns_checked string, failures bigint, status string"


def _status(failures, warn_only: bool):
    bad = F.lit("warn") if warn_only else F.lit("error")
    return F.when(failures == 0, F.lit("pass")).otherwise(bad)


def quality_report(models: dict[str, DataFrame], rules: Sequence[Rule] = STAGING_RULES) -> DataFrame:
    """One row per rule: model, rule, columns (comma-joined), failures, status.

    All not-NULL rules of a model are counted in one aggregation pass over
    it; each uniqueness rule is one grouped count.  Every piece is a small
    aggregate, and their union is the report.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    for model, model_rules in by_model.items():
        df = models[model]
        null_rules = [r for r in model_rules if r.rule == "not_null"]
        if null_rules:
            counts = df.agg(*[F.count_if(F.col(r.columns[0]).isNull()).alias(f"_n{i}") for i, r in enumerate(null_rules)])
            rows = F.array(
                *[
                    F.struct(
                        F.lit(r.model).alias("model"),
                        F.lit(r.rule).alias("rule"),
                        F.lit(",".join(r.columns)).alias("columns_checked"),
                        F.col(f"_n{i}").cast("bigint").alias("failures"),
                        _status(F.col(f"_n{i}"), r.warn_only).alias("status"),
                    )
                    for i, r in enumerate(null_rules)
                ]
            )
            parts.append(counts.select(F.inline(rows)))
        for r in model_rules:
            if r.rule == "not_null":
                continue
            dup = df.groupBy(*r.columns).agg(F.count("*").alias("_c")).where(F.col("_c") > 1)
            n = dup.agg(F.count("*").alias("_f"))
            parts.append(
                n.select(
                    F.lit(r.model).alias("model"),
                    F.lit(r.rule).alias("rule"),
                    F.lit(",".join(r.columns)).alias("columns_checked"),
                    F.col("_f").cast("bigint").alias("failures"),
                    _status(F.col("_f"), r.warn_only).alias("status"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
