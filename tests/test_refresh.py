"""The win-rate mart after each run against a full rebuild from all rows delivered so far."""

from __future__ import annotations

import random
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, sorted_rows
from matchlake.jobs import measures as measure_jobs
from matchlake.jobs import warehouse as warehouse_jobs
from matchlake.plans import refresh
from matchlake.sources.tables import read_table


def test_all_months_equal_a_full_rebuild(spark, odd):
    assert_same_rows(warehouse_jobs.refresh_marts_incrementally(spark, odd), duck(odd), measure_jobs.CHAMPION_WIN_RATES_BY_RANK_SQL)


@pytest.fixture(scope="module")
def runs(spark, odd):
    """Rows dealt to four runs at random, so that each has earlier and later rows than the others."""
    deal = lambda t: read_table(spark, odd, t).withColumn("run", F.pmod(F.xxhash64("*"), F.lit(4)))
    tables = [deal(t) for t in ("players_match", "accounts", "leagues")]
    return [[df.where(F.col("run") == i) for df in tables] for i in range(4)]


def rebuilt(runs: list[list[DataFrame]]) -> list[tuple]:
    return sorted_rows(refresh.win_counts(*[reduce(DataFrame.unionByName, dfs) for dfs in zip(*runs, strict=True)]))
