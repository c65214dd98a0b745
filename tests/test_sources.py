"""Readers: landed JSON responses with declared schemas, pinned Parquet catalogs, CSV lakes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from matchlake.sources.payloads import scan_payloads
from matchlake.sources.tables import read_table, scan_catalog_parquet, table_path


def test_json_responses_read_back_with_their_schema(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "matches")
    read_table(spark, odd, "match_payloads").write.json(out)
    landed = scan_payloads(spark, out, "match", fmt="json")
    parquet = scan_payloads(spark, table_path(odd, "match_payloads"), "match")
    assert landed.schema == parquet.schema
    assert landed.count() == parquet.count()
    assert landed.select(F.sum(F.size("info.participants"))).first()[0] == parquet.select(
        F.sum(F.size("info.participants"))
    ).first()[0]


def test_catalog_pinned_to_patch_prunes_other_patches(spark, odd, capsys):
    out = tempfile.mkdtemp(prefix="catalogs-")
    read_table(spark, odd, "champion_info").write.partitionBy("version").parquet(os.path.join(out, "champion_info"))
    pinned = scan_catalog_parquet(spark, out, "champion_info", "13.6.1")
    assert pinned.select("version").distinct().collect()[0].version == "13.6.1"
    pinned.explain()
    assert "PartitionFilters: [isnotnull(version" in capsys.readouterr().out
