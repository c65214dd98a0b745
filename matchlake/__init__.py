"""matchlake: ranked match analytics on Spark.

The package turns crawled five-versus-five match data (ladders, accounts,
matches, champion mastery and static game catalogs) into deduplicated staging
models, dashboard marts and measures, all as DataFrame plans.

Subpackages:

* ``functions``  -- Column-level helpers (rank ladder, region routing, keys).
* ``sources``    -- readers and writers: tables, payloads, lake snapshots.
* ``operators``  -- DataFrame -> DataFrame transformations (dedup, joins,
  marts, measures, flatteners, checks).
* ``plans``      -- multi-step jobs that publish or write many outputs.
* ``streaming``  -- Structured Streaming ingestion of landing payloads.
* ``jobs``       -- one function per named result, taking ``(spark, root)``
  where ``root`` is a folder of ``<table>.parquet`` inputs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
