"""Running count of matches per champion and game day from landing match responses.

The counts come from the table that the participant stream keeps, so they follow its
checkpoint: a restart neither loses a match nor counts one twice, and an earlier
document that arrives late corrects the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.streaming.participants import earliest_deliveries


def read_pick_counts(spark: SparkSession, table_path: str, compacted: str | None = None) -> DataFrame:
    """Matches in which each champion was picked, by UTC game day, as of now."""
    champions = F.explode(F.array_distinct("participants.championId")).alias("championId")
    return earliest_deliveries(spark, table_path, compacted).select("day", champions).groupBy("day", "championId").agg(F.count("*").alias("picks"))
