"""What a patch changed in the game's catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Numeric catalog columns that aren't properties a patch balances.
NOT_COMPARED = ["key", "id", "specialRecipe"]


def _values(catalog: DataFrame, kind: str, key: str) -> DataFrame:
    """One row for every numeric property of every entry and version."""
    fields = [f.name for f in catalog.schema if isinstance(f.dataType, NumericType) and f.name not in NOT_COMPARED]
    each = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields])
    return catalog.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "version", "name", F.inline(each)).distinct()


def patch_changes(champions: DataFrame, items: DataFrame) -> DataFrame:
    """Every number of a champion or item that differs from the version before in the same catalog.

    Versions are ordered part by part as numbers, so 13.9.1 comes before 13.10.1.  An entry
    that one of the two versions lacks has NULL in every field there.
    """
    values = _values(champions, "champion", "key").union(_values(items, "item", "id"))
    number = F.transform(F.split("version", r"\."), lambda part: part.try_cast("decimal(38,0)"))
    in_order = Window.partitionBy("kind").orderBy(number, "version")
    steps = values.select("kind", "version").distinct().withColumn("previous_version", F.lag("version").over(in_order)).where("previous_version IS NOT NULL")
    entry = ["kind", "id", "version", "previous_version", "field"]
    new = values.join(steps, ["kind", "version"]).select(*entry, F.col("name").alias("new_name"), F.col("value").alias("new_value"))
    old = values.withColumnRenamed("version", "previous_version").join(steps, ["kind", "previous_version"])
    old = old.select(*entry, F.col("name").alias("old_name"), F.col("value").alias("old_value"))
    changed = new.join(old, entry, "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select("kind", "id", "version", "field", "previous_version", F.coalesce("new_name", "old_name").alias("name"), "old_value", "new_value")
