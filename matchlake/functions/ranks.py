"""The ranked ladder as numbers.

Every (tier, division) pair of the ranked ladder maps to one ladder point,
1 for the best rank and 27 for the worst.  Averaging points gives a match's
skill bracket; decoding turns the average back into a rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ladder points of the 27 ranks, best first.  Apex tiers have only division I.
RANK_LADDER: list[tuple[str, str, int]] = [
    ("CHALLENGER", "I", 1),
    ("GRANDMASTER", "I", 2),
    ("MASTER", "I", 3),
    ("DIAMOND", "I", 4),
    ("DIAMOND", "II", 5),
    ("DIAMOND", "III", 6),
    ("DIAMOND", "IV", 7),
    ("PLATINUM", "I", 8),
    ("PLATINUM", "II", 9),
    ("PLATINUM", "III", 10),
    ("PLATINUM", "IV", 11),
    ("GOLD", "I", 12),
    ("GOLD", "II", 13),
    ("GOLD", "III", 14),
    ("GOLD", "IV", 15),
    ("SILVER", "I", 16),
    ("SILVER", "II", 17),
    ("SILVER", "III", 18),
    ("SILVER", "IV", 19),
    ("BRONZE", "I", 20),
    ("BRONZE", "II", 21),
    ("BRONZE", "III", 22),
    ("BRONZE", "IV", 23),
    ("IRON", "I", 24),
    ("IRON", "II", 25),
    ("IRON", "III", 26),
    ("IRON", "IV", 27),
]

# Tiers whose ladder is one league document rather than numbered pages.
APEX_TIERS = ("CHALLENGER", "GRANDMASTER", "MASTER")

UNRANKED = "UNRANKED"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The ladder as SQL literals: a map from (tier, division) to points and an
# array of ranks indexed by points.  Each is parsed once on the JVM side.
_POINTS_BY_RANK_SQL = "map(" + ", ".join(
    f"named_struct('tier', '{t}', 'division', '{d}'), {p}" for t, d, p in RANK_LADDER
) + ")"
_RANK_BY_POINTS_SQL = "array(" + ", ".join(
    f"named_struct('tier', '{t}', 'division', '{d}')" for t, d, _ in RANK_LADDER
) + ")"


def rank_to_points(tier: Column | str, division: Column | str) -> Column:
    """Ladder point (1..27) of a tier and division; NULL for any other pair.

    Matching is exact and case-sensitive, so ``'Gold'`` or ``MASTER II`` give
    NULL, as does a NULL tier or division.
    """
    key = F.struct(_col(tier).cast("string").alias("tier"), _col(division).cast("string").alias("division"))
    return F.try_element_at(F.expr(_POINTS_BY_RANK_SQL), key).cast("int")


def points_to_rank(points: Column | str) -> Column:
    """Struct ``(tier, division)`` for a ladder point, inverting rank_to_points.

    Both fields are NULL unless the value is a whole number from 1 to 27.
    """
    p = _col(points).cast("double")
    whole = (p == F.floor(p)) & (p >= 1) & (p <= len(RANK_LADDER))
    idx = F.when(whole, p.cast("int"))
    rank = F.try_element_at(F.expr(_RANK_BY_POINTS_SQL), idx)
    return F.struct(rank["tier"].alias("tier"), rank["division"].alias("division"))


def ladder_table(spark: SparkSession) -> DataFrame:
    """The 27 ranks as a small DataFrame ``(tier, division, points)``."""
    return spark.createDataFrame(RANK_LADDER, "tier string, division string, points int")
