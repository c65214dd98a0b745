"""Platform regions and the regional routing groups that serve them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regional routing group of each platform region.
REGION_GROUPS: dict[str, list[str]] = {
    "americas": ["br1", "la1", "la2", "na1"],
    "europe": ["eun1", "euw1", "ru", "tr1"],
    "asia": ["jp1", "kr"],
    "sea": ["oc1", "ph2", "sg2", "th2", "tw2", "vn2"],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_region(match_id: Column | str) -> Column:
    """Platform region of a match id: the lower-cased text before the first '_'.

    A match row stores no region of its own; ``EUW1_6300012345`` is ``euw1``.
    """
    return F.lower(F.substring_index(_col(match_id), "_", 1))


# The same table as one SQL map literal, parsed once on the JVM side.
_GROUP_BY_REGION_SQL = "map(" + ", ".join(
    f"'{r}', '{group}'" for group, regions in REGION_GROUPS.items() for r in regions
) + ")"


def region_group(region: Column | str) -> Column:
    """Routing group (americas, europe, asia, sea) of a region; NULL if unknown."""
    return F.try_element_at(F.expr(_GROUP_BY_REGION_SQL), _col(region))
