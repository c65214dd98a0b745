"""Column-level helpers shared by the operators."""

from matchlake.functions.keys import first_per_key, seeded_md5, spread_null_key, tie_break
from matchlake.functions.ranks import APEX_TIERS, RANK_LADDER, UNRANKED, points_to_rank, rank_to_points
from matchlake.functions.regions import REGION_GROUPS, match_region, region_group

__all__ = [
    "APEX_TIERS",
    "RANK_LADDER",
    "REGION_GROUPS",
    "UNRANKED",
    "first_per_key",
    "match_region",
    "points_to_rank",
    "rank_to_points",
    "region_group",
    "seeded_md5",
    "spread_null_key",
    "tie_break",
]
