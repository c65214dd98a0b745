"""Flattening crawled JSON responses (ladders and matches) into lake rows.

Every flattener is a column expression over the nested response: arrays are
exploded or searched with higher-order functions inside the row, so no
flattener shuffles.  ``ts`` is the run's ingestion time, or a column of the
response such as its fetch time; every row has it as ``last_updated`` or
``last_update``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.staging import TEAM_OBJECTIVES, TEAM_SIDES

# Fields of a ladder entry that every entry row keeps.
ENTRY_FIELDS = [
    "summonerId",
    "summonerName",
    "leaguePoints",
    "rank",
    "wins",
    "losses",
    "veteran",
    "inactive",
    "freshBlood",
    "hotStreak",
]

# Challenge metrics of a participant, as lake columns.  The map key of
# ``twelveAssistStreakCount`` is ``12AssistStreakCount``; every other key is
# the column name itself.
CHALLENGE_METRICS = [
    "twelveAssistStreakCount", "abilityUses", "acesBefore15Minutes", "alliedJungleMonsterKills",
    "baronTakedowns", "blastConeOppositeOpponentCount", "bountyGold", "buffsStolen",
    "completeSupportQuestInTime", "controlWardsPlaced", "damagePerMinute", "damageTakenOnTeamPercentage",
    "dancedWithRiftHerald", "deathsByEnemyChamps", "dodgeSkillShotsSmallWindow", "doubleAces",
    "dragonTakedowns", "earlyLaningPhaseGoldExpAdvantage", "effectiveHealAndShielding",
    "elderDragonKillsWithOpposingSoul", "elderDragonMultikills", "enemyChampionImmobilizations",
    "enemyJungleMonsterKills", "epicMonsterKillsNearEnemyJungler", "epicMonsterKillsWithin30SecondsOfSpawn",
    "epicMonsterSteals", "epicMonsterStolenWithoutSmite", "firstTurretKilledTime", "flawlessAces",
    "fullTeamTakedown", "gameLength", "getTakedownsInAllLanesEarlyJungleAsLaner", "goldPerMinute",
    "hadOpenNexus", "highestCrowdControlScore", "immobilizeAndKillWithAlly", "initialBuffCount",
    "initialCrabCount", "jungleCsBefore10Minutes", "junglerTakedownsNearDamagedEpicMonster",
    "kTurretsDestroyedBeforePlatesFall", "kda", "killAfterHiddenWithAlly", "killParticipation",
    "killedChampTookFullTeamDamageSurvived", "killingSprees", "killsNearEnemyTurret",
    "killsOnOtherLanesEarlyJungleAsLaner", "killsOnRecentlyHealedByAramPack", "killsUnderOwnTurret",
    "killsWithHelpFromEpicMonster", "knockEnemyIntoTeamAndKill", "landSkillShotsEarlyGame",
    "laneMinionsFirst10Minutes", "laningPhaseGoldExpAdvantage", "legendaryCount", "lostAnInhibitor",
    "maxCsAdvantageOnLaneOpponent", "maxKillDeficit", "maxLevelLeadLaneOpponent",
    "moreEnemyJungleThanOpponent", "multiKillOneSpell", "multiTurretRiftHeraldCount", "multikills",
    "multikillsAfterAggressiveFlash", "mythicItemUsed", "outerTurretExecutesBefore10Minutes",
    "outnumberedKills", "outnumberedNexusKill", "perfectDragonSoulsTaken", "perfectGame", "pickKillWithAlly",
    "poroExplosions", "quickCleanse", "quickFirstTurret", "quickSoloKills", "riftHeraldTakedowns",
    "saveAllyFromDeath", "scuttleCrabKills", "shortestTimeToAceFromFirstTakedown", "skillshotsDodged",
    "skillshotsHit", "snowballsHit", "soloBaronKills", "soloKills", "stealthWardsPlaced",
    "survivedSingleDigitHpCount", "survivedThreeImmobilizesInFight", "takedownOnFirstTurret", "takedowns",
    "takedownsAfterGainingLevelAdvantage", "takedownsBeforeJungleMinionSpawn", "takedownsFirstXMinutes",
    "takedownsInAlcove", "takedownsInEnemyFountain", "teamBaronKills", "teamDamagePercentage",
    "teamElderDragonKills", "teamRiftHeraldKills", "threeWardsOneSweeperCount", "tookLargeDamageSurvived",
    "turretPlatesTaken", "turretTakedowns", "turretsTakenWithRiftHerald", "twentyMinionsIn3SecondsCount",
    "unseenRecalls", "visionScoreAdvantageLaneOpponent", "visionScorePerMinute", "wardTakedowns",
    "wardTakedownsBefore20M", "wardsGuarded", "highestChampionDamage",
]
CHALLENGE_KEY_RENAMES = {"twelveAssistStreakCount": "12AssistStreakCount"}

# Perk styles spread into columns, with the number of selections kept of each.
PERK_STYLES = [("primaryStyle", 4), ("subStyle", 2)]
PERK_SELECTION_FIELDS = [("id", "perk"), ("var1", "var1"), ("var2", "var2"), ("var3", "var3")]


def _ts(ts: datetime | Column) -> Column:
    return ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp")


def apex_documents(responses: DataFrame) -> DataFrame:
    """Responses of apex tiers: one league document each (``page`` is NULL)."""
    return responses.where(F.col("page").isNull())


def paged_responses(responses: DataFrame, max_page: int | None = None) -> DataFrame:
    """Paged ladder responses, up to ``max_page`` when given."""
    cond = F.col("page").isNotNull()
    if max_page is not None:
        cond = cond & (F.col("page") <= F.lit(max_page))
    return responses.where(cond)


def flatten_apex_leagues(docs: DataFrame, ts: datetime | Column) -> DataFrame:
    """One league row per apex document with at least one entry."""
    rows = apex_documents(docs).where(F.size("entries") > 0)
    return rows.select(
        "leagueId",
        "region",
        "queue",
        "tier",
        F.lit("I").alias("division"),
        "name",
        _ts(ts).alias("last_updated"),
    )


def flatten_apex_entries(docs: DataFrame, ts: datetime | Column) -> DataFrame:
    """One row per entry of each apex document, with the document's league id."""
    rows = apex_documents(docs).select("leagueId", "region", F.explode("entries").alias("e"), _ts(ts).alias("last_updated"))
    return rows.select("leagueId", "region", *[F.col(f"e.{f}").alias(f) for f in ENTRY_FIELDS], "last_updated")


def flatten_paged_entries(pages: DataFrame, ts: datetime | Column, max_page: int | None = None) -> DataFrame:
    """One row per entry of each paged response; an empty page adds nothing."""
    rows = paged_responses(pages, max_page).select("region", F.explode("entries").alias("e"), _ts(ts).alias("last_updated"))
    return rows.select(
        F.col("e.leagueId").alias("leagueId"),
        "region",
        *[F.col(f"e.{f}").alias(f) for f in ENTRY_FIELDS],
        "last_updated",
    )


def flatten_paged_leagues(pages: DataFrame, ts: datetime | Column, max_page: int | None = None) -> DataFrame:
    """League rows derived from paged entries: one per response and league.

    For each distinct entry league id of a response (NULL is one value) the
    first entry in list order gives tier and division (its ``rank``).  The
    search runs inside the row with array functions, so no shuffle is needed.
    """
    firsts = F.transform(
        F.array_distinct(F.transform("entries", lambda e: e["leagueId"])),
        lambda lid: F.get(F.filter("entries", lambda e: e["leagueId"].eqNullSafe(lid)), 0),
    )
    rows = paged_responses(pages, max_page).select("region", "queue", F.explode(firsts).alias("e"), _ts(ts).alias("last_updated"))
    return rows.select(
        F.col("e.leagueId").alias("leagueId"),
        "region",
        "queue",
        F.col("e.tier").alias("tier"),
        F.col("e.rank").alias("division"),
        F.lit(None).cast("string").alias("name"),
        "last_updated",
    )


def union_ladders(responses: DataFrame, tier: str, division: str | None, regions: list[str], ts: datetime | Column) -> DataFrame:
    """Entry rows of one rank across regions, apex or paged form by tier."""
    from matchlake.functions.ranks import APEX_TIERS

    chosen = responses.where(F.col("region").isin(list(regions)) & (F.col("tier") == F.lit(tier)))
    if tier in APEX_TIERS:
        return flatten_apex_entries(chosen, ts)
    if division is None:
        raise ValueError(f"tier {tier} needs a division")
    return flatten_paged_entries(chosen.where(F.col("division") == F.lit(division)), ts)


def flatten_match_general(matches: DataFrame, ts: datetime | Column) -> DataFrame:
    """One general row per match document: metadata ids and every scalar field of info.

    ``info`` wins a name clash with ``metadata``.
    """
    info_fields = [f.name for f in matches.schema["info"].dataType.fields if f.name not in ("participants", "teams")]
    meta_fields = [f.name for f in matches.schema["metadata"].dataType.fields if f.name not in info_fields]
    return matches.select(
        *[F.col(f"metadata.{f}").alias(f) for f in meta_fields],
        *[F.col(f"info.{f}").alias(f) for f in info_fields],
        _ts(ts).alias("last_update"),
    )


def _style(perks: Column, description: str) -> Column:
    return F.get(F.filter(perks["styles"], lambda s: s["description"] == F.lit(description)), 0)


def flatten_match_players(matches: DataFrame, ts: datetime | Column) -> DataFrame:
    """One row per participant with statistics, perks spread into columns.

    Styles are found by their description, never by list position; a missing
    style or selection gives NULLs.
    """
    part_type = matches.schema["info"].dataType["participants"].dataType.elementType
    scalars = [f.name for f in part_type.fields if f.name not in ("challenges", "perks")]
    rows = matches.select(F.col("metadata.matchId").alias("matchId"), F.explode("info.participants").alias("p"), _ts(ts).alias("last_update"))
    perks = F.col("p.perks")
    cols = [F.col("matchId")] + [F.col(f"p.{f}").alias(f) for f in scalars]
    cols += [perks["statPerks"][k].alias(f"statPerks_{k}") for k in ("defense", "flex", "offense")]
    for description, count in PERK_STYLES:
        style = _style(perks, description)
        cols.append(style["style"].alias(f"{description}_id"))
        for i in range(count):
            sel = F.get(style["selections"], i)
            cols += [sel[src].alias(f"{description}_{i}_{name}") for name, src in PERK_SELECTION_FIELDS]
    cols.append(F.col("last_update"))
    return rows.select(*cols)


def _is_turn(turn: int):
    """Predicate on a ban struct: was it made at pick turn ``turn``?"""

    def pred(ban: Column) -> Column:
        return ban["pickTurn"] == F.lit(turn)

    return pred


def flatten_match_teams(matches: DataFrame) -> DataFrame:
    """Both teams of a match folded into one row of bans, objectives and results.

    ``bans_turn_t`` is the champion banned at pick turn t by either team; when
    a turn repeats, the later ban (team order, then ban order) wins.  Team 100
    is blue, any other red.
    """
    teams = F.col("info.teams")
    bans = F.flatten(F.transform(teams, lambda t: F.coalesce(t["bans"], F.array())))
    cols = [F.col("metadata.matchId").alias("matchId")]
    for turn in range(1, 11):
        hits = F.filter(bans, _is_turn(turn))
        cols.append(F.try_element_at(hits, F.lit(-1))["championId"].alias(f"bans_turn_{turn}"))
    sides = {
        "blue": F.try_element_at(F.filter(teams, lambda t: t["teamId"] == F.lit(100)), F.lit(-1)),
        "red": F.try_element_at(F.filter(teams, lambda t: ~(t["teamId"] == F.lit(100)).eqNullSafe(F.lit(True))), F.lit(-1)),
    }
    for side in TEAM_SIDES:
        team = sides[side]
        for obj in TEAM_OBJECTIVES:
            o = F.try_element_at(team["objectives"], F.lit(obj))
            cols += [o["first"].alias(f"{side}_{obj}_isFirstKill"), o["kills"].alias(f"{side}_{obj}_kills")]
        cols.append(team["win"].alias(f"{side}_win"))
    return matches.select(*cols)


def flatten_match_challenges(matches: DataFrame, ts: datetime | Column) -> DataFrame:
    """One row per participant that has a challenges map, one column per metric.

    An empty map gives a row of NULL metrics; an absent map gives no row.
    """
    rows = matches.select(F.col("metadata.matchId").alias("matchId"), F.explode("info.participants").alias("p"), _ts(ts).alias("last_update"))
    rows = rows.where(F.col("p.challenges").isNotNull())
    ch = F.col("p.challenges")
    metrics = [
        F.try_element_at(ch, F.lit(CHALLENGE_KEY_RENAMES.get(m, m))).cast("double").alias(m) for m in CHALLENGE_METRICS
    ]
    return rows.select(F.col("p.summonerName").alias("summonerName"), "matchId", "last_update", *metrics)


def explode_match_histories(histories: DataFrame) -> DataFrame:
    """Concatenate crawled players' match-id lists into one id per row, keeping repeats."""
    return histories.select(F.explode("match_ids").alias("match_id"))
