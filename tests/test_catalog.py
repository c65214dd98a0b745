"""Catalog document flatteners on hand-built documents."""

from __future__ import annotations

from datetime import datetime, timezone

from matchlake.operators import catalog
from matchlake.sources.catalog_json import CHAMPION_DOC, ITEM_DOC, MAP_DOC, RUNE_PATH_DOC, SPELL_DOC

TS = datetime(2023, 6, 1, tzinfo=timezone.utc)


def _maps(spark):
    docs = spark.createDataFrame(
        [("13.7.1", {"11": ("Summoner's Rift", "11", ("m11.png",)), "12": ("Howling Abyss", "12", ("m12.png",)), "21": ("Howling Abyss", "21", ("m21.png",))})],
        MAP_DOC,
    )
    return catalog.map_catalog(docs)


def test_item_defaults_and_map_names(spark):
    gold = (300, 210, 300, True)
    full = ("Boots", "d", "c", "p", ["1001"], ["3006"], gold, 1, False, True, None, None, (False, 0, ""), 1, 0, False, False, ["Boots"], {"11": True, "12": False}, {"FlatHealth": 10.0})
    bare = ("Ward", None, None, None, None, None, gold, None, None, None, None, None, None, None, None, None, None, [], {}, {})
    docs = spark.createDataFrame([("13.7.1", {"1001": full, "3340": bare})], ITEM_DOC)
    rows = {r.id: r for r in catalog.item_catalog(docs, _maps(spark)).collect()}
    assert rows[3340].inStore is True and rows[3340].hideFromAll is False and rows[3340].buildsFrom is None
    assert rows[1001].inStore is False and rows[1001].buildsInto == "3006"
    assert rows[3340].itemIsBoots is False and rows[1001].itemIsBoots is True
    assert rows[3340].stat_FlatHealth == 0.0 and rows[1001].stat_FlatHealth == 10.0
    cols = set(rows[1001].asDict())
    # spaces and apostrophes go; the clashing name keeps both maps apart by id
    assert {"availableInSummonersRift", "availableInHowlingAbyss12", "availableInHowlingAbyss21"} <= cols
    assert rows[1001].availableInSummonersRift is True and rows[3340].availableInSummonersRift is None


def test_champion_tags_and_stats(spark):
    one = ("13.7.1", "Aa", "1", "A", "t", "b", {"attack": 8, "defense": 4, "magic": 3, "difficulty": 4}, ("Aa.png",), ["Fighter"], "Mana", {"hp": 600.0, "hpperlevel": 90.0})
    two = ("13.7.1", "Bb", "2", "B", "t", "b", {"attack": 1}, ("Bb.png",), ["Mage", "Support", "Tank"], "Mana", {"hp": 500.0})
    docs = spark.createDataFrame([("13.7.1", {"Aa": one, "Bb": two})], CHAMPION_DOC)
    rows = {r.id: r for r in catalog.champion_catalog(docs, TS).collect()}
    assert (rows["Aa"].primary_class, rows["Aa"].secondary_class, rows["Aa"].tag_2) == ("Fighter", None, None)
    assert (rows["Bb"].primary_class, rows["Bb"].secondary_class, rows["Bb"].tag_2) == ("Mage", "Support", "Tank")
    assert rows["Aa"].key == 1 and rows["Aa"].attack_stat == 8 and rows["Bb"].defense_stat is None
    assert rows["Aa"].base_hp == 600.0 and rows["Aa"].hpperlevel == 90.0 and rows["Bb"].hpperlevel is None


def test_rune_paths_and_levels(spark):
    rune = (8005, "PressTheAttack", "i.png", "Press the Attack", "s", "l")
    path = (8000, "Precision", "p.png", "Precision", [([rune],), ([],), ([(9111, "Triumph", "t.png", "Triumph", "s", "l")],)])
    docs = spark.createDataFrame([path], RUNE_PATH_DOC)
    rows = {r.id: r for r in catalog.rune_catalog(docs, "13.7.1").collect()}
    assert rows[8000].rune_path_icon == "p.png" and rows[8000].rune_level is None and rows[8000].icon is None
    assert (rows[8005].rune_path, rows[8005].rune_level) == ("Precision", 1)
    assert rows[9111].rune_level == 3


def test_spell_lists_are_joined(spark):
    spell = ("SummonerFlash", "4", "Flash", "d", "t", 1, ["300"], "300", ["0"], "No Cost", "0", [425], "425", ("Flash.png",), "No Cost", 7, ["CLASSIC", "ARAM"])
    docs = spark.createDataFrame([("13.7.1", {"SummonerFlash": spell})], SPELL_DOC)
    row = catalog.spell_catalog(docs).collect()[0]
    assert (row.cooldown, row.cost, row.range, row.minimumSummonerLevel) == ("300", "0", [425], 7)
    assert row.availableInCLASSIC is True and row.availableInARAM is True
