"""Reading static game catalog documents for many patches and languages in one scan.

Documents of one kind live under ``<kind root>/patch=<version>/language=<code>/``
as JSON lines (one document, or one rune path, per line); the folder names
become ``patch`` and ``language`` columns, so a filter on either prunes
folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

CATALOG_FILES = {
    "champion": "champion.json",
    "item": "item.json",
    "map": "map.json",
    "rune": "runesReforged.json",
    "spell": "summoner.json",
}


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


IMAGE = _struct(("full", StringType()))

CHAMPION_DOC = _struct(
    ("version", StringType()),
    (
        "data",
        MapType(
            StringType(),
            _struct(
                ("version", StringType()),
                ("id", StringType()),
                ("key", StringType()),
                ("name", StringType()),
                ("title", StringType()),
                ("blurb", StringType()),
                ("info", MapType(StringType(), LongType())),
                ("image", IMAGE),
                ("tags", ArrayType(StringType())),
                ("partype", StringType()),
                ("stats", MapType(StringType(), DoubleType())),
            ),
        ),
    ),
)

ITEM_DOC = _struct(
    ("version", StringType()),
    (
        "data",
        MapType(
            StringType(),
            _struct(
                ("name", StringType()),
                ("description", StringType()),
                ("colloq", StringType()),
                ("plaintext", StringType()),
                ("from", ArrayType(StringType())),
                ("into", ArrayType(StringType())),
                ("gold", _struct(("base", LongType()), ("sell", LongType()), ("total", LongType()), ("purchasable", BooleanType()))),
                ("depth", LongType()),
                ("inStore", BooleanType()),
                ("hideFromAll", BooleanType()),
                ("requiredChampion", StringType()),
                ("requiredAlly", StringType()),
                ("rune", _struct(("isrune", BooleanType()), ("tier", LongType()), ("type", StringType()))),
                ("stacks", LongType()),
                ("specialRecipe", LongType()),
                ("consumed", BooleanType()),
                ("consumeOnFull", BooleanType()),
                ("tags", ArrayType(StringType())),
                ("maps", MapType(StringType(), BooleanType())),
                ("stats", MapType(StringType(), DoubleType())),
            ),
        ),
    ),
)

MAP_DOC = _struct(
    ("version", StringType()),
    ("data", MapType(StringType(), _struct(("MapName", StringType()), ("MapId", StringType()), ("image", IMAGE)))),
)

RUNE = _struct(
    ("id", LongType()),
    ("key", StringType()),
    ("icon", StringType()),
    ("name", StringType()),
    ("shortDesc", StringType()),
    ("longDesc", StringType()),
)
RUNE_PATH_DOC = _struct(
    ("id", LongType()),
    ("key", StringType()),
    ("icon", StringType()),
    ("name", StringType()),
    ("slots", ArrayType(_struct(("runes", ArrayType(RUNE))))),
)

SPELL_DOC = _struct(
    ("version", StringType()),
    (
        "data",
        MapType(
            StringType(),
            _struct(
                ("id", StringType()),
                ("key", StringType()),
                ("name", StringType()),
                ("description", StringType()),
                ("tooltip", StringType()),
                ("maxrank", LongType()),
                ("cooldown", ArrayType(StringType())),
                ("cooldownBurn", StringType()),
                ("cost", ArrayType(StringType())),
                ("costType", StringType()),
                ("maxammo", StringType()),
                ("range", ArrayType(LongType())),
                ("rangeBurn", StringType()),
                ("image", IMAGE),
                ("resource", StringType()),
                ("summonerLevel", IntegerType()),
                ("modes", ArrayType(StringType())),
            ),
        ),
    ),
)

DOC_SCHEMAS = {"champion": CHAMPION_DOC, "item": ITEM_DOC, "map": MAP_DOC, "rune": RUNE_PATH_DOC, "spell": SPELL_DOC}


def scan_catalog_json(
    spark: SparkSession,
    root: str,
    kind: str,
    versions: list[str] | None = None,
    languages: list[str] | None = None,
) -> DataFrame:
    """Documents of one catalog kind across patches and languages, in one scan.

    ``root`` is the folder of that kind.  The result has the document's
    fields plus ``patch`` and ``language`` taken from the folder names.
    """
    schema = StructType([*DOC_SCHEMAS[kind].fields, StructField("patch", StringType()), StructField("language", StringType())])
    df = spark.read.schema(schema).json(root)
    if versions is not None:
        df = df.where(F.col("patch").isin(list(versions)))
    if languages is not None:
        df = df.where(F.col("language").isin(list(languages)))
    return df
