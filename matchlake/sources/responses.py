"""Crawled responses as they land: JSON texts at places that tell what was asked for.

``<kind>/<name>=<value>/...`` holds the responses to one request, one JSON document a line.
The body of a response knows nothing of its request, so region, rank, page, id and fetch
time come from its place.  Some kinds answer with a bare list.

A folder for each request means a file for each response, which no store lists or reads well
in large numbers.  Responses to many requests can therefore share a file: a line may begin with
the rest of its own place, ``<name>=<value>/...``, and a tab.  Values are percent-encoded in both
forms; a name that's left out, or Spark's name for a null folder, is NULL.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchlake.sources.payloads import (
    HISTORY_RESPONSE_SCHEMA,
    LADDER_RESPONSE_SCHEMA,
    MASTERY_RESPONSE_SCHEMA,
    MATCH_RESPONSE_SCHEMA,
    PROFILE_RESPONSE_SCHEMA,
)


@dataclass(frozen=True)
class ResponseKind:
    """``columns`` of the typed table, of which ``request`` come from the response's place.

    ``elements`` names the list whose items count; with ``bare`` it is the whole body.
    """

    columns: StructType
    request: tuple[str, ...]
    elements: str | None
    bare: bool = False


def _without(schema: StructType, *names: str) -> StructType:
    return StructType([f for f in schema if f.name not in names])


RANK = ("region", "queue", "tier", "division")
RESPONSE_KINDS = {
    "apex_league": ResponseKind(_without(LADDER_RESPONSE_SCHEMA, "page"), (*RANK, "fetched_at"), "entries"),
    "league_page": ResponseKind(_without(LADDER_RESPONSE_SCHEMA, "leagueId", "name"), (*RANK, "page", "fetched_at"), "entries", bare=True),
    "profile": ResponseKind(PROFILE_RESPONSE_SCHEMA, ("region", "fetched_at"), None),
    "history": ResponseKind(HISTORY_RESPONSE_SCHEMA, ("region_group", "puuid", "fetched_at"), "match_ids", bare=True),
    "match": ResponseKind(MATCH_RESPONSE_SCHEMA, ("region", "crawl_queue", "crawl_tier", "crawl_division", "match_id", "fetched_at"), "info.participants"),
    "mastery": ResponseKind(MASTERY_RESPONSE_SCHEMA, ("region", "summonerId", "fetched_at"), "masteries", bare=True),
}


# What a line may begin with: the rest of its place.
_OWN_PLACE = r"^((?:\w+=[^\t]*)?)\t"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _decoded(text: Column) -> Column:
    """Percent-encoded ``text`` in clear, or as it is where it isn't validly encoded."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def place_in_file(names: Sequence[str]) -> Column:
    """The place that a line begins with, from the columns ``names``; NULLs are left out."""
    encoded = [F.replace(F.url_encode(F.col(name).cast("string")), F.lit("+"), F.lit("%20")) for name in names]
    return F.concat_ws("/", *[F.concat(F.lit(f"{name}="), value) for name, value in zip(names, encoded)])


def read_responses(spark: SparkSession, landing: str, kind: str) -> DataFrame:
    """All landed responses of a kind as typed rows.

    The schema is declared, never inferred: a field that a response lacks is NULL, one that
    the schema lacks is left aside.  A body that isn't JSON of the declared form gives NULLs,
    so no response is lost.
    """
    of = RESPONSE_KINDS[kind]
    files = spark.read.schema("value string").option("recursiveFileLookup", True).text(os.path.join(landing, kind))
    place = F.concat_ws("/", _decoded(F.col("_metadata.file_path")), F.regexp_extract("value", _OWN_PLACE, 1))
    lines = files.select(F.split(place, "/").alias("place"), F.regexp_replace("value", _OWN_PLACE, "").alias("value"))
    body = of.columns[of.elements].dataType if of.bare else _without(of.columns, *of.request)
    parsed = lines.withColumn("body", F.from_json("value", body))

    def asked(name: str) -> Column:
        found = F.try_element_at(F.filter("place", lambda part: part.startswith(f"{name}=")), F.lit(-1))
        return F.nullif(_decoded(F.substring(found, len(name) + 2, 2**31 - 1)), F.lit(_NULL_FOLDER))

    def column(field: StructField) -> Column:
        if field.name in of.request:
            return asked(field.name).cast(field.dataType).alias(field.name)
        return (F.col("body") if of.bare else F.col("body")[field.name]).alias(field.name)

    return parsed.select(*[column(field) for field in of.columns])


def load_responses(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Stores one typed table for each kind below ``out``, and counts responses and their elements.

    A response without a list has no elements; a profile is one element itself.
    """
    counts = []
    for kind, of in RESPONSE_KINDS.items():
        table = os.path.join(out, kind)
        read_responses(spark, landing, kind).write.mode("overwrite").parquet(table)
        held = F.greatest(F.size(of.elements), F.lit(0)) if of.elements else F.lit(1)
        elements = F.coalesce(F.sum(held), F.lit(0)).cast("long")
        counts.append(spark.read.schema(of.columns).parquet(table).agg(F.lit(kind).alias("kind"), F.count("*").alias("responses"), elements.alias("elements")))
    out_rows = counts[0]
    for count in counts[1:]:
        out_rows = out_rows.union(count)
    return out_rows
