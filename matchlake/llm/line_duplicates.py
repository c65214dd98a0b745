"""Removing lines that repeat, exactly or within a few edits, across a corpus.

Lines that differ by at most ``k`` edits agree in one of ``k + 1`` segments.  Every distinct
line is indexed by its segments and their place; longer lines probe that index with the
substrings that an alignment within ``k`` edits allows, for each length they can match.
Lines that meet and have nearly the same letters are verified with an edit distance that only fills the band of ``k`` edits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import stored

# What separates words.
WHITE_SPACE = " \t\n\v\f\r"
# Letters by whose counts lines are told apart before they are compared.
COUNTED = "etaoinsrhldcumgb"
# Rows (of one number) up to which a list of lines is sent to every task.
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class LineRules:
    """``edits``: insertions, deletions and changes that still make a repeat.  Lines of
    fewer than ``least_chars`` characters repeat only lines that equal them."""

    edits: int = 2
    least_chars: int = 20


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment; the last ones take what doesn't divide evenly."""
    short = F.floor(length / (edits + 1)).cast("int")
    longer = (length % (edits + 1)).cast("int")
    first_longer = F.lit(edits + 1) - longer
    start = short * number + F.greatest(F.lit(number) - first_longer, F.lit(0))
    return start.cast("int"), (short + (first_longer <= number).cast("int")).cast("int")


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """The index entries of a line of ``length`` characters."""
    keys = []
    for number in range(edits + 1):
        start, size = _segment(length, number, edits)
        keys.append(F.xxhash64(length, F.lit(number), F.substring(line, start + 1, size)))
    return F.array(*keys)


def probe_keys(line: Column, length: Column, edits: int) -> Column:
    """The entries at which lines of the same or a smaller length can match."""
    keys = []
    for shorter in range(edits + 1):
        for number in range(edits + 1):
            start, size = _segment(length - shorter, number, edits)
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                keys.append(F.xxhash64(length - shorter, F.lit(number), F.substring(line, start + shift + 1, size)))
    return F.array(*keys)


def letter_counts(line: Column) -> Column:
    """How often each of ``COUNTED`` occurs, modulo 16, in four bits each."""
    counts = [(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))).cast("long").bitwiseAND(F.lit(15)) for c in COUNTED]
    return reduce(Column.bitwiseOR, [F.shiftleft(count, 4 * i) for i, count in enumerate(counts)])


def letters_apart(a: Column, b: Column) -> Column:
    """At most the letters by which two lines differ; an edit changes two counts by one at most."""
    apart = []
    for i in range(len(COUNTED)):
        x, y = (F.shiftrightunsigned(c, 4 * i).bitwiseAND(F.lit(15)) for c in (a, b))
        apart.append(F.least(F.abs(x - y), F.lit(16) - F.abs(x - y)))
    return reduce(Column.__add__, apart)


def _lines(docs: DataFrame, key: str, text: str, rules: LineRules) -> DataFrame:
    split = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("text_hash"), F.posexplode(F.split(docs[text], "\n", -1)).alias("number", "line"))
    return split.where(F.ltrim("line", F.lit(WHITE_SPACE)) != "").withColumns({"length": F.char_length("line"), "line_hash": F.xxhash64("line")})


def _bounded(rows: DataFrame) -> DataFrame:
    """A stored list of numbers, sent to every task if it is short enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def near_lines(lines: DataFrame, distinct: DataFrame, rules: LineRules) -> DataFrame:
    """Pairs ``a``, ``b`` of different lines within ``rules.edits`` edits."""
    index = distinct.select(F.explode("segments").alias("entry"), "line_hash", F.lit(True).alias("indexed"))
    entries = index.union(distinct.select(F.explode("probes").alias("entry"), "line_hash", F.lit(False).alias("indexed")))

    # Entries at which one line probes what another one has indexed; few lines have any.
    used = entries.groupBy("entry").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"), F.max("indexed").alias("indexed"), F.min("indexed").alias("only_indexed"))
    busy = stored(used.where("low <> high AND indexed AND NOT only_indexed").select(F.col("entry").alias("busy")), "busy-entries")
    hits = entries.join(_bounded(busy), F.col("entry") == F.col("busy")).select("entry", "line_hash", "indexed")
    hits = stored(hits, "index-hits")
    wanted = stored(hits.select(F.col("line_hash").alias("wanted")).distinct(), "candidate-lines")
    texts = lines.join(_bounded(wanted), lines["line_hash"] == wanted["wanted"]).groupBy("wanted").agg(F.first("line").alias("line"))
    texts = stored(texts.withColumn("letters", letter_counts(F.col("line"))), "candidate-texts")

    counted = hits.join(texts.select("wanted", "letters"), hits["line_hash"] == texts["wanted"]).drop("wanted")
    a, b = (counted.where(F.col("indexed") == flag).select(*[F.col(c).alias(f"{c}_{side}") for c in ("entry", "line_hash", "letters")]) for side, flag in (("a", True), ("b", False)))
    alike = letters_apart(F.col("letters_a"), F.col("letters_b")) <= 2 * rules.edits
    met = a.join(b, (F.col("entry_a") == F.col("entry_b")) & (F.col("line_hash_a") != F.col("line_hash_b")) & alike)
    met = met.select(F.least("line_hash_a", "line_hash_b").alias("a"), F.greatest("line_hash_a", "line_hash_b").alias("b")).distinct()
    a, b = (texts.select(F.col("wanted").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
    return met.join(a, "a").join(b, "b").where(F.levenshtein("line_a", "line_b", rules.edits) >= 0).select("a", "b")


def drop_repeated_lines(docs: DataFrame, rules: LineRules = LineRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Takes every line that repeats an earlier one out of ``text`` and lists it in ``dropped_lines``.

    Lines are ordered by ``key``, text and place.  The first of equal lines stays, unless
    an earlier line lies within ``rules.edits`` edits of it; lines without a word stay.  ``dropped_lines`` holds the
    numbers of the lines, from 0; it is empty for null texts, which stay null, and a
    column of that name is replaced.  Rows of equal key and text are one document.
    """
    lines = _lines(docs, key, text, rules)
    place = F.struct("key", "text_hash", "number")
    # Short lines have no entries.  All arrays are made and then cut, as Spark shares common parts only of what it always computes.
    entries = [keys(F.col("line"), F.col("length"), rules.edits) for keys in (segment_keys, probe_keys)]
    segments, probes = (F.slice(keys, 1, F.when(F.col("length") >= rules.least_chars, 1_000).otherwise(0)) for keys in entries)
    distinct = stored(
        lines.select("line_hash", place.alias("place"), segments.alias("segments"), probes.alias("probes"))
        .groupBy("line_hash")
        .agg(F.min("place").alias("first"), F.count("*").alias("times"), F.first("segments").alias("segments"), F.first("probes").alias("probes")),
        "distinct-lines",
    )
    near = stored(near_lines(lines, distinct, rules), "near-lines")
    firsts = distinct.select("line_hash", "first")
    a, b = (firsts.select(F.col("line_hash").alias(side), F.col("first").alias(f"first_{side}")) for side in "ab")
    later = near.join(a, "a").join(b, "b").select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("late")).distinct()

    repeated = distinct.select("line_hash", "first", "times").join(later, F.col("line_hash") == F.col("late"), "left").where("times > 1 OR late IS NOT NULL")
    repeated = stored(repeated.select(F.col("line_hash").alias("of_line"), "first", F.col("late").isNotNull().alias("late")), "repeated-lines")
    again = lines.select("key", "text_hash", "number", "line_hash").join(repeated, F.col("line_hash") == F.col("of_line")).where(F.col("late") | (place != F.col("first")))
    dropped = again.groupBy(F.col("key").alias("__key"), F.col("text_hash").alias("__text")).agg(F.sort_array(F.collect_set("number")).alias("__dropped"))

    joined = docs.drop("dropped_lines").join(dropped, docs[key].eqNullSafe(dropped["__key"]) & (F.xxhash64(docs[text]) == dropped["__text"]), "left")
    left = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("__dropped", i))
    return joined.withColumns(
        {text: F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")), "dropped_lines": F.coalesce("__dropped", F.array().cast("array<int>"))}
    ).drop("__dropped", "__key", "__text")
