"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles.  Two small collections of sub-keys, each
sub-key made of a few minhashes, are computed for every distinct set.  The keys of the hash
tables are all pairs of a sub-key of the first and one of the second collection, so ``m``
sub-keys a side give ``m * m`` tables for the minhashes of ``2 * m`` sub-keys.  Documents that
meet in a table are candidates; every link is confirmed on the full sets.

Comparing all members of a large group of copies would take the square of its size.  Members
of a bucket are therefore first compared with one of them, its first one in one of a few orders.  Members
that are then still in different components are compared if they share a rare shingle, which
every pair that is similar enough does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components, lowest_reachable
from matchlake.llm.storage import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Rows (of three numbers) up to which a list of documents is sent to every task.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class NearRules:
    """``percent``: shared shingles of all shingles from which two documents are linked.

    With 12 sub-keys of 3 minhashes on either side, a pair at 85 percent is missed with
    a chance of about 2 in 100,000, a pair at 90 percent with one below 1 in a million.
    ``orders``: random orders that decide which member of a bucket the others are compared
    with first.  They steer how many links a large group has, not which documents it holds.
    """

    words: int = 5
    percent: int = 85
    sub_keys: int = 12
    minhashes: int = 3
    orders: int = 8
    seed: int = 23


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
    of fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1)
    mixed = np.full(n, min(len(found), words), np.uint64)
    for k in range(min(words, len(found))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ mixed >> np.uint64(32))


def sub_keys(hashes: np.ndarray, rules: NearRules) -> np.ndarray:
    """The sub-keys of a non-empty set; the lowest bits of each are its place."""
    count = 2 * rules.sub_keys
    rng = np.random.default_rng(rules.seed)
    flips, factors = rng.integers(0, 1 << 64, (2, count * rules.minhashes, 1), np.uint64)
    lowest = ((hashes ^ flips) * (factors | np.uint64(1))).min(axis=1).reshape(count, rules.minhashes)
    mixed = np.zeros(count, np.uint64)
    for column in lowest.T:
        mixed = (mixed ^ column ^ column >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    places = np.uint64(255)
    return mixed & ~places | np.arange(count, dtype=np.uint64)


def sketch_documents(docs: DataFrame, rules: NearRules, key: str, text: str) -> DataFrame:
    """``key``, ``text_hash``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``keys`` of every document."""

    @F.arrow_udf("struct<n_shingles:long,set_id:long,keys:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for one in texts:
            hashes = shingles(one.as_py(), rules.words)
            keys = sub_keys(hashes, rules).view(np.int64) if len(hashes) else []
            rows.append((len(hashes), np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64), keys))
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64())))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_id", "keys"])

    return docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("text_hash"), sketch(docs[text]).alias("s")).select("key", "text_hash", "s.*")


def _buckets(sets: DataFrame, rules: NearRules) -> DataFrame:
    """``bucket``, ``set_id`` and ``n_shingles`` of all tables, for sets that can meet another one.

    A table key is shared only if both its sub-keys are, so others aren't paired.
    """
    single = sets.select("set_id", "n_shingles", F.explode("keys").alias("sub_key"))
    shared = single.groupBy("sub_key").count().where("count > 1").select("sub_key")
    left = single.join(shared, "sub_key").groupBy("set_id", "n_shingles").agg(F.collect_set("sub_key").alias("keys"))
    place = lambda k: k.bitwiseAND(F.lit(255))
    first = F.filter("keys", lambda k: place(k) < rules.sub_keys)
    second = F.filter("keys", lambda k: place(k) >= rules.sub_keys)
    pairs = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))
    return left.select(F.explode(pairs).alias("bucket"), "set_id", "n_shingles")


def _pairs(joined: DataFrame, rules: NearRules) -> DataFrame:
    """Distinct pairs of ``joined`` whose sizes allow a link."""
    close = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * rules.percent
    return joined.where((F.col("set_a") != F.col("set_b")) & close).select(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b")).distinct()


def _full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame, rules: NearRules, key: str, text: str) -> DataFrame:
    """``set_id`` and all ``hashes`` of the sets listed in ``wanted`` (set_id), from the texts."""

    @F.arrow_udf("array<long>")
    def whole(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(one.as_py(), rules.words).view(np.int64) for one in texts], pa.list_(pa.int64()))

    wanted = stored(wanted.join(sets.select("set_id", "sample"), "set_id").select("set_id", "sample.*"), "wanted-sets")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = docs.join(wanted, docs[key].eqNullSafe(wanted["key"]) & (F.xxhash64(docs[text]) == wanted["text_hash"]))
    return stored(found.select("set_id", docs[text].alias("text")).dropDuplicates(["set_id"]).select("set_id", whole("text").alias("hashes")), "full-sets")


def _confirmed(pairs: DataFrame, full: DataFrame, rules: NearRules) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    a, b = (full.select(F.col("set_id").alias(side), F.col("hashes").alias(f"of_{side}")) for side in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * rules.percent).select("a", "b")


def _rare_pairs(full: DataFrame, components: DataFrame, rules: NearRules) -> DataFrame:
    """Pairs of ``full`` sets in different components that share one of their rarest shingles.

    Two sets that reach the similarity share a shingle among the first few of each, in
    any order common to all; the rarest come first, so sets that differ in rare shingles
    of their own never meet.
    """
    labels = components.select(F.col("node").alias("linked"), F.col("component").alias("label"))
    labelled = full.join(labels, full["set_id"] == labels["linked"], "left").select("set_id", F.size("hashes").alias("n"), F.coalesce("label", "set_id").alias("component"), "hashes")
    each = labelled.select("set_id", "n", "component", F.explode("hashes").alias("shingle"))
    common = each.groupBy("shingle").count()
    ordered = each.join(common, "shingle").groupBy("set_id", "n", "component").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shingles"))
    first = F.slice("shingles", 1, (F.col("n") - F.ceil(F.col("n") * rules.percent / 100) + 1).cast("int"))
    entries = ordered.select("set_id", "n", "component", F.posexplode(first).alias("at", "s")).where("s.count > 1")
    entries = stored(entries.select("set_id", "component", "s.shingle", "n", (F.col("n") - F.col("at")).alias("rest")), "rare-shingles")
    a, b = (entries.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "component", "n", "rest")]) for side in "ab")
    # From their first common shingle on, two sets can't share more than what either has left.
    enough = F.least("rest_a", "rest_b") * (100 + rules.percent) >= (F.col("n_a") + F.col("n_b")) * rules.percent
    met = a.join(b, (a["shingle"] == b["shingle"]) & (F.col("component_a") != F.col("component_b")) & (F.col("set_id_a") < F.col("set_id_b")) & enough)
    return met.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, rules: NearRules = NearRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest key that links lead to, the document's own
    included; a document is kept if that is its own key.  Texts without a word (null,
    empty, blank) link with nothing and are kept.  A null key is never the smallest
    one; a component without any other is kept whole.
    """
    sketches = stored(sketch_documents(docs, rules, key, text), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.min("key").alias("lowest"), F.min(F.struct("key", "text_hash")).alias("sample")),
        "shingle-sets",
    )
    buckets = stored(_buckets(sets, rules), "buckets")

    # Each bucket's hub: its first member in one of a few random orders.
    hub = F.struct(F.xxhash64("set_id", F.pmod("bucket", F.lit(rules.orders))).alias("order"), "set_id", "n_shingles")
    hubs = buckets.groupBy("bucket").agg(F.min(hub).alias("hub"), F.count("*").alias("members")).where("members > 1")
    spokes = buckets.join(hubs, "bucket").select(F.col("hub.set_id").alias("set_a"), F.col("hub.n_shingles").alias("n_a"), F.col("set_id").alias("set_b"), F.col("n_shingles").alias("n_b"))
    compared = stored(_pairs(spokes, rules), "compared-pairs")
    ends = compared.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    links = stored(_confirmed(compared, _full_sets(ends, sets, docs, rules, key, text), rules), "links")
    components = connected_components(links)

    # Buckets of more than two members whose links leave them in several components.
    labelled = buckets.join(components, buckets["set_id"] == components["node"], "left").select("bucket", "set_id", F.coalesce("component", "set_id").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    members = labelled.join(split.where("low <> high AND members > 2"), "bucket").select("set_id").distinct()
    full = _full_sets(members, sets, docs, rules, key, text)
    left = _rare_pairs(full, components, rules).join(compared, ["a", "b"], "left_anti")
    more = stored(_confirmed(left, full, rules), "more-links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    reached = lowest_reachable(sets.select(F.col("set_id").alias("node"), "lowest"), components).withColumn("has_words", F.lit(True))
    component = F.when(F.col("has_words"), F.col("component_id")).otherwise(F.col("key"))
    found = sketches.join(reached, (sketches["set_id"] == reached["node"]) & (sketches["n_shingles"] > 0), "left").withColumn("component_id", component)
    return found.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
