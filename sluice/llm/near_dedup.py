"""Near copies, found by MinHash with tensored bands and confirmed on full shingle sets.

A document is the set of its ``SHINGLE``-word shingles.  Its MinHashes form two small collections of half
keys; a table key is a pair with one half from each.  So ``m * m`` tables cost only ``2 * m`` half keys, and
two texts share a table exactly if they share a half in both collections.

1. Texts with the same set become one (copies are never compared with each other).
2. Sets that share no half key with any other are done: they have no near copy.
3. Of the rest, a set with too many shingles found nowhere else cannot reach the similarity with any set.
4. What is left is entered in the tables; sets that meet there, directly or through others, form a family.
5. Inside a family full sets are compared, block by block, and only the links that join up groups leave a
   task.  Connected components of these links are the result.

Steps 2 and 3 leave a small share of a corpus, even if a third of it are altered copies of one text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.graph import connected_components
from sluice.llm.samples import read_table
from sluice.llm.staging import Staging

SHINGLE = 5
SIMILARITY = 80  # percent
HASHES_PER_HALF = 4
# The chance to miss a pair of just the required similarity is twice this at most.
MISS = 1e-5
# A block of a family holds about so many shingles; a short text counts as LIGHTEST.
BLOCK_SHINGLES, LIGHTEST = 1 << 19, 512
SALTS = 16
# Ids are broadcast up to this many (8 bytes each); beyond it the texts are shuffled to them.
BROADCAST_IDS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def halves_for(similarity: int) -> int:
    """Half keys per collection, so that a pair of this similarity shares one in each."""
    shared = (similarity / 100) ** HASHES_PER_HALF
    return math.ceil(math.log(MISS) / math.log(1 - shared))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit shingle hashes of a text's words (ASCII white space and case only)."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mixed(total * _MIX + hashes[k : len(words) - width + 1 + k])
    return np.unique(total)


def half_keys(found: np.ndarray, halves: int) -> np.ndarray:
    """The half keys of both collections, each made of ``HASHES_PER_HALF`` MinHashes."""
    factors = _mixed(np.arange(1, 2 * halves * HASHES_PER_HALF + 1, dtype=np.uint64) * _MIX) | np.uint64(1)
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for start in range(0, len(found), 2048):
        np.minimum(least, (found[start : start + 2048, None] * factors).min(0), out=least)
    keys = np.arange(2 * halves, dtype=np.uint64)
    for column in least.reshape(2 * halves, HASHES_PER_HALF).T:
        keys = _mixed(keys * _MIX + column)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, halves: int) -> DataFrame:
    """``_doc`` with the size and digest of its set, and its half keys."""

    @F.pandas_udf("n_shingles long, set_id binary, halves array<long>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch]
            yield pd.DataFrame(
                {
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [xxhash.xxh128_digest(s.tobytes()) for s in sets],
                    "halves": [half_keys(s, halves) if len(s) else None for s in sets],
                }
            )

    return docs.select("_doc", sketched("_text").alias("_sketch")).select("_doc", "_sketch.*")


def _with_sets(texts: DataFrame) -> DataFrame:
    """``_doc`` with its full shingle set."""

    @F.pandas_udf("array<long>")
    def full(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingles(t).view(np.int64) for t in batch], dtype=object)

    return texts.select("_doc", full("_text").alias("shingles"))


def _meeting(sets: DataFrame) -> DataFrame:
    """The sets that share a half key with another one."""
    keys = sets.select("_doc", F.explode("halves").alias("_key"))
    shared = keys.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1").select("_key")
    return keys.join(shared, "_key", "left_semi").select("_doc").distinct()


def _not_alone(sets: DataFrame, similarity: int) -> DataFrame:
    """Drop each set with so many shingles of its own that no other set can be similar enough."""
    single = (
        sets.select("_doc", F.explode("shingles").alias("_shingle"))
        .groupBy("_shingle")
        .agg(F.count("*").alias("_n"), F.min("_doc").alias("_doc"))
        .where("_n = 1")
        .groupBy("_doc")
        .agg(F.count("*").alias("_own"))
    )
    size = F.size("shingles")
    shared = size - F.coalesce("_own", F.lit(0))
    return sets.join(single, "_doc", "left").where(shared * 100 >= size * similarity).drop("_own")


def _table_links(sets: DataFrame, halves: int) -> DataFrame:
    """Links (``a``, ``b``) that join all sets with a table key in common, one at most per set and key.

    The sets of a key are linked to the smallest of their part of the key, and those to the smallest of all,
    so a key that very many sets share is worked on in ``SALTS`` parts.
    """
    first = sets.select("_doc", "halves", F.posexplode(F.slice("halves", 1, halves)).alias("_i", "_u"))
    pairs = first.select("_doc", F.explode(F.transform(F.slice("halves", halves + 1, halves), lambda v: F.xxhash64("_u", v))).alias("_key"))
    part = Window.partitionBy("_key", F.pmod(F.xxhash64("_doc"), F.lit(SALTS)))
    near = pairs.select("_key", F.col("_doc").alias("a"), F.min("_doc").over(part).alias("b"))
    heads = near.select("_key", F.col("b").alias("a")).distinct()
    far = heads.select("a", F.min("a").over(Window.partitionBy("_key")).alias("b"))
    return near.select("a", "b").where("a <> b").distinct().unionByName(far.where("a <> b").distinct())


def _linked(group: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links that join up all similar sets of two blocks of a family, one at most per set."""
    ids, sets = group["_doc"].to_numpy(), group["shingles"].tolist()
    sizes = np.array([len(s) for s in sets])
    left = np.flatnonzero(group["_block"] == group["_low"])
    right = np.flatnonzero(group["_block"] == group["_high"])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    # For each shingle, the right block's sets that hold it, one list behind the other.
    held = np.concatenate([codes[i] for i in right])
    order = np.argsort(held, kind="stable")
    holders = np.repeat(right, sizes[right])[order]
    starts = np.searchsorted(held[order], np.arange(len(values) + 1))
    label = np.arange(len(ids))
    for i in left:
        lengths = starts[codes[i] + 1] - starts[codes[i]]
        places = np.repeat(starts[codes[i]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[places], minlength=len(ids))
        near = np.flatnonzero((common > 0) & (common * 100 >= similarity * (sizes[i] + sizes - common)))
        joined = np.unique(label[np.append(near, i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def _confirmed_links(sets: DataFrame, families: DataFrame, similarity: int) -> DataFrame:
    """Links between sets of a family that are similar enough, found by comparing full sets in blocks."""
    weight = F.greatest(F.size("shingles"), F.lit(LIGHTEST)).cast("long")
    members = sets.select("_doc", weight.alias("_weight")).join(families, "_doc")
    before = Window.partitionBy("_family").orderBy("_weight", "_doc").rowsBetween(Window.unboundedPreceding, 0)
    blocked = members.withColumn("_block", F.floor(F.sum("_weight").over(before) / BLOCK_SHINGLES))
    # A set larger than a block leaves numbers without a set, so only numbers in use are paired.
    blocks = blocked.groupBy("_family").agg(F.collect_set("_block").alias("_blocks"))
    paired = (
        blocked.select("_doc", "_family", "_block")
        .join(blocks, "_family")
        .withColumn("_other", F.explode("_blocks"))
        .select("_doc", "_family", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"))
    )
    groups = paired.join(sets.select("_doc", "shingles"), "_doc").groupBy("_family", "_low", "_high")
    kind = sets.schema["_doc"].dataType.simpleString()
    return groups.applyInPandas(lambda group: _linked(group, similarity), f"a {kind}, b {kind}")


def group_near_copies(
    docs: DataFrame, row_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets' intersection is at least ``similarity`` percent of the union.
    ``component_id`` is the smallest id that links lead to, and that document is kept.  A text with fewer
    than ``SHINGLE`` words is one shingle; a null, empty or blank text has none and is linked with nothing.
    Ids must be numbers or strings.  Rows with a null id stay alone and are kept; rows that repeat an id are
    one document each with the same fate as its group.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "near-copies")
    halves = halves_for(similarity)
    texts = docs.select(F.col(row_id).alias("_doc"), F.col(text).alias("_text"))
    sketches = staging.keep(_sketches(texts, halves))
    usable = sketches.where("n_shingles > 0 AND _doc IS NOT NULL")
    least = F.min("_doc").alias("_doc")
    sets = staging.keep(usable.groupBy("set_id").agg(least, F.first("n_shingles").alias("n_shingles"), F.first("halves").alias("halves")))

    # Different sets need at least this size: one shingle apart, they must still be similar enough.
    large = sets.where(F.col("n_shingles") * (100 - similarity) >= similarity)
    meeting = staging.keep(_meeting(large))
    chosen = F.broadcast(meeting) if meeting.count() <= BROADCAST_IDS else meeting
    full = staging.keep(_with_sets(texts.join(chosen, "_doc").dropDuplicates(["_doc"])))
    close = staging.keep(_not_alone(full, similarity))
    tables = _table_links(sets.join(close.select("_doc"), "_doc").select("_doc", "halves"), halves)
    families = connected_components(tables, staging).select(F.col("node").alias("_doc"), F.col("component").alias("_family"))
    links = staging.keep(_confirmed_links(close, families, similarity))
    components = connected_components(links, staging).select(F.col("node").alias("_doc"), "component")

    classes = sets.select("set_id", "_doc").join(components, "_doc", "left")
    classes = classes.select("set_id", F.coalesce("component", "_doc").alias("_class"))
    component = F.when((F.col("n_shingles") > 0) & F.col("_doc").isNotNull(), F.col("_class")).otherwise(F.col("_doc"))
    return (
        sketches.select("_doc", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .select(F.col("_doc").alias(row_id), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(row_id).eqNullSafe(F.col("component_id")))
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, at a similarity of 85 percent."""
    return group_near_copies(read_table(spark, folder, "documents"), similarity=85)
