"""A reproducible shuffle into shards: a Feistel permutation over global row numbers.

Rows are numbered 0 to N-1 without gaps.  A keyed Feistel network permutes the smallest even-bit
domain that holds N; a result outside 0..N-1 is sent through the network again until it falls inside
("cycle walking"), which makes the whole a permutation of 0..N-1.  Permuted position p lies in shard
``p % shards`` at slot ``p // shards``, so shard sizes differ by one row at most, and the place of any
row number can be computed, or inverted, without the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.samples import read_table

SHARDS = 40
SEED = 2024
ROUNDS = 6
# Rows are numbered bucket by bucket; only the bucket sizes are ever brought together.
BUCKETS = 4096


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of each value."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int = SEED) -> np.ndarray:
    """The place of each row number in the shuffle of ``size`` rows."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [int(k) for k in _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed * 0x9E3779B97F4A7C15 % 2**63)]
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, row_id: str, number: str = "row_number") -> DataFrame:
    """``rows`` with gapless global numbers that depend on the ids alone.

    Ids are hashed into a fixed number of buckets; a row's number is its rank in its bucket plus the
    sizes of the buckets before.  No step sorts the whole table in one task.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(row_id)), F.lit(BUCKETS)))
    sizes = bucketed.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(row_id))
    return (
        bucketed.withColumn("_rank", rank)
        .join(F.broadcast(starts), "_bucket")  # at most BUCKETS rows
        .withColumn(number, F.col("_start") + F.col("_rank") - 1)
        .drop("_bucket", "_rank", "_start")
    )


def assign_shards(rows: DataFrame, row_id: str = "doc_id", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    The same ids, shard count and seed give the same places, whatever the files or partitions.  Rows
    that repeat an id, or have none, get places of their own; which of them gets which is left open.
    An empty table gives an empty result; columns named ``shard`` or ``slot`` are replaced.
    """
    total = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    numbered = number_rows(rows.drop("shard", "slot"), row_id, "_number").withColumn("_place", place("_number"))
    return numbered.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / F.lit(shards))}
    ).drop("_number", "_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>``, in slot order within its files."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
