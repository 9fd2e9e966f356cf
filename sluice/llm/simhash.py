"""Near copies by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits.  Number them from 0 to 63 and let the syndrome of a fingerprint be the XOR of the
numbers of its set bits.  The fingerprints with syndrome 0 are the anchors, a Hamming code: flipping the bit
that the syndrome names leads to one, so every fingerprint is at most 1 bit from an anchor.

Two fingerprints at most 2 bits apart have one between them that is at most 1 bit from both, and that one's
anchor is at most 2 bits from both.  So every fingerprint is entered at the anchors up to 2 bits away, its
covering radius plus its own half of the threshold, at most 33 of them, and only compared with those it meets.
An anchor has 2,081 neighbours at most, whatever the corpus holds, so no anchor can outgrow a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sluice.llm.graph import connected_components
from sluice.llm.samples import read_table
from sluice.llm.staging import Staging

SHINGLE = 3
SEED = 42
THRESHOLD = 2
BITS = 64
# Shingle hashes whose bits are counted at a time.
_COUNTED = 1 << 15


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(SHINGLE, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _COUNTED):
        octets = hashes[start : start + _COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series(np.array([fingerprint(t) for t in batch], np.uint64).view(np.int64))


def anchors(prints: np.ndarray) -> list[np.ndarray]:
    """For each fingerprint, all anchors at most 2 bits away."""
    bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    numbers = np.arange(BITS)
    syndromes = np.bitwise_xor.reduce(np.where(prints[:, None] & bits, numbers, 0), axis=1)
    found = []
    for value, syndrome in zip(prints, syndromes):
        if syndrome:
            # Flip the named bit, or two bits whose numbers make up the syndrome.
            first = numbers[numbers < numbers ^ syndrome]
            found.append(np.append(value ^ bits[first] ^ bits[first ^ syndrome], value ^ bits[syndrome]))
        else:
            found.append(np.array([value, value ^ bits[0]]))
    return found


@F.pandas_udf(ArrayType(LongType()))
def _anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([a.view(np.int64) for a in anchors(batch.to_numpy().view(np.uint64))], dtype=object)


def joined_up(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join up all fingerprints within the threshold of each other, one at most for each."""
    rest, links = np.arange(len(prints)), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[here]) <= THRESHOLD
            links += [(here, other) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _links(met: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the nodes that meet in the array column ``_met`` and are close enough."""
    node = met.schema["_met"].dataType.elementType["_node"].dataType.simpleString()

    @F.pandas_udf(f"array<struct<a:{node},b:{node}>>")
    def compared(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for members in batch:
                prints = np.array([m["_print"] for m in members], np.int64).view(np.uint64)
                found.append([{"a": members[i]["_node"], "b": members[j]["_node"]} for i, j in joined_up(prints)])
            yield pd.Series(found, dtype=object)

    return met.select(F.explode(compared("_met")).alias("_link")).select("_link.*").distinct()


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def group_by_fingerprint(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``THRESHOLD`` bits at most; ``component_id`` is the
    smallest id that links lead to.  Words are split at ASCII white space and A-Z are lower-cased.  A text of
    fewer than ``SHINGLE`` words is one shingle; null, empty and blank texts have fingerprint 0 and are linked
    like any other.  Ids must be numbers or strings.  A row with a null id gets the component of its fingerprint,
    or null if no other row has that fingerprint.  Rows that repeat an id each get a result, and an empty table
    gives an empty one.
    """
    staging = Staging(docs.sparkSession, "simhash")
    prints = staging.keep(docs.select(F.col(row_id).alias("_node"), _fingerprints(F.col(text)).alias("_print")))
    distinct = staging.keep(prints.where("_node IS NOT NULL").groupBy("_print").agg(F.min("_node").alias("_node")))
    entered = distinct.select("_node", "_print", F.explode(_anchors("_print")).alias("_anchor"))
    met = entered.groupBy("_anchor").agg(F.collect_list(F.struct("_node", "_print")).alias("_met"))
    links = staging.keep(_links(met.where(F.size("_met") > 1)))
    components = connected_components(links, staging).withColumnRenamed("node", "_node")
    classes = distinct.join(components, "_node", "left").select("_print", F.coalesce("component", "_node").alias("component_id"))
    return prints.join(classes, "_print", "left").select(
        F.col("_node").alias(row_id), _hex(F.col("_print")).alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return group_by_fingerprint(read_table(spark, folder, "documents"))
