"""Exact de-duplication by a tree merge of sorted digest runs.

Every document is a SHA-256 digest of its text, with runs of white space made equal.  Documents are
dealt into runs; each merge round joins ``FAN_IN`` neighbouring runs into one, sorted by digest, and
keeps the smallest id and the number of copies of each digest.  After the last round one run is left,
itself spread over the cluster by digest.  The decisions then go back to the documents through the
runs of the first round, so a text that a third of all documents share is met in ``RUNS / FAN_IN``
pieces, never in one.  Only digests, lengths and ids are shuffled to find the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import read_table
from sluice.llm.staging import Staging

RUNS = 64
FAN_IN = 8
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each ``fan_in`` neighbouring runs: the smallest id and all copies of each verified digest.

    Digests count as equal only with equal text lengths.  The minimum is taken over a struct, which
    Spark aggregates by sorting, so a run that outgrows memory spills instead of failing; null ids come last.
    """
    merged = runs.groupBy(F.shiftright("_run", fan_in.bit_length() - 1).alias("_run"), "_digest", "_chars")
    return merged.agg(F.min(F.struct(F.col("_first").isNull(), "_first")).alias("_least"), F.sum("_copies").alias("_copies")).select(
        "_run", "_digest", "_chars", F.col("_least._first").alias("_first"), "_copies"
    )


def mark_copies(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest id is kept.  Null texts equal empty ones.  Rows that
    repeat an id as well as a text are one document: they share its decision.  A null id is kept only
    if its group has no other.  An empty table gives an empty result; columns of ``docs`` named like
    the four new ones are replaced.
    """
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    clean = normalized(F.col(text))
    keyed = docs.withColumns(
        {
            "_digest": F.unhex(F.sha2(clean, 256)),
            "_chars": F.length(clean),
            "_run": F.pmod(F.xxhash64(F.col(row_id)), F.lit(RUNS)).cast("int"),
        }
    )
    runs = keyed.select("_run", "_digest", "_chars", F.col(row_id).alias("_first"), F.lit(1).cast("long").alias("_copies"))
    # Both the later rounds and the decisions need these runs; written once, no text is hashed again for them.
    first = merged = Staging(docs.sparkSession, "digest-runs").keep(_merge_round(runs, FAN_IN))
    left = RUNS // FAN_IN
    while left > 1:
        merged, left = _merge_round(merged, FAN_IN), left // FAN_IN
    final = merged.select("_digest", "_chars", F.col("_first").alias("keep_id"), F.col("_copies").alias("group_size"))
    decided = first.select("_run", "_digest", "_chars").join(final, ["_digest", "_chars"])
    return (
        keyed.withColumn("_run", F.shiftright("_run", FAN_IN.bit_length() - 1))
        .join(decided, ["_run", "_digest", "_chars"])
        .withColumns(
            {"text_sha256": F.lower(F.hex("_digest")), "kept": F.col(row_id).eqNullSafe(F.col("keep_id"))}
        )
        .select(*docs.columns, "text_sha256", "keep_id", "group_size", "kept")
    )


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text, its group's size and its text's digest."""
    marked = mark_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
