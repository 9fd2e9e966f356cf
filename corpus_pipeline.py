"""From raw documents to training tokens: five stages, each on what the one before it kept.

Every stage takes the session, the documents and the folder with the other tables, and returns documents;
the last one adds their tokens.  Rows that repeat an id are documents of their own: the stages tell rows apart
by their place in the files, which is the same in every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from sluice.llm.samples import read_table
from sluice.llm.staging import Staging


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, finds likelier bad than good.

    Without labelled texts of both classes nothing tells good from bad, and every document stays.
    """
    model = quality.train(docs, read_table(spark, folder, "labels"))
    if model.constant:
        return docs
    return quality.score_quality(docs, model, score="_score").where("_score >= 0.5").drop("_score")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, that with the smallest id."""
    keyed = numbered(docs).withColumn("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    return exact_dedup.mark_copies(keyed, row_id="_key").where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_dedup.group_near_copies(numbered(docs), row_id="_row").where("NOT kept").select("_row")
    return numbered(docs).join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, a full window of words.

    Shorter items, such as a one-word answer, also occur in texts that never saw the benchmark.
    """
    items = read_table(spark, folder, "benchmark")
    passages = items.where(F.size(decontamination.words(F.col("text"))) >= decontamination.WINDOW)
    rows = numbered(docs).select(F.col("_row").alias("doc_id"), "text")
    found = decontamination.find_contamination(rows, passages).where("contaminated").select(F.col("doc_id").alias("_row"))
    return numbered(docs).join(found, "_row", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``token_ids``, their number, and the digest of the text that they decode to."""
    return bpe.encode_round_trip(docs, bpe.vocabulary(spark)).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, folder))
    return docs
