"""Tables, folds and bounded training samples shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The text that brings a class's sample to so many characters is its last, so its size on the driver has a bound.
CHARS_PER_CLASS = 20_000_000
_BUCKETS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(row_id: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; the same on every run."""
    return F.crc32(F.col(row_id).cast("string")) % folds


def class_sizes(rows: DataFrame, label: str) -> dict:
    """Rows per non-null class."""
    return {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def sample_by_class(rows: DataFrame, label: str, row_id: str, sizes: dict, rows_per_class: int) -> DataFrame:
    """About ``rows_per_class`` rows of each class (all, if it has fewer), chosen by a hash of the id."""
    rate = F.lit(0)
    for value, size in sizes.items():
        share = min(_BUCKETS, -(-rows_per_class * _BUCKETS // size))
        rate = F.when(F.col(label) == F.lit(value), F.lit(share)).otherwise(rate)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(row_id)), F.lit(_BUCKETS)) < rate)


def with_length(documents: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``columns`` and ``_chars``, the text's length, of all texts that are not empty."""
    return documents.where("text <> ''").select("doc_id", *columns, F.length("text").cast("long").alias("_chars"))


def choose_texts(lengths: DataFrame, label: str, rows_per_class: int) -> tuple[DataFrame, dict]:
    """``doc_id`` and class of a bounded sample of texts of any length, and the number of texts of each class.

    ``lengths`` comes from ``with_length``.  Each class gets about ``rows_per_class`` texts, in the order of
    a hash of their ids until they have ``CHARS_PER_CLASS`` characters, and one at least.
    """
    sizes = class_sizes(lengths, label)
    sample = sample_by_class(lengths.where(F.col(label).isNotNull()), label, "doc_id", sizes, rows_per_class)
    before = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    chosen = (
        sample.groupBy("doc_id", label)
        .agg(F.sum("_chars").alias("_chars"))
        .withColumn("_before", F.coalesce(F.sum("_chars").over(before), F.lit(0)))
        .where(F.col("_before") < CHARS_PER_CLASS)
    )
    return chosen.select("doc_id", label), sizes


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int
) -> tuple[list[str], list[int], dict[int, float]]:
    """A bounded sample of labelled texts on the driver: texts, labels and the weight of each class.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``.  A class weight is the number of
    labelled texts that one sampled text stands for, so a model can undo the sampling of a large class.
    """
    lengths = with_length(documents).join(labels.select("doc_id", F.col(label).alias("_label")), "doc_id")
    chosen, sizes = choose_texts(lengths, "_label", rows_per_class)
    if not sizes:
        return [], [], {}
    rows = (
        documents.select("doc_id", "text")
        .where("text <> ''")
        .join(F.broadcast(chosen), "doc_id")  # at most about rows_per_class rows for each of two classes
        .orderBy("doc_id")
        .collect()
    )
    found = [r["_label"] for r in rows]
    return [r["text"] for r in rows], found, {c: sizes[c] / max(1, found.count(c)) for c in sizes}
