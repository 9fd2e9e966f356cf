"""Benchmark passages inside documents, found by winnowing.

A window is ``WINDOW`` words in a row of a benchmark item (all words of a shorter item).  Every run of
``GRAM`` words has a hash; each window is represented by the smallest hash inside it, so two texts that
share a window always share its representative, while only about two in seven hashes are kept.
Documents and benchmark meet on these fingerprints.  Each hit is then extended: all windows around it are
compared with the benchmark word by word, which makes the result exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import read_table
from sluice.llm.staging import Staging

WINDOW = 10
GRAM = 5
# What lies between words, once letters are lowered, and before that.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmark fingerprints are broadcast up to this many (16 bytes each); beyond it they are shuffled.
BROADCAST_FINGERPRINTS = 1_000_000


def words(text: Column) -> Column:
    """ASCII letters in lower case, digits and all other characters beyond ASCII, in runs; null has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() would also change letters beyond ASCII; it is much faster where there are none.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return _between(lowered, GAP)


def _between(text: Column, gap: str) -> Column:
    """The parts of ``text`` between gaps; splitting takes one pass, collecting matches copies the text for each."""
    return F.array_remove(F.split(text, gap), "")


def _fingerprinted(texts: DataFrame, span: int) -> DataFrame:
    """``texts`` (with ``_words``) once per fingerprint of its windows of ``span`` words: ``_hash`` and ``_at``.

    Each gram is one long, its 32-bit hash above its position, so the smallest long of a window is its
    smallest hash, at the first place that has it.  Shorter texts have one null fingerprint, which meets
    nothing: an inner explode or a filter would have all texts taken apart twice.
    """
    gram = min(GRAM, span)
    grams = F.transform(
        F.sequence(F.lit(0), F.size("_words") - gram),
        lambda i: F.shiftleft(F.hash(*_from("_words", i, gram)).cast("long"), 32).bitwiseOR(i.cast("long")),
    )
    width = span - gram + 1
    starts = F.sequence(F.lit(0), F.size("_words") - span)
    least = F.transform(starts, lambda i: F.least(*_from("_grams", i, width)) if width > 1 else F.get("_grams", i))
    long_enough = F.size("_words") >= span
    return (
        texts.withColumn("_grams", F.when(long_enough, grams))
        .withColumn("_prints", F.when(long_enough, F.array_distinct(least)))
        .withColumn("_print", F.explode_outer("_prints"))
        .withColumns(
            {"_hash": F.shiftright("_print", 32).cast("int"), "_at": F.col("_print").bitwiseAND(F.lit(2**32 - 1)).cast("int")}
        )
        .drop("_grams", "_prints", "_print")
    )


def _from(array: str, start: Column, length: int) -> list[Column]:
    """``length`` neighbouring elements; in a function on every position this is much cheaper than a slice."""
    return [F.get(array, start + k) for k in range(length)]


def _windows_around(hits: DataFrame, span: int) -> DataFrame:
    """Every window of ``span`` words that holds the fingerprinted gram: its start and its text."""
    reach = span - min(GRAM, span)
    first = F.greatest(F.col("_at") - reach, F.lit(0))
    last = F.least(F.col("_at"), F.col("_n") - span)
    near = hits.withColumn("_start", F.explode(F.sequence(first, last)))
    return near.withColumn("_window", F.array_join(F.slice("_near", F.col("_start") - F.col("_from") + 1, span), " "))


def _window_hits(texts: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Distinct (document, start, window) of all benchmark windows of ``span`` words in the documents."""
    windows = items.select(F.explode(_all_windows(F.col("_words"), span)).alias("_window")).distinct()
    known = _fingerprinted(items.select("_words"), span).select("_hash").distinct()
    if known.limit(BROADCAST_FINGERPRINTS + 1).count() <= BROADCAST_FINGERPRINTS:
        known = F.broadcast(known)
    # Each fingerprint carries only the words its windows can reach, never the whole document.
    reach = span - min(GRAM, span)
    begin = F.greatest(F.col("_at") - reach, F.lit(0))
    prints = _fingerprinted(texts, span).select(
        "_doc", "_at", "_hash", begin.alias("_from"), F.size("_words").alias("_n"),
        F.slice("_words", begin + 1, span + reach).alias("_near"),
    )
    near = _windows_around(prints.join(known, "_hash", "left_semi"), span)
    return near.select("_doc", "_start", "_window").join(windows, "_window", "left_semi").distinct()


def _all_windows(tokens: Column, span: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(tokens) - span + 1), lambda i: F.array_join(F.slice(tokens, i, span), " "))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, row_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Per document id: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.

    A document's word is hit if it lies in any occurrence of a window of an item; ``n_items`` counts the
    items with a window in the document, and the digest is of their ids, sorted as text and joined with
    commas.  Null, empty and wordless texts have no words and no hits; an item without words has no
    window.  Rows that repeat an id are taken as one document whose hits are put together, and give one
    result row each.  Empty tables give an empty result or one without hits.
    """
    tokens = docs.select(F.col(row_id).alias("_doc"), words(F.col(text)).alias("_words"))
    items = benchmark.select(F.col(item_id).cast("string").alias("_item"), words(F.col(text)).alias("_words")).where(
        F.size("_words") > 0
    )
    spanned = items.withColumn("_span", F.least(F.size("_words"), F.lit(WINDOW)))
    spans = sorted(r[0] for r in spanned.select("_span").distinct().collect())  # at most WINDOW numbers
    count = F.size(_between(F.coalesce(F.col(text), F.lit("")), ANY_CASE_GAP)).cast("long")
    counted = docs.select(F.col(row_id).alias("_doc"), count.alias("n_words"))
    hits, owners = None, None
    for span in spans:
        own = spanned.where(F.col("_span") == span)
        found = _window_hits(tokens, own, span).withColumn("_span", F.lit(span))
        owned = own.select("_item", F.explode(_all_windows(F.col("_words"), span)).alias("_window")).distinct()
        hits = found if hits is None else hits.unionByName(found)
        owners = owned if owners is None else owners.unionByName(owned)
    if hits is None:
        none = {"n_hit": F.lit(0).cast("long"), "n_items": F.lit(0).cast("long"), "items_sha256": F.sha2(F.lit(""), 256)}
        return counted.withColumnRenamed("_doc", row_id).withColumns(none | {"contaminated": F.lit(False)})
    # Both sums below need the hits; finding them is the costly part, so they are written once.
    hits = Staging(docs.sparkSession, "benchmark-hits").keep(hits)
    hit_words = (
        hits.select("_doc", F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_span") - 1)).alias("_word"))
        .distinct()
        .groupBy("_doc")
        .agg(F.count("*").alias("n_hit"))
    )
    hit_items = (
        hits.select("_doc", "_window").distinct().join(owners, "_window").select("_doc", "_item").distinct()
        .groupBy("_doc")
        .agg(F.array_sort(F.collect_list("_item")).alias("_items"))
    )
    listed = F.coalesce("_items", F.array().cast("array<string>"))
    return (
        counted.join(hit_words.join(hit_items, "_doc"), "_doc", "left")
        .select(
            F.col("_doc").alias(row_id),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark windows found in it."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
