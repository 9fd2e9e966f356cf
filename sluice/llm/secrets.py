"""Secrets in texts: credential patterns, and random strings told from identifiers by two Markov models.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  Other secrets
look like nothing but chance.  So two models of neighbouring characters are trained on labelled samples: one
on the strings that the patterns found in all texts, one on ordinary words and identifiers.  A long string
whose log-likelihood ratio speaks clearly for chance is reported as well.  All work is done by SQL functions.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import read_table, sample_by_class

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
LEAST_ASSIGNED = 8
# Characters with a state of their own in the models; all others share one.
STATES = string.ascii_letters + string.digits + "+/_=-."
# A string counts as random from this log-likelihood ratio on, and this much of it a character.
EVIDENCE, EVIDENCE_PER_CHAR = 15.0, 0.5
# How many sightings a character's own share counts for against what followed its predecessor.
PRIOR = 20
# Ordinary strings are learned from about so many texts.
ORDINARY_TEXTS = 2_000
# Running results are gathered in blocks of so many; FAR is beyond any position.
BLOCK, FAR = 256, 2**31 - 1
SPAN_TYPE = "struct<start:int,rank:int,kind:string,end:int>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` names it inside other functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, start: int, merge) -> Column:
    """For each element of an integer array the result of merging all up to it.

    Appending copies an array, so results are gathered in blocks; that keeps the time for a long array linear.
    """
    empty = lambda kind: F.array().cast(kind)

    def along(block: Column, last: Column) -> Column:
        grow = lambda done, v: F.struct(merge(done["last"], v).alias("last"), F.array_append(done["all"], merge(done["last"], v)).alias("all"))
        return F.aggregate(block, F.struct(last.alias("last"), empty("array<int>").alias("all")), grow, lambda done: done["all"])

    def blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.slice(array, i, BLOCK))

    def chain(done: Column, block: Column) -> Column:
        last = F.coalesce(F.get(F.get(done, F.size(done) - 1), F.lit(BLOCK - 1)), F.lit(start))
        return F.array_append(done, along(block, last))

    return F.flatten(F.aggregate(_once(values, blocks), empty("array<array<int>>"), chain))


def _spans(text: Column, pattern: str, rank: int, kind: str, holds) -> Column:
    """All matches of ``pattern`` for which ``holds(match, first group)``, with code point positions."""
    group = 1 if "([" in pattern else 0
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def span(part: Column, end: Column) -> Column:
        begin = end - F.length(part["match"])
        found = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.when(part["match"].isNotNull() & holds(part["match"], part["value"]), found)

    def located(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
        return F.array_compact(F.zip_with(parts, _running(lengths, 0, lambda a, b: a + b), span))

    return F.when(text.rlike(pattern), _once(parts, located)).otherwise(F.array()).cast(f"array<{SPAN_TYPE}>")


def _without_touching(spans: Column, rank: int) -> Column:
    """Sorted spans without those of the last ``rank`` that overlap one of another."""
    other = lambda s, value, none: F.when(s["rank"] < rank, value).otherwise(F.lit(none))

    def apart(spans: Column) -> Column:
        # Of the other spans, those before one must end before it, and those after it start after it.
        ended = _running(F.transform(spans, lambda s: other(s, s["end"], 0)), 0, F.greatest)
        begun = F.reverse(_running(F.reverse(F.transform(spans, lambda s: other(s, s["start"], FAR))), FAR, F.least))
        placed = F.arrays_zip(spans.alias("span"), ended.alias("ended"), begun.alias("begun"))
        free = lambda p: (p["span"]["rank"] < rank) | ((p["ended"] <= p["span"]["start"]) & (p["begun"] >= p["span"]["end"]))
        return F.transform(F.filter(placed, free), lambda p: p["span"])

    return _once(spans, apart)


def pattern_spans(text: Column) -> Column:
    """The spans of the three patterns, by start, then in the order assign, access, hex."""
    anything = lambda match, value: F.lit(True)
    found = [
        _spans(text, ASSIGN, 0, "assign", lambda match, value: F.length(value) >= LEAST_ASSIGNED),
        _spans(text, ACCESS, 1, "access", anything),
        _spans(text, HEX, 2, "hex", anything),
    ]
    return F.array_sort(F.concat(*found))


def _states(value: Column) -> Column:
    """A string's characters as numbers from 1; 0 for a character without a state of its own."""
    return F.transform(F.regexp_extract_all(value, F.lit(r"[\s\S]"), F.lit(0)), lambda c: F.instr(F.lit(STATES), c))


def _steps(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    states, width = _states(value), len(STATES) + 1
    return F.zip_with(F.slice(states, 1, F.greatest(F.size(states) - 1, F.lit(0))), F.slice(states, 2, F.size(states)), lambda a, b: a * width + b)


def _log_chances(strings: DataFrame) -> list[float]:
    """Log probability of each character after each other; rare predecessors lean on the character's own share."""
    width = len(STATES) + 1
    counts = [0] * width**2  # at most width**2 rows are collected
    for step, n in strings.select(F.explode(_steps(F.col("value"))).alias("step")).groupBy("step").count().collect():
        counts[step] = n
    own = [(sum(counts[b::width]) + 1) / (sum(counts) + width) for b in range(width)]
    totals = [sum(counts[a * width : (a + 1) * width]) for a in range(width)]
    return [math.log((n + PRIOR * own[i % width]) / (totals[i // width] + PRIOR)) for i, n in enumerate(counts)]


def train(random_strings: DataFrame, ordinary_strings: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of neighbouring characters, random over ordinary.

    Both tables hold labelled strings in a column ``value``.  Without samples a model expects every
    character alike, which is what chance looks like; without ordinary samples nothing is reported.
    """
    return [round(r - o, 3) for r, o in zip(_log_chances(random_strings), _log_chances(ordinary_strings))]


def find_secrets(rows: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """``rows`` with ``secrets``, an array of ``{start, rank, kind, end}`` by start.

    Positions are code points, the end exclusive.  Kinds are ``assign``, ``access``, ``hex`` and
    ``random``; a random string that touches a pattern's span is not reported again.  A null or empty text
    has none.  A column named like the new one is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    weights = F.from_json(F.lit(json.dumps(model)), "array<double>")

    def by_chance(match: Column, value: Column) -> Column:
        ratio = F.aggregate(_steps(match), F.lit(0.0), lambda total, step: total + F.get(weights, step))
        return ratio >= F.greatest(F.lit(EVIDENCE), F.length(match) * EVIDENCE_PER_CHAR)

    found = F.array_sort(F.concat(pattern_spans(content), _spans(content, CANDIDATE, 3, "random", by_chance)))
    return rows.withColumn("secrets", _without_touching(found, 3))


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def train_on_documents(documents: DataFrame) -> list[float]:
    """Train on what the patterns find in all documents, and on the other long words of a sample of them."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select(text.alias("text"), F.explode(pattern_spans(text)).alias("s"))
    value = F.regexp_extract(F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")), r"[A-Za-z0-9+/_.=-]+$", 0)
    sizes = {1: max(1, documents.count())}
    sample = sample_by_class(documents.withColumn("_all", F.lit(1)), "_all", "doc_id", sizes, ORDINARY_TEXTS)
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = F.explode(F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0)))
    return train(found.select(value.alias("value")), sample.select(words.alias("value")))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and digest of the patterns' spans, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_on_documents(documents))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(_as_text(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _as_text(F.col("secrets")).alias("spans"),
    )
