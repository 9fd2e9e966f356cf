"""Words that repeat at a fixed distance, found and collapsed.

A run is a stretch of words in which every word equals the one ``period`` words before it, and which no
neighbouring word extends: a phrase said over and over.  All runs of a text are found through its suffixes:

1. The suffixes are sorted by doubling the compared words, dropping each suffix once it is alone.
2. Neighbours in that order are united, those with the longest common start first.  Each class keeps its
   positions in order.
3. Two positions that become neighbours in such a class, at a distance no longer than their common start,
   begin a run, and their distance is its smallest period.

Texts are worked on many at a time; the suffixes of different texts never count as equal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and holds its repeated phrase so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4
# Texts are put together until they hold so many words.
WORDS_AT_ONCE = 1 << 17
RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The place of each suffix among all, and per doubling of the compared words the suffixes not yet alone.

    The latter come with their places at that time, which are equal if the compared words are.
    """
    size = len(words)
    place = np.zeros(size + 1, np.int64)
    place[size] = -1
    left, key, levels = np.arange(size), words, []
    while len(left):
        order = np.argsort(key, kind="stable")
        left, key = left[order], key[order]
        before, here = place[left], np.arange(len(left))
        changed = np.append(True, key[1:] != key[:-1])
        changed_before = np.append(True, before[1:] != before[:-1])
        moved = np.maximum.accumulate(here * changed) - np.maximum.accumulate(here * changed_before)
        place[left] = before + moved
        left = left[~(changed & np.append(changed[1:], True))]
        levels.append((left.astype(np.int32), place[left].astype(np.int32)))
        following = np.minimum(left + (1 << len(levels) - 1), size)
        key = place[left] * (size + 1) + place[following] + 1
    return place[:size], levels


def _common_starts(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes with at least ``least`` common first words, those with most first."""
    place, levels = _sorted_suffixes(words)
    level = least.bit_length() - 1
    if level >= len(levels):
        return (np.zeros(0, int),) * 3
    order = levels[level][0].astype(np.int64)
    order = order[np.argsort(place[order])]
    first, second, common = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64)
    marks = np.full(len(words) + 1, -1, np.int32)
    for doubling in range(len(levels) - 1, -1, -1):
        left, places = levels[doubling]
        marks[left] = places
        mark = marks[first + common]
        common[(mark >= 0) & (mark == marks[second + common])] += 1 << doubling
        marks[left] = -1
    enough = np.flatnonzero(common >= least)
    enough = enough[np.argsort(-common[enough], kind="stable")]
    return first[enough], second[enough], common[enough]


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run among ``words`` (integers), by start, then period."""
    least = min(max(LEAST_WORDS - period, (LEAST_REPEATS - 1) * period) for period in range(1, LEAST_WORDS + 1))
    classes: dict[int, list[int]] = {}
    met = []
    for a, b, common in zip(*(found.tolist() for found in _common_starts(words, least))):
        small, large = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(small) > len(large):
            small, large = large, small
        widest, at, last = common // (LEAST_REPEATS - 1), 0, -1
        for number, position in enumerate(small, 1):
            at = bisect_left(large, position, at)
            # Neighbours from the same class had met before.
            if at and large[at - 1] != last and position - large[at - 1] <= widest:
                met.append((large[at - 1], position, common))
            if at < len(large) and large[at] - position <= widest and (number == len(small) or small[number] > large[at]):
                met.append((position, large[at], common))
            large.insert(at, position)
            classes[position] = large
            last = position
    start, again, common = np.array(met, np.int64).reshape(-1, 3).T
    period = again - start
    opens = (start == 0) | (words[start - 1] != words[again - 1])
    runs = np.column_stack([start, common + period, period])[opens & (common + period >= LEAST_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, and its words without those that repeat."""
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    sizes = np.array([len(words) for words in texts])
    numbers = np.fromiter((codes[w] for words in texts for w in words), np.int64, sizes.sum())
    runs = find_runs(np.repeat(np.arange(len(texts)), sizes) * len(codes) + numbers)
    steps = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(steps) > 0
    ends = np.cumsum(sizes)
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends))
    for text, words in enumerate(texts):
        start, own = ends[text] - sizes[text], runs[bounds[text] : bounds[text + 1]]
        if len(own):
            words = [w for w, again in zip(words, repeated[start:]) if not again]
        found = [{"start": s - start, "length": n, "period": p} for s, n, p in own.tolist()]
        yield found, b" ".join(words).decode()


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, put together until they are ``WORDS_AT_ONCE``."""
    taken, size = [], 0
    for text in texts:
        taken.append((text or "").encode().split())
        size += len(taken[-1])
        if size >= WORDS_AT_ONCE:
            yield taken
            taken, size = [], 0
    if taken:
        yield taken


def collapse_repetition(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with ``runs`` and ``collapsed``.

    ``runs`` lists the start, length and smallest period, in words, of every run of ``LEAST_WORDS`` words or
    more that holds its phrase ``LEAST_REPEATS`` times or more, by start, then period.  ``collapsed`` has the
    words outside runs and each run's first phrase, joined by single spaces; a word that is part of any run's
    later phrases is left out.  Words are split at ASCII white space; null, empty and blank texts have none.
    Columns named like the new ones are replaced.
    """

    @F.pandas_udf(f"runs {RUNS_TYPE}, collapsed string")
    def collapsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row for texts in _batches(batch) for row in _collapsed(texts)]
            yield pd.DataFrame(found, columns=["runs", "collapsed"])

    found = rows.drop("runs", "collapsed").withColumn("_found", collapsed(F.col(text)))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.*")


def repetition_digests(rows: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the number of runs, the run that repeats most, and digests of all runs and kept words.

    The run that repeats most has the greatest length for its period; of equals the first, then that of the
    smaller period.  ``exponent_milli`` is a thousand times that ratio, rounded down.  A text without runs has
    nulls there.
    """
    found = collapse_repetition(rows.select(row_id, F.col(text).alias("_text")), "_text")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs come by start and period, so only a greater ratio may replace an earlier one.
    most = F.aggregate(F.slice("runs", 2, 1 << 30), F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumns({"_most": most, "_lines": F.concat_ws("", lines)}).select(
        row_id,
        F.size("runs").cast("long").alias("n_runs"),
        "_most.*",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
