"""Toxicity by compression distance: which of two zstandard dictionaries shortens a window of text more.

One dictionary holds words typical of toxic texts, the other words of ordinary ones; both end on the
same long stretch of common words, so that an ordinary window compresses alike with either.  A window is
one word, spelled with two bytes a letter: that makes short words long enough for the codec to gain from a
match.  The pair of compressed lengths places a window in a cell, and training measures how much likelier
each cell is in toxic text.  Windows beyond each of the calibrated thresholds are counted per text, and a
logistic curve turns the counts into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import fold, labelled_texts, read_table

# About so many training texts of each class are used.
TEXTS_PER_CLASS = 1_500
COMMON_BYTES, OWN_BYTES = 100_000, 4_096
# Words of a class's own dictionary: in at least so many of its texts, so many times oftener than in others.
LEAST_TEXTS, TYPICAL = 5, 4
LEVEL = 12
THRESHOLDS = (0.5, 1.0, 2.0, 3.0)  # log-likelihood ratios of a window's cell
REMEMBERED = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def _windows(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _spelled(word: str) -> bytes:
    return f" {word} ".encode("utf-16-le")


def _content(words: list[str], size: int) -> bytes:
    """Dictionary content of at most ``size`` bytes, the first words last, where matches are cheapest."""
    parts, used = [], 0
    for word in words:
        used += len(part := _spelled(word)[:-2])
        if used > size:
            break
        parts.append(part)
    return b"".join(reversed(parts))


def _logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression with a light penalty, by Newton's method."""
    solution, penalty = np.zeros(features.shape[1]), 0.1
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ solution, -30, 30)))
        curve = features.T @ (features * (weights * chance * (1 - chance))[:, None]) + penalty * np.eye(len(solution))
        solution += np.linalg.solve(curve, features.T @ (weights * (labels - chance)) - penalty * solution)
    return solution


class ToxicityModel:
    """Two dictionaries, the weight of each cell of compressed lengths, and the calibration."""

    def __init__(self, texts: list[str], labels: list[int], weights: dict[int, float]):
        self.share = sum(weights[y] for y in labels if y) / max(1, sum(weights[y] for y in labels))
        self.constant = len(set(labels)) < 2
        self._start()
        if self.constant:
            return
        seen = [Counter(_windows(t)) for t in texts]
        holding = [Counter(w for c, y in zip(seen, labels) if y == label for w in c) for label in (0, 1)]
        sizes = [labels.count(0), labels.count(1)]
        common = [w for w, _ in holding[0].most_common(40_000)]
        typical = [
            w
            for w, n in holding[1].most_common()
            if n >= min(LEAST_TEXTS, sizes[1]) and n / sizes[1] > TYPICAL * (holding[0][w] + 1) / sizes[0]
        ]
        toxic = _content(typical, OWN_BYTES)
        shared = _content(common[800:], COMMON_BYTES) + _content(common[:400], len(toxic))
        self.dictionaries = [shared + _content(common[400:800], len(toxic)), shared + toxic]
        cells = [Counter(), Counter()]
        for counts, label in zip(seen, labels):
            for word, n in counts.items():
                cells[label][self._cell(word)] += n
        totals = [sum(c.values()) for c in cells]
        self.ratio = {
            cell: float(np.log((cells[1][cell] + 0.5) / totals[1]) - np.log((cells[0][cell] + 0.5) / totals[0]))
            for cell in {*cells[0], *cells[1]}
        }
        self._start()
        features = np.array([self._features(t) for t in texts])
        self.coefficients = _logistic(features, np.array(labels), np.array([weights[y] for y in labels]))

    def _start(self) -> None:
        self._seen: dict[str, int] = {}
        self._codecs = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_seen", "_codecs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _cell(self, word: str) -> tuple[int, int, int]:
        """A window's length, and its compressed lengths with the ordinary and the toxic dictionary."""
        if self._codecs is None:
            self._codecs = [
                zstandard.ZstdCompressor(
                    level=LEVEL,
                    dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    write_checksum=False,
                    write_content_size=False,
                    write_dict_id=False,
                )
                for content in self.dictionaries
            ]
        window = _spelled(word)
        return min(len(window), 60), len(self._codecs[0].compress(window)), len(self._codecs[1].compress(window))

    def _level(self, word: str) -> int:
        """How many of the thresholds a window is beyond."""
        level = self._seen.get(word)
        if level is None:
            ratio = self.ratio.get(self._cell(word), 0.0)
            level = sum(ratio > t for t in THRESHOLDS)
            if len(self._seen) >= REMEMBERED:
                self._seen.clear()
            self._seen[word] = level
        return level

    def _features(self, text: str) -> list[float]:
        windows = _windows(text)
        known = self._seen.get
        levels = [level if (level := known(w)) is not None else self._level(w) for w in windows]
        beyond = np.bincount(np.array(levels, int), minlength=len(THRESHOLDS) + 1)[::-1].cumsum()[::-1]
        return [1.0, *np.log1p(beyond)]

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; without two classes to learn from, the known share."""
        if self.constant:
            return float(self.share)
        return float(1 / (1 + np.exp(-np.clip(np.dot(self._features(text or ""), self.coefficients), -30, 30))))


def score_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``rows`` with ``score``, the probability that the whole text is toxic, and ``predicted`` (0 or 1).

    Null, empty and wordless texts get the score of a text without windows.  Equal texts have equal
    scores.  Columns named like the new ones are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    return rows.withColumn("score", scored(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four of five folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = ToxicityModel(*labelled_texts(documents, labels, "toxic", TEXTS_PER_CLASS))
    return score_toxicity(documents.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")
