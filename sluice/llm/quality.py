"""Text quality by nearest neighbours in a latent-semantic space.

Pairs of neighbouring bytes are the terms: they tell prose from symbols, shouting, tables and machine
output in any language.  One more term stands for a word that repeats the word before it.  A singular value decomposition of a bounded, labelled sample gives the latent
space, and the sample's vectors go to every executor.  Each text is compared with all of them, a block of
texts at a time; its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import fold, labelled_texts, read_table

# About so many training texts of each class become neighbours.
TEXTS_PER_CLASS = 2_000
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 256
REPEATED = 1 << 16  # the term after all byte pairs
TERMS = REPEATED + 1
# Long texts are counted in pieces of so many bytes; the counts are added up.
PIECE = 1 << 22


def term_counts(text: str | None) -> np.ndarray:
    """How often each pair of neighbouring bytes, and a repeated word, occurs in the whole text."""
    text = text or ""
    octets = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(TERMS, np.float32)
    for start in range(0, max(0, len(octets) - 1), PIECE):
        piece = octets[start : start + PIECE + 1].astype(np.int32)
        counts += np.bincount(piece[:-1] << 8 | piece[1:], minlength=TERMS)
    words = text.split()
    counts[REPEATED] = sum(map(eq, words, words[1:]))
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _main_axes(table: np.ndarray) -> np.ndarray:
    """The ``DIMENSIONS`` main axes of the rows, as columns.

    They follow from the products of all columns or of all rows; whichever are fewer, so that the work is
    bounded by the number of texts however many terms there are.
    """
    texts, terms = table.shape
    products = table @ table.T if texts < terms else table.T @ table
    strengths, found = np.linalg.eigh(products)
    main = np.flatnonzero(strengths > 1e-6 * strengths[-1])[::-1][:DIMENSIONS]
    axes = table.T @ found[:, main] if texts < terms else found[:, main]
    return (axes / np.linalg.norm(axes, axis=0)).astype(np.float32)


class QualityModel:
    """Labelled vectors and the projection that puts other texts beside them."""

    def __init__(self, texts: list[str], labels: list[int], weights: dict[int, float]):
        self.share = sum(weights[y] for y in labels if y) / max(1, sum(weights[y] for y in labels))
        self.constant = len(set(labels)) < 2
        if self.constant:
            return
        seen = np.zeros(TERMS)
        for text in texts:
            seen += term_counts(text) > 0
        self.terms = np.flatnonzero(seen >= min(3, len(texts)))
        self.rarity = np.log((1 + len(texts)) / (1 + seen[self.terms])).astype(np.float32) + 0.2
        table = self._weighted(texts)
        self.axes = _main_axes(table)
        self.vectors = _unit(table @ self.axes)
        self.labels = np.array(labels, np.float32)
        self.tilt = 1.0
        self._calibrate(np.array([weights[y] for y in labels]))

    def _calibrate(self, weights: np.ndarray) -> None:
        """Choose how much a bad neighbour counts, so that the sample's own texts are told apart best."""
        good, bad = self._votes(self.vectors, own=True)
        tilts = 2.0 ** np.arange(-3, 4)
        errors = [(weights * ((good >= tilt * bad) != self.labels)).sum() for tilt in tilts]
        best = np.flatnonzero(np.array(errors) == min(errors))
        self.tilt = float(tilts[best[len(best) // 2]])

    def _votes(self, latent: np.ndarray, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The say of each text's good and bad neighbours; ``own``: without the first, the text itself."""
        votes = np.zeros((2, len(latent)))
        for start in range(0, len(latent), BLOCK):
            likeness = latent[start : start + BLOCK] @ self.vectors.T
            if own:
                likeness[np.arange(len(likeness)), start + np.arange(len(likeness))] = -1
            nearest = np.argpartition(-likeness, min(NEIGHBOURS, likeness.shape[1] - 1), axis=1)[:, :NEIGHBOURS]
            say = np.maximum(np.take_along_axis(likeness, nearest, 1), 0) ** 8
            good = self.labels[nearest]
            votes[:, start : start + BLOCK] = (say * good).sum(1), (say * (1 - good)).sum(1)
        return votes[0], votes[1]

    def _weighted(self, texts: list[str | None]) -> np.ndarray:
        """Texts as rows of damped term frequencies, rare terms counting more."""
        counts = np.stack([term_counts(t)[self.terms] for t in texts])
        shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        return _unit(np.sqrt(shares) * self.rarity)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good; without two classes to learn from, the known share.

        A text without terms has no neighbours and gets the known share as well.
        """
        out = np.full(len(texts), self.share)
        if self.constant:
            return out
        for start in range(0, len(texts), BLOCK):
            good, bad = self._votes(_unit(self._weighted(texts[start : start + BLOCK]) @ self.axes))
            total = good + self.tilt * bad
            voted = np.flatnonzero(total > 0)
            out[start + voted] = good[voted] / total[voted]
        return out


def score_quality(rows: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``rows`` with ``score``, the probability that the whole text is of good quality.

    Null, empty and one-byte texts get the share of good texts in the labels.  Equal texts have equal
    scores.  A column named like the new one is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)  # bounded by the sample and DIMENSIONS

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch.tolist()), dtype=float)

    return rows.withColumn(score, scored(F.col(text)))


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    return QualityModel(*labelled_texts(documents, labels, "quality", TEXTS_PER_CLASS))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels of two of three folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = train(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = score_quality(documents.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
