"""Language identification: known words first, shorter and shorter letter groups for unknown ones.

Training counts the words of each language and the groups of up to ``LONGEST`` letters inside them.  A
word seen in training scores by its log frequency in each language.  An unseen word is read as
overlapping letter groups: at each letter the longest group known in any language counts, down to single
letters.  A text's score is the sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import choose_texts, fold, read_table, with_length

UNDETERMINED = "und"
LONGEST = 4
# About so many training texts of each language are used, and so many words of each are kept.
TEXTS_PER_LANGUAGE = 1_000
WORDS_PER_LANGUAGE = 30_000
# A worker remembers the scores of so many words, and no more than so many numbers.
REMEMBERED, REMEMBERED_SCORES = 400_000, 10_000_000
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


class LogFrequencies:
    """The log share of each entry in each language, half a sighting added everywhere.

    Only the languages in which an entry occurs are stored for it, so the size grows with the vocabularies.
    """

    def __init__(self, counts: list[Counter]):
        keys = sorted({key for c in counts for key in c})
        self.rows = {key: i for i, key in enumerate(keys)}
        row = np.array([self.rows[key] for c in counts for key in c], np.int64)
        seen = np.array([n for c in counts for n in c.values()], float)
        order = np.argsort(row, kind="stable")
        self._language = np.repeat(np.arange(len(counts), dtype=np.int32), [len(c) for c in counts])[order]
        self._more = np.log(2 * seen[order] + 1).astype(np.float32)
        self._starts = np.searchsorted(row[order], np.arange(len(keys) + 1)).tolist()
        totals = np.array([sum(c.values()) + len(keys) / 2 for c in counts])
        self._absent = np.log(0.5 / np.maximum(totals, 0.5))

    def total(self, rows: list[int]) -> np.ndarray:
        """The scores of some entries in each language, added up."""
        if not rows:
            return np.zeros(len(self._absent))
        spans = [slice(self._starts[r], self._starts[r + 1]) for r in rows]
        languages, more = (np.concatenate([values[s] for s in spans]) for values in (self._language, self._more))
        return len(rows) * self._absent + np.bincount(languages, more, len(self._absent))


class LanguageModel:
    """Log frequencies of words and letter groups in each language."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        words = {language: Counter() for language in self.languages}
        for text, language in zip(texts, languages):
            words[language].update(_words(text))
        grams = {language: Counter() for language in self.languages}
        for language, counts in words.items():
            for word, n in counts.items():
                for gram in self._grams(f" {word} "):
                    grams[language][gram] += n
        kept = [Counter(dict(c.most_common(WORDS_PER_LANGUAGE))) for c in words.values()]
        self.words, self.grams = LogFrequencies(kept), LogFrequencies(list(grams.values()))
        self._room = min(REMEMBERED, REMEMBERED_SCORES // max(1, len(self.languages)))
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.languages)), np.float32)

    def _forget(self) -> None:
        """Make room for the scores of words; row 0 is for words without letters."""
        self._rows = {}
        self._scores = np.zeros((self._room + 1, len(self.languages)), np.float32)

    @staticmethod
    def _grams(padded: str) -> Iterator[str]:
        for length in range(1, LONGEST + 1):
            for i in range(len(padded) - length + 1):
                yield padded[i : i + length]

    def _backed_off(self, word: str) -> np.ndarray:
        """An unseen word: for each end of a letter group, the longest group that is known."""
        padded, rows = f" {word} ", []
        for end in range(2, len(padded) + 1):
            for length in range(min(LONGEST, end), 0, -1):
                if (row := self.grams.rows.get(padded[end - length : end])) is not None:
                    rows.append(row)
                    break
        return self.grams.total(rows) / len(word)

    def _row(self, word: str) -> int:
        """The row of a word that is not remembered yet."""
        if not _has_letter(word):
            return 0
        row = self._rows[word] = len(self._rows) + 1
        known = self.words.rows.get(word)
        self._scores[row] = self._backed_off(word) if known is None else self.words.total([known])
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        words = _words(text or "")
        total, lettered = np.zeros(len(self.languages)), False
        for start in range(0, len(words), self._room):
            part = words[start : start + self._room]
            if len(self._rows) + len(part) >= len(self._scores):
                self._forget()
            known = self._rows.get
            rows = np.array([known(w) or self._row(w) for w in part])
            total += self._scores[rows].sum(0, dtype=float)
            lettered = lettered or bool(rows.any())
        if not lettered or not self.languages:
            return UNDETERMINED, 0.0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(documents: DataFrame, training: Column) -> LanguageModel:
    """Learn from a bounded sample of the rows of ``documents`` where ``training`` holds and ``lang`` is known."""
    rows = documents.where(training & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    chosen, _ = choose_texts(with_length(rows, "lang"), "lang", TEXTS_PER_LANGUAGE)
    # At most about TEXTS_PER_LANGUAGE ids of each language are broadcast.
    found = rows.where("text <> ''").join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("doc_id").collect()
    return LanguageModel([r["text"] for r in found], [r["lang"] for r in found])


def identify(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``rows`` with ``lang_pred`` and ``score``, its probability.

    Whole texts are read.  A text that is null, empty or without letters is ``und`` with score 0.  Of
    equally likely languages the first by name is taken.  Columns named like the new ones are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)  # bounded by the vocabulary sizes above

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    found = rows.drop("lang_pred", "score").withColumn("_found", predicted(F.col(text)))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.*")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three of four folds; ``held_out`` marks the fourth."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = train(documents, ~held_out)
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
