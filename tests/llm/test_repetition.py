"""Runs of repeated words compared with a search over all periods, on built rows."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from sluice.llm import repetition


def plain_runs(words):
    """Every run (start, length, period), found by trying all periods."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def kept_words(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in repeated]


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_of_random_words(letters):
    chance = random.Random(letters)
    for _ in range(300):
        words = [chance.randrange(letters) for _ in range(chance.randrange(50))]
        words += words[-chance.randrange(1, 9) :] * chance.randrange(6)
        assert [tuple(r) for r in repetition.find_runs(np.array(words, int)).tolist()] == plain_runs(words)


def test_digests(spark):
    texts = [None, "", " \n", "one", "a " * 5, "a " * 6, "x a b\ta b a b a b y", "so so so so so so it goes " * 4]
    texts += ["\x1c é " * 9, "a\xa0b " * 7, "tick tock " * 30_000, "A a " * 3]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = repetition.repetition_digests(frame).collect()
    assert len(found) == len(rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1_000 else [(0, len(words), 2)]
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *most)
        assert row.exponent_milli == (1000 * most[1] // most[2] if runs else None)
        assert row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert row.collapsed_sha256 == sha(" ".join(kept_words(words, runs)))


def test_other_columns_stay(spark):
    frame = spark.createDataFrame([("a b " * 4 + "c", 1)], "text string, runs int")
    row = repetition.collapse_repetition(frame).first()
    assert (row.text, row.collapsed, [tuple(r) for r in row.runs]) == ("a b " * 4 + "c", "a b c", [(0, 8, 2)])
    assert repetition.collapse_repetition(frame.limit(0)).count() == 0
