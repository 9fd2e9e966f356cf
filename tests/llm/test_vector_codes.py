"""Vector codes compared with k-means that looks at every vector, on built rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from sluice.llm import vector_codes


def plain_codes(rows, width):
    """id -> (code, error), and the digest of the codebooks; ``rows`` holds ids and usable vectors."""
    rows = sorted(rows)
    whole = [[max(-(2**24), min(2**24, math.floor(4096 * x))) for x in v] + [0] * (width - len(v)) for _, v in rows]
    parts = np.array(whole, np.int64).reshape(len(rows), 8, -1)
    books = parts[:16].swapaxes(0, 1).copy()
    for turn in range(7):
        squares = ((parts[:, :, None] - books) ** 2).sum(3)
        nearest = squares.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if turn < 6 else ():
            owned = parts[nearest[:, part] == entry, part]
            if len(owned):
                books[part, entry] = owned.sum(0) // len(owned)
    codes = {i: ("".join(f"{e:02x}" for e in n), int(s.min(1).sum())) for (i, _), n, s in zip(rows, nearest, squares)}
    return codes, hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def vectors(count, size, spread):
    chance = random.Random(count)
    centres = [[chance.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    return [[x + chance.gauss(0, spread) for x in chance.choice(centres)] for _ in range(count)]


@pytest.mark.parametrize("case", ["clusters", "noise", "copies", "few", "ragged", "large"])
def test_codes(spark, monkeypatch, case):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 300)
    usable = {
        "clusters": vectors(900, 16, 0.01),
        "noise": vectors(700, 16, 3.0),
        "copies": [[0.5] * 8] * 500 + vectors(40, 8, 0.1) * 3,
        "few": vectors(5, 24, 0.5),
        "ragged": [v[: i % 11] for i, v in enumerate(vectors(200, 11, 0.5))],
        "large": [[x * 10 ** (i % 9) for x in v] for i, v in enumerate(vectors(300, 8, 1.0))],
    }[case]
    rows = [(i, v, None if i % 4 == 0 else i % 4) for i, v in enumerate(usable)]
    odd = [(-1, None, 1), (-2, [1.0, None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("-inf")], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = vector_codes.compress(frame.repartition(3)).collect()
    codes, digest = plain_codes([r[:2] for r in rows], -(-max(map(len, usable)) // 8) * 8)
    assert {r.vec_id: (r.code, r.error) for r in found} == codes
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label in rows}
    for r in found:
        assert r.label_error == sum(error for i, (_, error) in codes.items() if labels[i] == labels[r.vec_id])


def test_nothing_usable(spark):
    frame = spark.createDataFrame([(1, None, "a")], "vec_id long, embedding array<float>, label string")
    assert vector_codes.compress(frame).count() == 0


def test_entries_leave_balls_early():
    parts = np.array(vectors(2_000, 8, 0.01)) * 4096
    trees = vector_codes.plant(parts.astype(np.int64).reshape(-1, 1, 8))
    books = parts[:5].astype(np.int64)[None]
    balls, _, points, _ = vector_codes.owners(trees, books)
    assert len(points) < 1_000 and sum(trees["end"][balls] - trees["start"][balls]) + len(points) == 2_000
