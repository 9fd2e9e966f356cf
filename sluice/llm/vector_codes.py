"""Vectors compressed to short codes, with codebooks learned over metric trees.

Components become integers and each vector is cut into ``PARTS`` parts.  Every part position has a codebook of
``ENTRIES`` entries, moved to the mean of the parts nearest to them in ``ROUNDS`` rounds of k-means.

A block of rows gets one tree of balls per part position, grown from the middle out: anchors take over the
points nearer to them than to older anchors, each anchor's points are split in the same way, and neighbouring
balls are then joined upwards.  A ball caches the sum and number of its points.  In a round, a ball inherits its
parent's list of entries that can still own some of its points; when one entry is left, the cached figures count
for it and no point of the ball is looked at.  The trees are written once and serve all rounds.

All sums and deciding distances are exact integers, so codes and codebooks do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.samples import read_table
from sluice.llm.staging import Staging

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Scaled components end here, so that the squared distances of 8,000 components fit a long.
LARGEST = 1 << 24
# Rows with a tree of their own, and the points of a ball that is not split.
BLOCK_ROWS = 4096
LEAF = 64
# Components that are compared with all entries at a time.
COMPARED = 1 << 22
# Float distances decide only if they differ by more than this share; otherwise the points are compared.
DOUBT = 1e-6


def _split_by_anchors(points: np.ndarray) -> np.ndarray:
    """The anchor of each point: about as many anchors as the square root of the points' number.

    Each new anchor is the point farthest from its own one.  It takes over the points that are nearer to it;
    only points farther from their anchor than half the way between both anchors can be.
    """
    owner = np.zeros(len(points), int)
    away = np.linalg.norm(points - points[0], axis=1)
    anchors = points[:1]
    for number in range(1, math.isqrt(len(points)) + 1):
        farthest = away.argmax()
        if away[farthest] == 0:
            break
        new = points[farthest]
        between = np.linalg.norm(anchors - new, axis=1)
        maybe = np.flatnonzero(2 * away > between[owner])
        distance = np.linalg.norm(points[maybe] - new, axis=1)
        taken = distance < away[maybe]
        owner[maybe[taken]], away[maybe[taken]] = number, distance[taken]
        anchors = np.vstack([anchors, new])
    return owner


class _Grower:
    """Builds one tree; ``balls`` lists (centre, radius, members, children) with children before parents."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.balls: list[tuple[np.ndarray, float, np.ndarray, tuple[int, int]]] = []

    def _ball(self, members: np.ndarray, children: tuple[int, int] = (-1, -1)) -> int:
        inside = self.points[members]
        centre = inside.mean(0)
        radius = math.sqrt(((inside - centre) ** 2).sum(1).max())
        self.balls.append((centre, radius, members, children))
        return len(self.balls) - 1

    def grow(self, members: np.ndarray) -> int:
        """The ball of ``members`` with all balls below it."""
        owner = _split_by_anchors(self.points[members]) if len(members) > LEAF else np.zeros(1, int)
        if not owner.any():
            return self._ball(members)
        order = np.argsort(owner, kind="stable")
        groups = np.split(members[order], np.flatnonzero(np.diff(owner[order])) + 1)
        return self._join([self.grow(group) for group in groups])

    def _join(self, tops: list[int]) -> int:
        """Join the two balls that fit the smallest common one, until a single ball is left."""
        centres = np.array([self.balls[t][0] for t in tops])
        radii = np.array([self.balls[t][1] for t in tops])
        spread = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
        np.fill_diagonal(spread, np.inf)
        for _ in range(len(tops) - 1):
            i, j = divmod(int(spread.argmin()), len(tops))
            members = np.concatenate([self.balls[tops[i]][2], self.balls[tops[j]][2]])
            tops[i] = self._ball(members, (tops[i], tops[j]))
            centres[i], radii[i] = self.balls[tops[i]][:2]
            spread[j, :] = spread[:, j] = np.inf
            open_ = np.flatnonzero(np.isfinite(spread[i]))
            spread[i, open_] = spread[open_, i] = np.linalg.norm(centres[open_] - centres[i], axis=1) + radii[open_] + radii[i]
        return tops[i]


def plant(parts: np.ndarray) -> dict[str, np.ndarray]:
    """The trees of a block of rows (rows x parts x components) as arrays, one element per ball or point.

    The points of a ball are those from ``start`` to ``end``; ``row`` tells whose parts they are.  A ball
    that is not split has no ``children`` (-1).
    """
    trees: dict[str, list] = {name: [] for name in ("points", "row", "root", "part", "centre", "radius", "start", "end", "total", "children")}
    grown = 0
    for number in range(parts.shape[1]):
        points = parts[:, number]
        grower = _Grower(points.astype(float))
        root = grower.grow(np.arange(len(points)))
        centres, radii, members, children = zip(*grower.balls)
        start, sizes = np.full(len(members), number * len(points)), np.array([len(m) for m in members])
        for ball in range(root, -1, -1):
            left, right = children[ball]
            if left >= 0:
                start[left], start[right] = start[ball], start[ball] + sizes[left]
        children = np.array(children)
        trees["points"].append(points[members[root]].astype(np.int32))
        trees["row"].append(members[root].astype(np.int32))
        trees["root"].append([grown + root])
        trees["part"].append(np.full(len(members), number))
        trees["centre"].append(np.array(centres))
        trees["radius"].append(np.array(radii))
        trees["start"].append(start)
        trees["end"].append(start + sizes)
        trees["total"].append(np.array([points[m].sum(0) for m in members]))
        trees["children"].append(np.where(children < 0, -1, children + grown))
        grown += len(members)
    return {name: np.concatenate(arrays) for name, arrays in trees.items()}


def _nearest(points: np.ndarray, part: np.ndarray, books: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """The nearest possible entry of each point; the first of equally near ones."""
    found, step = np.zeros(len(points), int), max(1, COMPARED // books[0].size)
    for at in range(0, len(points), step):
        here = slice(at, at + step)
        squares = ((points[here, None] - books[part[here]]) ** 2).sum(2)
        found[here] = np.where(possible[here], squares, np.iinfo(np.int64).max).argmin(1)
    return found


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start to its end, one span behind the other."""
    sizes = end - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def owners(trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The balls whose points have one owner, with that entry, and all other points, each with its own entry.

    Works down all trees level by level.  An entry leaves a ball's list if another one is nearer to every
    place in the ball; one that equals an earlier entry owns nothing from the start.
    """
    first = (books[:, :, None] == books[:, None]).all(3).argmax(2) == np.arange(books.shape[1])
    balls, possible = trees["root"], first
    whole, loose = [], []
    while len(balls):
        entries = books[trees["part"][balls]]
        squares = ((trees["centre"][balls][:, None] - entries) ** 2).sum(2)
        best = np.where(possible, squares, np.inf).argmin(1)
        at_best = np.take_along_axis(squares, best[:, None], 1)
        between = np.sqrt(((entries - entries[np.arange(len(balls)), best][:, None]) ** 2).sum(2))
        reach = 2 * trees["radius"][balls][:, None] * between
        possible = possible & (squares - at_best <= reach + DOUBT * (1 + squares + at_best + reach))
        single = possible.sum(1) == 1
        whole.append((balls[single], best[single]))
        balls, possible = balls[~single], possible[~single]
        leaf = trees["children"][balls][:, 0] < 0
        loose.append((balls[leaf], possible[leaf]))
        balls, possible = trees["children"][balls[~leaf]].ravel(), np.repeat(possible[~leaf], 2, axis=0)
    owned, owner = map(np.concatenate, zip(*whole))
    leaves, possible = map(np.concatenate, zip(*loose))
    start, end = trees["start"][leaves], trees["end"][leaves]
    points, part = _spans(start, end), np.repeat(trees["part"][leaves], end - start)
    nearest = _nearest(trees["points"][points].astype(np.int64), part, books, np.repeat(possible, end - start, axis=0))
    return owned, owner, points, nearest


def totals(trees: dict[str, np.ndarray], books: np.ndarray) -> np.ndarray:
    """Number and componentwise sum of the points that each entry owns (parts x entries x 1 + components)."""
    owned, owner, points, nearest = owners(trees, books)
    found = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
    sizes = trees["end"][owned] - trees["start"][owned]
    np.add.at(found, (trees["part"][owned], owner), np.column_stack([sizes, trees["total"][owned]]))
    part = points // (len(trees["row"]) // len(books))
    np.add.at(found, (part, nearest), np.column_stack([np.ones(len(points), np.int64), trees["points"][points]]))
    return found


def encode(trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The code of each row, two hexadecimal digits per part, and its squared distance to the entries."""
    owned, owner, points, nearest = owners(trees, books)
    start, end = trees["start"][owned], trees["end"][owned]
    entry = np.zeros(len(trees["row"]), np.uint8)
    entry[_spans(start, end)] = np.repeat(owner, end - start)
    entry[points] = nearest
    part = np.repeat(np.arange(len(books)), len(entry) // len(books))
    rows = len(entry) // len(books)
    errors, codes = np.zeros(rows, np.int64), np.zeros((rows, len(books)), np.uint8)
    np.add.at(errors, trees["row"], ((trees["points"] - books[part, entry]) ** 2).sum(1))
    codes[trees["row"], part] = entry
    return [code.tobytes().hex() for code in codes], errors


def _whole_parts(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The scaled integer components of vectors, as rows x parts x components."""
    sizes = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    scaled = np.clip(np.floor(SCALE * filled), -LARGEST, LARGEST)
    return scaled.astype(np.int64).reshape(len(vectors), PARTS, width // PARTS)


def _plant_all(rows: DataFrame, width: int) -> DataFrame:
    """One row per block: the array ``_rows`` of the blocks' ``_row`` values, and ``_trees``."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block, file = batch.slice(at, BLOCK_ROWS), BytesIO()
                np.savez(file, **plant(_whole_parts(block["_vector"], width)))
                members = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block["_row"])
                yield pa.RecordBatch.from_arrays([members, pa.array([file.getvalue()], pa.binary())], ["_rows", "_trees"])

    kind = rows.schema["_row"].dataType.simpleString()
    return rows.select("_row", "_vector").mapInArrow(planted, f"_rows array<{kind}>, _trees binary")


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the floored mean of the parts nearest to it; unused ones stay."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for trees in batch["_trees"]:
                yield pd.DataFrame({"value": totals(np.load(BytesIO(trees)), books).ravel()}).reset_index(names="slot")

    sums = blocks.select("_trees").mapInPandas(summed, "slot int, value long")
    # One row for each component of the codebooks; decimals, since sums over all blocks may outgrow a long.
    rows = sums.groupBy("slot").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect()
    found = {r["slot"]: int(r["value"]) for r in rows}
    moved, slots = books.copy(), iter(range(len(found)))
    for part, entry in np.ndindex(books.shape[:2]):
        count, *total = (found[next(slots)] for _ in range(1 + books.shape[2]))
        if count:
            moved[part, entry] = [t // count for t in total]
    return moved


def compress(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: its id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance between the scaled vector
    and its code's entries, and ``label_error`` the sum of errors over all rows of the same label; null labels
    count as one.  ``codebooks_sha256`` identifies the codebooks: all components, joined by commas.

    The codebooks start as the vectors with the smallest ids, of rows with equal ids as the smaller vectors.
    Rows whose vector is null or holds a null, NaN or infinite component are left out.  Vectors shorter than
    the longest, or than a multiple of ``PARTS``, are filled up with zeros.  Components beyond ``LARGEST`` /
    ``SCALE`` count as that.  Null ids come last.  An empty table gives an empty result.
    """
    staging = Staging(vectors.sparkSession, "vector-codes")
    unusable = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & ~unusable).select(
        F.struct(F.col(row_id).alias("id"), F.col(label).alias("label")).alias("_row"), F.col(vector).cast("array<double>").alias("_vector")
    )
    longest = kept.agg(F.max(F.size("_vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    first = kept.orderBy(F.asc_nulls_last("_row.id"), "_vector").limit(ENTRIES).select("_vector").toArrow()["_vector"]
    books = _whole_parts(first.combine_chunks(), width).swapaxes(0, 1)
    blocks = staging.keep(_plant_all(kept, width))
    for _ in range(ROUNDS if len(first) else 0):
        books = _moved(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    @F.pandas_udf("array<struct<code:string,error:long>>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"code": c, "error": e} for c, e in zip(*encode(np.load(BytesIO(t)), books))] for t in batch], dtype=object)

    pairs = blocks.select(F.explode(F.arrays_zip("_rows", encoded("_trees").alias("_codes"))).alias("_pair"))
    codes = staging.keep(pairs.select("_pair._rows.*", "_pair._codes.*"))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["label"])).select(
        F.col("id").alias(row_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its code, its error and that of its label."""
    return compress(read_table(spark, folder, "embeddings"))
