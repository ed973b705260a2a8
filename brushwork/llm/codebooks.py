"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by ball k-means. The parts assigned to an entry form a
ball around it. Entries further away than twice the ball's radius are no
neighbours of it. A part within half the distance to the nearest neighbour is in
the ball's stable core and stays; any other part lies in a ring that says how
many of the nearest neighbours it must be compared with. All numbers are
integers, so no candidate is missed and every run gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brushwork.session import stored

#: Components become integers of this many steps to 1, and none is further from 0 than the limit.
SCALE, LIMIT = 256, 2**24
#: Vectors that are compared at a time.
BLOCK = 2_000
CODED = "vec_id long, label {label}, vector array<int>, codes binary, error long"


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest_of_all(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equally near ones, and its squared distance."""
    far = squared(points[:, None], book)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(points)), best]


class Balls:
    """The entries of one codebook, each with the others in the order of their distance."""

    def __init__(self, book: np.ndarray):
        self.book = book
        apart = squared(book[:, None], book)
        np.fill_diagonal(apart, -1)
        self.order = apart.argsort(axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `nearest_of_all`, for points whose entries before the last change are known.

        An entry j can be as near to a point as its own entry i only if i and
        j are at most twice the point's distance to i apart.
        """
        best, far = home.copy(), squared(points, self.book[home])
        radius = np.zeros(len(self.book), np.int64)
        np.maximum.at(radius, home, far)
        neighbours = (self.apart <= 4 * radius[:, None]).sum(axis=1)
        moving = np.flatnonzero((neighbours[home] > 1) & (self.apart[home, min(1, len(self.book) - 1)] <= 4 * far))
        if not len(moving):
            return best, far
        widest = neighbours[home[moving]].max()
        rings = (self.apart[home[moving], :widest] <= 4 * far[moving, None]).sum(axis=1)
        begins = np.cumsum(rings) - rings
        who = np.repeat(moving, rings)
        entry = self.order[home[who], np.arange(len(who)) - np.repeat(begins, rings)]
        distance = squared(points[who], self.book[entry])
        least = np.minimum.reduceat(distance, begins)
        entry[distance > np.repeat(least, rings)] = len(self.book)
        best[moving], far[moving] = np.minimum.reduceat(entry, begins), least
        return best, far


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), BLOCK):
            yield batch.slice(k, BLOCK)


def _integers(vectors: pa.Array) -> np.ndarray:
    """The rows of a column of equally long vectors."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal consecutive parts, after zeros if their length needs them."""
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts))).reshape(len(vectors), parts, -1)


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as integers, without those that are null, empty or hold a null or non-finite component."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(len(batch)), sizes)
        bad = np.bincount(row[~np.isfinite(flat)], minlength=len(batch))
        keep = (sizes > 0) & (bad == 0)
        whole = np.clip(np.floor(flat[keep[row]] * SCALE), -LIMIT, LIMIT).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes[keep])]).astype(np.int32)
        rest = batch.select(["vec_id", "label"]).filter(pa.array(keep))
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.ListArray.from_arrays(ends, whole)], ["vec_id", "label", "vector"])


def _assign(books: np.ndarray):
    """Give every part its nearest entry; rows that already have codes start from them."""
    balls = [Balls(book) for book in books]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            points = _parts(_integers(batch.column("vector")), len(books))
            codes, error = np.empty(points.shape[:2], np.uint8), np.zeros(len(batch), np.int64)
            homes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(codes.shape).astype(np.int64) if "codes" in batch.schema.names else None
            for p, ball in enumerate(balls):
                best, far = nearest_of_all(points[:, p], ball.book) if homes is None else ball.nearest(points[:, p], homes[:, p])
                codes[:, p] = best
                error += far
            done = [*batch.select(["vec_id", "label", "vector"]).columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(done, ["vec_id", "label", "vector", "codes", "error"])

    return assign


def _totals(parts: int, entries: int):
    """The sum of each component over the parts of each entry, and their number, once per task."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = counts = None
        for batch in _blocks(batches):
            if not len(batch):
                continue
            points = _parts(_integers(batch.column("vector")), parts)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(len(batch), parts)
            if sums is None:
                sums, counts = np.zeros((parts, entries, points.shape[2]), np.int64), np.zeros((parts, entries), np.int64)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], points[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        if sums is not None:
            places = np.arange(sums.size)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), sums.shape[2]))], ["place", "total", "n"])

    return totals


def _updated(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay."""
    rows = coded.select("vector", "codes").mapInArrow(_totals(*books.shape[:2]), "place long, total long, n long")
    rows = rows.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
    flat = books.ravel().copy()
    for r in rows:
        flat[r.place] = r.total // r.n
    return flat.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and encode them; returns the codes and the codebooks.

    `vectors` has vec_id, embedding and label. Vectors that are null, empty or
    hold a null or non-finite component are left out, and so are those of
    another length than most. Components beyond 65,536 count as that. The
    codebooks (part, entry, position; at most 256 entries) start as the parts of
    the vectors with the smallest ids and hold fewer entries if there are fewer
    vectors. The codes have vec_id, label, vector (the integers), codes (one byte
    per part) and error (the squared distance to the entries).
    """
    label = vectors.schema["label"].dataType.simpleString()
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    kept = stored(given.mapInArrow(_quantise, f"vec_id long, label {label}, vector array<int>"), "vectors")
    length = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.where(F.size("vector") == (length.length if length else 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    schema = CODED.format(label=label)
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    books = _parts(np.array([r.vector for r in first], np.int64), parts).transpose(1, 0, 2)
    coded = stored(kept.mapInArrow(_assign(books), schema), "codes")
    for _ in range(rounds):
        books = _updated(coded, books)
        coded = stored(coded.mapInArrow(_assign(books), schema), "codes")
    return coded, books


def label_errors(coded: DataFrame) -> DataFrame:
    """Codes with label_error, the error of all vectors of the same label; null is a label too."""
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).drop("same")
