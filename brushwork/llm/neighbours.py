"""Approximate nearest neighbours by counting collisions of single projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brushwork.session import stored

#: Vectors that one task indexes, and queries that it answers on them.
SHARD_ROWS, BLOCK_QUERIES = 25_000, 50_000
#: Projections, and the share of them in which a vector must meet the query to be verified.
PROJECTIONS, COLLISIONS = 64, 0.6
#: Windows around the query start at this half width and grow by this factor.
FIRST_WIDTH, GROWTH = 0.06, 1.3
#: A query is answered once this share of the vectors, and this many, are verified.
VERIFIED_SHARE, VERIFIED_LEAST = 0.15, 500


class CollisionIndex:
    """Unit vectors sorted along random projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS)) / np.sqrt(vectors.shape[1])
        places = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.copy()
        # One array for all lines: no place on a line is further than its length from 0.
        self.apart = 3 * np.sqrt((self.lines**2).sum(axis=0).max()) * np.arange(PROJECTIONS)
        self.places = (np.take_along_axis(places.T, self.order, axis=1) + self.apart[:, None]).ravel()
        self.order = self.order.ravel()

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The `k` nearest found by cosine, nearest first, ties to smaller ids.

        Each round widens the windows around the query's projections (virtual
        rehashing) and counts only the vectors that newly fall into one.
        """
        n, norm = len(self.ids), np.sqrt(query @ query)
        centre = (query / norm) @ self.lines + self.apart
        begins = n * np.arange(PROJECTIONS)
        counts = np.zeros(n, np.int64)
        low = high = np.searchsorted(self.places, centre)
        width, enough = FIRST_WIDTH, min(n, max(VERIFIED_LEAST, int(VERIFIED_SHARE * n)))
        while True:
            wide_low = np.maximum(np.searchsorted(self.places, centre - width), begins)
            wide_high = np.minimum(np.searchsorted(self.places, centre + width, "right"), begins + n)
            new = [self.order[a:b] for a, b in zip([*wide_low, *high], [*low, *wide_high])]
            counts += np.bincount(np.concatenate(new), minlength=n)
            low, high = wide_low, wide_high
            met = np.flatnonzero(counts >= COLLISIONS * PROJECTIONS)
            if len(met) >= enough or (high - low).min() == n:
                break
            width *= GROWTH
        met = met[self.ids[met] != query_id]
        cosine = (self.vectors[met] @ query) / (self.norms[met] * norm)
        best = np.lexsort((self.ids[met], -cosine))[:k]
        return [(int(self.ids[met[b]]), float(cosine[b])) for b in best]


def _search(k: int):
    """For each shard in a partition: index its vectors, which come first, and answer the queries that follow."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index, ids, vectors = None, None, [], []
        for batch in batches:
            found = []
            for key, is_query, vec_id, vector in zip(*(batch.column(i).to_pylist() for i in range(3)), _rows(batch.column(3))):
                if key != shard:
                    shard, index, ids, vectors = key, None, [], []
                if not is_query:
                    ids.append(vec_id)
                    vectors.append(vector)
                elif ids:
                    index = index or CollisionIndex(np.array(ids), np.array(vectors))
                    found += [(vec_id, i, s) for i, s in index.nearest(vec_id, vector, k)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def _rows(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Each row's vector in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))
    return (flat[a:b] for a, b in zip(np.append(0, ends[:-1]), ends))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest vectors to each query by cosine, other than its own row.

    Both tables have vec_id and embedding. Vectors that are null, empty, all
    zero or hold a null or non-finite component take no part, and only
    vectors of the query's dimension are compared. Returns query_id, rank,
    vec_id and score. Every shard of vectors answers blocks of the queries,
    and the best of all shards are kept.
    """
    # Of equal vectors only those with the k + 1 smallest ids can be among any query's nearest.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = stored(_usable(vectors).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = _usable(queries)
    shards, blocks = -(-vectors.count() // SHARD_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        """Each row in its own shard or block, together with every one of the other kind."""
        one, each = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        shard, block = ("other", "own") if is_query else ("own", "other")
        key = F.concat_ws(":", F.size("embedding"), shard, block)
        return df.select("*", one.alias("own"), each.alias("other")).select(key.alias("shard"), F.lit(is_query).alias("is_query"), "vec_id", "embedding")

    both = dealt(vectors, shards, blocks, False).unionByName(dealt(queries, blocks, shards, True))
    found = both.repartition("shard").sortWithinPartitions("shard", "is_query").mapInArrow(_search(k), "query_id long, vec_id long, score double")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(nearest.alias("nearest"))
        .select("query_id", F.posexplode("nearest").alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))
    )


def _usable(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), embedding).where(F.col("vec_id").isNotNull() & finite & F.exists(embedding, lambda x: x != 0))
