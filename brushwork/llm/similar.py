"""Jaccard join of documents on word n-grams, with Bayesian pruning of candidate pairs.

Texts are signed with MinHash values. Pairs that may be similar are compared a
few values at a time and dropped once the probability that they reach the
threshold, given the values seen, falls below a tolerance; what is left is
verified exactly on the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from brushwork.operators.graphs import connected
from brushwork.session import stored

#: A signature has BANDS * ROWS values; texts that agree in all values of a band are compared. At a
#: similarity of 0.8, all bands miss a pair with a probability of 5e-5.
BANDS, ROWS = 25, 5
VALUES = BANDS * ROWS
#: A pair is dropped when it reaches the threshold with a lower probability than this.
TOLERANCE = 1e-5
#: Texts of one group that are compared with each other in one task.
BLOCK = 512
#: Copies of one text are counted in so many parts before the parts meet.
PARTS = 256
REMEMBERED_WORDS = 500_000

_random = np.random.default_rng(2024)
MIX_XOR = _random.integers(0, 1 << 63, VALUES, np.uint64)
MIX_FACTOR = _random.integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


class Grams:
    """Turns texts into sorted sets of hashed word n-grams, remembering words' hashes."""

    def __init__(self, n: int):
        self.n, self.known = n, {}

    def of(self, text: str | None) -> np.ndarray:
        """A text's n-grams, lower-cased; a text of fewer words is one n-gram, one without words has none."""
        words = (text or "").lower().split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        for w in set(words).difference(self.known):
            self.known[w] = xxh3_64_intdigest(w.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = min(self.n, len(words))
        grams = np.zeros(max(0, len(words) - n + 1) if words else 0, np.uint64)
        for k in range(n):
            grams = (grams ^ hashes[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        return np.unique(grams)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each MinHash value of non-empty sets, one row per set."""
    flat, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), VALUES), np.uint16)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((flat ^ MIX_XOR[k]) * MIX_FACTOR[k] >> np.uint64(16), begins) & np.uint64(0xFFFF)
    return out


def least_matches(threshold: float, step: int = BANDS) -> list[tuple[int, int]]:
    """After so many values, the fewest matches with which a pair stays.

    With all similarities equally likely beforehand, m matches in n values
    leave a Beta(m + 1, n - m + 1) distribution; its part above the threshold
    is a binomial sum.
    """

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [(n, next(m for m in range(n + 1) if reaches(m, n) >= TOLERANCE)) for n in range(step, VALUES + 1, step)]


def candidates(one: np.ndarray, many: np.ndarray, least: list[tuple[int, int]]) -> np.ndarray:
    """Which signatures of `many` stay in comparison with `one`."""
    left, matches, seen = np.arange(len(many)), np.zeros(len(many), np.int64), 0
    for n, fewest in least:
        matches = matches + (many[left, seen:n] == one[seen:n]).sum(axis=1)
        stay = matches >= fewest
        left, matches, seen = left[stay], matches[stay], n
        if not len(left):
            break
    return left


def _sign(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(n)
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                sets = [grams.of(t) for t in part.column(1).to_pylist()]
                full = [s for s in sets if len(s)]
                signed = iter(signatures(full) if full else ())
                rows = [(xxh3_64_intdigest(s.tobytes()) - (1 << 63), next(signed).tobytes()) if len(s) else (None, None) for s in sets]
                digests, values = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(digests, pa.int64()), pa.array(values, pa.binary())], ["doc_id", "digest", "signature"])

    return sign


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows that agree in their first columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return ((key, list(group)) for key, group in groupby(rows, key=lambda r: r[:keys]))


def _link(threshold: float):
    """Connect the texts of each bucket so that no two similar ones end up apart.

    Each text is compared with a few leaders. If x and y are similar and x is
    as close to a leader, y is within twice that distance of it. So texts are
    linked to leaders up to twice the distance, and one that is close to no
    leader becomes a leader itself. A text has an edge to the first leader
    near it; where it is near others as well, those leaders are joined, once.
    So edges grow with the texts of a bucket. A bucket is read in pieces; only
    its leaders are kept.
    """
    near, close = least_matches(2 * threshold - 1), threshold + (1 - threshold) / 4

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leaders, group = None, [], []
        for batch in batches:
            edges = []
            buckets, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            signed = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, VALUES)
            begins = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            for a, b in zip(begins, np.append(begins[1:], len(buckets))):
                if buckets[a] != key:
                    key, leaders, group = buckets[a], [], []
                waiting, home = np.ones(b - a, bool), np.full(b - a, -1)
                met = 0
                while met < len(leaders) or waiting.any():
                    if met == len(leaders):
                        first = int(np.argmax(waiting))
                        leaders.append((nodes[a + first], signed[a + first]))
                        group.append(met)
                        waiting[first] = False
                    node, signature = leaders[met]
                    found = candidates(signature, signed[a:b], near)
                    for other in np.unique(home[found[home[found] >= 0]]):
                        if group[other] != group[met]:
                            edges.append((leaders[other][0], node))
                            group = [group[other] if g == group[met] else g for g in group]
                    new = found[home[found] < 0]
                    home[new] = met
                    edges += [(node, other) for other in nodes[a + new] if other != node]
                    waiting[found[(signed[a + found] == signature).mean(axis=1) >= close]] = False
                    met += 1
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*edges)], ["a", "b"])

    return link


def _verify(n: int, threshold: float):
    """Compare all texts of a block pair: links and linked documents of each, and the smallest text it is linked to."""
    least = least_matches(threshold)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(n)
        for (_, one, other), rows in _grouped(batches, 3):
            block, node, copies = (np.array([r[k] for r in rows]) for k in (3, 4, 5))
            sets = [grams.of(r[6]) for r in rows]
            size = np.array([len(s) for s in sets])
            signed = signatures(sets)
            # Only n-grams that several texts hold matter; each is a bit of a text's row.
            _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = held > 1
            bit = (np.cumsum(shared) - 1)[place]
            owner, common = np.repeat(np.arange(len(sets)), size), shared[place]
            bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
            np.bitwise_or.at(bits, (owner[common], bit[common] // 64), np.uint64(1) << (bit[common] % 64).astype(np.uint64))
            texts, documents, root = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for i in np.flatnonzero(block == one):
                # Within a block each pair is met once; between blocks, from the first one's side.
                against = np.flatnonzero(block == other)
                against = against[against > i] if one == other else against
                found = against[candidates(signed[i], signed[against], least)]
                both = np.bitwise_count(bits[found] & bits[i]).sum(axis=1, dtype=np.int64)
                found = found[both >= threshold * (size[found] + size[i] - both) - 1e-9]
                texts[i] += len(found)
                documents[i] += copies[found].sum()
                texts[found] += 1
                documents[found] += copies[i]
                for j in found:
                    a, b = sorted((top(i), top(j)))
                    root[b] = a
            linked = np.flatnonzero(texts)
            if len(linked):
                lowest = [int(node[top(i)]) for i in linked]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (node[linked], texts[linked], documents[linked], lowest)], ["node", "texts", "documents", "lowest"])

    return verify


def similar_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """Which documents are similar: Jaccard similarity of their word n-grams of `threshold` or more.

    Returns one row per input row: doc_id, class_id (the smallest doc_id that
    it is connected to through links, its own if there is none), links (how
    many other documents are similar to it) and text_links (how many other
    texts). Documents with the same set of n-grams are copies of one text:
    they are compared once and linked to each other. A text without words is
    linked to none. Ids are taken as unique; a row without an id has no class.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    signed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_sign(n), "doc_id long, digest long, signature binary").select("*", part), "signed")
    full = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    counted = full.groupBy("digest", "part").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    texts = counted.groupBy("digest").agg(F.min("node").alias("node"), F.sum("copies").alias("copies"), F.first("signature").alias("signature"), F.collect_list("part").alias("parts"))
    texts = stored(texts, "texts")

    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("signature", b * 2 * ROWS + 1, F.lit(2 * ROWS)))))
    bands = texts.select("node", band.alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = bands.join(shared, "bucket", "left_semi").join(texts.select("node", "signature"), "node")
    edges = members.select("bucket", "node", "signature").repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(_link(threshold), "a long, b long")
    groups = stored(connected(edges), "groups")

    # Each group's texts meet in blocks, so that no task gets more than two blocks of a group.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.join(texts.select("node", "copies"), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = placed.join(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), "node").select(
        "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "copies", "text"
    )
    key = ["component", "one", "two"]
    found = stored(pairs.repartition(*key).sortWithinPartitions(*key, "node").mapInArrow(_verify(n, threshold), "node long, texts long, documents long, lowest long"), "links")
    classes = connected(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))

    found = links.join(classes, "node")
    known = texts.select("digest", "node", "copies", F.explode("parts").alias("part")).join(found, "node", "left")
    return signed.join(known, ["digest", "part"], "left").select(
        "doc_id",
        F.coalesce("component", "node", "doc_id").alias("class_id"),
        (F.coalesce("documents", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"),
        F.coalesce("texts", F.lit(0)).alias("text_links"),
    )
