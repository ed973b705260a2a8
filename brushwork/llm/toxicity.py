"""Toxicity by a classifier chain: linear models that each see the earlier categories' probabilities."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain as chained

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Words and their beginnings of these lengths are hashed to so many features.
PREFIXES, FEATURES = (4, 6), 1 << 18
#: Words whose weights a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def word_features(word: str) -> list[int]:
    """The features of a word: itself, and its beginnings if it is longer."""
    names = [word, *(word[:k] + "*" for k in PREFIXES if len(word) > k)]
    return [zlib.crc32(n.encode()) & (FEATURES - 1) for n in names]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Link:
    """One category's model: a weight per feature, per earlier category and a constant."""

    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def score(self, texts: "Counts", before: np.ndarray) -> np.ndarray:
        return np.bincount(texts.row, texts.value * self.weights[texts.feature], texts.n) + before @ self.earlier + self.constant


@dataclass
class Counts:
    """Feature counts of texts, divided by the square root of each text's word count."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    n: int

    @classmethod
    def of(cls, texts: list[str | None]) -> "Counts":
        known: dict[str, list[int]] = {}
        keys, scale = [], np.ones(len(texts))
        for k, text in enumerate(texts):
            found = words(text)
            scale[k] = max(1, len(found)) ** -0.5
            for w in set(found).difference(known):
                known[w] = word_features(w)
            keys.append(k * FEATURES + np.array([f for w in found for f in known[w]], np.int64))
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        row = key // FEATURES
        return cls(row, key % FEATURES, count * scale[row], len(texts))

    def take(self, rows: np.ndarray) -> "Counts":
        """The rows where the mask is set, numbered anew."""
        kept = rows[self.row]
        return Counts((np.cumsum(rows) - 1)[self.row[kept]], self.feature[kept], self.value[kept], int(rows.sum()))


def fit_link(texts: Counts, before: np.ndarray, labels: np.ndarray, steps: int = 60) -> Link:
    """Logistic regression on counts scaled by how much more often labelled texts hold a feature.

    Features about as common in either kind of text say little and are left out.
    """
    held = [np.bincount(texts.feature[labels[texts.row] == k], minlength=FEATURES) + 1 for k in (0, 1)]
    ratio = np.log(held[1] / (labels.sum() + 1)) - np.log(held[0] / ((1 - labels).sum() + 1))
    ratio[(np.abs(ratio) < 0.5) | (held[0] + held[1] < 5)] = 0
    used = ratio[texts.feature] != 0
    row, value = texts.row[used], (texts.value * ratio[texts.feature])[used]
    names, feature = np.unique(texts.feature[used], return_inverse=True)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    theta = np.zeros(len(names) + before.shape[1] + 1)
    theta[-1] = np.log(share / (1 - share))
    slope, size, k = np.zeros_like(theta), np.zeros_like(theta), len(names)
    for step in range(1, steps + 1):
        z = np.bincount(row, value * theta[feature], texts.n) + before @ theta[k:-1] + theta[-1]
        error = (sigmoid(z) - labels) / texts.n
        gradient = np.concatenate([np.bincount(feature, value * error[row], k), error @ before, [error.sum()]]) + 1e-5 * theta
        slope, size = 0.9 * slope + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        theta -= 0.1 * slope / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[names] = theta[:k] * ratio[names]
    return Link(weights, theta[k:-1], float(theta[-1]))


@dataclass
class Chain:
    """Fitted links in their order, and the last category's score from which a text is rejected."""

    categories: list[str]
    links: list[Link]
    threshold: float


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts labelled rows from the others with the highest F1, midway between neighbours."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    at = int(np.argmax(f1))
    below = scores[order[min(at + 1, len(order) - 1)]]
    return float((scores[order[at]] + below) / 2)


def fit_chain(texts: list[str | None], labels: dict[str, np.ndarray], folds: int = 3) -> Chain:
    """Fit one link per category, in the order given.

    A link learns from the earlier categories' out-of-fold probabilities,
    which err as those of new texts will; the threshold comes from the last
    link's out-of-fold scores. Row k belongs to fold k modulo `folds`.
    """
    counts = Counts.of(texts)
    fold = np.arange(counts.n) % folds
    before, links, scores = np.zeros((counts.n, 0)), [], np.zeros(counts.n)
    for y in labels.values():
        scores = np.zeros(counts.n)
        for f in range(folds):
            seen, unseen = fold != f, fold == f
            if seen.any() and unseen.any():
                link = fit_link(counts.take(seen), before[seen], y[seen])
                scores[unseen] = link.score(counts.take(unseen), before[unseen])
        links.append(fit_link(counts, before, y))
        before = np.column_stack([before, sigmoid(scores)])
    last = list(labels.values())[-1]
    return Chain(list(labels), links, best_threshold(scores, last) if last.any() else np.inf)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 3000) -> Chain:
    """Fit a chain on at most `sample` labelled documents, chosen by a hash of their id.

    `labels` has a 0/1 column for each category beside doc_id; rows with a
    null label or without a document take no part. Without any labelled row,
    nothing is toxic.
    """
    chosen = labels.select(F.col("doc_id"), *categories).dropna().orderBy(F.xxhash64("doc_id"), *categories).limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).toPandas()
    if rows.empty:
        return Chain(categories, [Link(np.zeros(FEATURES), np.zeros(k), -30.0) for k in range(len(categories))], np.inf)
    return fit_chain(rows["text"].tolist(), {c: rows[c].to_numpy(float) for c in categories})


def probabilities(text: Column, chain: Chain) -> Column:
    """A struct with a probability per category and `rejected` for each whole text; null counts as empty."""
    weights = np.stack([link.weights for link in chain.links], axis=1).astype(np.float32)
    links = [(link.earlier, link.constant) for link in chain.links]
    threshold, names = chain.threshold, [*chain.categories, "rejected"]

    @F.arrow_udf("struct<" + ", ".join(f"`{c}`: double" for c in chain.categories) + ", rejected: boolean>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        table = np.zeros((0, len(links)), np.float32)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in names]
            for k in range(0, len(batch), 500):
                found = [words(t) for t in batch.slice(k, 500).to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known, table = {}, table[:0]
                new = list(set().union(*found).difference(known))
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = np.concatenate([table, _word_weights(new, weights)])
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                at = np.fromiter(map(known.__getitem__, chained.from_iterable(found)), np.int64, int(sizes.sum()))
                sums = np.concatenate([np.zeros((1, len(links))), np.cumsum(table[at], axis=0, dtype=np.float64)])
                ends = np.cumsum(sizes)
                totals = (sums[ends] - sums[ends - sizes]) / np.sqrt(np.maximum(sizes, 1))[:, None]
                before, z = np.zeros((len(found), 0)), np.zeros(len(found))
                for i, (earlier, constant) in enumerate(links):
                    z = totals[:, i] + before @ earlier + constant
                    before = np.column_stack([before, sigmoid(z)])
                for column, values in zip(columns, [*before.T, z >= threshold]):
                    column.append(values)
            arrays = [pa.array(np.concatenate(c).astype(bool if n == "rejected" else float)) for n, c in zip(names, columns)]
            yield pa.StructArray.from_arrays(arrays, names)

    return score(text)


def _word_weights(found: list[str], weights: np.ndarray) -> np.ndarray:
    """The sum of each word's feature weights."""
    features = [word_features(w) for w in found]
    if not features:
        return np.zeros((0, weights.shape[1]), weights.dtype)
    begins = np.cumsum([0, *map(len, features[:-1])])
    return np.add.reduceat(weights[list(chained.from_iterable(features))], begins, axis=0)


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """Score every document: doc_id, a probability per category, and `rejected`; one row per input row."""
    return docs.select("doc_id", probabilities(F.col("text"), chain).alias("scores")).select("doc_id", "scores.*")


def drop_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents that the chain doesn't reject, with all their columns."""
    return docs.where(~probabilities(F.col("text"), chain)["rejected"])
