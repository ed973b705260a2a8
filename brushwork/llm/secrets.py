"""Secret scans: fixed patterns, and a small character network that judges every candidate in its context."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Anything else that could be a credential: a long run of its characters with a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "learned")
#: Characters of context on either side of a candidate.
CONTEXT = 24

#: The network: filters over WIDTH characters, whose largest answers inside the candidate and around it are weighed.
FILTERS, WIDTH = 16, 5
#: Findings that are scored together, and characters that the filters go over at a time.
TOGETHER, BLOCK = 2_000, 1 << 17
#: ASCII characters have a class each, all others share one; inside a candidate the classes are a second set. 0 is padding.
CLASSES = 130


@dataclass
class Finding:
    """A candidate with its context; `secret` is its label, if it has one."""

    before: str
    value: str
    after: str
    secret: bool | None = None


def fixed_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, where the credential itself begins) of what the fixed patterns find, in code points."""
    assigned = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    return assigned + [(m.start(), kind, m.end(), m.start()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]


def other_candidates(text: str, fixed: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans, as of `fixed_spans`, that may be credentials and overlap none of the fixed ones."""
    begins = sorted(s[0] for s in fixed)
    # How far the spans reach that begin no later than each one.
    reach = list(accumulate((s[2] for s in sorted(fixed)), max))
    found = []
    for m in CANDIDATE.finditer(text):
        before = bisect_left(begins, m.end())
        if not before or reach[before - 1] <= m.start():
            found.append((m.start(), 3, m.end(), m.start()))
    return found


def _encode(findings: list[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all findings in one flat array, and where each part (before, value, after) begins.

    Padding between findings keeps a filter from seeing two of them.
    """
    gap = "\0" * WIDTH
    parts = [p for f in findings for p in (gap + f.before, f.value, f.after + gap)]
    flat = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.cumsum([0, *map(len, parts)])
    inside = np.zeros(len(flat) + 1, np.int64)
    np.add.at(inside, begins[1:-1:3], CLASSES)
    np.add.at(inside, begins[2::3], -CLASSES)
    return np.minimum(flat, 128).astype(np.int64) + np.where(flat > 0, np.cumsum(inside[:-1]), 0), begins


@dataclass
class Network:
    """Filter tables by offset and character class, and the weights of the filters' largest answers."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    constant: float = 0.0
    #: A score counts as a secret from here; `slope` and `shift` turn scores into probabilities.
    threshold: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Every filter's answer at every place, the filter beginning there."""
        out = np.tile(self.bias, (len(codes), 1))
        for k in range(WIDTH):
            out[: len(codes) - k] += self.filters[k][codes[k:]]
        return out

    def score(self, findings: Iterable[Finding]) -> np.ndarray:
        """Scores of any number of findings of any length; only so much is in memory at a time."""
        findings = iter(findings)
        scores = [np.zeros(0)]
        while some := list(islice(findings, TOGETHER)):
            codes, begins = _encode(some)
            # As between findings, the last one's filters see padding behind it.
            codes = np.pad(codes, (0, WIDTH - 1))
            largest = np.zeros((len(begins) - 1, FILTERS))
            for a in range(0, begins[-1], BLOCK):
                b = min(a + BLOCK, begins[-1])
                answers = self.answers(codes[a : b + WIDTH - 1])[: b - a]
                parts = slice(np.searchsorted(begins, a, "right") - 1, np.searchsorted(begins, b))
                here = np.maximum.reduceat(answers, np.maximum(begins[parts], a) - a)
                largest[parts] = np.maximum(largest[parts], here)
            scores.append(largest.reshape(len(some), -1) @ self.weights + self.constant)
        return np.concatenate(scores)

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


def train(findings: list[Finding], recall: float = 0.98, epochs: int = 12, seed: int = 5) -> Network:
    """Train on labelled findings; every fifth is held out to calibrate.

    The threshold is the highest score that finds `recall` of the held-out secrets.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 2 * CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, 3 * FILTERS))
    labels = np.array([bool(f.secret) for f in findings], float)
    held = np.arange(len(findings)) % 5 == 4
    values = [net.filters, net.bias, net.weights, np.zeros(1)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(np.flatnonzero(~held)), max(1, len(findings) // 80)):
            step += 1
            codes, begins = _encode([findings[i] for i in rows])
            answers = net.answers(codes)
            largest = np.maximum.reduceat(answers, begins[:-1])
            part = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
            at = np.zeros(largest.shape, np.int64)
            places, filters = np.nonzero(answers == largest[part])
            at[part[places], filters] = places
            pooled = np.maximum(largest, 0).reshape(len(rows), -1)
            error = (1 / (1 + np.exp(-np.clip(pooled @ values[2] + values[3], -30, 30))) - labels[rows]) / len(rows)
            back = (error[:, None] * values[2]).reshape(largest.shape) * (largest > 0)
            gradients = [np.zeros_like(net.filters), back.sum(axis=0), error @ pooled, np.array([error.sum()])]
            for k in range(WIDTH):
                np.add.at(gradients[0][k], (codes[np.minimum(at + k, len(codes) - 1)], np.arange(FILTERS)), back)
            for value, gradient, (mean, square) in zip(values, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            net.constant = float(values[3][0])
    _calibrate(net, net.score([f for f, h in zip(findings, held) if h]), labels[held], recall)
    return net


def _calibrate(net: Network, scores: np.ndarray, labels: np.ndarray, recall: float) -> None:
    """Fit a score's probability on held-out findings and set the threshold."""
    for _ in range(200):
        error = net.probability(scores) - labels
        net.slope -= 0.1 * float((error * scores).mean())
        net.shift -= 0.1 * float(error.mean())
    net.threshold = float(np.quantile(scores[labels == 1], 1 - recall))


def example_findings(n: int = 4000, seed: int = 11) -> list[Finding]:
    """Labelled findings made up for training: public credential formats, and look-alikes that are none."""
    draw = random.Random(seed)
    letters, upper, digits = string.ascii_letters, string.ascii_uppercase, string.digits

    def some(chars: str, k: int) -> str:
        return "".join(draw.choice(chars) for _ in range(k))

    def word() -> str:
        return some("etaoinshrdlu", draw.randint(2, 9))

    def prose() -> str:
        return " ".join(word() for _ in range(4))

    secrets = (
        lambda: "ghp_" + some(letters + digits, 36),
        lambda: "sk-" + some(letters + digits, 48),
        lambda: "xoxb-" + some(digits, 12) + "-" + some(letters + digits, 24),
        lambda: "AIza" + some(letters + digits + "_-", 35),
        lambda: some(letters + digits + "+/", 40),
        lambda: base64.b64encode(draw.randbytes(draw.randint(18, 48))).decode(),
    )
    others = (
        lambda: f"{some(digits, 4)}-{some(digits, 2)}-{some(digits, 2)}-{word()}-{word()}-{word()}",
        lambda: "/".join([word(), word(), word() + some(digits, 2), word()]),
        lambda: "-".join(some("0123456789abcdef", k) for k in (8, 4, 4, 4, 12)),
        lambda: word() + word() + word() + some(digits, draw.randint(1, 4)),
        lambda: some(upper, 2) + some(digits, 20),
        lambda: "_".join([word(), word(), word(), "v" + some(digits, 1)]),
        lambda: some(digits, 16) + word(),
    )
    near = ("key=", "secret: ", "Authorization: Bearer ", "export TOKEN=", "password ", "credentials = '")
    far = ("see ", "file ", "id ", "order ", "https://example.com/", "version ", "ref ")
    out = []
    for k in range(n):
        secret = k % 2 == 0
        lead = draw.choice(near if secret and draw.random() < 0.6 else far if draw.random() < 0.6 else ("",))
        value = draw.choice(secrets if secret else others)()
        out.append(Finding((prose() + " " + lead)[-CONTEXT:], value, (" " + prose())[:CONTEXT], secret))
    return [f for f in out if len(f.value) >= 16]


def scan(docs: DataFrame, net: Network) -> DataFrame:
    """Find secrets in every whole text; one row per input row, a null text counts as empty.

    Returns doc_id, the number of spans of each fixed kind (n_assign,
    n_access, n_hex), base_sha256 (digest of the fixed spans' list), n_learned,
    spans (the list with those that the network adds) and probabilities (of each
    span in the list to be a real secret, by the network). A list has
    kind:start:end in code points, by start and then kind. Fixed spans always
    stay, however improbable; the network adds candidates that overlap none of them.
    """

    def listed(spans: list[tuple]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, *_ in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [text or "" for text in part.column(1).to_pylist()]
                fixed = [sorted(fixed_spans(text)) for text in texts]
                every = [sorted(spans + other_candidates(text, spans)) for text, spans in zip(texts, fixed)]
                findings = (
                    Finding(text[max(0, value - CONTEXT) : value], text[value:end], text[end : end + CONTEXT])
                    for text, spans in zip(texts, every)
                    for _, _, end, value in spans
                )
                scores = net.score(findings)
                judged = zip(scores >= net.threshold, net.probability(scores).tolist())
                found = [[(span, p) for span, (secret, p) in zip(spans, judged) if secret or span[1] < 3] for spans in every]
                counts = [[sum(span[1] == kind for span, _ in spans) for spans in found] for kind in range(4)]
                columns = [
                    *counts[:3],
                    [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in fixed],
                    counts[3],
                    [listed([span for span, _ in spans]) for spans in found],
                    pa.array([[p for _, p in spans] for spans in found], pa.list_(pa.float64())),
                ]
                names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "n_learned", "spans", "probabilities"]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, n_learned long, spans string, probabilities array<double>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(find, schema)
