"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Distinct words are encoded together: the symbols of many words lie in one flat
array, each round finds every word's lowest-ranked pair by binary search over
the sorted pair keys, and merges it in all words at once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

#: A merged pair's key is its left id times this, plus its right id.
KEY = 1 << 32
NO_RANK = np.iinfo(np.int64).max
#: Distinct runs of text between white space whose ids a task remembers before it starts anew.
REMEMBERED_RUNS = 300_000
#: Python's own split() also breaks at these, which are no white space to the vocabulary.
NO_SPACE = re.compile("[\x1c-\x1f]")
#: Words of more bytes are merged by themselves, since every round would go over all of a long word.
LONG_WORD = 1_000
#: Texts encoded at a time within an Arrow batch.
TEXTS_AT_ONCE = 500


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + rest.index(b)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, read from a tokenizer file's JSON."""

    def __init__(self, spec: dict):
        model = spec["model"]
        end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not end or spec.get("decoder"):
            raise ValueError("expected a BPE vocabulary with word ends and no decoder of its own")
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in chain(vocab.items(), self.special.items()):
            self.tokens[i] = token
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown], np.int64)
        self.final = np.array([vocab[c + end] for c in shown], np.int64)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # \s is spelled out: the regex module counts some control characters as white space.
        self.split = split["pattern"]["Regex"]
        self.pattern = self.split.replace(r"\s", r"\p{White_Space}")

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * KEY + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        # A product that a lower-ranked pair also uses must be formed one place at a time.
        first_use = np.full(size, NO_RANK)
        for side in (keys // KEY, keys % KEY):
            np.minimum.at(first_use, side, np.arange(len(keys)))
        self.everywhere = first_use[self.made] > self.ranks

    @cached_property
    def rules(self) -> dict[int, tuple[int, int]]:
        """Rank and product of each pair."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.made.tolist())))

    def merge_long(self, word: bytes) -> list[int]:
        """Token ids of one long word: a queue gives the next pair, so that each merge looks at its neighbours only."""
        raw = np.frombuffer(word, np.uint8)
        symbols = [*self.inner[raw[:-1]].tolist(), int(self.final[raw[-1]])]
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        queue: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                key = symbols[left] * KEY + symbols[right]
                if key in self.rules:
                    heappush(queue, (self.rules[key][0], left, key))

        for left in range(len(symbols) - 1):
            offer(left, left + 1)
        while queue:
            _, left, key = heappop(queue)
            right = after[left]
            if symbols[left] < 0 or right == len(symbols) or symbols[left] * KEY + symbols[right] != key:
                continue
            symbols[left], symbols[right] = self.rules[key][1], -1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one word after another, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        short = np.flatnonzero(lengths <= LONG_WORD)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for k in np.flatnonzero(lengths > LONG_WORD):
            ids = np.array(self.merge_long(words[k]), np.int64)
            done.append((np.full(len(ids), k), ids))
        raw = np.frombuffer(b"".join(words[k] for k in short), np.uint8)
        symbols, last = self.inner[raw], np.cumsum(lengths[short]) - 1
        symbols[last] = self.final[raw[last]]
        word = np.repeat(short, lengths[short])
        while len(symbols):
            key = symbols[:-1] * KEY + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(begins, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, begins), size)
            ended = best == NO_RANK
            if ended.any():
                done.append((word[ended], symbols[ended]))
            picked = np.flatnonzero((rank == best) & ~ended)
            if len(picked):
                # Of pairs that overlap (a a a), every second one from the left is merged.
                new_run = np.append(True, np.diff(picked) != 1)
                nth = np.arange(len(picked))
                keep = (nth - np.maximum.accumulate(np.where(new_run, nth, 0))) % 2 == 0
                first = np.append(True, word[picked[1:]] != word[picked[:-1]])
                picked = picked[keep & (first | self.everywhere[at[picked]])]
                symbols[picked] = self.made[at[picked]]
                left = ~ended
                left[picked + 1] = False
            else:
                left = ~ended
            symbols, word = symbols[left], word[left]
        owner = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class Encoder:
    """Encodes texts, remembering the runs between white space that it has met.

    No word spans white space, so a run's ids never depend on its neighbours.
    """

    def __init__(self, model: WordBpe):
        self.model, self.words, self.runs = model, regex.compile(model.pattern), regex.compile(r"\P{White_Space}+")
        self.marks = re.compile("(" + "|".join(map(re.escape, model.special)) + ")") if model.special else None
        self.compose, self.lower = normalizers.NFC(), normalizers.Lowercase()
        self.newer = pre_tokenizers.Split(Regex(model.split), "removed", invert=True)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A space marks special tokens apart from runs that merely look like one once lower-cased.
        for mark, i in self.model.special.items():
            self.remember([" " + mark], np.array([i]), np.array([1]))

    def remember(self, runs: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(runs, range(len(self.known), len(self.known) + len(runs))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def learn(self, runs: list[str]) -> None:
        """Encode runs not met before."""
        words = [self.words_of(r) for r in runs]
        ids, sizes = self.model.merge([w.encode() for ws in words for w in ws])
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([len(ws) for ws in words])]
        self.remember(runs, ids, np.diff(ends, prepend=0))

    def words_of(self, run: str) -> list[str]:
        """The words of a run.

        Characters newer than Python's Unicode tables are cased and split by
        the vocabulary's own library, whose tables are neither Python's nor the
        regex module's.
        """
        if run.isascii() or all(unicodedata.category(c) != "Cn" for c in run):
            return self.words.findall(run)
        return [word for word, _ in self.newer.pre_tokenize_str(self.lower.normalize_str(run))]

    def split(self, text: str | None) -> list[str]:
        """The runs of a text, with special tokens whole."""
        if not text:
            return []
        if self.marks and self.marks.search(text):
            parts = self.marks.split(text)
            return [r for k, p in enumerate(parts) for r in ([" " + p] if k % 2 else self.plain(p))]
        return self.plain(text)

    def plain(self, text: str) -> list[str]:
        # The vocabulary's own library composes the few texts that need it, as its tables order marks otherwise
        # than Python's. Lower-casing goes character by character: a final sigma is no special case.
        text = text if unicodedata.is_normalized("NFC", text) else self.compose.normalize_str(text)
        text = text.replace("Σ", "σ").lower()
        return self.runs.findall(text) if NO_SPACE.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and how many each has."""
        if len(self.known) > REMEMBERED_RUNS:
            self.forget()
        split = [self.split(t) for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        if new:
            self.learn(new)
        n_runs = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(n_runs.sum()))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        text_ends = np.append(0, ends)[np.cumsum(n_runs)]
        return flat, np.diff(text_ends, prepend=0)


def read_vocabulary(path: str) -> WordBpe:
    """Read a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(json.load(file))


def _encoded(batch: pa.Array, encoder: Encoder) -> pa.ListArray:
    """The ids of a batch of texts."""
    flat, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for k in range(0, len(batch), TEXTS_AT_ONCE):
        ids, n = encoder.encode(batch[k : k + TEXTS_AT_ONCE].to_pylist())
        flat.append(ids)
        sizes.append(n)
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(flat))


def _decoded(batch: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The texts of a batch of id lists."""
    sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(pc.list_flatten(batch))), " ")


def encode(text: Column, model: WordBpe) -> Column:
    """Token ids of each whole text as `array<int>`; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        return (_encoded(batch, encoder) for batch in batches)

    return ids_of(text)


def decode(ids: Column, model: WordBpe) -> Column:
    """The text that a row's token ids stand for: its tokens, joined by spaces."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(model.tokens)
        return (_decoded(batch, tokens) for batch in batches)

    return text_of(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add `token_ids` and `decoded` to each row; a null text counts as empty.

    Columns of those names are replaced; all others stay. Both come from one
    pass, so a task needs one worker and the ids don't travel back to be decoded.
    """
    model = read_vocabulary(vocabulary)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = Encoder(model), pa.array(model.tokens)
        for batch in batches:
            ids = _encoded(batch, encoder)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, tokens)], ["token_ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "decoded")]
    return docs.select(*kept, both(F.col(text)).alias("_encoded")).select(*kept, "_encoded.token_ids", "_encoded.decoded")
