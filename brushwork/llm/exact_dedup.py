"""Exact deduplication through a cuckoo-filter index of the live text digests."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brushwork.session import stored

#: Copies of one text are counted in so many parts before the parts meet.
PARTS = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class CuckooIndex:
    """Live digests behind a cuckoo filter.

    The filter holds a 16-bit fingerprint of each live digest in one of two
    buckets. A hit is verified against the full digests of the home bucket,
    so a false positive never merges two texts. When an insertion finds no
    room, filter and buckets double and are filled anew from the stored keys.
    """

    SLOTS, KICKS = 4, 128

    def __init__(self, buckets: int = 256):
        self.live = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.slots = array("H", bytes(2 * self.SLOTS * buckets))
        self.content: list[dict[bytes, list]] = [{} for _ in range(buckets)]

    def _print(self, digest: bytes) -> tuple[int, int]:
        """A digest's fingerprint (never 0, which marks a free slot) and home bucket."""
        return int.from_bytes(digest[8:10], "big") or 1, int.from_bytes(digest[:8], "big") & self.mask

    def _other(self, mark: int, bucket: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, mark: int, bucket: int) -> int:
        """The slot of `bucket` that holds `mark`, or -1."""
        begin = bucket * self.SLOTS
        for k in range(begin, begin + self.SLOTS):
            if self.slots[k] == mark:
                return k
        return -1

    def find(self, digest: bytes) -> list | None:
        """What was stored with a live digest, or None."""
        mark, home = self._print(digest)
        if self._slot(mark, home) < 0 and self._slot(mark, self._other(mark, home)) < 0:
            return None
        return self.content[home].get(digest)

    def insert(self, digest: bytes, record: list) -> None:
        """Add a digest that is not live yet."""
        mark, home = self._print(digest)
        self.content[home][digest] = record
        self.live += 1
        if not self._place(mark, home):
            self._grow()

    def _place(self, mark: int, bucket: int) -> bool:
        for k in range(self.KICKS):
            for b in (bucket, self._other(mark, bucket)):
                if (free := self._slot(0, b)) >= 0:
                    self.slots[free] = mark
                    return True
            out = bucket * self.SLOTS + k % self.SLOTS
            self.slots[out], mark = mark, self.slots[out]
            bucket = self._other(mark, bucket)
        return False

    def _grow(self) -> None:
        kept = [pair for bucket in self.content for pair in bucket.items()]
        size = 2 * (self.mask + 1)
        while True:
            self._clear(size)
            for digest, record in kept:
                mark, home = self._print(digest)
                self.content[home][digest] = record
                if not self._place(mark, home):
                    break
            else:
                return
            size *= 2

    def delete(self, digest: bytes) -> list | None:
        """Remove a live digest and return what was stored with it."""
        if self.find(digest) is None:
            return None
        mark, home = self._print(digest)
        slot = self._slot(mark, home)
        self.slots[slot if slot >= 0 else self._slot(mark, self._other(mark, home))] = 0
        self.live -= 1
        return self.content[home].pop(digest)

    def items(self) -> Iterator[tuple[bytes, list]]:
        return (pair for bucket in self.content for pair in bucket.items())


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the counted parts of each text; a part without an id list withdraws its text."""
    index, withdrawn = CuckooIndex(), []
    for batch in batches:
        for digest, part, keep, size in zip(*(c.to_pylist() for c in batch.columns)):
            if part is None:
                withdrawn.append(digest)
            elif (record := index.find(digest)) is None:
                index.insert(digest, [keep, size, [part]])
            else:
                record[0] = max((k for k in (record[0], keep) if k is not None), default=None)
                record[1] += size
                record[2].append(part)
    gone = [(d, [None, r[1], r[2]]) for d in withdrawn if (r := index.delete(d))]
    rows = [*gone, *index.items()]
    for k in range(0, len(rows), 10_000):
        digests, records = zip(*rows[k : k + 10_000])
        keeps, sizes, parts = zip(*records)
        yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(keeps, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parts, pa.list_(pa.int32()))], ["digest", "keep_id", "group_size", "parts"])


def deduplicate(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Decide for every document whether it stays, the one with the largest id of each text.

    Texts are equal when identical after lower-casing A to Z; a null text
    counts as empty. Returns doc_id, keep_id, group_size, kept and
    text_sha256, one row per input row; other columns are not read. Rows that
    repeat both id and text share one fate, and a row without an id never
    stays. Texts whose digests are in `withdrawn.text_sha256` leave the
    index: none of their documents stays, and their keep_id is null.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    digests = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "text-digests",
    )
    parts = digests.groupBy("digest", "part").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    if withdrawn is not None:
        gone = withdrawn.select(F.unhex("text_sha256").alias("digest")).where("digest IS NOT NULL").distinct()
        parts = parts.unionByName(gone, allowMissingColumns=True)
    texts = parts.repartition("digest").mapInArrow(_index, "digest binary, keep_id long, group_size long, parts array<int>")
    # Joined by part too, so that the copies of one text come back in many tasks.
    decided = texts.select("digest", "keep_id", "group_size", F.explode("parts").alias("part"))
    return digests.join(decided, ["digest", "part"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
