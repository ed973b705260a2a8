import hashlib
import random
from collections import defaultdict

from brushwork.llm import exact_dedup


def test_index_follows_a_dict_through_insertions_and_deletions():
    draw, index, live = random.Random(1), exact_dedup.CuckooIndex(buckets=1), {}
    for k in range(20_000):
        digest = hashlib.sha256(str(draw.randrange(6000)).encode()).digest()
        if digest in live and draw.random() < 0.5:
            assert index.delete(digest) == live.pop(digest)
        elif digest not in live:
            live[digest] = [k]
            index.insert(digest, [k])
        assert index.find(digest) == live.get(digest)
    assert dict(index.items()) == live and index.live == len(live)
    assert index.delete(b"\0" * 32) is None


def _by_hand(rows):
    def plain(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")

    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[plain(text)]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id is not None and doc_id == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_a_grouping_by_hand(spark):
    draw = random.Random(2)
    rows = [(k, draw.choice(["Same", "sAME", "ÄB", "äb", "", None, " same", f"own {k}"])) for k in range(3000)]
    rows += [(5, "again"), (5, "again"), (None, "again"), (None, "nobody's"), (7, "long " * 50_000), (8, "LONG " * 50_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, digest string")
    assert sorted(map(tuple, exact_dedup.deduplicate(docs).collect()), key=str) == _by_hand(rows)


def test_withdrawn_texts_leave_the_index(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    gone = spark.createDataFrame([(hashlib.sha256(b"a").hexdigest(),), (hashlib.sha256(b"unknown").hexdigest(),), (None,)], "text_sha256 string")
    out = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs, gone).collect()}
    assert out == {1: (None, False), 2: (None, False), 3: (3, True)}


def test_no_documents(spark):
    assert exact_dedup.deduplicate(spark.createDataFrame([], "doc_id long, text string")).collect() == []
