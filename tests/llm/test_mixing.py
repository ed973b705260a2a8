import random
import re
from collections import Counter

import pytest

from brushwork.llm import mixing


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Pour by weight, clamp what overflows, and pour the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}


def _rows():
    draw = random.Random(11)
    rows = [(k, draw.choice("aaaaaaaabbbc"), "w " * draw.choice([1, 5, 20, 80])) for k in range(4000)]
    rows += [(5000 + k, None, "null source\x0b\x1cone word") for k in range(50)]
    return rows + [(6000, "empty", ""), (6001, "empty", None), (6002, "tiny", "one"), (5, "a", "repeated id"), (5, "a", "repeated id"), (None, "b", "no id"), (6003, "a", "long " * 3000)]


def test_sources_meet_their_targets(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, size int, target string")
    out = mixing.mix(docs).collect()
    source = {k: s for k, s, _ in rows}
    sizes, taken = Counter(), Counter()
    for _, s, text in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _targets(sizes)
    assert len(out) == len(rows)
    for r in out:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        assert r.taken == r.copies * r.size and r.copies <= 3
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 80, s
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))


def test_no_documents_and_no_words(spark):
    schema = "doc_id long, source string, text string"
    assert mixing.mix(spark.createDataFrame([], schema)).collect() == []
    out = mixing.mix(spark.createDataFrame([(1, "a", None), (2, None, "")], schema)).collect()
    assert {(r.doc_id, r.size, r.target, r.taken) for r in out} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}


def test_empty_documents_are_not_repeated_beyond_the_cap(spark):
    rows = [(1, "big", "w " * 900), (2, "tiny", "one"), (3, "tiny", ""), (4, "tiny", None)]
    copies = {r.doc_id: r.copies for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert copies[2] == 3 and max(copies.values()) == 3
