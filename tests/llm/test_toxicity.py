"""The insults here are made up for the tests."""

import random

from brushwork.llm import toxicity

PLAIN = "the garden has a green door and we paint it in spring with care for every wall".split()
OPEN, VEILED = ["idiot", "scum", "moron"], ["vermin", "leech", "nobody"]


def _rows(n, seed):
    draw = random.Random(seed)
    out = []
    for k in range(n):
        kind = draw.choice(["", "", "open", "veiled"])
        text = [draw.choice(PLAIN) for _ in range(draw.randint(5, 60))]
        if kind:
            for _ in range(1 + len(text) // 10):
                text.insert(draw.randrange(len(text)), draw.choice(OPEN if kind == "open" else VEILED))
        out.append((k, " ".join(text), int(kind == "open"), int(kind == "veiled"), int(kind != "")))
    return out


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, open int, veiled int, toxic int")


def test_held_out_accuracy(spark):
    known, unseen = _table(spark, _rows(900, 1)), _rows(600, 2)
    chain = toxicity.train(known.select("doc_id", "text"), known.drop("text"), ["open", "veiled", "toxic"])
    out = {r.doc_id: r for r in toxicity.classify(_table(spark, unseen), chain).collect()}
    right = sum(out[k].rejected == bool(toxic) for k, _, _, _, toxic in unseen)
    assert right >= 0.97 * len(unseen)
    assert sum((out[k].open > 0.5) == bool(label) for k, _, label, _, _ in unseen) >= 0.95 * len(unseen)
    # The last link uses what the earlier ones say.
    assert chain.links[2].earlier.shape == (2,) and (chain.links[2].earlier > 0).all()
    kept = {r.doc_id for r in toxicity.drop_toxic(_table(spark, unseen), chain).collect()}
    assert kept == {k for k, r in out.items() if not r.rejected}


def test_odd_rows(spark):
    known = _table(spark, _rows(300, 3) + [(None, "x", 1, 1, 1), (7000, None, 0, None, 0), (5, "idiot", 0, 0, 0)])
    chain = toxicity.train(known.select("doc_id", "text"), known.drop("text"), ["open", "veiled", "toxic"])
    docs = _table(spark, [(1, None, 0, 0, 0), (2, "", 0, 0, 0), (None, "scum " * 30, 0, 0, 0), (2, "garden " * 100_000, 0, 0, 0)])
    out = [(r.doc_id, r.rejected) for r in toxicity.classify(docs, chain).collect()]
    assert sorted(out, key=str) == [(1, False), (2, False), (2, False), (None, True)]


def test_without_labels_nothing_is_toxic(spark):
    docs = _table(spark, _rows(20, 4))
    chain = toxicity.train(docs, docs.drop("text").limit(0), ["open", "toxic"])
    assert toxicity.drop_toxic(docs, chain).count() == 20
    assert toxicity.classify(docs.limit(0), chain).collect() == []
