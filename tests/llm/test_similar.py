import random

import numpy as np

from brushwork.llm import similar


def _grams(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()


def _by_hand(rows):
    """Classes and links from all pairs."""
    grams = {k: _grams(t) for k, t in rows}
    links = {a: [b for b in grams if b != a and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])] for a in grams}
    classes = {}
    for k in sorted(grams):
        waiting = [k] if k not in classes else []
        while waiting:
            one = waiting.pop()
            if one not in classes:
                classes[one] = k
                waiting += links[one]
    return {k: (classes[k], len(links[k])) for k in grams}


def test_matches_all_pairs(spark):
    draw = random.Random(7)
    words = [f"w{k}" for k in range(500)]
    rows = []
    for k in range(500):
        if rows and draw.random() < 0.7:
            text = draw.choice(rows[-40:])[1].split()
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = draw.choice(words)
        else:
            text = [draw.choice(words) for _ in range(draw.randint(60, 200))]
        rows.append((k, " ".join(text)))
    rows += [(1000 + k, "the same  Text of some words" if k % 2 else "The same text of some words") for k in range(40)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "two words"), (2004, "Two words"), (2005, "long text " * 50_000), (2006, "long text " * 60_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, digest string")
    out = {r.doc_id: (r.class_id, r.links) for r in similar.similar_documents(docs).collect()}
    assert out == _by_hand(rows)


def test_a_large_group_spans_several_blocks(spark):
    text = [f"w{k}" for k in range(100)]
    rows = [(k, " ".join([*text, f"own{k}"])) for k in range(similar.BLOCK + 200)]
    out = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links, r.text_links) for r in out} == {(0, len(rows) - 1, len(rows) - 1)}


def test_pruning_keeps_pairs_at_the_threshold():
    """Signatures that agree as often as similar texts' do stay in comparison nearly always."""
    draw, least = np.random.default_rng(8), similar.least_matches(0.8)
    one = draw.integers(0, 1 << 16, similar.VALUES).astype(np.uint16)

    def share(similarity):
        agree = draw.random((5000, similar.VALUES)) < similarity
        return len(similar.candidates(one, np.where(agree, one, one + np.uint16(1)), least)) / 5000

    assert share(0.8) >= 0.998 and share(0.4) < 0.01


def test_no_documents(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
