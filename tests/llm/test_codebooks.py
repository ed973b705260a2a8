import math

import numpy as np
import pytest

from brushwork.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string, vector string"


def _by_hand(vectors, parts, entries, rounds):
    """Assign and update with Python integers, comparing every part with every entry."""
    whole = [[math.floor(256 * x) for x in v] for _, v in sorted(vectors)]
    size = len(whole[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assigned():
        out = []
        for v in cut:
            far = [[sum((a - b) ** 2 for a, b in zip(v[p], e)) for e in books[p]] for p in range(parts)]
            out.append([(min(f), f.index(min(f))) for f in far])
        return out

    for _ in range(rounds):
        codes = assigned()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, c in zip(cut, codes) if c[p][1] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (bytes(c for _, c in code), sum(f for f, _ in code)) for (i, _), code in zip(sorted(vectors), assigned())}, books


@pytest.mark.parametrize(("n", "length", "parts", "entries", "spread"), [(400, 12, 4, 16, 0.3), (90, 8, 8, 64, 0.01), (10, 6, 3, 64, 1.0)])
def test_equals_codes_found_by_hand(spark, n, length, parts, entries, spread):
    draw = np.random.default_rng(n)
    vectors = [(k * 3, (draw.integers(0, 4, 1) / 4 + spread * draw.standard_normal(length)).astype(np.float32).tolist()) for k in range(n)]
    table = spark.createDataFrame([(i, v, 0, "", "", "") for i, v in vectors], SCHEMA).repartition(5)
    coded, books = codebooks.compress(table, parts, entries, rounds=2)
    want, want_books = _by_hand(vectors, parts, entries, 2)
    assert books.tolist() == want_books
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want


def test_rings_hold_every_entry_that_may_be_nearest():
    draw = np.random.default_rng(2)
    for _ in range(30):
        book, points = draw.integers(-4, 5, (20, 2)), draw.integers(-6, 7, (300, 2))
        want = codebooks.nearest_of_all(points, book)
        for home in (draw.integers(0, 20, 300), want[0]):
            got = codebooks.Balls(book).nearest(points, home)
            assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0], 1), (2, None, 1), (3, [], 1), (4, [nan, 1.0, 1.0], 1), (5, [1.0, None, 1.0], 1), (6, [inf, 1.0, 1.0], None), (7, [1.0], 2), (8, [1e30, 0.0, -1e30], None), (9, [0.0, 0.0, 0.0], None), (9, [0.0, 0.0, 0.0], None)]
    coded, books = codebooks.compress(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA), parts=2, entries=2, rounds=1)
    found = {r.vec_id: r for r in codebooks.label_errors(coded).collect()}
    assert sorted(found) == [1, 8, 9] and books.shape == (2, 2, 2)
    assert found[9].label_error == 2 * found[9].error + found[8].error and found[1].label_error == found[1].error


def test_no_vectors(spark):
    coded, books = codebooks.compress(spark.createDataFrame([], SCHEMA))
    assert codebooks.label_errors(coded).collect() == [] and books.size == 0
