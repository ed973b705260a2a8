import numpy as np

from brushwork.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def _table(spark, vectors):
    return spark.createDataFrame([(k, v, 0, "") for k, v in vectors], SCHEMA)


def _found(table, query_ids, k=5):
    out = {}
    for r in sorted(nearest_neighbours(table, table.where(table.vec_id.isin(query_ids)), k).collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_against_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 32))
    vectors = (centres[draw.integers(0, 40, 4000)] + 0.6 * draw.standard_normal((4000, 32))).astype(np.float32)
    queries = list(range(0, 4000, 50))
    found = _found(_table(spark, enumerate(vectors.tolist())), queries)
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    hits = 0
    for q in queries:
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.argsort(-cosine, kind="stable")[:5]
        hits += len({int(b) for b in best} & {i for i, _ in found[q]})
        assert len(found[q]) == 5
        assert all(abs(s - cosine[i]) < 1e-12 for i, s in found[q])
    assert hits >= 0.9 * 5 * len(queries)


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (4, [2.0, 0.0]), (3, [1.0, 0.0]), (9, [0.0, 1.0]), (5, None), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [1.0, inf]), (10, [None, 1.0]), (None, [1.0, 1.0]), (11, [])]
    found = _found(_table(spark, vectors), [0, 5, 6, 7])
    assert found == {0: [(3, 1.0), (4, 1.0), (9, 0.0)]}


def test_many_equal_vectors(spark):
    found = _found(_table(spark, [(k, [1.0, 2.0]) for k in range(3000)]), [0, 50], k=3)
    assert [i for i, _ in found[0]] == [1, 2, 3] and [i for i, _ in found[50]] == [0, 1, 2]


def test_no_vectors(spark):
    assert _found(_table(spark, []), [0]) == {}
