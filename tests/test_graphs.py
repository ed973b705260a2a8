import random

from brushwork.operators import clients, graphs


def _by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    draw = random.Random(6)
    edges = [(draw.randrange(600), draw.randrange(600)) for _ in range(320)]
    edges += [(700, 701 + k) for k in range(3000)]  # one node with very many edges
    edges += [(5000 + k, 5001 + k) for k in range(200)]  # a long chain
    edges += [(a, b) for a, b in edges[:50]] + [(b, a) for a, b in edges[:50]]
    want = _by_union_find([e for e in edges if e[0] != e[1]])
    got = graphs.connected(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want
    assert graphs.connected(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_clients_are_joined_by_their_estimates_only(spark):
    rows = [(1, "Ann Lee"), (1, " ann  lee "), (1, "A. Lee"), (2, "a. lee"), (2, "Lee, A"), (3, "Ann Leo"), (None, "Ann Leo"), (None, "Bo"), (4, None), (4, "  "), (5, "Zoé"), (6, "Zoé"), (6, "Z.")]
    draw = random.Random(2)
    rows += [(draw.randrange(100, 400), f"Name {draw.randrange(500)}") for _ in range(500)]
    out = clients.match_clients(spark.createDataFrame(rows, "document_id bigint, client_name string")).collect()
    key = {r: " ".join(r[1].replace("é", "é").lower().split()) for r in rows if r[1] and r[1].strip()}
    want = _by_union_find([(k, k) for k in key.values()] + [(key[a], key[b]) for a in key for b in key if a[0] == b[0] is not None])
    assert len(out) == len(want) and {r.client_key: r.client_id for r in out} == want
    assert {r.client_key: r.estimates for r in out} == {k: len({r[0] for r in key if key[r] == k and r[0]}) for k in want}
