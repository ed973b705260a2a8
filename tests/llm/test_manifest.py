import hashlib
import random

import pytest

from brushwork.llm import manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, lang string, leaf string, claimed string, place string, size string"


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain(nodes, changed=None):
    """Hash nodes in runs of eight to one, and the same with one node replaced; also the replaced node's siblings."""
    at, new = changed
    copy, siblings = [*nodes[:at], new, *nodes[at + 1 :]], []
    while len(nodes) > 1:
        run = at - at % 8
        siblings += nodes[run:at] + nodes[at + 1 : run + 8]
        nodes, copy = ([_hash(x[k : k + 8]) for k in range(0, len(x), 8)] for x in (nodes, copy))
        at //= 8
    return nodes[0], copy[0], siblings


def _claims(sizes):
    draw = random.Random(5)
    rows = []
    for lang, size in sizes.items():
        for k in range(size):
            leaf = _hash([str(lang), str(k)])
            rows.append((len(rows) * 3 + 1, lang, leaf, _hash(["other", leaf]) if draw.random() < 0.3 else leaf, "x", "y"))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"en": 700, None: 9, "de": 65, "": 1}, {"fr": 1}, {None: 2}, {"en": 5000, "es": 4097}])
def test_equals_trees_built_by_hand(spark, sizes):
    rows = _claims(sizes)
    found = {r.doc_id: r for r in manifest.verify(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {x: sorted((r for r in rows if r[1] == x), key=lambda r: r[0]) for x in langs}
    subroots = [_plain([r[2] for r in leaves[x]], (0, leaves[x][0][2]))[0] for x in langs]
    for n, lang in enumerate(langs):
        nodes = [r[2] for r in leaves[lang]]
        for k in range(0, len(nodes), max(1, len(nodes) // 40)):
            doc_id, _, leaf, claimed, *_ = leaves[lang][k]
            subroot, folded, inside = _plain(nodes, (k, claimed))
            root, folded, outside = _plain(subroots, (n, folded))
            got = found[doc_id]
            assert (got.leaf, got.subroot, got.root, got.folded_root) == (leaf, subroot, root, folded)
            assert got.proof_sha256 == _hash(inside + outside) and got.verified == (claimed == leaf)


def test_leaves_tell_nulls_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "abc"), ("", "abc"), ("é", None)]
    table = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in table.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(got)) == len(rows) and got[2] == _hash(["-3:abc"]) and got[5] == _hash(["2:é-"])


def test_odd_claims(spark):
    assert manifest.verify(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "en", "a", "a", "", ""), (1, "en", "b", "b", "", ""), (1, "en", "b", "b", "", "")]
    found = manifest.verify(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 3 and {r.root for r in found} == {_hash("abb")} and all(r.verified for r in found)
