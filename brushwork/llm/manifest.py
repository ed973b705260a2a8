"""A dataset manifest as a hash tree, and proofs that a document belongs to it.

Every document is a leaf. Leaves of one group, in order, are hashed in runs of
eight until one node is left, the group's subroot; subroots are hashed to the
root in the same way. A run's parent keeps a copy of the hash state before each
of its children, so that a changed child is folded in by resuming that state
with the new child and the siblings to its right only.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brushwork.session import stored

#: Children of a node, and the levels of a tree that one task hashes at once.
FANOUT, LEVELS = 8, 4
SPAN = FANOUT**LEVELS
STEPS = "array<struct<left: string, right: string>>"
STEP_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each with its size in bytes, or a dash for null, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(size: int) -> int:
    """How many times nodes are hashed in runs until one is left."""
    height = 0
    while size > 1:
        size, height = -(-size // FANOUT), height + 1
    return height


class Subtree:
    """The levels above consecutive nodes, with the hash states before each child."""

    def __init__(self, nodes: list[str], height: int):
        self.levels = []
        for _ in range(height):
            runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
            nodes, states = [], []
            for run in runs:
                state, before = hashlib.sha256(), []
                for child in run:
                    before.append(state.copy())
                    state.update(child.encode())
                nodes.append(state.hexdigest())
                states.append(before)
            self.levels.append((runs, states))
        self.top = nodes[0]

    def steps(self, place: int) -> list[tuple]:
        """From a node upwards: the state before it, and its siblings to the left and right."""
        out = []
        for runs, states in self.levels:
            place, slot = divmod(place, FANOUT)
            run = runs[place]
            out.append((states[place][slot], "".join(run[:slot]), "".join(run[slot + 1 :])))
        return out


def fold(node: str, steps: list[tuple]) -> str:
    """The top that results from a node, resuming each parent's state before it."""
    for before, _, right in steps:
        state = before.copy()
        state.update((node + right).encode())
        node = state.hexdigest()
    return node


def _subtree(nodes: pa.Table) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("place")
    return nodes, Subtree(nodes["node"].to_pylist(), min(LEVELS, _height(nodes["size"][0].as_py())))


def _top(nodes: pa.Table) -> pa.Table:
    """The node above all nodes of one span."""
    nodes, tree = _subtree(nodes)
    size = -(-nodes["size"][0].as_py() // SPAN)
    return pa.table({"tree": nodes["tree"][:1], "place": [nodes["place"][0].as_py() // SPAN], "size": [size], "node": [tree.top]})


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings on the way from each node of a span to the top of its tree."""
    nodes, tree = _subtree(nodes)
    rest = above["steps"][0].as_py()
    steps = [[{"left": a, "right": b} for _, a, b in tree.steps(k)] + rest for k in range(len(nodes))]
    top = [above["top"][0].as_py()] * len(nodes)
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "steps": pa.array(steps, STEP_TYPE), "top": top})


def _folded(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf of a span with its proof, and the root that its claimed digest leads to."""
    nodes, tree = _subtree(nodes)
    rest = [(hashlib.sha256(s["left"].encode()), s["left"], s["right"]) for s in above["steps"][0].as_py()]
    proofs, roots = [], []
    for k, claimed in enumerate(nodes["claimed"].to_pylist()):
        steps = tree.steps(k) + rest
        proofs.append(hashlib.sha256("".join(a + b for _, a, b in steps).encode()).hexdigest())
        roots.append(fold(claimed, steps))
    subroot, root = ([above[c][0].as_py()] * len(nodes) for c in ("subroot", "root"))
    return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["node"], "subroot": subroot, "root": root, "proof_sha256": proofs, "folded_root": roots})


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree from 0 in `order`, and add the tree's size; no task sees a whole tree."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-order").withColumn("task", F.shiftright("at", 33))
    counts = ranged.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    counts = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(counts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _spans(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {SPAN}"))


def _tops(nodes: DataFrame) -> DataFrame:
    tops = _spans(nodes.select("tree", "place", "size", "node")).applyInArrow(_top, "tree string, place long, size long, node string")
    return stored(tops, "manifest-nodes")


def _ways_up(nodes: DataFrame) -> DataFrame:
    """For each node, the siblings on its way to the top of its tree, and that top."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", F.array().cast(STEPS).alias("steps"), F.col("node").alias("top"))
    above = _ways_up(_tops(nodes)).groupBy("tree", "place")
    return stored(_spans(nodes).cogroup(above).applyInArrow(_paths, f"tree string, place long, steps {STEPS}, top string"), "manifest-paths")


def verify(claims: DataFrame) -> DataFrame:
    """Build the manifest of all documents, and check what each of them claims to be.

    `claims` has doc_id, lang, leaf (the digest of the document that the
    manifest holds) and claimed (the digest of the copy to be checked). Trees
    are built per lang, a null one being first, in the order of doc_id; rows
    without an id come first, and rows of equal ids in the order of their leaves.
    Returns doc_id, leaf, subroot, root, proof_sha256 (the siblings on the way
    to the root), folded_root (the root that the claimed digest leads to) and
    verified. No documents give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = claims.select("doc_id", tree.alias("tree"), F.col("leaf").alias("node"), "claimed")
    leaves = _placed(stored(leaves, "manifest-leaves"), "doc_id", "node", "claimed")
    inner = _ways_up(_tops(leaves))

    groups = inner.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node"))
    groups = stored(_placed(groups, "name"), "manifest-groups")
    outer = groups.join(_ways_up(groups.drop("name")), ["tree", "place"]).select(F.col("name").alias("tree"), F.col("steps").alias("rest"), F.col("top").alias("root"))
    ways = inner.join(outer, "tree").select("tree", "place", F.concat("steps", "rest").alias("steps"), F.col("top").alias("subroot"), "root")

    types = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = _spans(leaves).cogroup(ways.groupBy("tree", "place")).applyInArrow(_folded, types)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
