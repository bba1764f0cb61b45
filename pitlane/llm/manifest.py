"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf, named by the SHA-256 digest of its values. The leaves of each branch (say, a
language) form a tree: every ``FAN_OUT`` consecutive nodes are hashed to the node above them until
one is left. The branches' roots form one more tree in the same way, and its root stands for the
whole dataset.

A row's proof is the chain of sibling digests up to the root. Neighbouring rows share most of it,
so proofs are made for whole parts of the leaves at once (an octopus multiproof): each part lists
the fewest nodes that its own leaves do not already determine, fetches them in one join, derives
the nodes in between itself and writes out the single proofs without asking again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.numbering import numbered
from pitlane.llm.tables import keep, settle

#: Nodes under a node, and levels of a tree that one task builds at a time.
FAN_OUT, LEVELS = 8, 4
DIGEST = 64
#: The tree over the branches. Branches are named "0" (no value) or "1" and their value.
TRUNK = ""


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text, a missing one as ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(v) for v in values]), 256)


def _hash(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def _above(size: int, levels: int = 1) -> int:
    """Nodes that so many levels higher stand over ``size`` nodes."""
    return -(-size // FAN_OUT ** levels)


def _build(table: pa.Table, levels: int) -> pa.Table:
    """The nodes above the given part of one level, up to ``levels`` higher or to the top of the tree."""
    table = table.sort_by("position")
    tree, level, size, part = (table.column(c)[0].as_py() for c in ("tree", "level", "size", "part"))
    digests = "".join(table.column("digest").to_pylist()).encode()
    nodes, at = [], part * FAN_OUT ** levels
    for up in range(1, levels + 1):
        digests = b"".join(_hash(digests[i:i + FAN_OUT * DIGEST]) for i in range(0, len(digests), FAN_OUT * DIGEST))
        at //= FAN_OUT
        nodes += [(tree, level + up, at + i, _above(size, up), digests[i * DIGEST:(i + 1) * DIGEST].decode()) for i in range(len(digests) // DIGEST)]
        if _above(size, up) == 1:
            break
    return pa.table(dict(zip(("tree", "level", "position", "size", "digest"), zip(*nodes, strict=True), strict=True)))


NODE = "tree string, level bigint, position bigint, size bigint, digest string"


def _part(levels: int) -> Column:
    """The part of a level that a node belongs to: the nodes under one node ``levels`` higher."""
    return F.floor(F.col("position") / FAN_OUT ** levels)


def grow(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``position``, ``size`` of the tree, ``digest``), leaves included.

    ``level`` counts from the leaves (0), ``size`` is the number of nodes on that level.
    """
    now = leaves.select("tree", F.lit(0).cast("bigint").alias("level"), "position", "size", "digest")
    nodes = now
    while True:
        open_trees = now.filter("size > 1").withColumn("part", _part(levels))
        built = keep(open_trees.groupBy("tree", "part").applyInArrow(lambda table: _build(table, levels), NODE), "tree-nodes")
        nodes = nodes.unionByName(built)
        # Trees of several parts go on from the highest nodes of each part.
        highest = built.agg(F.max("level")).first()[0]
        now = built.filter(F.col("level") == highest)
        if highest is None or now.filter("size > 1").isEmpty():
            return nodes


def _missing(known: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level the fewest nodes that must be fetched to reach the root from the ``known`` leaves."""
    level = 0
    while size > 1:
        runs = np.unique(known // FAN_OUT)
        members = (runs[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        yield level, np.setdiff1d(members[members < size], known)
        known, size, level = runs, _above(size), level + 1


def _wanted(table: pa.Table) -> pa.Table:
    """The coordinates that a part of the leaves has to fetch, from its own tree and from the trunk."""
    tree, part, size, branch, branches = (table.column(c)[0].as_py() for c in ("tree", "part", "size", "branch", "branches"))
    out = [(tree, part, name, level, int(i)) for name, known, n in ((tree, table.column("position").to_numpy(), size), (TRUNK, np.array([branch]), branches))
           for level, places in _missing(known, n) for i in places]
    columns = zip(*out, strict=True) if out else [[]] * 5
    types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["tree", "part", "of", "level", "position"])


def _surroundings(own: dict[int, bytes], fetched: dict[int, dict[int, bytes]], size: int) -> tuple[bytes, list[dict[int, tuple[bytes, bytes]]]]:
    """The root over the ``own`` leaves, and per level what stands before and after each own node in its run."""
    around, level = [], 0
    while size > 1:
        now, here, above = own | fetched.get(level, {}), {}, {}
        for run in {i // FAN_OUT for i in own}:
            members = range(run * FAN_OUT, min((run + 1) * FAN_OUT, size))
            text = b"".join(now[i] for i in members)
            above[run] = _hash(text)
            here |= {i: (text[:k * DIGEST], text[(k + 1) * DIGEST:]) for k, i in enumerate(members) if i in own}
        around.append(here)
        own, size, level = above, _above(size), level + 1
    return next(iter(own.values())), around


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Subroot, root, proof and the root that follows from what is claimed, for every leaf of a part."""
    if not leaves.num_rows:
        return leaves.select(["key", "leaf"]).append_column("subroot", pa.array([], pa.string())).append_column("root", pa.array([], pa.string())) \
            .append_column("proof", pa.array([], pa.string())).append_column("folded_root", pa.array([], pa.string()))
    tree, size, branch, branches = (leaves.column(c)[0].as_py() for c in ("tree", "size", "branch", "branches"))
    nodes: dict[str, dict[int, dict[int, bytes]]] = {tree: {}, TRUNK: {}}
    for of, level, position, digest in zip(*(fetched.column(c).to_pylist() for c in ("of", "level", "position", "digest")), strict=True):
        nodes[of].setdefault(level, {})[position] = digest.encode()
    positions = leaves.column("position").to_pylist()
    subroot, around = _surroundings(dict(zip(positions, (d.encode() for d in leaves.column("leaf").to_pylist()), strict=True)), nodes[tree], size)
    root, trunk = _surroundings({branch: subroot}, nodes[TRUNK], branches)
    proofs, folded = [], []
    for position, digest in zip(positions, leaves.column("claimed").to_pylist(), strict=True):
        digest, siblings = digest.encode(), []
        for levels, i in ((around, position), (trunk, branch)):
            for here in levels:
                before, after = here[i]
                siblings += [before, after]
                digest, i = _hash(before + digest + after), i // FAN_OUT
        proofs.append(b"".join(siblings).decode())
        folded.append(digest.decode())
    same = [pa.array([x.decode()] * len(positions)) for x in (subroot, root)]
    return pa.table([leaves.column("key"), leaves.column("leaf"), *same, pa.array(proofs), pa.array(folded)],
                    names=["key", "leaf", "subroot", "root", "proof", "folded_root"])


def prove(rows: DataFrame, leaf: Column, claimed: Column, branch: str = "lang", key: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``leaf``, ``subroot`` of its branch, ``root``, ``proof`` and ``folded_root``.

    The manifest is built over the digests ``leaf``. ``proof`` holds the sibling digests from the leaf
    to the root, 64 characters each; ``folded_root`` is the root that they give together with the digest
    ``claimed``, so it equals ``root`` exactly when the claim is true. Leaves are ordered by ``key``, then by digest, and
    branches by name, missing values first. A branch with one row is its own subroot, and repeated rows are leaves of their own.
    """
    marked = F.coalesce(F.concat(F.lit("1"), F.col(branch).cast("string")), F.lit("0"))
    digests = rows.select(marked.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), claimed.alias("claimed"))
    leaves = keep(numbered(digests, "tree", ["key", "leaf"]), "leaves")

    def manifest() -> DataFrame:
        grown = keep(grow(leaves.withColumnRenamed("leaf", "digest"), levels), "branch-nodes")
        subroots = grown.filter("size = 1").select("tree", "digest").withColumn("trunk", F.lit(TRUNK))
        ends = keep(numbered(subroots, "trunk", ["tree"]), "subroots")
        trunk = grow(ends.select(F.col("trunk").alias("tree"), "position", "size", "digest"), levels)
        # On the trunk's leaves stand the names of their branches.
        named = trunk.join(ends.select(F.lit(0).cast("bigint").alias("level"), "position", F.col("tree").alias("branch")), ["level", "position"], "left")
        return grown.withColumn("branch", F.lit(None).cast("string")).unionByName(named)

    nodes = settle("manifest", manifest)
    branches = nodes.filter(F.col("branch").isNotNull()).select(F.col("branch").alias("tree"), F.col("position").alias("branch"), F.col("size").alias("branches"))
    # Written first, so that the join knows its size: usually there are few branches, and one can hold most of the leaves.
    branches = keep(branches, "branches")
    parts = leaves.join(branches, "tree").withColumn("part", _part(levels))
    wanted = parts.select("tree", "part", "position", "size", "branch", "branches").groupBy("tree", "part") \
        .applyInArrow(_wanted, "tree string, part bigint, of string, level bigint, position bigint")
    fetched = keep(wanted.join(nodes.select(F.col("tree").alias("of"), "level", "position", "digest"), ["of", "level", "position"]), "fetched-nodes")
    kind = digests.schema["key"].dataType.simpleString()
    return parts.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")) \
        .applyInArrow(_prove, f"key {kind}, leaf string, subroot string, root string, proof string, folded_root string").withColumnRenamed("key", key)
