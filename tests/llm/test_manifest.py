"""The manifest and its proofs against a plain Merkle tree."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitlane.llm import manifest
from tests.llm.rows import no_documents, odd_documents

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [row[c] for c in COLUMNS[:4]] + [text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_over(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def walk(levels, i, claimed):
    """The siblings of node ``i`` up to the root, and the root that follows from ``claimed``."""
    siblings = []
    for nodes in levels[:-1]:
        run, k = nodes[i // 8 * 8:i // 8 * 8 + 8], i % 8
        siblings += run[:k] + run[k + 1:]
        claimed, i = digest("".join(run[:k] + [claimed] + run[k + 1:])), i // 8
    return siblings, claimed


def plain_proofs(rows, claim) -> Counter:
    branches = defaultdict(list)
    for row in rows:
        branches[row.lang is not None, (row.lang or "").encode()].append((row.doc_id is not None, row.doc_id or 0, leaf_of(row, row.text), leaf_of(row, claim(row.text)), row.doc_id))
    trees = [(levels_over([r[2] for r in sorted(leaves, key=lambda r: r[:3])]), sorted(leaves, key=lambda r: r[:3])) for _, leaves in sorted(branches.items())]
    trunk = levels_over([levels[-1][0] for levels, _ in trees])
    out = Counter()
    for b, (levels, leaves) in enumerate(trees):
        for i, (*_, leaf, claimed, key) in enumerate(leaves):
            lower, folded = walk(levels, i, claimed)
            upper, folded = walk(trunk, b, folded)
            out[key, leaf, levels[-1][0], trunk[-1][0], "".join(lower + upper), folded] += 1
    return out


def proofs(docs, **settings) -> Counter:
    leaf = manifest.leaf_digest(*map(F.col, COLUMNS))
    claimed = manifest.leaf_digest(*map(F.col, COLUMNS[:4]), F.translate("text", "ab", "xy"))
    return Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded_root) for r in manifest.prove(docs, leaf, claimed, **settings).collect())


def claim(text):
    return text and text.replace("a", "x").replace("b", "y")


def test_proofs_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert proofs(docs) == plain_proofs(docs.collect(), claim)


@pytest.mark.parametrize("levels", [1, 2])
def test_trees_of_several_parts(spark, levels):
    rows = [(i, f"text {i}" * (i % 3), f"l{i % 11}" if i % 7 == 0 else "main" if i % 3 else None, None, i) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert proofs(docs, levels=levels) == plain_proofs(docs.collect(), claim)


def test_no_documents(spark):
    assert not proofs(no_documents(spark))
