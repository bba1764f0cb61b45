"""The conversation trie against one built node by node from plain dictionaries."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from pitlane.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    out = Counter()
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out[min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def trie(conversations) -> Counter:
    return Counter(map(tuple, prefix_trie.prefix_trie(conversations).collect()))


def chats(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats that often start alike; a third are copies of one long chat."""
    chance = random.Random(seed)
    long_chat = [("user", f"word {i} again") for i in range(30)]
    return {i: long_chat if i % 3 == 0 else [(chance.choice(["user", "assistant"]), " ".join(["hi"] * chance.randint(0, 2))) for _ in range(chance.randint(1, 6))] for i in range(n)}


@pytest.mark.parametrize("samples", [1, 16])
def test_trie_over_many_shards(spark, monkeypatch, samples):
    monkeypatch.setattr(prefix_trie, "SAMPLES", samples)
    plain = chats(1, 400)
    rows = [(c, i, role, text, "own") for c, turns in plain.items() for i, (role, text) in enumerate(turns)]
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows, TURNS).repartition(5))
    assert trie(lists) == plain_trie(plain)


def test_splitters_within_copies(spark):
    # Every conversation is the same, so only their ids can tell shards apart.
    lists = prefix_trie.turn_lists(spark.createDataFrame([(c, i, "user", f"turn {i}", None) for c in range(300) for i in range(3)], TURNS))
    assert trie(lists) == plain_trie({c: [("user", f"turn {i}") for i in range(3)] for c in range(300)})


def test_odd_turns(spark):
    rows = [(1, None, None, "first", ""), (1, 0, "user", None, ""), (1, 0, "user", None, ""), (2, 5, "", "first", ""), (3, 1, "a", "b:c", ""), (4, 1, "a:b", "c", "")]
    plain = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 3: [("a", "b:c")], 4: [("a:b", "c")]}
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows, TURNS))
    assert trie(lists) == plain_trie(plain)
    # A conversation without turns ends at the root.
    assert trie(lists.selectExpr("conv_id", "if(conv_id = 3, slice(turns, 1, 0), turns) turns")) == plain_trie(plain | {3: []})


def test_no_conversations(spark):
    assert not trie(prefix_trie.turn_lists(spark.createDataFrame([], TURNS)))
