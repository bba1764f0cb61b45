"""The trie of conversations that start alike, built from range-partitioned sorted shards.

A node stands for a sequence of turns and covers every conversation that starts with it. Sorted by
their turns, the conversations of a node lie side by side, so a shard of the sorted order can finish
each node that lies inside it, holding only the path to the current conversation. A node spans
several shards only if the path of a splitter between them runs through it. These nodes form the
skeleton, a small trie that every task knows: shards send partial counts for them, which are added
up. Copies of one conversation are told apart by their ids, so a conversation that a third of all
rows repeat is spread over as many shards as any others.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import WORD_BREAKS, keep, settle

#: Bytes that name a turn.
NAME = 16
#: Turns on all splitter paths together, the limit of what is sent to every task (2 MB).
SKELETON_TURNS = 1 << 17
#: Sampled conversations for each shard.
SAMPLES = 16
#: Conversation ids in one piece of a long list.
PIECE = 1 << 16

NODE = "node bigint, parent bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, " \
       "saved_tokens bigint, words bigint, ends_sha256 string, piece bigint, ends string"


def turn_lists(turns: DataFrame, conv: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation its ``turns`` in order, each with its ``name`` (a digest of role and text) and number of ``words``.

    A missing role or text counts as empty. A missing turn number comes first; turns with equal
    numbers are ordered by role and name.
    """
    said_by, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    name = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(said_by).cast("string"), F.lit(":"), said_by, said), 256)), 1, NAME)
    turn = F.struct(F.col(order).alias("at"), said_by.alias("role"), name.alias("name"), F.regexp_count(said, F.lit(f"[^{WORD_BREAKS}]+")).alias("words"))
    return turns.select(F.col(conv).alias("conv_id"), turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["name"], t["words"])).alias("turns"))


class Skeleton:
    """The splitters of the sorted order, and the trie of their paths."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        # In depth-first order, so the nodes under a node follow it directly.
        paths = sorted({b""} | {path[:end] for path, _ in splitters for end in range(NAME, len(path) + 1, NAME)})
        self.numbers = {path: i for i, path in enumerate(paths)}
        self.parents = np.array([self.numbers[p[:-NAME]] if p else -1 for p in paths])

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Places that cut the sorted conversations into shards of about equal size, from a bounded sample.

    A splitter is the shortest path that tells two neighbours of the sample apart. One longer than its
    share of the skeleton is left out, which joins two shards.
    """
    spark = paths.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    longest = max(1, SKELETON_TURNS // shards) * NAME
    share = min(1.0, shards * SAMPLES / max(1, paths.count()))
    chosen = paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = sorted((bytes(r.head), r.conv_id, r.whole) for r in chosen.select(F.substring("path", 1, longest).alias("head"), "conv_id", (F.octet_length("path") <= longest).alias("whole")).collect())
    out = []
    for i in range(SAMPLES, len(sample), SAMPLES):
        (before, *_), (path, conv_id, whole) = sample[i - 1], sample[i]
        if before == path:
            if whole:
                out.append((path, conv_id))
            continue
        same = next(k for k in range(0, len(path), NAME) if before[k:k + NAME] != path[k:k + NAME])
        out.append((path[:same + NAME], -(1 << 63)))
    return sorted(set(out))


@dataclass
class _Open:
    """A node whose conversations are being read."""

    number: int
    words: int
    least: int
    count: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    #: Finished child nodes, which wait for the least id of this one.
    below: list[list] = field(default_factory=list)


class _Shard:
    """Reads the sorted conversations of a shard and finishes its nodes."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self.numbers, self.shard, self.path, self.stack, self.rows, self.piece = skeleton.numbers, shard, b"", [], [], 0

    def _text(self, node: _Open) -> str:
        text, node.ends = ",".join(map(str, node.ends)), []
        return text

    def _flush(self, node: _Open) -> None:
        """Hand on the ids gathered so far: to the node's digest, or for a skeleton node as a piece of text."""
        if node.number < 0:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update(self._text(node).encode() + b",")
        else:
            self.rows.append([node.number] + [None] * 10 + [(self.shard << 32) + self.piece, self._text(node)])
            self.piece += 1

    def close(self, depth: int) -> None:
        """Finish the open nodes deeper than ``depth``."""
        while len(self.stack) > depth + 1 or depth < 0 and self.stack:
            node, at = self.stack.pop(), len(self.stack)
            inner = node.number < 0
            if inner:
                node.leaves = node.leaves or 1
                node.saved += (node.count - 1) * node.words
                digest = node.digest or hashlib.sha256()
                digest.update(self._text(node).encode())
                ends = digest.hexdigest()
            elif node.ends:
                self._flush(node)
            for row in node.below:
                row[4] = node.least
            self.rows += node.below
            row = [None if inner else node.number, None, node.least, at, None, node.count, node.children, node.leaves, node.saved, node.words, ends if inner else None, None, None]
            if not self.stack:
                self.rows.append(row)
                continue
            above = self.stack[-1]
            if not inner:
                self.rows.append(row)
            else:
                above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
                if above.number < 0:
                    above.below.append(row)
                else:
                    row[1] = above.number
                    self.rows.append(row)

    def read(self, path: bytes, words: list[int], conv_id: int) -> None:
        """Take the next conversation in sorted order."""
        if not self.stack:
            self.stack.append(_Open(0, 0, conv_id))
        same = 0
        while same < min(len(path), len(self.path)) and path[same:same + NAME] == self.path[same:same + NAME]:
            same += NAME
        self.close(same // NAME)
        for end in range(same + NAME, len(path) + 1, NAME):
            number = self.numbers.get(path[:end], -1) if self.stack[-1].number >= 0 else -1
            self.stack.append(_Open(number, words[end // NAME - 1], conv_id))
        for node in self.stack:
            node.count += 1
            node.least = min(node.least, conv_id)
        self.path, last = path, self.stack[-1]
        if len(last.ends) == PIECE:
            self._flush(last)
        last.ends.append(conv_id)

    def take(self) -> list[list]:
        rows, self.rows = self.rows, []
        return rows


def _sent(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


_SCHEMA = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in NODE.split(", ")])


def _finish_shards(skeleton: Skeleton, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        for shard, path, words, conv_id in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "words", "conv_id")), strict=True):
            if now is None or now.shard != shard:
                if now:
                    now.close(-1)
                    yield _sent(now.take(), _SCHEMA)
                now = _Shard(skeleton, shard)
            now.read(path, words, conv_id)
            if len(now.rows) > PIECE:
                yield _sent(now.take(), _SCHEMA)
    if now:
        now.close(-1)
        yield _sent(now.take(), _SCHEMA)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the joined pieces of every node, read in order."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    for batch in batches:
        for number, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if number != node:
                if digest:
                    yield done()
                node, digest = number, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
    if digest:
        yield done()


def _reduced(skeleton: Skeleton, partial: DataFrame) -> pd.DataFrame:
    """The skeleton's nodes with whole counts; their number is bounded by ``SKELETON_TURNS``."""
    total = partial.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
                                        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = total.toPandas().astype("int64").sort_values("node").reset_index(drop=True)
    if nodes.empty:
        return nodes.assign(parent_conv_id=None)
    place = np.full(len(skeleton.parents), -1)
    place[nodes["node"]] = np.arange(len(nodes))
    parent = np.where(nodes["node"] > 0, place[skeleton.parents[nodes["node"]]], -1)
    columns = {c: nodes[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens")}
    columns["saved_tokens"] += (nodes["n_convs"].to_numpy() - 1) * nodes["words"].to_numpy()
    np.add.at(columns["n_children"], parent[1:], 1)
    # A node's number is greater than its parent's: from the last to the first, each is complete when it is added to the one above.
    for i in range(len(nodes) - 1, -1, -1):
        if not columns["n_children"][i]:
            columns["n_leaves"][i] = 1
        if i:
            columns["n_leaves"][parent[i]] += columns["n_leaves"][i]
            columns["saved_tokens"][parent[i]] += columns["saved_tokens"][i]
    above = nodes["conv_id"].to_numpy()[parent]
    return nodes.assign(**columns, parent_conv_id=pd.array([None, *above[1:]], dtype="Int64"))


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every node of the trie over ``conversations`` (``conv_id``, each once, and ``turns`` as ``turn_lists`` makes them).

    A node is given by ``conv_id``, the least id of a conversation that starts with it, and its ``depth`` in
    turns; the root has depth 0. ``parent_conv_id`` names the node above in the same way. ``n_convs`` counts the
    conversations, ``n_children`` the nodes directly below and ``n_leaves`` those without any in the
    subtree. ``saved_tokens`` are the words that need not be processed again when every node of the subtree is
    processed once. ``ends_sha256`` is the digest of the ids of the conversations that end at the node, ascending
    and joined by commas. No conversations make no nodes; one without turns ends at the root. The names of
    a single conversation's turns have to fit into a task, its texts do not.
    """
    spark = conversations.sparkSession
    paths = keep(conversations.select("conv_id", F.coalesce(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), ""), F.lit("")).alias("hex"), F.col("turns.words").alias("words"))
                 .select("conv_id", F.unhex("hex").alias("path"), "words"), "conversation-paths")
    skeleton = Skeleton(_splitters(paths))
    shared = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([shared.value.shard(p, c) for p, c in zip(path, conv_id, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _finish_shards(shared.value, batches)

    dealt = paths.withColumn("shard", shard("path", "conv_id")).repartitionById(len(skeleton.splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
    nodes = keep(dealt.select("shard", "path", "words", "conv_id").mapInArrow(run, NODE), "trie-nodes")

    whole = _reduced(skeleton, nodes.filter("node is not null and piece is null"))
    pieces = nodes.filter("piece is not null").repartition("node").sortWithinPartitions("node", "piece").select("node", "ends")
    ends = pieces.mapInArrow(_digests, "node bigint, ends_sha256 string")
    table = spark.createDataFrame(whole.astype(object).where(whole.notna(), None).values.tolist(), ", ".join(f"{c} bigint" for c in whole.columns)) if len(whole) else \
        spark.createDataFrame([], ", ".join(f"{c} bigint" for c in whole.columns))
    top = table.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    inner = nodes.filter("node is null")
    parents = table.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = inner.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return top.select(*COLUMNS).unionByName(inner.select(*COLUMNS))
