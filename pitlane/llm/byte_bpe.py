"""Byte-level BPE encoding and decoding with a published rank file.

A text is cut into pieces by the split pattern, and each piece is merged on its own: the adjacent
pair of tokens with the lowest rank joins first, the leftmost one among equals. A segment tree
over the byte positions holds the minimum of (rank, position), so the next merge is read at the
root and a merge updates three leaves. The trees of many new pieces of one width are the rows of a
matrix and advance together, while few or long pieces are merged one by one; pieces seen before come
from a bounded cache of the worker process.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.tables import read_corpus

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces a worker process remembers; when full, the cache starts anew.
CACHED_PIECES = 1_000_000
#: Byte positions that the trees advancing together may hold.
TREE_CELLS = 1 << 16
#: With fewer trees, a step over all of them costs more than merging each piece on its own.
LEAST_TREES = 32
#: Texts turned into one output batch.
ROWS_PER_BATCH = 256
NO_PAIR = np.int64(1) << 62


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairEncoder:
    """Encodes and decodes with one vocabulary. Ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.pieces_of = regex.compile(pattern).findall
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every way to make a token from two others, as a sorted key array for vectorised lookups.
        pairs = [((self.rank[t[:k]] << 32) | self.rank[t[k:]], i) for i, t in enumerate(tokens) for k in range(1, len(t))
                 if t[:k] in self.rank and t[k:] in self.rank]
        pairs.sort()
        self.pair_keys = np.array([key for key, _ in pairs], dtype=np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs], dtype=np.int64)
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        pieces = self.pieces_of(text)
        self.learn([pieces])
        return b"".join(map(self.cache.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL counts as empty."""
        split = [self.pieces_of(text) if text else [] for text in texts]
        self.learn(split)
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]

    def learn(self, split: list[list[str]]) -> None:
        """Put every piece into the cache."""
        wanted = set().union(*split)
        new = wanted.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = wanted
        # Pieces whose trees have the same width share a matrix, so short ones don't pay for long ones.
        by_width: dict[int, list[str]] = defaultdict(list)
        for piece in new:
            data = piece.encode()
            if (whole := self.rank.get(data)) is None:
                by_width[(len(data) - 1).bit_length()].append(piece)
            else:
                self.cache[piece] = whole.to_bytes(4, "little")
        for bits, pieces in by_width.items():
            rows = max(1, TREE_CELLS >> bits)
            for start in range(0, len(pieces), rows):
                group = pieces[start:start + rows]
                data = [piece.encode() for piece in group]
                merged = self._merge(data) if len(group) >= LEAST_TREES else map(self._merge_alone, data)
                self.cache.update(zip(group, merged, strict=True))

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens make; ``NO_PAIR`` where there is none."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def _merge_alone(self, piece: bytes) -> bytes:
        """The packed ids of one piece. A climb through its tree ends where the minimum stays the same."""
        n = len(piece)
        width = 1 << max(1, (n - 1).bit_length())
        tokens, rank_of = self.tokens, self.rank.get
        start = self.of_byte[np.frombuffer(piece, dtype=np.uint8)]
        none = int(NO_PAIR)
        leaves = np.full(2 * width, NO_PAIR, dtype=np.int64)
        ranks = self._pair_rank(start[:-1], start[1:])
        leaves[width:width + n - 1] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + np.arange(n - 1))
        level = width
        while level > 1:
            leaves[level // 2:level] = np.minimum(leaves[level:2 * level:2], leaves[level + 1:2 * level:2])
            level //= 2
        tree, token = leaves.tolist(), start.tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def put(at: int, rank: int | None) -> None:
            node = width + at
            tree[node] = none if rank is None else rank * width + at
            while node > 1:
                low, other = tree[node], tree[node ^ 1]
                node >>= 1
                if other < low:
                    low = other
                if tree[node] == low:
                    return
                tree[node] = low

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            following = after[at] = after[gone]
            token[at], token[gone] = rank, -1
            put(gone, None)
            if following < n:
                before[following] = at
                put(at, rank_of(tokens[rank] + tokens[token[following]]))
            else:
                put(at, None)
            if (left := before[at]) >= 0:
                put(left, rank_of(tokens[token[left]] + tokens[rank]))
        return np.array([t for t in token if t >= 0], dtype="<u4").tobytes()

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece, all pieces advancing by one merge at a time."""
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        width = 1 << max(1, int(lengths.max() - 1).bit_length())
        column = np.arange(width)
        inside = column < lengths[:, None]
        token = np.zeros((n, width), dtype=np.int64)
        token[inside] = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.broadcast_to(column + 1, (n, width)).copy()
        before = np.broadcast_to(column - 1, (n, width)).copy()

        # tree[:, 1] is the root and tree[:, width + i] the leaf of the pair that starts at byte i.
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int64)
        rows, at = np.nonzero(inside[:, 1:])
        rank = self._pair_rank(token[rows, at], token[rows, at + 1])
        tree[rows, width + at] = np.where(rank == NO_PAIR, NO_PAIR, rank * width + at)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(row: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
            node = width + at
            tree[row, node] = np.where(rank == NO_PAIR, NO_PAIR, rank * width + at)
            for _ in range(width.bit_length() - 1):
                node = node // 2
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.nonzero(tree[:, 1] < NO_PAIR)[0]
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            following = after[row, gone]
            token[row, at], inside[row, gone], after[row, at] = rank, False, following
            put(row, gone, np.full(len(row), NO_PAIR))
            more = following < lengths[row]
            right = np.minimum(following, width - 1)
            before[row[more], right[more]] = at[more]
            put(row, at, np.where(more, self._pair_rank(rank, token[row, right]), NO_PAIR))
            some = at > 0
            r, left = row[some], before[row[some], at[some]]
            put(r, left, self._pair_rank(token[r, left], rank[some]))
            row = row[tree[row, 1] < NO_PAIR]
        ids, ends = token[inside].astype("<u4").tobytes(), np.cumsum(inside.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(tokens: list[bytes], pattern: str) -> BytePairEncoder:
    """This worker process's encoder for a vocabulary, kept with its cache from task to task."""
    key = hash((len(tokens), tokens[-1], tokens[len(tokens) // 2], pattern))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(tokens, pattern)
    return _encoders[key]


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
             decoded: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the ids of each whole text in a binary column, packed as little-endian
    unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).

    With ``decoded``, that column holds the bytes the ids decode to. NULL and empty texts get no
    ids. Columns of the same names are replaced; all others and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    added = [ids, *([decoded] if decoded else [])]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added or c == text])
    schema = T.StructType([*[f for f in kept.schema if f.name not in added], *[T.StructField(c, T.BinaryType()) for c in added]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                packed = encoder.encode_all(part.column(text).to_pylist())
                new = {ids: pa.array(packed, pa.binary())}
                if decoded:
                    new[decoded] = pa.array([encoder.decode(x) for x in packed], pa.binary())
                yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else part.column(f.name) for f in schema], names=schema.names)

    return kept.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Per document the number of ids, their digest, and the digest of the text they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = tokenize(read_corpus(spark, folder).select("doc_id", "text"), path, decoded="decoded")
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
