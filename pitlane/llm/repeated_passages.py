"""Removing passages that occur more than once anywhere in a corpus, byte for byte.

A passage is any string of ``PASSAGE`` bytes. Equal passages are found by fingerprints, hashes of
byte ranges of the text, at positions that the text itself chooses.

Neighbouring passages share almost all of their bytes, so the first round only hashes a sample:
in every passage the position with the least hash among the first ``HALF``. Equal passages choose equal
positions, so a passage whose chosen position is unique is unique itself. In the second round the
passages of one chosen position are hashed together, as an area; only at the edges of repeated
text do areas differ, and there they are cut finer until single passages are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import keep, read_corpus

#: Bytes in a passage, and in the prefix that the first round compares.
PASSAGE = 400
HALF = PASSAGE // 2
#: Bytes whose hash decides which position is chosen.
GRAM = 16
#: Long texts are worked on in stretches of so many bytes.
STRETCH = 1 << 19
#: Passages that areas hold, from round to round, where larger areas differ.
BLOCKS = (16, 1)
ROWS = 64

_random = np.random.default_rng(20240301)
_OF_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_SCATTER = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int) -> np.ndarray:
    steps = np.full(STRETCH + PASSAGE, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 2**64))


class Stretch:
    """A stretch of text with constant-time hashes of its substrings and its chosen positions."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_OF_BYTE[data] * _UP[:len(data)], dtype=np.uint64)])
        self.starts = len(data) - PASSAGE + 1

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * _DOWN[start] * _SCATTER
        return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)

    def chosen(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chosen positions, and the first and last start of the passages that choose them."""
        grams = np.arange(self.starts + HALF - 1)
        # The least hash wins, the leftmost among equals.
        order = ((self.hash(grams, grams + GRAM).view(np.uint64) >> np.uint64(24)) << np.uint64(24)) | grams.astype(np.uint64)
        blocks = np.full(-(-len(order) // HALF) * HALF, np.uint64(2**64 - 1))
        blocks[:len(order)] = order
        blocks = blocks.reshape(-1, HALF)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:self.starts], ahead[HALF - 1:HALF - 1 + self.starts])
        at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.nonzero(np.diff(at))[0] + 1])
        return at[first], first, np.append(first[1:], self.starts) - 1

    def prefixes(self, at: np.ndarray) -> np.ndarray:
        """Names of the prefixes that every passage choosing ``at`` contains."""
        return self.hash(at, at + HALF + 1)


def stretches(data: bytes) -> Iterator[tuple[int, Stretch]]:
    """The stretches of a text with their offsets; every passage starts in exactly one."""
    array = np.frombuffer(data, dtype=np.uint8)
    for offset in range(0, len(data) - PASSAGE + 1, STRETCH):
        yield offset, Stretch(array[offset:offset + STRETCH + PASSAGE - 1])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row the size and identity of its text and the names of its chosen prefixes."""
    for batch in _batches(batches):
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        names = []
        for text in texts:
            own = [s.prefixes(s.chosen()[0]) for _, s in stretches(text)]
            names.append(np.concatenate(own) if own else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array(names, pa.list_(pa.int64()))], names=["key", "n_bytes", "text_id", "prefixes"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The areas of chosen positions with a shared prefix."""
    for batch in _batches(batches):
        for number, text, shared in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), batch.column("shared").to_pylist(), strict=True):
            for offset, s in stretches((text or "").encode()):
                at, first, last = s.chosen()
                prefix = s.prefixes(at)
                some = np.isin(prefix, np.array(shared, np.int64))
                at, first, last, prefix = at[some], first[some], last[some], prefix[some]
                yield _named(number, offset, s, first, last, at, prefix)


def _finer_areas(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the given areas into ``block`` starts each, counted from the chosen position, and names them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            for number, text, ranges in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                first, last, at = (np.array([r[c] for r in ranges], dtype=np.int64) for c in ("first", "last", "at"))
                for offset, s in stretches((text or "").encode()):
                    some = (first >= offset) & (last < offset + s.starts)
                    lo, hi, centre = first[some] - offset, last[some] - offset, at[some] - offset
                    # Blocks lie at the same distance from the chosen position in every copy.
                    nearest, furthest = (centre - hi) // block, (centre - lo) // block
                    times = furthest - nearest + 1
                    k = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - nearest, times)
                    lo, hi, centre = (np.repeat(x, times) for x in (lo, hi, centre))
                    lowest, highest = centre - (k + 1) * block + 1, centre - k * block
                    # Every passage of the block contains the text between its highest start and its lowest end.
                    crowd = s.hash(highest, lowest + PASSAGE) + k
                    yield _named(number, offset, s, np.maximum(lo, lowest), np.minimum(hi, highest), centre, crowd)
    return run


def _named(number: int, offset: int, s: Stretch, first: np.ndarray, last: np.ndarray, at: np.ndarray, crowd: np.ndarray) -> pa.RecordBatch:
    """Areas named by the pair of names of their first half passage and of all that follows in their passages."""
    place = (at - first) * HALF + (last - first)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), number)), pa.array(first + offset), pa.array(last + offset), pa.array(at + offset), pa.array(crowd),
                                       pa.array(s.hash(first, first + HALF) ^ (place * 0x9E3779B97F4A7)), pa.array(s.hash(first + HALF, last + PASSAGE))],
                                      names=["number", "first", "last", "at", "crowd", "left", "right"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the passages starting in the given ranges, and the removed runs."""
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in _batches(batches):
        kept, removed = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            data, runs = (text or "").encode(), []
            for first, last in sorted((r["first"], r["last"]) for r in ranges):
                if runs and first <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], last + PASSAGE)
                else:
                    runs.append({"start": first, "stop": last + PASSAGE})
            edges = [0, *[edge for run in runs for edge in (run["start"], run["stop"])], len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(kept, pa.binary()), pa.array(removed, runs_type)], names=["text_id", "kept", "removed"])


AREA = "number bigint, first bigint, last bigint, at bigint, crowd bigint, left bigint, right bigint"
NAME = ["crowd", "left", "right"]


def _repeated(areas: DataFrame) -> DataFrame:
    """The areas that occur more than once."""
    twice = areas.groupBy(*NAME).count().filter("count > 1").select(*NAME)
    return keep(areas.join(twice, NAME).select("number", "first", "last"), "repeated-areas")


def _open_ranges(areas: DataFrame) -> DataFrame:
    """Per text the areas that may still share passages with a differing area: those that occur once, and one of each other."""
    alike = areas.groupBy(*NAME).agg(F.count(F.lit(1)).alias("times"), F.min("number").alias("of"))
    differing = alike.groupBy("crowd").agg(F.count(F.lit(1)).alias("names")).filter("names > 1").select("crowd")
    # Within the text that stands for an area, its first occurrence is enough.
    chosen = areas.join(alike.join(differing, "crowd", "left_semi"), NAME).filter("number = of") \
        .groupBy("number", *NAME).agg(F.min(F.struct("first", "last", "at")).alias("range"))
    return chosen.groupBy("number").agg(F.collect_list("range").alias("ranges"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: the rows (``key``, ``n_bytes``, ``text_id``, ``copies``) and the texts that lose something
    (``text_id``, ``kept`` bytes, ``removed`` runs of byte offsets).

    ``text_id`` is the SHA-256 digest of the text. A text that several rows share loses every byte once it
    is as long as a passage; it is not in the second table. NULL counts as empty, and texts shorter than a
    passage lose nothing.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = keep(source.mapInArrow(_profile, f"key {source.schema['key'].dataType.simpleString()}, n_bytes bigint, text_id binary, prefixes array<bigint>"), "text-profiles")
    copies = rows.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"))

    # First round: prefixes with a name of their own drop out, and so do texts without any other.
    prefixes = rows.filter(F.size("prefixes") > 0).dropDuplicates(["text_id"]).select("text_id", F.explode("prefixes").alias("prefix"))
    prefixes = keep(prefixes, "prefixes")
    shared = prefixes.groupBy("prefix").count().filter("count > 1").select("prefix")
    marked = keep(prefixes.join(shared, "prefix").groupBy("text_id").agg(F.collect_set("prefix").alias("shared")), "shared-prefixes")
    named = source.withColumn("text_id", F.unhex(F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)))
    texts = keep(named.join(marked, "text_id").dropDuplicates(["text_id"]).select("text_id", "text", "shared")
                 .withColumn("number", F.monotonically_increasing_id()), "suspect-texts")

    # Second round: equal areas settle all their passages at once; where areas differ, they are cut finer.
    areas = keep(texts.select("number", "text", "shared").mapInArrow(_neighbourhoods, AREA), "areas")
    repeated = _repeated(areas)
    for block in BLOCKS:
        ranges = _open_ranges(areas)
        areas = keep(texts.select("number", "text").join(ranges, "number").mapInArrow(_finer_areas(block), AREA), "finer-areas")
        repeated = repeated.unionByName(_repeated(areas))

    ranges = repeated.groupBy("number").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    alone = copies.filter("copies = 1").select("text_id")
    cut = texts.select("number", "text_id", "text").join(ranges, "number").join(alone, "text_id", "left_semi").select("text_id", "text", "ranges") \
        .mapInArrow(_cut, "text_id binary, kept binary, removed array<struct<start: bigint, stop: bigint>>")
    return rows.select("key", "n_bytes", "text_id").join(copies, "text_id").withColumnRenamed("key", key), cut


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many bytes repeated passages cover, in how many runs, and a digest of the rest."""
    rows, cut = remove_repeated_passages(read_corpus(spark, folder))
    cut = keep(cut.select("text_id", F.sha2("kept", 256).alias("sha"), F.size("removed").alias("runs"), F.octet_length("kept").alias("left")), "cut-texts")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= PASSAGE)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return rows.join(cut, "text_id", "left").select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("runs", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, nothing).otherwise(F.coalesce("sha", F.lower(F.hex("text_id")))).alias("kept_sha256"))
