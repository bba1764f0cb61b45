"""Near-duplicate groups by an n-gram Jaccard join.

The join is a blocked product of the sparse document by shingle matrix with its transpose. Two
documents reach the similarity only if they meet in the first block: the part of each document's
shingles that comes first in one common order and is too large to miss. That block is multiplied
column by column, rare shingles first, and a pair's overlap there, with what the sizes allow for
the rest, decides whether the remaining block is multiplied at all.

Columns that thousands of near copies share would give millions of products with one outcome.
Each such column is therefore first compared with a single document, the one most like the rest;
pairs already in one group are skipped, and members still in different groups are then compared in
tiles of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.components import components
from pitlane.llm.membership import split_by_membership
from pitlane.llm.shingles import mix, shingle_sets
from pitlane.llm.tables import keep, read_corpus, settle

#: Least similarity, in percent.
SIMILAR_PERCENT = 80
#: Counters for finding frequent shingles, a fixed table whatever the corpus; they see a quarter of
#: the shingles, the ones that the common order puts first.
COUNTERS = 1 << 22
COUNTED = 1 << 60
#: A counter this many times the average (and at least this high) marks its shingles as frequent.
FREQUENT_TIMES, FREQUENT_LEAST = 3, 12
#: Set on frequent shingles, which moves them to the end of the order.
LATE = 1 << 62
CHUNK = 1 << 14
#: Members that a comparison tile takes from each of two parts of a crowd, on average, and columns
#: of the incidence matrix that are multiplied at a time.
TILE_ROWS, COLUMNS = 768, 4096
#: Width of a band of sizes, in steps of the largest ratio that similar sets can have.
BAND = 3
ROWS = 256


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, shingle_sets(part.column("text").to_pylist())


def _frequent(source: DataFrame) -> np.ndarray:
    """Which counters hold frequent shingles, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int32)
        for _, sets in _texts(batches):
            seen = np.concatenate(sets)
            counter, times = np.unique(seen[seen < COUNTED] % COUNTERS, return_counts=True)
            counts[counter] += times.astype(np.int32)
        yield from _chunks(dict(enumerate(counts.reshape(-1, CHUNK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, dtype=np.int32).astype(np.int64)
        yield from _chunks(sums)

    def _chunks(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for chunk, values in counts.items():
            if values.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([values.tobytes()], pa.binary())], names=["chunk", "counts"])

    schema = "chunk bigint, counts binary"
    # Chunks arrive one after another, so a task holds its chunks' sums and nothing else.
    total = np.zeros(COUNTERS, dtype=np.int64)
    for row in source.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        total[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, dtype=np.int64)
    return total > max(FREQUENT_LEAST, FREQUENT_TIMES * total.mean())


def _ordered(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The shingles in the common order: frequent ones last."""
    late = frequent[shingles % COUNTERS] & (shingles < COUNTED)
    return np.sort(np.where(late, shingles | LATE, shingles))


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _least_overlap(sizes: np.ndarray) -> np.ndarray:
    """Shared shingles that two sets need, from the sum of their sizes."""
    return -(-SIMILAR_PERCENT * sizes // (100 + SIMILAR_PERCENT))


def _first_block(source: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document its set's size and identity and the shingles of the first block."""
    shared = source.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _texts(batches):
            ordered = [_ordered(s, shared.value) for s in sets]
            # A partner has at least SIMILAR_PERCENT of the size, and shares as much.
            first = [s[:len(s) - -(-SIMILAR_PERCENT * len(s) // 100) + 1] for s in ordered]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([len(s) for s in sets], pa.int32()), pa.array([_set_id(s) for s in sets], pa.binary()),
                 pa.array(first, pa.list_(pa.int64()))], names=["key", "n", "set_id", "first"])

    kind = source.schema["key"].dataType.simpleString()
    out = source.mapInArrow(run, f"key {kind}, n int, set_id binary, first array<bigint>")
    return keep(out.withColumn("row", F.monotonically_increasing_id()), "first-block")


def _full_sets(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole sets of the documents with the ``wanted`` keys (and perhaps a few others), one row per distinct set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.binary()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])

    return keep(split_by_membership(source, wanted, ["key"])[0].mapInArrow(run, "set_id binary, shingles binary").dropDuplicates(["set_id"]), "full-sets")


def _could_link(pairs: DataFrame, block: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose overlap in the first block leaves the similarity within reach."""
    side = block.select("row", "key", "n", "set_id", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            na, nb = (batch.column(c).to_numpy() for c in ("a_n", "b_n"))
            firsts = [(batch.column(c).offsets.to_numpy(), batch.column(c).values.to_numpy()) for c in ("a_first", "b_first")]
            most = np.zeros(batch.num_rows, dtype=np.int64)
            for i in range(batch.num_rows):
                x, y = (values[offsets[i]:offsets[i + 1]] for offsets, values in firsts)
                limit = min(x[-1], y[-1])
                x, y = x[:np.searchsorted(x, limit, "right")], y[:np.searchsorted(y, limit, "right")]
                most[i] = len(np.intersect1d(x, y, assume_unique=True)) + min(na[i] - len(x), nb[i] - len(y))
            yield batch.filter(pa.array(most >= _least_overlap(na.astype(np.int64) + nb))).drop_columns(["a_first", "b_first"])

    joined = pairs
    for end in "ab":
        joined = joined.join(side.select([F.col(c).alias(end if c == "row" else f"{end}_{c}") for c in side.columns]), end)
    joined = joined.select("a", "b", *[f"{end}_{c}" for end in "ab" for c in ("key", "n", "set_id", "first")])
    kept = [f for f in joined.schema if not f.name.endswith("_first")]
    return keep(joined.mapInArrow(run, type(joined.schema)(kept)), "pairs-in-reach")


def _links(pairs: DataFrame, block: DataFrame, source: DataFrame) -> DataFrame:
    """The pairs that are similar enough, by the overlap of their whole sets."""
    near = _could_link(pairs, block)
    sets = _full_sets(source, near.select(F.col("a_key").alias("key")).unionByName(near.select(F.col("b_key").alias("key"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("a_set", "b_set"))
            shared = np.array([len(np.intersect1d(np.frombuffer(p, np.int64), np.frombuffer(q, np.int64), assume_unique=True))
                               for p, q in zip(x, y, strict=True)], dtype=np.int64)
            sizes = np.array([(len(p) + len(q)) // 8 for p, q in zip(x, y, strict=True)], dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(shared >= _least_overlap(sizes)))

    joined = near.select("a", "b", "a_set_id", "b_set_id") \
        .join(sets.select(F.col("set_id").alias("a_set_id"), F.col("shingles").alias("a_set")), "a_set_id") \
        .join(sets.select(F.col("set_id").alias("b_set_id"), F.col("shingles").alias("b_set")), "b_set_id").select("a", "b", "a_set", "b_set")
    return joined.mapInArrow(run, "a bigint, b bigint")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of every two sets: the product of their incidence matrix, in blocks of columns.

    Near copies have most shingles in common, so many columns are equal; those are multiplied once, by their number.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    # A set shares all of itself with itself; other columns with one owner add nothing.
    np.fill_diagonal(out, np.bincount(owner[times[column] == 1], minlength=len(sets)))
    owner = owner[np.argsort(column, kind="stable")]
    starts = np.cumsum(times) - times
    if not len(starts):
        return out.astype(np.int64)
    owners = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), starts)
    _, chosen, alike = np.unique(np.where(times > 1, owners, np.uint64(0)), return_index=True, return_counts=True)
    alike, chosen = alike[times[chosen] > 1], chosen[times[chosen] > 1]
    for start in range(0, len(chosen), COLUMNS):
        some = chosen[start:start + COLUMNS]
        place = np.repeat(np.arange(len(some)), times[some])
        entry = np.arange(len(place)) - np.repeat(np.cumsum(times[some]) - times[some], times[some]) + np.repeat(starts[some], times[some])
        incidence = np.zeros((len(sets), len(some)), dtype=np.float32)
        incidence[owner[entry], place] = 1
        out += (incidence * alike[start:start + COLUMNS].astype(np.float32)) @ incidence.T
    return out.astype(np.int64)


def _tiles(crowds: DataFrame) -> DataFrame:
    """Members of crowds with several groups dealt to tiles of bounded size, every two members meeting in at least one."""
    parts = crowds.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"), F.min("label").alias("low"), F.max("label").alias("high")) \
        .filter("low != high").select("crowd", "parts")
    dealt = crowds.join(parts, "crowd").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("crowd", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "row", "label")


def _links_in_crowds(crowds: DataFrame, block: DataFrame, source: DataFrame) -> DataFrame:
    """Links that connect the members of each ``crowd`` across groups, by comparing all of them in tiles."""
    tile = ["crowd", "low", "high"]

    def reach(table: pa.Table) -> pa.Table:
        n, label, last = (table.column(c).to_numpy() for c in ("n", "label", "last"))
        lists = table.column("first").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        firsts = np.split(lists.flatten().to_numpy(), np.cumsum(lengths)[:-1])
        rest = n - lengths
        # Past the end of the first block that ends earlier, only its own rest can be shared.
        most = np.minimum(_overlaps(firsts) + np.where(last[:, None] <= last, rest[:, None], rest), np.minimum(n[:, None], n))
        near = (most >= _least_overlap(n.astype(np.int64)[:, None] + n)) & (label[:, None] != label)
        return table.select([*tile, "row", "label", "key", "set_id"]).filter(pa.array(near.any(axis=1)))

    def link(table: pa.Table) -> pa.Table:
        row, label = (table.column(c).to_numpy() for c in ("row", "label"))
        sets = [np.frombuffer(s, np.int64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        near = (_overlaps(sets) >= _least_overlap(sizes[:, None] + sizes)) & (label[:, None] != label)
        # One link for each two groups is enough.
        i, j = np.nonzero(np.triu(near))
        _, first = np.unique(np.stack([np.minimum(label[i], label[j]), np.maximum(label[i], label[j])]), axis=1, return_index=True)
        return pa.table({"a": row[i[first]], "b": row[j[first]]})

    members = _tiles(crowds).join(block.select("row", "key", "n", "set_id", "first", F.try_element_at("first", F.lit(-1)).alias("last")), "row")
    fields = {f.name: f for f in members.schema}
    near = keep(members.groupBy(*tile).applyInArrow(reach, T.StructType([fields[c] for c in (*tile, "row", "label", "key", "set_id")])), "members-in-reach")
    sets = _full_sets(source, near.select("key"))
    return near.drop("key").join(sets, "set_id").groupBy(*tile).applyInArrow(link, "a bigint, b bigint").distinct()


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after merging the groups that ``links`` connects."""
    ends = links
    for end in "ab":
        ends = ends.join(labels.select(F.col("row").alias(end), F.col("label").alias(f"{end}_label")), end)
    merged = components(ends.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")))
    return keep(labels.join(merged.withColumnRenamed("node", "label"), "label", "left")
                .select("row", F.coalesce("component", "label").alias("label")), "labels")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of word shingles reaches
    ``SIMILAR_PERCENT``; ``component_id`` is the smallest key reachable over links. Documents without words
    (NULL, empty, blank) are linked with nothing. Repeated rows share a component.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    groups = settle("near-duplicates", lambda: _groups(source))
    return groups.select(F.col("key").alias(key), "n_shingles", "component_id")


def _groups(source: DataFrame) -> DataFrame:
    def sets() -> tuple[DataFrame, ...]:
        # Documents with equal sets are one group from the start, and one of them is compared; an empty set stays alone.
        every = _first_block(source, _frequent(source))
        same = keep(every.filter("n > 0").groupBy("set_id").agg(F.min("row").alias("row")), "distinct-sets")
        return every.select("row", "key", "n", "set_id"), same, every.join(same.select("row"), "row", "left_semi")

    every, same, block = settle("shingle-sets", sets)
    labels = block.select("row", F.col("row").alias("label"))

    columns = block.select("row", F.posexplode("first").alias("place", "shingle"))
    shared = columns.groupBy("shingle").count().filter("count > 1").select("shingle")
    columns = keep(columns.join(shared, "shingle"), "shared-columns")

    def open_columns() -> tuple[DataFrame, DataFrame]:
        """The column entries with their groups' labels, and the columns with several groups."""
        entries = keep(columns.join(labels.join(block.select("row", "n"), "row"), "row"), "column-entries")
        centre = F.min(F.struct((F.col("place") / F.col("n")).alias("at"), "row", "label", "place", "n")).alias("centre")
        several = entries.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), centre).filter("low != high")
        return entries, several.select("shingle", *[F.col(f"centre.{c}").alias("b" if c == "row" else f"b_{c}") for c in ("row", "label", "place", "n")])

    entries, several = open_columns()
    # Sets that share a column share at most what lies before it in both and after it in both.
    most = F.least("place", "b_place") + F.least(F.col("n") - F.col("place"), F.col("b_n") - F.col("b_place"))
    in_reach = 100 * most >= SIMILAR_PERCENT * (F.col("n") + F.col("b_n") - most)
    stars = entries.join(several, "shingle").filter((F.col("label") != F.col("b_label")) & in_reach).select(F.col("row").alias("a"), "b").distinct()
    labels = _relabel(labels, settle("links", lambda: _links(stars, block, source)))

    # Whoever shares an open column shares its centre, so comparing within these crowds misses nobody.
    # The centre does not depend on the labels: it has been compared with them all and can stay out.
    entries, several = open_columns()
    # Only members of similar size can be linked, so crowds are divided into bands of sizes that overlap by as much.
    level = F.ln("n") / math.log(101 / SIMILAR_PERCENT)
    bands = F.array_distinct(F.array(F.floor(level / BAND), F.floor((level - 1) / BAND)))
    crowds = entries.join(several.select("shingle", "b"), "shingle").filter("row != b").select("b", "row", "label", F.explode(bands).alias("band")) \
        .select(F.xxhash64("b", "band").alias("crowd"), "row", "label").distinct()
    labels = _relabel(labels, settle("crowd-links", lambda: _links_in_crowds(crowds, block, source)))

    of_set = same.join(labels, "row").select("set_id", "label")
    grouped = keep(every.select("row", "key", "n", "set_id").join(of_set, "set_id", "left")
                   .select("key", "n", F.coalesce("label", "row").alias("label")), "grouped-documents")
    smallest = grouped.groupBy("label").agg(F.min("key").alias("component_id"))
    return grouped.join(smallest, "label").select("key", F.col("n").cast("long").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    return near_duplicates(read_corpus(spark, folder))
