"""Approximate nearest neighbours by inner product, with an adaptive scan over the dimensions.

Vectors are divided into lists around centres that a bounded sample gives, and a query looks into
the lists nearest to it. They are lifted by one component that gives all the same length, so the
largest inner product is the smallest distance, and rotated at random, so that any few columns tell
about the whole distance. A list is scanned by blocks of columns: after each block a hypothesis test
compares the distance so far with the best ``k`` known, and a candidate that is too far with near
certainty is abandoned. The nearest list comes first and gives the others a sharp limit.

How many lists a query looks into is measured on the sample for a wanted recall, so clustered vectors
need few and evenly spread ones many. Equal vectors are searched once, however many rows repeat them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import keep, read_corpus, settle

#: Most lists, and sampled vectors for each list; both bound what the driver fits the lists on.
LISTS, SAMPLES = 4096, 32
#: Share of the true neighbours in the sample that the probed lists must hold.
RECALL = 0.97
ROUNDS = 8
#: Columns in a block, and how sure a test must be: so many standard errors of the estimated distance.
COLUMNS, SURE = 16, 2.1
#: Members and queries that meet in one task.
MEMBERS, QUERIES = 4096, 1024
#: Queries whose candidates are held at once.
SLICE = 64


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


@dataclass
class Lists:
    """Centres of the lists in rotated space, and how many a query looks into."""

    width: int
    radius: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def member(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates, lifted to length ``radius`` and rotated."""
        lift = np.sqrt(np.maximum(self.radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, lift]) @ self.rotation

    def query(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.rotation[:-1]

    def order(self, rotated: np.ndarray) -> np.ndarray:
        """For every row the lists from the nearest to the furthest."""
        return np.argsort((self.centres ** 2).sum(axis=1) - 2 * rotated @ self.centres.T, axis=1, kind="stable")


def fit(sample: np.ndarray, lists: int, radius: float, k: int) -> Lists:
    """Lists around k-means centres of the ``sample``, with as many probes as finding ``k`` neighbours in it takes."""
    chance = np.random.default_rng(20240307)
    width = sample.shape[1]
    rotation = np.linalg.qr(chance.normal(size=(width + 1, width + 1)))[0]
    out = Lists(width, radius, rotation, np.zeros((1, width + 1)), 1)
    rotated = out.member(sample)
    out.centres = rotated[chance.permutation(len(rotated))[:lists]]
    for _ in range(ROUNDS):
        own = out.order(rotated)[:, 0]
        sums = np.zeros_like(out.centres)
        np.add.at(sums, own, rotated)
        counts = np.bincount(own, minlength=len(sums))[:, None]
        out.centres = np.where(counts > 0, sums / np.maximum(counts, 1), out.centres)
    own = out.order(rotated)[:, 0]
    asked = sample[:QUERIES]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    place = np.argsort(out.order(out.query(asked)), axis=1)
    needed = np.sort(np.take_along_axis(place, own[nearest], axis=1), axis=None)
    out.probes = int(needed[min(len(needed) - 1, int(RECALL * len(needed)))]) + 1 if len(needed) else 1
    return out


def scan(lists: Lists, k: int, members: np.ndarray, queries: np.ndarray, least: np.ndarray, first_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, member and inner product of the ``k`` best members of a list for every query.

    ``least`` is an inner product that a query already has ``k`` times, or minus infinity. Among equals the
    member with the smaller id wins.
    """
    rotated, asked = lists.member(members), lists.query(queries)
    width = rotated.shape[1]
    # Squared distances, as the inner product and the lengths give them; a little room for rounding.
    limit = ((queries ** 2).sum(axis=1) + lists.radius ** 2 - 2 * least) * (1 + 1e-9) + 1e-12
    found = []
    for start in range(0, len(queries), SLICE):
        q, some = asked[start:start + SLICE], queries[start:start + SLICE]
        block = slice(0, COLUMNS)
        far = (q[:, block] ** 2).sum(axis=1)[:, None] + (rotated[:, block] ** 2).sum(axis=1) - 2 * q[:, block] @ rotated[:, block].T
        if len(members) >= k:
            # The whole distances of the most promising members bound the distance of the k-th best.
            near = np.argpartition(far, k - 1, axis=1)[:, :k]
            worst = np.einsum("ijk,ik->ij", members[near], some).min(axis=1)
            own = ((some ** 2).sum(axis=1) + lists.radius ** 2 - 2 * worst) * (1 + 1e-9) + 1e-12
            limit[start:start + SLICE] = np.minimum(limit[start:start + SLICE], own)
        most = limit[start:start + SLICE]
        seen = min(COLUMNS, width)
        i, j = np.nonzero(far <= (most * _allowance(seen, width))[:, None])
        so_far = far[i, j]
        while seen < width:
            block = slice(seen, seen + COLUMNS)
            so_far = so_far + ((q[i, block] - rotated[j, block]) ** 2).sum(axis=1)
            seen = min(seen + COLUMNS, width)
            alive = so_far <= most[i] * _allowance(seen, width)
            i, j, so_far = i[alive], j[alive], so_far[alive]
        score = (some[i] * members[j]).sum(axis=1)
        order = np.lexsort((first_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        best = place < k
        found.append((i[best] + start, j[best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _allowance(seen: int, width: int) -> float:
    """The share of a distance limit that the first ``seen`` columns may reach before a candidate is abandoned."""
    return 1.0 + 1e-9 if seen == width else seen / width * (1 + SURE / np.sqrt(seen)) ** 2


def _assign(members: DataFrame, lists: Lists) -> DataFrame:
    """Members with the list that they belong to."""
    shared = members.sparkSession.sparkContext.broadcast(lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = shared.value.order(shared.value.member(_matrix(batch.column("vector"), shared.value.width)))[:, 0]
            yield batch.append_column("list", pa.array(near.astype(np.int32)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    return members.mapInArrow(run, f"{kinds}, list int")


def _probed(queries: DataFrame, lists: Lists, first: int, last: int) -> DataFrame:
    """Every query (``number``, ``vector``, ``least``) once for each of its nearest lists from ``first`` up to ``last``."""
    shared = queries.sparkSession.sparkContext.broadcast(lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                near = shared.value.order(shared.value.query(_matrix(part.column("vector"), shared.value.width)))[:, first:last]
                row = np.repeat(np.arange(part.num_rows), near.shape[1])
                yield pa.RecordBatch.from_arrays([part.column("number").take(pa.array(row)), pa.array(near.ravel().astype(np.int32))], names=["number", "list"])

    return queries.join(queries.select("number", "vector").mapInArrow(run, "number bigint, list int"), "number")


def _dealt(rows: DataFrame, own: str, other: str, parts: DataFrame) -> DataFrame:
    """Rows of a list in parts of bounded size, each copied for every part of the other side."""
    return rows.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("number"), F.col(f"{own}s"))) \
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop(f"{own}s", f"{other}s")


def _search(members: DataFrame, probes: DataFrame, lists: Lists, k: int) -> DataFrame:
    """The ``k`` best members of every probed list: ``query``, ``number`` and ``score``."""
    def count(rows: DataFrame, name: str, most: int) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).alias(name))

    parts = keep(count(members, "as", MEMBERS).join(count(probes, "bs", QUERIES), "list"), "list-parts")
    shared = members.sparkSession.sparkContext.broadcast(lists)
    none = {"query": pa.array([], pa.int64()), "number": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}

    def run(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not own.num_rows or not asked.num_rows:
            return pa.table(none)
        width = shared.value.width
        i, j, score = scan(shared.value, k, _matrix(own.column("vector"), width), _matrix(asked.column("vector"), width),
                           asked.column("least").to_numpy(), own.column("first_id").to_numpy())
        return pa.table({"query": asked.column("number").to_numpy()[i], "number": own.column("number").to_numpy()[j], "score": score})

    group = ["list", "a", "b"]
    return _dealt(members.select("list", "number", "first_id", "vector"), "a", "b", parts).groupBy(*group) \
        .cogroup(_dealt(probes, "b", "a", parts).groupBy(*group)).applyInArrow(run, "query bigint, number bigint, score double")


def _first(rows: DataFrame, by: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every group; each task drops the others before they are shuffled."""
    return rows.withColumn("__place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col("__place") <= k).drop("__place")


def nearest(rows: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every query row its ``k`` nearest other rows: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    ``score`` is the inner product in double precision; ties go to the smaller key. With fewer than ``k``
    other rows all are returned. Vectors that are missing, zero, or hold missing or non-finite components take no part,
    nor do rows without a key. Shorter vectors count as if filled up with zeros, and a repeated row counts once.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    sound = rows.filter(F.col(key).isNotNull() & F.coalesce(whole, F.lit(False))).select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, longest = sound.agg(F.max(F.size("vector")), F.max(F.sqrt(length))).first()
    empty = f"query_id bigint, rank int, {key} bigint, score double"
    if width is None:
        return rows.sparkSession.createDataFrame([], empty)
    zero = F.lit(0).cast(sound.schema["vector"].dataType.elementType)
    sound = sound.withColumn("vector", F.concat("vector", F.array_repeat(zero, F.lit(width) - F.size("vector"))))

    def found() -> DataFrame:
        # One member for equal vectors; more than k + 1 of their ids are never needed.
        ids = sound.withColumn("__place", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("__place") <= k + 1)
        alike = keep(ids.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("number", F.monotonically_increasing_id())
                     .withColumn("first_id", F.element_at("ids", 1)), "distinct-vectors")
        total = alike.count()
        count = min(LISTS, int(np.ceil(np.sqrt(total) / 4)))
        share = min(1.0, count * SAMPLES / total) if total > SAMPLES else 1.0
        sample = alike.filter(F.pmod(F.xxhash64("number", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("number").select("vector").toArrow()
        lists = fit(_matrix(sample.column("vector"), width), count, longest, k)
        members = keep(_assign(alike.select("number", "first_id", "vector"), lists), "list-members")

        askers = keep(sound.filter("asks").select("id", "vector").distinct().join(alike.select("vector", "number"), "vector").select("id", "number"), "queries")
        asked = keep(alike.join(askers.select("number").distinct(), "number", "left_semi").select("number", "vector"), "query-vectors")
        best = None
        # The nearest list, then the others within reach; whoever has not found enough by then looks everywhere.
        for first, last in ((0, 1), (1, lists.probes), (lists.probes, len(lists.centres))):
            if first >= last:
                continue
            limits = asked.withColumn("least", F.lit(float("-inf")))
            if best is not None:
                known = best.groupBy("query").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("known"))
                limits = asked.join(known.withColumnRenamed("query", "number"), "number", "left") \
                    .withColumn("least", F.when(F.col("known") > k, F.col("kth")).otherwise(F.lit(float("-inf"))))
                if first == lists.probes:
                    limits = limits.filter(F.coalesce("known", F.lit(0)) < min(k + 1, total))
            more = _search(members, keep(_probed(limits.select("number", "vector", "least"), lists, first, last), "probes"), lists, k + 1)
            more = more.join(alike.select("number", "first_id"), "number")
            best = keep(_first(more if best is None else best.unionByName(more), "query", [F.desc("score"), F.asc("first_id")], k + 1), "best-members")

        rows_of = best.join(alike.select("number", "ids"), "number").select("query", "score", F.explode("ids").alias("id"))
        near = _first(rows_of, "query", [F.desc("score"), F.asc("id")], k + 1).groupBy("query") \
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "id"))).alias("near"))
        return askers.join(near.withColumnRenamed("query", "number"), "number").select("id", "near")

    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return settle("nearest", found).select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "other")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("other.id").alias(key), (-F.col("other.away")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20, every: int = 20) -> DataFrame:
    """The nearest other vectors of every vector whose id is divisible by ``every``."""
    return nearest(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k)
