"""Exact search for the vectors with the largest inner products.

Candidates are dealt into shards, and each shard is a ball tree: groups of near vectors with a
centre and a radius. No inner product with a member exceeds that with the centre plus the
query's length times the radius. Groups are visited in the order of this bound and left out once
it is below the k-th score found so far, which starts from the k-th score in another shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.session import shared_dir, ship_package

SHARD_ROWS = 20_000
BLOCK_QUERIES = 2_000
LEAF_ROWS = 128
_NONE = np.iinfo(np.int64).min


class BallTree:
    """Integer vectors in nested balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        self.centres, self.radii, self.parts, self.below = [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, stop, parent = waiting.pop()
            own = self.points[order[start:stop]]
            centre = own.mean(axis=0)
            node = len(self.parts)
            self.centres.append(centre)
            self.radii.append(float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())))
            self.parts.append((start, stop))
            self.below.append([])
            if parent is not None:
                self.below[parent].append(node)
            if stop - start > LEAF_ROWS:
                # Halves along the widest component, so equal vectors are split as well.
                widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
                middle = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(own[:, widest], middle)]
                waiting += [(start, start + middle, node), (start + middle, stop, node)]
        self.ids, self.vectors, self.points = ids[order], vectors[order], self.points[order]
        self.largest = float(np.abs(self.points).max(initial=0))

    def search(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores (query by rank) of the k best, but for those below a query's `floor`.

        Equal scores go to the smaller id, a query never finds its own id, and places that stay
        empty hold the smallest possible score.
        """
        queries = vectors.astype(np.float64)
        lengths = np.sqrt((queries**2).sum(axis=1))
        # Sums below 2^53 are exact as doubles, which multiply much faster.
        exact = self.largest * np.abs(queries).max(initial=0) * queries.shape[1] < 2**53
        best = np.full((len(ids), k), _NONE)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        floor = floor.copy()

        def bound(node: int, active: np.ndarray) -> np.ndarray:
            reach = queries[active] @ self.centres[node] + lengths[active] * self.radii[node]
            return reach + 1e-9 * np.abs(reach) + 1

        active = np.arange(len(ids))
        upper = bound(0, active)
        waiting = [(-upper.max(initial=-np.inf), 0, active, upper)]
        while waiting:
            _, node, active, upper = heapq.heappop(waiting)
            active = active[upper >= floor[active]]
            if not len(active):
                continue
            if self.below[node]:
                for child in self.below[node]:
                    upper = bound(child, active)
                    heapq.heappush(waiting, (-upper.max(), child, active, upper))
                continue
            part = slice(*self.parts[node])
            if exact:
                scores = (queries[active] @ self.points[part].T).astype(np.int64)
            else:
                scores = vectors[active] @ self.vectors[part].T
            names = np.broadcast_to(self.ids[part], scores.shape)
            scores = np.where(names == ids[active, None], _NONE, scores)
            scores = np.concatenate([best[active], scores], axis=1)
            names = np.concatenate([found[active], names], axis=1)
            # ~x falls as x rises, over the whole range.
            order = np.lexsort((names, ~scores), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, order, axis=1)
            found[active] = np.take_along_axis(names, order, axis=1)
            floor[active] = np.maximum(floor[active], best[active, -1])
        return found, best


def _packed(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """One row per group of about `rows` vectors of one length, with its arrays as binaries."""
    groups = max(1, -(-vectors.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        flat = np.concatenate([c.flatten().to_numpy() for c in table["vector"].chunks])
        return pa.table({"size": table["size"][:1], "number": table["number"][:1],
                         "ids": [table["vec_id"].to_numpy().tobytes()],
                         "vectors": [flat.astype(np.int64).tobytes()]})

    numbered = vectors.withColumn("size", F.size("vector")).withColumn(
        "number", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    return numbered.groupBy("size", "number").applyInArrow(
        pack, "size int, number long, ids binary, vectors binary"), groups


def _search_pairs(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]

                def arrays(ids, vectors, size=size):
                    return (np.frombuffer(row[ids], np.int64),
                            np.frombuffer(row[vectors], np.int64).reshape(-1, size))

                if held != (size, row["number"]):
                    held, tree = (size, row["number"]), BallTree(*arrays("ids", "vectors"))
                ids, vectors = arrays("query_ids", "query_vectors")
                floor = (np.full(len(ids), -np.inf) if row["floor"] is None
                         else np.frombuffer(row["floor"], np.float64))
                found, best = tree.search(ids, vectors, floor, k)
                worst = np.where(best[:, -1] == _NONE, -np.inf, best[:, -1].astype(float))
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([size], pa.int32()), "block": [row["block"]],
                    "query_ids": [row["query_ids"]], "found": [found.tobytes()],
                    "best": [best.tobytes()], "floor": [np.maximum(floor, worst).tobytes()]})

    return search


def largest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The `k` candidates with the largest inner product for each query vector.

    Both inputs have `vec_id` (long, not NULL) and `vector` (array of longs); a product must fit
    into 64 bits. Returns `query_id`, `rank` from 1, `vec_id` and `score`, ties to the smaller
    `vec_id`. A query does not find candidates of its own id, and only vectors of equal length
    are compared. Rows whose vector is NULL, empty or holds a NULL take no part.

    Queries are grouped into blocks. Each block first searches one shard, and the k-th scores
    found there are where its search of all other shards starts from.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    shared_dir(spark)

    def usable(vectors: DataFrame) -> DataFrame:
        return vectors.select("vec_id", "vector").where(
            F.col("vec_id").isNotNull() & (F.size("vector") > 0)
            & ~F.exists("vector", lambda x: x.isNull()))

    shards, count = _packed(usable(candidates), SHARD_ROWS)
    shards = shards.checkpoint()
    blocks, _ = _packed(usable(queries), BLOCK_QUERIES)
    blocks = blocks.select("size", F.col("number").alias("block"), F.col("ids").alias("query_ids"),
                           F.col("vectors").alias("query_vectors")).checkpoint()
    out = "size int, block long, query_ids binary, found binary, best binary, floor binary"
    home = F.pmod("block", F.lit(count))

    first = (blocks.withColumn("number", home).withColumn("floor", F.lit(None).cast("binary"))
             .join(shards, ["size", "number"]).mapInArrow(_search_pairs(k), out).checkpoint())
    others = (blocks.join(first.select("size", "block", "floor"), ["size", "block"], "left")
              .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
              .where(F.col("number") != home)
              .join(shards, ["size", "number"]).sortWithinPartitions("size", "number")
              .mapInArrow(_search_pairs(k), out).checkpoint())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, found, best = (np.frombuffer(row[c], np.int64)
                                    for c in ("query_ids", "found", "best"))
                real = best != _NONE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[real]) for x in (np.repeat(ids, k), found, best)],
                    names=["query_id", "vec_id", "score"])

    rows = first.union(others).mapInArrow(unpack, "query_id long, vec_id long, score long")
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """`vec_id` and `vector`, each component as floor(scale * x), without unusable vectors.

    Vectors that are NULL or hold a NULL, infinite or not-a-number component are left out.
    """
    finite = F.forall(column, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(finite).select("vec_id", F.transform(
        column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
