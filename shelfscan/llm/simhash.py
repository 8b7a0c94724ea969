"""Near-duplicate texts by SimHash, found with a hierarchical index in Gray order.

Fingerprints are sorted by their rank in the Gray code, which puts those that share bits side by
side. Runs of neighbours form groups, and groups of groups. A group stores the bits that all its
fingerprints share and that no group above it has stored already. A search adds up the
differences on the way down and leaves out a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.batches import append_columns, free_name
from shelfscan.llm.components import connected_components
from shelfscan.session import shared_dir, ship_package

HASH_SEED = 42
FAN_OUT = 8
# Fingerprints per shard of the index, and pairs (fingerprint, group) looked at at a time.
SHARD_ROWS = 50_000
FRONTIER = 1 << 20
WORDS_AT_A_TIME = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles.

    Words are what ASCII white space separates, with A to Z lower-cased; repeated shingles count
    each time. A text with fewer words is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, WORDS_AT_A_TIME):
        part = words[start:start + WORDS_AT_A_TIME + shingle_words - 1]
        shifted = [part[i:] for i in range(min(shingle_words, len(part)))]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*shifted)),
            dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text",
                     output: str = "simhash", keep: list[str] | None = None) -> DataFrame:
    """Adds the 64-bit fingerprint of each whole text as a signed long."""
    def make():
        return lambda texts: (np.array([fingerprint(t, shingle_words) for t in texts],
                                       dtype=np.uint64).view(np.int64),)

    return append_columns(docs, [text], f"`{output}` long", make, keep)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the sequence in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A static tree over 64-bit codes, with FAN_OUT members to a group.

    With `shared`, only those bits of each code count.
    """

    def __init__(self, codes: np.ndarray, shared: np.ndarray | None = None):
        order = np.argsort(gray_rank(codes), kind="stable")
        self.codes = codes[order]
        #: Where each code stood in the array that was given.
        self.order = order
        # Per level, from the codes up: a value of each group and the bits its members share.
        every = np.full(len(codes), ~np.uint64(0)) if shared is None else shared[order]
        levels = [(self.codes, every)]
        while len(levels[-1][0]) > FAN_OUT:
            value, shared = levels[-1]
            begin = np.arange(0, len(value), FAN_OUT)
            differ = np.bitwise_or.reduceat(value ^ np.repeat(value[begin], np.diff(
                [*begin, len(value)])), begin)
            levels.append((value[begin], np.bitwise_and.reduceat(shared, begin) & ~differ))
        # From the top down, each level keeps only the bits that its parent does not store.
        self.levels = []
        for depth, (value, shared) in enumerate(levels):
            own = shared
            if depth + 1 < len(levels):
                own = shared & ~levels[depth + 1][1][np.arange(len(value)) // FAN_OUT]
            self.levels.insert(0, (value, own))

    def search(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields all pairs (query number, code number) that differ in at most `distance` bits."""
        block = max(1, FRONTIER // max(1, len(self.levels[0][0])))
        for start in range(0, len(queries), block):
            count = min(block, len(queries) - start)
            top = len(self.levels[0][0])
            yield from self._descend(
                queries, 0, np.repeat(np.arange(start, start + count), top),
                np.tile(np.arange(top), count), np.zeros(count * top, np.uint8), distance)

    def _descend(self, queries, depth, query, group, differences, distance):
        value, own = self.levels[depth]
        differences = differences + np.bitwise_count((queries[query] ^ value[group]) & own[group])
        near = differences <= distance
        query, group, differences = query[near], group[near], differences[near]
        if depth + 1 == len(self.levels):
            yield query, group
            return
        members = len(self.levels[depth + 1][0])
        for start in range(0, len(query), FRONTIER // FAN_OUT):
            part = slice(start, start + FRONTIER // FAN_OUT)
            below = (group[part, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            there = below < members
            yield from self._descend(
                queries, depth + 1, np.repeat(query[part], FAN_OUT)[there], below[there],
                np.repeat(differences[part], FAN_OUT)[there], distance)


class _Forest:
    """Keeps only links that join two parts, so that a dense group yields few of them."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = root[root]
                if np.array_equal(up, root):
                    break
                root[:] = up


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links `a`, `b` between codes that connect all codes within `distance` bits of each other.

    `codes` has one long column `code` of distinct values. They are dealt into shards that are
    ranges of the Gray order. A shard's shared bits are the top of the index: a code is sent to
    the shards, its own and later ones, whose shared bits it meets within `distance`. The number
    of shards bounds what is broadcast. Within a shard only a spanning forest of the links is
    kept; it connects the same codes as all of them.
    """
    spark = codes.sparkSession
    ship_package(spark)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 -(-codes.count() // SHARD_ROWS))
    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    # Flipping the top bit makes the signed order the order of the unsigned ranks.
    ranked = codes.select("code", rank.bitwiseXOR(F.lit(-1 << 63)).alias("rank"))
    quantiles = [i / shards for i in range(1, shards)] or [0.5]
    bounds = np.unique(np.array(
        ranked.select(F.percentile_approx("rank", quantiles, 100 * shards)).first()[0] or [],
        dtype=np.int64))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(bounds, batch.column("rank").to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(shard)],
                                             names=["code", "shard"])

    dealt = ranked.mapInArrow(number, "code long, shard long").checkpoint()
    tops = (dealt.groupBy("shard").agg(F.min("code").alias("value"), F.expr(
        "~(bit_or(code) ^ bit_and(code))").alias("shared")).orderBy("shard").toPandas())
    top_shard = tops["shard"].to_numpy()
    value, shared = (tops[c].to_numpy(np.int64).view(np.uint64) for c in ("value", "shared"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per batch and shard, with the codes as a binary: members (0), guests (1)."""
        top = GrayIndex(value, shared)
        for batch in batches:
            code = batch.column("code").to_numpy().view(np.uint64)
            own = batch.column("shard").to_numpy()
            found = [(q, top_shard[top.order[g]]) for q, g in top.search(code, distance)]
            query, to = (np.concatenate(x) for x in zip(*found)) if found else (own[:0], own[:0])
            wanted = to >= own[query]
            query, to = query[wanted], to[wanted]
            key = to * 2 + (to > own[query])
            order = np.argsort(key, kind="stable")
            keys, begin = np.unique(key[order], return_index=True)
            packed = [code[x].tobytes() for x in np.split(query[order], begin[1:])] if len(keys) else []
            shard, role = keys // 2, keys % 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int64()), pa.array(role.astype(np.int32)),
                 pa.array(packed, pa.binary())], names=["shard", "role", "codes"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, members first, so one shard's members are held at a time."""
        shard, members, index = None, [], None
        for batch in batches:
            for s, role, packed in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if s != shard:
                    if members:
                        yield _forest_links(GrayIndex(np.concatenate(members)), None, distance)
                    shard, members, index = s, [], None
                if role == 0:
                    members.append(np.frombuffer(packed, np.uint64))
                    continue
                if index is None:
                    index = GrayIndex(np.concatenate(members))
                    members = []
                    yield _forest_links(index, None, distance)
                yield _forest_links(index, np.frombuffer(packed, np.uint64), distance)
        if members:
            yield _forest_links(GrayIndex(np.concatenate(members)), None, distance)

    sent = dealt.mapInArrow(send, "shard long, role int, codes binary")
    return (sent.repartition(shards, "shard").sortWithinPartitions("shard", "role")
            .mapInArrow(link, "a long, b long"))


def _forest_links(index: GrayIndex, guests: np.ndarray | None, distance: int) -> pa.RecordBatch:
    """Links among the index's codes, or between guests and the codes."""
    size = len(index.codes)
    queries, shift = (index.codes, 0) if guests is None else (guests, size)
    forest = _Forest(size + (0 if guests is None else len(guests)))
    for query, code in index.search(queries, distance):
        forest.add(query + shift, code)
    codes = index.codes if guests is None else np.concatenate([index.codes, guests])
    linked = np.flatnonzero(forest.root != np.arange(len(codes)))
    return pa.RecordBatch.from_arrays(
        [pa.array(codes[x].view(np.int64)) for x in (linked, forest.root[linked])],
        names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns `doc_id`, `simhash` and `component_id` for every row of `docs`.

    Documents are linked if their fingerprints differ in at most `distance` bits; the component
    is named by the smallest `doc_id` that links lead to. Equal fingerprints are one node, so
    copies are never paired up. NULL texts count as empty, and all texts without words are
    linked. Rows with a repeated `doc_id` are each returned; rows whose `doc_id` is NULL keep
    their fingerprint and take part, but cannot name a component.
    """
    shared_dir(docs.sparkSession)
    marked = add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")),
                              shingle_words, "_text", keep=["doc_id"]).checkpoint()
    classes = marked.groupBy("simhash").agg(F.min("doc_id").alias("_first")).checkpoint()
    codes = connected_components(near_links(classes.select(F.col("simhash").alias("code")), distance))
    # Components of codes, then the smallest document of each.
    placed = (classes.join(codes.withColumnRenamed("node", "simhash"), "simhash", "left")
              .withColumn("component", F.coalesce("component", "simhash")))
    first = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = placed.join(first, "component").select("simhash", "component_id")
    return marked.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The rows of `docs` whose `doc_id` names their component: one document of each group.

    Rows that repeat a kept `doc_id` stay with it, and rows without `doc_id` stay.
    """
    name = free_name("_kept", docs.columns)
    kept = (near_duplicates(docs, shingle_words, distance)
            .where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))
            .select(F.col("doc_id").alias(name)).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
