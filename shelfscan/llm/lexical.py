"""Ranked lexical search with range-maximum tables over posting lists.

A posting list holds, for one term, the documents it occurs in and what it adds to each one's score. A
sparse table over the list gives the largest of these impacts between any two documents. Summed over a
query's terms, such maxima bound the score of every document in an interval. A search keeps intervals,
takes those with the highest bounds first, scores the document with the largest single impact and
splits the interval there. It ends when no bound reaches the k-th score found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.batches import bounded_parts
from shelfscan.session import new_output_dir, ship_package

# Distinct terms of the items that are searched together; every task holds them.
BLOCK_TERMS = 200_000
# Postings indexed together in a task, and intervals split at a time.
SHARD_POSTINGS = 1_000_000
FRONTIER = 256

# ASCII letters and digits and all other characters beyond ASCII make up terms; A to Z are lower-cased.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(
    range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; a NULL text has none."""
    return (text or b"").translate(_TERM_BYTES).split()


class PostingIndex:
    """Posting lists of some documents, each with its sparse table of maxima."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """`docs`, `terms` and `impacts` describe postings; `docs` are places in `doc_ids`."""
        by_id = np.argsort(doc_ids, kind="stable")
        self.doc_ids = doc_ids[by_id]
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        keys = terms.astype(np.int64) << 32 | place[docs]
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        lists = np.flatnonzero(np.diff(self.keys >> 32, prepend=-1))
        longest = int(np.diff(np.r_[lists, len(keys)]).max(initial=1))
        # peaks[j][i]: where the largest of the 2^j impacts from i on stands, the first of equal ones.
        self.peaks = np.empty((longest.bit_length(), len(keys)), np.int32)
        self.peaks[0] = np.arange(len(keys))
        for j in range(1, len(self.peaks)):
            half, below = 1 << (j - 1), self.peaks[j - 1]
            self.peaks[j] = below
            left, right = below[:-half], below[half:]
            self.peaks[j, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)

    def largest(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact in each range of postings; 0 for an empty one."""
        filled = stop > start
        level = np.frexp(np.maximum(stop - start, 1))[1] - 1
        start = np.minimum(start, len(self.keys) - 1)
        a, b = self.peaks[level, start], self.peaks[level, np.maximum(stop - (1 << level), start)]
        best = np.where(self.impacts[b] > self.impacts[a], b, a)
        return best, np.where(filled, self.impacts[best], 0)

    def search(self, query: np.ndarray, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the best documents into the k `scores` and ids `found` so far, best first.

        Places that are still free have score 0 and the smallest id, so nothing ties with them.
        """
        first_key = query.astype(np.int64) << 32
        start = np.searchsorted(self.keys, first_key)[None, :]
        stop = np.searchsorted(self.keys, first_key + (1 << 32))[None, :]
        lowest = np.zeros(1, np.int64)
        peak, value = self.largest(start, stop)
        width = 1
        while True:
            bound = value.sum(axis=1)
            alive = (bound > scores[-1]) | (bound == scores[-1]) & (
                self.doc_ids[np.minimum(lowest, len(self.doc_ids) - 1)] < found[-1])
            if not alive.any():
                return scores, found
            start, stop, lowest, peak, value, bound = (
                x[alive] for x in (start, stop, lowest, peak, value, bound))
            rest = slice(0, 0)
            if len(bound) > width:
                order = np.argpartition(-bound, width)
                start, stop, lowest, peak, value = (x[order] for x in (start, stop, lowest, peak, value))
                rest = slice(width, None)
            now = slice(0, width)
            strongest = np.take_along_axis(peak[now], value[now].argmax(axis=1)[:, None], axis=1)
            doc = self.keys[strongest] & 0xFFFFFFFF
            at = np.searchsorted(self.keys, first_key + doc)
            there = (at < stop[now]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == first_key + doc)
            score = np.where(there, self.impacts[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1)
            scores, found = _best(np.r_[scores, score], np.r_[found, self.doc_ids[doc[:, 0]]], len(scores))
            halves = [(start[now], at, lowest[now]), (at + there, stop[now], doc[:, 0] + 1)]
            new_start, new_stop, new_lowest = (np.concatenate(x) for x in zip(*halves))
            new_peak, new_value = self.largest(new_start, new_stop)
            start, stop, lowest, peak, value = (np.concatenate([old[rest], new]) for old, new in (
                (start, new_start), (stop, new_stop), (lowest, new_lowest), (peak, new_peak), (value, new_value)))
            width = min(2 * width, FRONTIER)


def _best(scores: np.ndarray, found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((found, -scores))[:k]
    return scores[order], found[order]


def _index_documents(vocabulary: dict[bytes, int]) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_parts(batches):
            lengths, keys = [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = terms(text)
                lengths.append(len(words))
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                keys.append(known[known >= 0] | row << 32)
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            offsets = pa.array(np.searchsorted(keys >> 32, np.arange(batch.num_rows + 1)), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32)))
                       for x in (keys & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *columns],
                names=["doc_id", "length", "terms", "counts"])

    return index


def _count_documents(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])],
                                         names=["term", "documents"])

    return count


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and lengths of documents, and the document, term and count of each posting."""
    held: list[tuple[np.ndarray, ...]] = []
    size = docs = 0
    for batch in batches:
        start = 0
        ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SHARD_POSTINGS - size, "right")))
            part = batch.slice(start, stop - start)
            sizes = part.column(2).value_lengths().to_numpy()
            held.append((part.column(0).to_numpy(), part.column(1).to_numpy(),
                         np.repeat(np.arange(docs, docs + len(sizes)), sizes),
                         part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()))
            size, docs, start = size + int(sizes.sum()), docs + len(sizes), stop
            if size >= SHARD_POSTINGS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size, docs = [], 0, 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _search_items(items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, documents: int,
                  words: int, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(k, np.int64), np.full(k, np.iinfo(np.int64).min)) for _ in items]
        for doc_ids, lengths, docs, held, counts in _shards(batches):
            # Python's integers, as the product may exceed 64 bits in a very large collection.
            norm = np.array([10 + 90 * n * documents // words for n in lengths.tolist()], np.int64)
            times = counts.astype(np.int64)
            impacts = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * norm[docs]))
            index = PostingIndex(doc_ids, docs, held, impacts)
            best = [index.search(query, *b) for (_, query), b in zip(items, best, strict=True)]
        for (item, _), (scores, found) in zip(items, best, strict=True):
            real = scores > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * int(real.sum()), pa.int64()), pa.array(found[real]), pa.array(scores[real])],
                names=["item_id", "doc_id", "score"])

    return search


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_parts(batches):
        own = [sorted(set(terms(t))) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.binary()))],
                                         names=["item_id", "terms"])


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring documents for each item: `item_id`, `rank`, `doc_id` and `score`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other columns are ignored. A
    document's score adds up, for each distinct term of the item, how rare the term is times how much of
    the document it makes up. Only scores above 0 count, and equal ones go to the smaller `doc_id`.

    NULL and empty texts have no terms, so they are never found and find nothing. Documents without
    `doc_id` take no part. Rows that repeat a `doc_id` are documents of their own; rows of `items` that
    share an `item_id`, also a NULL one, are one item with all their terms.

    Items are searched in blocks of about BLOCK_TERMS terms. For each block the documents are read
    once and their postings written to the shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = (items.select("item_id", "text").mapInArrow(_item_terms, "item_id long, terms array<binary>")
             .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = found.union(_search_block(texts, [(r["item_id"], r["terms"]) for r in own], k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(texts: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(t) for _, own in items for t in own}))}
    folder = new_output_dir(spark, "postings")
    texts.mapInArrow(_index_documents(vocabulary),
                     "doc_id long, length long, terms array<int>, counts array<int>").write.parquet(folder)
    index = spark.read.parquet(folder)
    documents, words = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    held = np.zeros(len(vocabulary), np.int64)
    counts = index.select("terms").mapInArrow(_count_documents(len(vocabulary)), "term int, documents long")
    for row in counts.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        held[row["term"]] = row["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()],
                       np.int64)
    queries = [(item, np.array([vocabulary[bytes(t)] for t in own], np.int64)) for item, own in items if own]
    return index.mapInArrow(_search_items(queries, weights, documents, words or 1, k),
                            "item_id long, doc_id long, score long")
