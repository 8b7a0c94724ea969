"""Token counts of whole texts, with very long ones encoded as overlapping chunks.

A long text is cut into chunks that overlap, so that many tasks can share it. Each chunk is encoded
by itself and reports where its tokens in the overlaps begin and end. Merges never look further than
the two tokens beside a boundary, so where both chunks have the same token in the same place, the
whole text has it too, and the counts are joined there. If an overlap holds no such token, the text is
encoded again with wider ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.batches import append_columns, free_name, quoted
from shelfscan.session import shared_dir, ship_package

# Characters from one chunk's start to the next one's, and how far a chunk reaches beyond that.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
# Both grow by this factor for texts whose chunks have no token in common.
WIDEN = 4


class PieceModel:
    """A sentencepiece model, and how many characters each of its tokens stands for."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chars = np.array([self._chars(i) for i in range(self.processor.get_piece_size())])

    def _chars(self, token: int) -> int:
        """A character that takes several byte tokens counts with the first of them."""
        piece = self.processor.id_to_piece(token)
        if self.processor.is_byte(token):
            return int(not 0x80 <= int(piece[1:-1], 16) < 0xC0)
        return len(piece)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def places(self, chunk: str, start: int, foreign: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token of a chunk that begins at `start`, its begin and a code of its place.

        Equal codes stand for the same characters of the text. Tokens that say nothing about the
        whole text have the code `foreign`: the first, which holds the space that the model puts
        before every text, and bytes that continue a character.
        """
        chars = self.chars[self.encode([chunk])[0]]
        end = np.cumsum(chars) + (start - 1)
        begin = end - chars
        codes = np.where(chars > 0, begin << 32 | end, foreign)
        codes[:1] = foreign
        return begin, codes


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    """One per Python worker."""
    return PieceModel(path)


def _cut(chunk: int, overlap: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in batches:
            for row in range(batch.num_rows):
                key = batch.column(0)[row].as_py()
                if key in seen:
                    continue
                seen.add(key)
                text = batch.column(1)[row].as_py()
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(starts)), pa.array(range(len(starts)), pa.int32()),
                     pa.array([text[s:s + chunk + overlap] for s in starts])],
                    names=["key", "number", "chunk"])

    return cut


def _encode(path: str, chunk: int, overlap: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = _model(path), set()
        for batch in batches:
            for row in range(batch.num_rows):
                key, number, text = (c[row].as_py() for c in batch.columns)
                if (key, number) in seen:
                    continue
                seen.add((key, number))
                start = number * chunk
                begin, codes = model.places(text, start, -1)
                head = np.where(codes == -1, -2, codes)[begin < start + overlap]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key]), pa.array([number], pa.int32()), pa.array([len(codes)], pa.int64()),
                     pa.array([head], pa.list_(pa.int64())),
                     pa.array([codes[begin >= start + chunk]], pa.list_(pa.int64()))],
                    names=["key", "number", "tokens", "head", "tail"])

    return encode


def _count_chunked(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """`key`, `tokens` and whether all chunks could be `joined`, for each distinct text."""
    pieces = texts.mapInArrow(_cut(chunk, overlap), "key string, number int, chunk string")
    encoded = pieces.repartition("key", "number").mapInArrow(
        _encode(path, chunk, overlap),
        "key string, number int, tokens long, head array<long>, tail array<long>")
    by_number = Window.partitionBy("key").orderBy("number")
    seams = encoded.withColumn("next", F.lead("head").over(by_number)).withColumn(
        "common", F.try_element_at(F.array_intersect("tail", "next"), F.lit(1)))
    # Counted twice: this chunk's tokens behind the common one, and the next one's up to it.
    twice = (F.size("tail") - F.array_position("tail", F.col("common"))
             + F.array_position("next", F.col("common")))
    return seams.groupBy("key").agg(
        F.sum(F.col("tokens") - F.coalesce(twice, F.lit(0))).alias("tokens"),
        F.bool_and(F.col("next").isNull() | F.col("common").isNotNull()).alias("joined"))


def count_long_texts(texts: DataFrame, model_path: str, chunk: int = CHUNK_CHARS,
                     overlap: int = OVERLAP_CHARS) -> DataFrame:
    """`key` and `tokens` for each distinct text of a frame with the columns `key` and `text`."""
    ship_package(texts.sparkSession)
    shared_dir(texts.sparkSession)
    done = None
    while True:
        counted = _count_chunked(texts, model_path, chunk, overlap).checkpoint()
        joined = counted.where("joined").select("key", "tokens")
        done = joined if done is None else done.union(joined)
        failed = counted.where("not joined").select("key")
        if failed.isEmpty():
            return done
        texts = texts.join(failed, "key", "left_semi")
        # In the end one chunk holds the whole text.
        chunk, overlap = chunk * WIDEN, overlap * WIDEN


def add_token_counts(docs: DataFrame, model_path: str, text: str = "text",
                     output: str = "n_tokens", keep: list[str] | None = None,
                     chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Adds the number of tokens that a sentencepiece model gives each whole text.

    `model_path` must be readable on every executor. No begin or end token is counted, and control
    strings in a text are ordinary text. A NULL or empty text has 0 tokens. Repeated rows are each
    returned, and copies of a long text are encoded once. `keep` names the columns of `docs` to carry
    along, all by default; one named like `output`, whatever its case, is replaced.
    """
    if not 0 < overlap <= chunk:
        raise ValueError("the overlap must be between 1 and the chunk's length")

    def make() -> Callable:
        model = _model(model_path)
        return lambda texts: ([len(ids) for ids in model.encode([t or "" for t in texts])],)

    source = F.col(quoted(text))
    is_long = F.coalesce(F.length(source) > chunk, F.lit(False))
    short = append_columns(docs.where(~is_long), [text], f"{quoted(output)} long", make, keep)
    names = short.columns[:-1]
    key = free_name("_key", [*names, output])
    hashed = F.sha2(source, 256)
    counted = count_long_texts(docs.where(is_long).select(hashed.alias("key"), source.alias("text")),
                               model_path, chunk, overlap)
    counted = counted.select(F.col("key").alias(key), F.col("tokens").alias(output))
    long = docs.where(is_long).select(*[F.col(quoted(c)) for c in names], hashed.alias(key)).join(counted, key)
    return short.union(long.select(*[F.col(quoted(c)) for c in [*names, output]]))
