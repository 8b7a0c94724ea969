"""Packs tokenised documents into sequences of a fixed length by the sum-of-squares rule.

Open sequences are counted by the room they have left. Each piece goes where the sum of the
squared counts becomes smallest, which keeps many different gaps open for the pieces to come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfscan.llm.batches import append_columns, quoted
from shelfscan.llm.bpe import SPLIT, ChunkCache, load_ranks
from shelfscan.session import ship_package

# Pieces packed together in one task. Each group needs one to three sequences more than its tokens
# would fill, so groups are large; a piece's row is small, as it need not hold the tokens.
PIECES_PER_GROUP = 50_000


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkCache:
    """One per Python worker, so that later tasks find the chunks of earlier ones."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, special_tokens={},
                                 mergeable_ranks=load_ranks(path))
    return ChunkCache(lambda texts: [
        np.array(encoding.encode_ordinary(t), dtype="<u4").tobytes() for t in texts])


def tokenise(docs: DataFrame, ranks_path: str, end_id: int, text: str = "text",
             ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Adds each text's ids, then `end_id`, as a binary of little-endian 32-bit integers.

    A NULL text is taken as an empty one.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def make() -> Callable:
        encoder = _encoder(ranks_path)
        return lambda texts: ([ids + end for ids in encoder.encode(texts)],)

    return append_columns(docs, [text], f"`{ids}` binary", make, keep)


def cut(docs: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """One row per piece of at most `capacity` tokens, with its `piece`, `start` and `length`.

    Only longer documents are cut. The first piece takes what is left over, so all others are
    full. A document without tokens has one piece of length 0.
    """
    size = (F.length(F.col(quoted(ids))) / 4).cast("long")
    count = F.greatest(F.lit(1), F.ceil(size / capacity))
    first = size - (count - 1) * capacity

    def piece(number: F.Column) -> F.Column:
        start = F.when(number == 0, 0).otherwise(first + (number - 1) * capacity).cast("long")
        length = F.when(number == 0, first).otherwise(capacity).cast("long")
        own = F.substring(F.col(quoted(ids)), (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(number.alias("piece"), start.alias("start"), length.alias("length"), own.alias(ids))

    taken = {ids.lower(), "piece", "start", "length"}
    others = [F.col(quoted(c)) for c in docs.columns if c.lower() not in taken]
    return docs.select(*others, F.inline(F.transform(F.sequence(F.lit(0), (count - 1).cast("int")), piece)))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; the longest pieces are placed first.

    A new sequence is only begun when a piece fits into no open one. A piece of length 0 stands
    at the start of the first sequence.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # counts[g]: open sequences with room for g more tokens. Full ones are not counted.
    counts = np.zeros(capacity, dtype=np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity)]
    begun = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        if size == 0:
            break
        # By the room that would be left: how the sum changes if one sequence loses `size`.
        before, after = counts[size:], counts[:capacity - size]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if len(before) and before[0] > 0:
            change[0] = 1 - 2 * before[0]
        left = int(np.argmin(change)) if before.any() else capacity - size
        if before.any():
            place = open_at[left + size].pop()
            counts[left + size] -= 1
        else:
            place = begun
            begun += 1
        sequence[i], offset[i] = place, capacity - left - size
        if left:
            open_at[left].append(place)
            counts[left] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, total: int | None = None) -> DataFrame:
    """Adds `sequence_id` and `offset`, the place of each piece, given its `length`.

    The pieces are dealt into groups of about PIECES_PER_GROUP rows by a hash of all their
    columns, and each group is packed by itself.
    `total` is the number of pieces, or about that, if known; otherwise they are counted first. The
    sequences within a group are gapless from offset 0, and their ids are unique.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    groups = max(1, -(-(pieces.count() if total is None else total) // PIECES_PER_GROUP))
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    # Columns travel under plain names, as pandas functions take no others.
    plain = {name: f"c{i}" for i, name in enumerate(names)}
    added = [StructField("sequence", LongType()), StructField("place", LongType())]
    fields = [StructField(plain[f.name], f.dataType) for f in pieces.schema.fields]

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([plain[c] for c in ("doc_id", "piece") if c in names], kind="stable")
        sequence, offset = sum_of_squares(group[plain["length"]].to_numpy(), capacity)
        number = int(group["dealt"].iloc[0]) if len(group) else 0
        return group.drop(columns="dealt").assign(sequence=(number << 32) + sequence, place=offset)

    group = F.pmod(F.xxhash64(*[F.col(quoted(c)) for c in names]), F.lit(groups))
    dealt = pieces.select(*[F.col(quoted(c)).alias(p) for c, p in plain.items()], group.alias("dealt"))
    packed = dealt.groupBy("dealt").applyInPandas(place, StructType([*fields, *added]))
    return packed.toDF(*names, "sequence_id", "offset")
