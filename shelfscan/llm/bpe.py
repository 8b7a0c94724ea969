"""Byte-level BPE by prefix dynamic programming.

Every prefix of a piece of text has one BPE encoding, and so one last token. `PrefixTable` stores
that token for each prefix. The last token of a longer prefix is the one that ends there and can
stand after the last token of what precedes it, so appending bytes never changes earlier entries,
and after an edit only the entries from the edit to the point where they agree again are redone.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from shelfscan.llm.batches import append_columns

# The split pattern of the 50k byte-level vocabularies; \s there means Unicode's White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A space between two other white-space characters, or at the end after one, may share a match
# with what stands before it.
TANGLED = regex.compile(r"\s \s|\s $")
# Chunks and pairs kept per Python worker, which lives on between tasks; about 200 bytes each.
CACHED_CHUNKS = 300_000
CACHED_PAIRS = 300_000
# Characters encoded at a time.
GROUP_CHARS = 8_000_000


class Vocabulary:
    """Token ranks, with the merge that forms each token and which tokens can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = [len(t) for t in self.tokens]
        self.longest = max(self.lengths)
        self._edges: dict[int, tuple[list[int], list[int]]] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge forms `token`, None for a single byte."""
        parts = list(self.tokens[token])
        if len(parts) == 1:
            return None
        parts = [bytes([b]) for b in parts]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
            best = min(merges)
            if best >= token:
                raise ValueError(f"token {token} can't be formed by merges")
            i = merges.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def edges(self, token: int) -> tuple[list[int], list[int]]:
        """Tokens that stand at the left and at the right edge while merges form `token`."""
        known = self._edges.get(token)
        if known is None:
            parts = self.parts(token)
            known = ([token], [token]) if parts is None else (
                [*self.edges(parts[0])[0], token], [*self.edges(parts[1])[1], token])
            self._edges[token] = known
        return known

    def neighbours(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens apart when their bytes stand side by side.

        Replays the merges next to the seam in order of rank. The seam closes if the tokens that
        touch it can merge before either of them grows on; at equal rank the leftmost merge wins.
        """
        ends, starts = self.edges(left)[1], self.edges(right)[0]
        i = j = 0
        apart = True
        while apart:
            grown_left = ends[i + 1] if i + 1 < len(ends) else None
            grown_right = starts[j + 1] if j + 1 < len(starts) else None
            joined = self.ranks.get(self.tokens[ends[i]] + self.tokens[starts[j]])
            if joined is not None and ((grown_left is None or joined < grown_left)
                                       and (grown_right is None or joined <= grown_right)):
                apart = False
            elif grown_left is None and grown_right is None:
                break
            elif grown_right is None or (grown_left is not None and grown_left <= grown_right):
                i += 1
            else:
                j += 1
        if len(self.known_pairs) >= CACHED_PAIRS:
            self.known_pairs.clear()
        self.known_pairs[left, right] = apart
        return apart


class PrefixTable:
    """The last token of the encoding of every prefix of some bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def _extend(self, until: int) -> None:
        """Fills in the entries of the prefixes up to `until` bytes."""
        data, last, longest = self.data, self.last, self.vocabulary.longest
        token_of, pair_known = self.vocabulary.ranks.get, self.vocabulary.known_pairs.get
        for end in range(len(last), until + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_of(data[start:end])
                if token is None:
                    continue
                if start == 0:
                    break
                apart = pair_known((last[start], token))
                if apart or apart is None and self.vocabulary.neighbours(last[start], token):
                    break
            else:
                raise ValueError(f"no token covers byte {data[end - 1]}")
            last.append(token)

    def append(self, data: bytes) -> None:
        """Extends the table; the entries of earlier prefixes stay as they are."""
        self.data += data
        self._extend(len(self.data))

    def change_to(self, data: bytes) -> None:
        """Makes this the table of `data`, keeping the entries of the prefix both have in common."""
        same, old = 0, self.data
        for a, b in zip(old, data):
            if a != b:
                break
            same += 1
        self.data = data
        del self.last[same + 1:]
        self._extend(len(data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Puts `data` in place of bytes `start` to `stop`; returns how many entries were redone.

        Behind the edit the old entries hold again once as many in a row agree with the new ones
        as the longest token has bytes, since no entry looks further back.
        """
        tail = self.last[stop + 1:]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start + 1:]
        after, agree = start + len(data), 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            if end > after:
                agree = agree + 1 if self.last[end] == tail[end - after - 1] else 0
                if agree >= self.vocabulary.longest:
                    self.last.extend(tail[end - after:])
                    return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        out, end, last, lengths = [], len(self.data), self.last, self.vocabulary.lengths
        while end:
            token = last[end]
            out.append(token)
            end -= lengths[token]
        out.reverse()
        return out


class ChunkCache:
    """Encodes texts by way of the chunks between their spaces, each of which is encoded once.

    `encode_all` gives the ids of each of several texts. Ids are kept as little-endian 32-bit
    integers. A full cache starts anew.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]],
                 size: int = CACHED_CHUNKS):
        self._encode_all, self._size = encode_all, size
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; a NULL text has none.

        No match of the split pattern runs across a space that has no white space on one of its
        sides, so what stands between such spaces can be encoded by itself.
        """
        out: list[bytes] = []
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            whole = not text or TANGLED.search(text)
            group.append([text or ""] if whole else text.split(" "))
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                out += self._encode_group(group)
                group, chars = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        heads = self._encode_all([chunks[0] for chunks in group])
        known = self._known
        if len(known) > self._size:
            known.clear()
        words = sorted({c for chunks in group for c in chunks[1:] if c not in known})
        known.update(zip(words, self._encode_all([f" {w}" for w in words]), strict=True))
        return [head + b"".join(map(known.__getitem__, chunks[1:]))
                for head, chunks in zip(heads, group, strict=True)]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Reads a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(load_ranks(path))


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkCache:
    """One per Python worker, so that later tasks find the chunks of earlier ones."""
    return ChunkCache(table_encoder(_vocabulary(path)))


def table_encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[bytes]]:
    """Encodes texts: each match of the split pattern by itself, by its prefix table.

    One table serves all matches. Sorted texts share much of their beginnings, and with them the
    table's entries.
    """
    table, whole = PrefixTable(vocabulary), vocabulary.ranks.get

    def encode(text: str) -> bytes:
        ids: list[int] = []
        # A word of letters with the space before it is one match.
        word = text[:1] == " " and text[1:].isalpha()
        for piece in (text,) if word else SPLIT.findall(text):
            data = piece.encode("utf-8", "replace")
            token = whole(data)
            if token is None:
                table.change_to(data)
                ids += table.ids()
            else:
                ids.append(token)
        return array("I", ids).tobytes()

    return lambda texts: [encode(t) for t in texts]


def decode(ids: bytes, vocabulary: Vocabulary) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Adds the ids of each whole text as a binary of little-endian 32-bit integers.

    With `decoded`, a column of that name holds the bytes that the ids decode to. This takes one
    pass through Python, where `decode_ids` after it would take two in the same task.

    `ranks_path` is the vocabulary file, readable on every executor. Special tokens are never
    produced. A NULL text is encoded as an empty one, which has no ids.
    """
    def make():
        encoder, vocabulary = _encoder(ranks_path), _vocabulary(ranks_path)

        def encode(texts: list[str | None]) -> tuple:
            found = encoder.encode(texts)
            return (found, [decode(f, vocabulary) for f in found]) if decoded else (found,)

        return encode

    outputs = f"`{ids}` binary" + (f", `{decoded}` binary" if decoded else "")
    return append_columns(docs, [text], outputs, make, keep)


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded",
               keep: list[str] | None = None) -> DataFrame:
    """Adds the bytes that a binary column of ids stands for; NULL gives NULL."""
    def make():
        vocabulary = _vocabulary(ranks_path)
        return lambda rows: ([None if r is None else decode(r, vocabulary) for r in rows],)

    return append_columns(docs, [ids], f"`{output}` binary", make, keep)
