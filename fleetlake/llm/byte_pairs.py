"""Byte-level BPE encoding and decoding, with each distinct word folded once in a task.

A text is cut into words by the vocabulary's split pattern.  A fold over a
word's bytes merges the neighbouring pieces of lowest rank, the leftmost first,
until no pair has a rank.  A task keeps the ids of the words it has met, so a
word costs one lookup from its second time on, and texts are never shuffled.
Decoding concatenates the pieces' bytes.

Defined results: a null or empty text has no ids and decodes to no bytes;
repeated rows are encoded one by one; a byte without a rank raises an error.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets its words when it has met this many different ones.
MOST_WORDS = 500_000
ID = np.dtype("<u4")
#: Ids leave a task after this many texts, so it never holds those of a whole batch.
_TEXTS_AT_ONCE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Where the piece that starts at a byte ends (0: none starts there), and where the piece before it starts.
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not 0 < middle < stop or end[middle] != stop:
            continue  # one of the two pieces has merged with another since
        end[start], end[middle] = stop, 0
        wider = [(before[start], stop)] if start else []
        if stop < size:
            before[stop] = start
            wider.append((start, end[stop]))
        for a, b in wider:
            if (rank := ranks.get(word[a:b])) is not None:
                heappush(pairs, (rank, a, b))
    return [ranks[word[i:end[i]]] for i in range(size) if end[i]]


class Words(dict):
    """The ids of every word met so far, as unsigned 32-bit little-endian integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(fold(word.encode(), self.ranks), ID).tobytes()
        return ids


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            yield texts.slice(at, _TEXTS_AT_ONCE)


class BytePairs:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def encoder(self):
        """A function from a text to its ids, as bytes."""
        import regex

        split, words = regex.compile(PATTERN).findall, Words(self.ranks)

        def encode(text: str | None) -> bytes:
            if len(words) > MOST_WORDS:
                words.clear()
            return b"".join(map(words.__getitem__, split(text or "")))

        return encode

    def decoder(self):
        """A function from ids, as bytes, to the text's bytes."""
        pieces = {rank: piece for piece, rank in self.ranks.items()}
        return lambda ids: b"".join(map(pieces.__getitem__, np.frombuffer(ids, ID).tolist()))

    def encode(self, text: str) -> Column:
        """The ids of a text column."""
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in _parts(batches):
                ids = [encode(t.as_py()) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]) // ID.itemsize
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(ids), "<i4")))

        return F.arrow_udf(run, "array<int>")(F.col(text))

    def round_trip(self, text: str) -> Column:
        """``ids`` of a text column, four little-endian bytes each, and the bytes ``decoded`` from them."""
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode, decode = self.encoder(), self.decoder()
            for texts in _parts(batches):
                ids = [encode(t.as_py()) for t in texts]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(map(decode, ids), pa.binary())], ["ids", "decoded"])

        return F.arrow_udf(run, "struct<ids:binary,decoded:binary>")(F.col(text))
