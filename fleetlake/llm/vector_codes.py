"""Compressing vectors to four bytes by product quantization in whole numbers.

A vector's components become whole numbers and are cut into four parts.  Each
part is replaced by the number of the nearest entry in its codebook, which is
learned by k-means.

The nearest entry is found exactly without floating point.  A Walsh-Hadamard
transform of parts and entries keeps squared distances but for a factor, and puts
most of a difference into the first coordinates.  Summed coordinate by
coordinate, an entry is out as soon as its sum exceeds the whole distance of an
entry that looked near.

Defined results: vectors that are null or hold null, infinite or NaN components
have no code.  Shorter vectors are filled with zeros to the length of the
longest.  Components too large for exact 64-bit sums count as the largest that
fits.  Repeated rows are coded one by one; null ids come last.  Fewer vectors
than entries give smaller codebooks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_AT_ONCE = 1024
#: From this share of entries on, those left are looked at one by one.
_FEW = 0.1


def padded(width: int) -> int:
    """The power of two that a part of ``width`` components is filled up to."""
    return 1 << (width - 1).bit_length()


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """The transform along the last axis, filled up with zeros, by rising number of sign changes."""
    size = padded(parts.shape[-1])
    x = np.zeros((*parts.shape[:-1], size), np.int64)
    x[..., :parts.shape[-1]] = parts
    half = 1
    while half < size:
        pairs = x.reshape(*parts.shape[:-1], -1, 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        half *= 2
    at = np.arange(size)
    odd = np.bitwise_count(at[:, None] & at) & 1
    return x.reshape(*parts.shape[:-1], size)[..., np.argsort((np.diff(odd.astype(int)) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed part the nearest transformed entry, the first of equals, and the squared distance."""
    size, done = parts.shape[1], 0
    sums = np.zeros((len(parts), len(entries)), np.int64)
    near = np.ones(sums.shape, bool)
    while done < size and near.mean() > _FEW:
        for at in range(done, min(done + 4, size)):
            difference = parts[:, at, None] - entries[:, at]
            difference *= difference
            sums += difference
        done += 4
        bound = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        near = sums <= bound[:, None]
    # Few entries are left: go on with these alone.
    part, entry = np.nonzero(near)
    sums = sums[part, entry]
    while done < size:
        more = slice(done, done + 4)
        sums += ((parts[part, more] - entries[entry, more]) ** 2).sum(axis=1)
        near = sums <= bound[part]
        part, entry, sums, done = part[near], entry[near], sums[near], done + 4
    # A part's entries stand together in rising order.
    first = np.flatnonzero(np.diff(part, prepend=-1))
    least = np.minimum.reduceat(sums, first) if len(first) else sums
    hits = np.flatnonzero(sums == least[part])
    hits = hits[np.flatnonzero(np.diff(part[hits], prepend=-1))]
    return entry[hits], least // size


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``, the components as 32-bit whole numbers, of all usable vectors."""
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    most = (1 << 29) // padded(width)

    def convert(batches):
        for batch in batches:
            column = batch.column("embedding")
            values = column.flatten().cast(pa.float64())
            length = column.value_lengths().fill_null(0).to_numpy()
            row = np.repeat(np.arange(batch.num_rows), length)
            at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            numbers = values.to_numpy(zero_copy_only=False)  # nulls become NaN
            usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
            usable[row[~np.isfinite(numbers)]] = False
            whole = np.zeros((batch.num_rows, width * PARTS), "<i4")
            whole[row, at] = np.clip(np.floor(np.nan_to_num(numbers) * SCALE), -most, most)
            packed = pa.array([w.tobytes() for w in whole[usable]], pa.binary())
            kept = batch.select(["vec_id", "label"]).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*kept.columns, packed], names=["vec_id", "label", "parts"])

    id_, label = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return landed(vectors.select("vec_id", "label", "embedding").mapInArrow(
        convert, f"vec_id {id_}, label {label}, parts binary"))


def _blocks(batches):
    """Batches of bounded size with their parts, by row, part and component."""
    for batch in batches:
        for at in range(0, batch.num_rows, _AT_ONCE):
            some = batch.slice(at, _AT_ONCE)
            whole = np.frombuffer(b"".join(some.column("parts").to_pylist()), "<i4")
            yield some, whole.reshape(some.num_rows, PARTS, -1).astype(np.int64)


def learn_codebooks(rows: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, from the result of :func:`whole_numbers`.

    They start as the parts of the vectors with the smallest ids.  Each round
    moves every entry to the rounded-down mean of its parts; unused entries stay.
    """
    start = rows.orderBy(F.asc_nulls_last("vec_id"), "parts").limit(entries).select("parts").toArrow()
    if not start.num_rows:
        return np.zeros((PARTS, 0, 1), np.int64)
    books = np.concatenate([x for _, x in _blocks(start.to_batches())]).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(rows, books)
    return books


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    transformed = walsh_hadamard(books)
    width = books.shape[2]
    columns = [f"c{i}" for i in range(width)]

    def add_up(batches):
        """One row for each part's used entries: the sum of the parts nearest to it."""
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, parts in _blocks(batches):
            for p in range(PARTS):
                entry, _ = nearest_entries(walsh_hadamard(parts[:, p]), transformed[p])
                order = np.argsort(entry, kind="stable")
                used, first, n = np.unique(entry[order], return_index=True, return_counts=True)
                sums[p, used] += np.add.reduceat(parts[order, p], first)
                counts[p, used] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry]} | {
            c: sums[part, entry, i] for i, c in enumerate(columns)})

    total = (rows.select("parts").mapInArrow(add_up, "part long, entry long, " + ", ".join(
                 f"{c} long" for c in ["n", *columns]))
             .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *columns]]).toArrow())
    part, entry, n = (total.column(c).to_numpy() for c in ("part", "entry", "n"))
    moved = books.copy()
    moved[part, entry] = np.stack([total.column(c).to_numpy() for c in columns], axis=1) // n[:, None]
    return moved


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared distance to what it stands for."""
    transformed = walsh_hadamard(books)

    def run(batches):
        for batch, parts in _blocks(batches):
            found = [nearest_entries(walsh_hadamard(parts[:, p]), transformed[p]) for p in range(PARTS)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found), pa.int64())],
                names=["vec_id", "label", "code", "error"])

    id_, label = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return rows.mapInArrow(run, f"vec_id {id_}, label {label}, code binary, error long")


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([books[p, entry] for p, entry in enumerate(code)]) / SCALE
