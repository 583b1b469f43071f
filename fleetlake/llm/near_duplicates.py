"""Classes of near-duplicate texts by an exact n-gram Jaccard join.

A text is the set of its five-word shingles.  Sets of similar size divide the
universe of shingles into the same segments by a hash, more segments than two
linked sets can have differences; so linked sets agree on at least one segment
that isn't empty, and the hash of a segment's content is a key to join on.

A set needs one key more than it can have differing segments, if all sets take
theirs in one order.  Segments made of common shingles alone come last in it,
as their keys would cost most: documents that only share a passage don't meet.
A set with too few filled segments also gives a key for each shingle of its
prefix in that order, which any linked set must share.

Keys travel in packed blocks and are matched bucket by bucket.  Keys made of
common shingles may belong to any share of all sets and are joined row by row,
where Spark can split them.

Equal sets are one member.  A key's members first meet its smallest member
alone; then only members whose classes still differ meet each other.  A class
of thousands of copies therefore costs a row per copy and key, not per pair,
and no link between different texts is lost.  Before two sets are compared
exactly, bit sketches rule out most pairs: differing bits never outnumber
differing shingles.  Short sketches are compared where pairs arise, so sets that
only share a passage aren't written as pairs; large sets also have sketches that
grow with them.  Only the texts of the pairs left are moved.

Defined results: a text with fewer than five words is one shingle; a null text
or one without words has no shingle and is linked with nothing; repeated rows
share a class; a document without an id takes part without giving its class
a name.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed

WORDS_PER_SHINGLE = 5
#: Two sets are linked from this percentage of common shingles on.
PERCENT = 75
#: Segments for each shingle of the largest sets that use them.
SEGMENTS = 0.42
SKETCH_LONGS = 16
#: A shingle is common from this share of documents on.
COMMON_SHARE = 5e-4
#: About how many keys are matched at once.
BUCKET_KEYS = 2_000_000
NO_SHINGLES = np.empty(0, np.uint64)


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    seen: dict[bytes, int] = {}
    ids = np.array([seen[w] if w in seen else seen.setdefault(w, xxhash.xxh3_64_intdigest(w))
                    for w in found], np.uint64)
    n = min(len(ids), WORDS_PER_SHINGLE)
    total = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        total = _mixed(total + ids[i:len(ids) - n + 1 + i], i + 1)
    return np.unique(total)


def _contains(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which of ``own`` are among the sorted ``hashes``."""
    if not len(hashes):
        return np.zeros(len(own), bool)
    return hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own


def keys(own: np.ndarray, common: np.ndarray = NO_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked sets share at least one, and which of them are made of common shingles."""
    n, out, hot = len(own), [], []
    rare = ~_contains(common, own)
    least = -(-n * PERCENT // 100)
    # Linked sets meet in the segments for the smaller one's size; sizes of one bit length share theirs.
    for size in {n.bit_length(), least.bit_length()}:
        partner = min(n * 100 // PERCENT, (1 << size) - 1 if size < n.bit_length() else n * 100 // PERCENT)
        differences = (n + partner) * (100 - PERCENT) // (100 + PERCENT)
        where = _mixed(own, 77) % np.uint64(int(SEGMENTS * (1 << size)) + 2)
        order = np.argsort(where, kind="stable")
        filled, first = np.unique(where[order], return_index=True)
        found = _mixed(np.add.reduceat(_mixed(own, 78)[order], first) + filled, 100 + size)
        shared = ~np.logical_or.reduceat(rare[order], first)
        if len(filled) > differences:
            chosen = np.lexsort((found, shared))[:differences + 1]
            found, shared = found[chosen], shared[chosen]
        else:
            prefix = np.lexsort((own, ~rare))[:n - least + 1]
            out.append(_mixed(own[prefix], 5000 + size))
            hot.append(~rare[prefix])
        out.append(found)
        hot.append(shared)
    return np.concatenate(out), np.concatenate(hot)


def sketch(own: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """For each of ``64 * longs`` bits, whether an odd number of shingles falls on it."""
    odd = np.bincount((_mixed(own, 79) % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_sketch(own: np.ndarray) -> bytes | None:
    """A sketch of two to four bits for each shingle, if that is more than ``sketch`` has."""
    longs = 1 << (len(own) // 32).bit_length()
    return sketch(own, longs).tobytes() if longs > SKETCH_LONGS else None


def differing_bits(one: bytes, other: bytes) -> int:
    """In how many bits two sketches differ, once the longer is folded to the shorter's length."""
    size = min(len(one), len(other))
    folded = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, size), axis=0) for x in (one, other)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum(dtype=np.int64))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``member`` (a 128-bit name of the set), ``sketch`` and ``wide``.

    ``often`` lists, once in a batch, the shingles that are common in it and in how many of its rows they are.
    """
    def run(batches):
        for batch in batches:
            sets = [shingles(t or "") for t in batch.column("text").to_pylist()]
            names = [_mixed(s, 80).sum(dtype=np.uint64).tobytes() + _mixed(s, 81).sum(dtype=np.uint64).tobytes()
                     if len(s) else None for s in sets]
            often = [None] * len(sets)
            if sets:
                found, n = np.unique(np.concatenate(sets), return_counts=True)
                kept = n >= max(3, COMMON_SHARE * len(sets))
                often[0] = [{"shingle": s, "n": c} for s, c in zip(found[kept].view(np.int64).tolist(), n[kept].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                 pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([wide_sketch(s) for s in sets], pa.binary()), pa.array(often, often_type)],
                names=["doc_id", "n_shingles", "member", "sketch", "wide", "often"])

    often_type = pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, member binary, sketch array<long>, wide binary, "
             "often array<struct<shingle:long,n:long>>")


def common_shingles(described: DataFrame) -> np.ndarray:
    """Sorted hashes of common shingles: at most a document's mean number of them over ``COMMON_SHARE``."""
    rows = described.count()
    found = (described.select(F.inline("often")).groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(8, COMMON_SHARE * rows)).select("shingle").toArrow())
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def _postings(texts: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """Blocks of ``keys`` and of the ``ids`` that hold them, by ``bucket``; common keys have no bucket."""
    def run(batches):
        for batch in batches:
            found = [keys(s, common) if len(s) else (s, np.empty(0, bool))
                     for s in map(shingles, batch.column("text").to_pylist())]
            if not found:
                continue
            ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k, _ in found])
            all_keys, hot = (np.concatenate(c) for c in zip(*found))
            bucket = np.where(hot, -1, (all_keys % np.uint64(buckets)).astype(np.int64))
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            ends = pa.array(np.append(first, len(order)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if b < 0 else b for b in names.tolist()], pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(all_keys[order].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(ids[order]))], names=["bucket", "keys", "ids"])

    return texts.mapInArrow(run, "bucket long, keys array<long>, ids array<long>")


def _meet(block: pa.Table) -> pa.Table:
    """``key``, its smallest member ``a`` and each member ``id``, for keys of several members.

    Keys with the same members are one.
    """
    found, ids = (pa.chunked_array([c.flatten() for c in block.column(name).chunks], pa.int64()).to_numpy()
                  for name in ("keys", "ids"))
    order = np.lexsort((ids, found))
    found, ids = found[order], ids[order]
    new = np.append(True, (found[1:] != found[:-1]) | (ids[1:] != ids[:-1]))[:len(found)]
    found, ids = found[new], ids[new]
    start = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    size = np.diff(np.append(start, len(found)))
    start, size = start[size > 1], size[size > 1]
    sums = np.append(np.uint64(0), np.cumsum(_mixed(ids.view(np.uint64), 82)))
    name, first = np.unique(sums[start + size] - sums[start], return_index=True)
    start, size = start[first], size[first]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return pa.table({"key": np.repeat(name, size).view(np.int64), "a": np.repeat(ids[start], size),
                     "id": ids[np.repeat(start, size) + within]})


def shared_keys(texts: DataFrame, common: np.ndarray, n_shingles: int) -> DataFrame:
    """``key``, ``a`` and ``id`` of all keys that several of the texts hold."""
    postings = landed(_postings(texts, common, n_shingles // (2 * BUCKET_KEYS) + 1))
    rare = postings.where("bucket IS NOT NULL").groupBy("bucket").applyInArrow(_meet, "key long, a long, id long")
    hot = postings.where("bucket IS NULL").select(F.inline(F.arrays_zip("keys", "ids"))).toDF("key", "id").distinct()
    heads = hot.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return landed(rare.union(hot.join(heads, "key").select("key", "a", "id")))


def _both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """The pairs ``a``, ``b`` with the table's columns for each side."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _may_link() -> Column:
    """False for pairs whose sketches differ in more bits than linked sets can."""
    differ = reduce(add, [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_LONGS)])
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b"))


def _linked(pairs: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are linked."""
    def plausible(batches):
        for batch in batches:
            differ = np.array([differing_bits(x, y) if x and y else 0 for x, y in zip(
                batch.column("wide_a").to_pylist(), batch.column("wide_b").to_pylist())], np.int64)
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + PERCENT) * differ <= (100 - PERCENT) * n))

    def verify(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                s, t = shingles(x.as_py()), shingles(y.as_py())
                common = len(np.intersect1d(s, t, assume_unique=True))
                good.append(100 * common >= PERCENT * (len(s) + len(t) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    likely = landed(_both(landed(pairs), members, "n", "wide").mapInArrow(plausible, "a long, b long").distinct())
    # The size of this table tells Spark that it needn't move the texts to find those of the pairs.
    needed = landed(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    return landed(_both(likely, texts.join(needed, "id", "left_semi"), "text").mapInArrow(verify, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class``, the smallest id reachable over the links ``a``, ``b``.

    Every id takes the smallest label around it and then its label's label,
    until nothing changes.
    """
    ways = landed(links.union(links.select("b", "a")).distinct())
    labels = landed(ways.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("class")))
    while True:
        around = (ways.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                  .agg(F.min("class").alias("near")))
        nearer = labels.join(around, "id").select("id", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jump = nearer.select(F.col("id").alias("class"), F.col("class").alias("next"))
        new = landed(nearer.join(jump, "class", "left")
                     .select("id", "old", F.least("class", F.coalesce("next", "class")).alias("class")))
        labels = new.select("id", "class")
        if new.where("old != class").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's class."""
    described = landed(describe(docs))
    # A set is known by its smallest document.
    first = landed(described.where("member IS NOT NULL AND doc_id IS NOT NULL")
                   .groupBy("member").agg(F.min("doc_id").cast("long").alias("id"), F.max("n_shingles").alias("n")))
    # The ids left out are few and can be sent to the texts, which needn't move then.
    others = landed(described.where("member IS NOT NULL AND doc_id IS NOT NULL")
                    .select(F.col("doc_id").cast("long").alias("id")).distinct().join(first.select("id"), "id", "left_anti"))
    texts = (docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
             .join(others, "id", "left_anti"))
    members = landed(described.where("member IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), F.col("n_shingles").alias("n"), "sketch", "wide").join(
        first.select("id"), "id", "left_semi"))
    total = first.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = shared_keys(texts, common_shingles(described), total)
    pairs = shared.where("a != id").select("a", F.col("id").alias("b")).distinct()
    links = _linked(_both(pairs, members, "n", "sketch").where(_may_link()).select("a", "b"), members, texts)
    classes = components(links)
    # Members of one key whose classes still differ; the smallest member has met all others.
    labelled = landed(shared.where("a != id").join(classes, "id", "left").select(
        "key", "id", F.coalesce("class", "id").alias("class")))
    mixed = labelled.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = landed(labelled.join(mixed.select("key"), "key", "left_semi")).join(members.select("id", "n", "sketch"), "id")
    left, right = (rest.select("key", F.col("id").alias(side), *[
        F.col(c).alias(f"{c}_{side}") for c in ("class", "n", "sketch")]) for side in ("a", "b"))
    apart = left.join(right, "key").where((F.col("class_a") < F.col("class_b")) & _may_link()).select("a", "b").distinct()
    more = _linked(apart, members, texts)
    classes = components(links.union(more))
    named = first.join(classes, "id", "left").select("member", F.coalesce("class", "id").alias("component_id"))
    return described.join(named, "member", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
