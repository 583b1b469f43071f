"""Approximate nearest neighbours with a forest of hash prefixes.

Vectors are dealt into blocks.  In each block every tree is a sorted array of
64-bit hash strings, one bit per random hyperplane.  A query descends each tree
to the longest prefix it shares with any vector and then ascends all trees
together, one bit at a time, until it has met enough candidates.  How many are
enough is measured in each block: a sample of its queries is compared with every
vector, and the number grows until the forest finds ``RECALL`` of their
neighbours.  Candidates are ranked by exact cosine, and each block's best are
merged.

Equal vectors enter the forest once, with their smallest ids, so a vector that
a third of all rows share is one entry.  Each query meets every block, in
blocks of queries; no vector is left out of the index.

Defined results: vectors that are null, zero or hold null or non-finite
components take no part, nor do rows without an id; repeated rows are
candidates of their own; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed

NEIGHBOURS = 5
TREES = 12
#: The least share of a block's nearest vectors to find, measured on so many queries.
RECALL = 0.95
SAMPLE = 200
#: Candidates that a query meets at least in a block before it stops ascending, repeats included.
CANDIDATES = 4000
BLOCK_ROWS = 50_000
QUERY_ROWS = 50_000


class Forest:
    """Sorted arrays of hash strings over one block's unit vectors."""

    def __init__(self, units: np.ndarray, trees: int = TREES, seed: int = 1):
        self.planes = np.random.default_rng(seed).standard_normal((trees, units.shape[1], 64)).astype(np.float32)
        self.trees = []
        for planes in self.planes:
            strings = self.strings(units, planes)
            order = np.argsort(strings, kind="stable")
            self.trees.append((strings[order], order))

    @staticmethod
    def strings(units: np.ndarray, planes: np.ndarray) -> np.ndarray:
        bits = np.packbits(units.astype(np.float32) @ planes > 0, axis=1)
        return bits.view(">u8").ravel().astype(np.uint64)

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the rows that share the longest prefixes with it."""
        asked = [self.strings(queries, p) for p in self.planes]
        n = len(self.trees[0][0])
        low = np.zeros((65, len(self.trees), len(queries)), np.int64)
        high = np.full_like(low, n)
        for depth in range(1, 65):
            rest = np.uint64((1 << (64 - depth)) - 1)
            for t, (strings, _) in enumerate(self.trees):
                low[depth, t] = np.searchsorted(strings, asked[t] & ~rest, "left")
                high[depth, t] = np.searchsorted(strings, asked[t] | rest, "right")
        met = (high - low).sum(axis=1)
        for q in range(len(queries)):
            depth = int(np.flatnonzero(met[:, q] >= enough).max(initial=0))
            found = np.zeros(n, bool)
            for t, (_, order) in enumerate(self.trees):
                found[order[low[depth, t, q]:high[depth, t, q]]] = True
            yield np.flatnonzero(found)

    def enough(self, units: np.ndarray, queries: np.ndarray, k: int) -> int:
        """How many candidates to meet so that a sample of the queries finds its ``k`` nearest vectors."""
        sample = queries[np.random.default_rng(2).permutation(len(queries))[:SAMPLE]]
        k, most = min(k, len(units)), len(units) * len(self.trees)
        best = np.argpartition(-(sample @ units.T), k - 1, axis=1)[:, :k]
        enough = CANDIDATES
        while enough < most:
            hits = sum(np.isin(b, c).sum() for b, c in zip(best, self.candidates(sample, enough)))
            if hits >= RECALL * best.size:
                break
            enough = enough * 3 // 2
        return enough


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    number = F.transform(vector, lambda x: x.cast("double"))
    return (F.size(vector) > 0) & F.forall(number, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(number, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` from ``vec_id`` and ``embedding``."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    # A query needs the k + 1 smallest ids of equal vectors at most; two steps bound each list.
    few = F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")
    key = [F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(7), "embedding").alias("b")]
    part = Window.partitionBy("a", "b", "salt").orderBy("vec_id")
    index = (rows.select(*key, "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(4096)).alias("salt"))
             .withColumn("n", F.row_number().over(part)).where(F.col("n") <= k + 1)
             .groupBy("a", "b", "salt").agg(F.first("embedding").alias("embedding"),
                                            F.collect_list("vec_id").alias("ids"))
             .groupBy("a", "b").agg(F.first("embedding").alias("embedding"), few))
    index = landed(index)
    queries = landed(rows.where("asks").select("vec_id", "embedding"))
    blocks = max(1, -(-index.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    left = index.select(F.pmod("a", F.lit(blocks)).alias("block"), "ids", "embedding",
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("ask"))
    right = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           "vec_id", "embedding",
                           F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("ask"))

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        ids = data.column("ids").to_pylist()
        by_size: dict[int, list[int]] = {}
        vectors_ = data.column("embedding").to_pylist() if data.num_rows else []
        for i, v in enumerate(vectors_):
            by_size.setdefault(len(v), []).append(i)
        questions = asked.column("embedding").to_pylist()
        names = asked.column("vec_id").to_pylist()
        for size, members in by_size.items():
            chosen = [i for i, v in enumerate(questions) if len(v) == size]
            if not chosen:
                continue
            units = unit(np.array([vectors_[i] for i in members]))
            wanted = unit(np.array([questions[i] for i in chosen]))
            forest = Forest(units)
            enough = forest.enough(units, wanted, k + 1)
            for start in range(0, len(chosen), 512):
                some = slice(start, start + 512)
                for i, asked_, found in zip(chosen[some], wanted[some], forest.candidates(wanted[some], enough)):
                    scores = units[found] @ asked_
                    if len(found) > k + 1:
                        edge = np.partition(scores, -k - 1)[-k - 1]
                        found, scores = found[scores >= edge], scores[scores >= edge]
                    best = sorted((-s, v) for s, c in zip(scores.tolist(), found.tolist())
                                  for v in ids[members[c]] if v != names[i])[:k]
                    out["query_id"] += [names[i]] * len(best)
                    out["vec_id"] += [v for _, v in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()),
                         "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    found = left.groupBy("block", "ask").cogroup(right.groupBy("block", "ask")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
