"""Finding and removing exact copies of texts, however often a text is repeated.

Texts are equal when they are the same after lower-casing A-Z.  Each is known by
the SHA-256 digest of that form.  Every task first keeps a bounded summary of its
most frequent digests (Misra-Gries), and the summaries' sum names every digest
that holds more than ``2 / (FREQUENT + 1)`` of all rows.  Their exact counts and
winners, at most ``FREQUENT``, go to every task, so their copies are settled where
they are read.  All other digests have small groups and are shuffled.

Defined results: of equal texts the row with the largest id stays; null ids come
last, and of repeated rows with that id one stays.  A null text counts as empty.
An empty table gives an empty result.  Other columns may have any names.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed

#: How many digests a summary holds, and at most how many are settled without a shuffle.
FREQUENT = 10_000


def digest(text: Column) -> Column:
    """The SHA-256 digest of a text with A-Z in lower case."""
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        # Lower-casing bytes changes A-Z alone.
        return pa.array([hashlib.sha256(t.as_buffer().to_pybytes().lower()).digest() for t in texts], pa.binary())

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def summarize(batches, size: int):
    """The digests of one task that may be frequent, each counted too low by at most rows / (size + 1)."""
    counts: Counter = Counter()
    for batch in batches:
        counts.update(batch.column("digest").to_pylist())
        if len(counts) > size:
            spare = sorted(counts.values(), reverse=True)[size]
            counts = Counter({d: n - spare for d, n in counts.items() if n > spare})
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                     names=["digest", "n"])


def frequent_groups(rows: DataFrame, size: int = FREQUENT) -> DataFrame:
    """``digest``, ``best`` and ``copies`` of the at most ``size`` digests that may be frequent.

    ``rows`` has ``digest`` and ``rank``, which orders the rows of a group; ``best`` is its largest.
    """
    likely = (rows.select("digest").mapInArrow(lambda batches: summarize(batches, size), "digest binary, n long")
              .groupBy("digest").agg(F.sum("n").alias("n"))
              .where(F.col("n") > rows.count() / (size + 1)).select("digest"))
    return landed(rows.join(F.broadcast(likely), "digest").groupBy("digest").agg(
        F.max("rank").alias("best"), F.count("*").alias("copies")))


def mark_copies(docs: DataFrame, size: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every row of ``docs``."""
    rank = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    rows = landed(docs.select(digest(F.col("text")).alias("digest"), rank.alias("rank")))
    groups = F.broadcast(frequent_groups(rows, size))
    group = Window.partitionBy("digest")
    rest = rows.join(groups, "digest", "left_anti").select(
        "digest", "rank", F.max("rank").over(group).alias("best"), F.count("*").over(group).alias("copies"))
    return rows.join(groups, "digest").unionByName(rest).select(
        "rank.doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("rank.row") == F.col("best.row")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, size: int = FREQUENT) -> DataFrame:
    """``docs`` with one row of each text.

    Frequent texts lose their copies before the shuffle, which leaves the rows
    with the winner's id.
    """
    rows = docs.select(F.struct("*").alias("doc"), digest(F.col("text")).alias("digest"),
                       F.struct("doc_id").alias("rank"))
    groups = frequent_groups(landed(rows.select("digest", "rank")), size)
    left = rows.join(F.broadcast(groups), "digest", "left").where("best IS NULL OR best = rank")
    return left.groupBy("digest").agg(F.max_by("doc", F.struct("rank", F.col("doc.text"))).alias("doc")).select("doc.*")
