"""Log-probabilities of texts under a backoff n-gram model.

Every word of the training texts is kept, and every longer n-gram that occurs at
least ``LEAST_COUNT`` times, at any corpus size.  Kept n-grams have absolutely
discounted probabilities; any other takes the failure weight of its context and
the probability of the n-gram without its first word, so that the probabilities
after each context sum to one.  Words alone have additively smoothed shares.

A text's log-probability is then a sum over its words and n-grams of one weight
each: an n-gram's own log-probability less what backing off would have given,
and its failure weight as a context.  What isn't kept weighs nothing.  The
weights are a table that grows with the corpus and meets the texts in a join.
The few n-grams that make up at least ``COMMON_SHARE`` of all are also sent to
every task, which saves their rows in the join.

Words and n-grams are named by 64-bit hashes.

Defined results: a null text counts as empty, and an empty text is one end
mark; repeated rows are scored one by one and counted one by one; without
training texts every word is unknown and gets the smoothing share alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed, text_key

ORDER = 3
#: How often an n-gram of two or more words has to occur.
LEAST_COUNT = 2
COMMON_SHARE = 1e-6
SMOOTHING = 0.1
DISCOUNT = 0.75
#: Ends every text, and is the context of a text's first word.
END = b""
_SEED = 42
_RUN_BYTES = 4_000_000


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII blanks, with A-Z in lower case."""
    return text.lower().split()


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The same as Spark's ``xxhash64(context, shorter)`` of two longs."""
    a, b, c, d, e = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                            0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    seed = np.full(len(context), _SEED, np.uint64)
    for part in (context, shorter):
        x = (seed + e + np.uint64(8)) ^ _turned(part.view(np.uint64) * b, 31) * a
        x = _turned(x, 27) * a + d
        x = (x ^ x >> np.uint64(33)) * b
        x = (x ^ x >> np.uint64(29)) * c
        seed = x ^ x >> np.uint64(32)
    return seed.view(np.int64)


def runs(batches, *columns: str):
    """Texts in runs of bounded size: the other columns, word hashes, and where each text ends.

    An end mark stands before the first text and after each.
    """
    import xxhash

    def run(rows, texts):
        seen: dict[bytes, int] = {}
        ids, ends = [end], []
        for text in texts:
            ids += [seen[w] if w in seen else seen.setdefault(w, xxhash.xxh64_intdigest(w, _SEED))
                    for w in words_of(text)]
            ids.append(end)
            ends.append(len(ids) - 1)
        return rows, np.array(ids, np.uint64).view(np.int64), np.array(ends)

    end = xxhash.xxh64_intdigest(END, _SEED)
    for batch in batches:
        start, texts, size = 0, [], 0
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= _RUN_BYTES or i == batch.num_rows - 1:
                yield run(batch.select(list(columns)).slice(start, len(texts)), texts)
                start, texts, size = i + 1, [], 0


def grams(ids: np.ndarray, order: int):
    """For 1 to ``order`` words: where n-grams end in the run, their contexts, the n-grams without
    their first words, and their own hashes.

    The end mark may open or close an n-gram but not stand inside it.
    """
    at, whole = np.arange(1, len(ids)), ids
    yield at, np.zeros(len(at), np.int64), ids[1:], ids[1:]
    for n in range(2, order + 1):
        if n > 2:
            at = at[ids[at - n + 2] != ids[0]]
        context, shorter = whole[at - 1], whole[at]
        own = joined(context, shorter)
        yield at, context, shorter, own
        whole = np.zeros_like(ids)
        whole[at] = own


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """``words``, ``context``, ``shorter``, ``gram`` and ``n`` of all words and the kept n-grams."""
    def count(batches):
        for _, ids, _ in runs(batches):
            for words, (_, context, shorter, own) in enumerate(grams(ids, order), 1):
                _, first, n = np.unique(own, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "words": np.full(len(n), words, np.int32), "context": context[first],
                    "shorter": shorter[first], "n": n})

    return (texts.mapInArrow(count, "words int, context long, shorter long, n long")
            .groupBy("words", "context", "shorter").agg(F.sum("n").alias("n"))
            .where((F.col("words") == 1) | (F.col("n") >= LEAST_COUNT))
            .withColumn("gram", F.when(F.col("words") == 1, F.col("shorter"))
                        .otherwise(F.xxhash64("context", "shorter"))))


class Model:
    """``weights`` has ``gram``, ``n``, ``weight`` and, for words alone, ``base``."""

    def __init__(self, texts: DataFrame, order: int = ORDER):
        counts = landed(count_grams(texts, order))
        words = counts.where("words = 1")
        self.order = order
        self.total, self.distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        last = words.select("gram", "n", self.share(F.col("n")).alias("p"))
        parts = [last.select("gram", "n", F.log10("p").alias("weight"), F.log10("p").alias("base"))]
        none = F.lit(None).cast("double").alias("base")
        for n in range(2, order + 1):
            # An n-gram's context and the n-gram without its first word are at least as frequent, so both are kept.
            rows = landed(
                counts.where(F.col("words") == n).select("gram", "context", "shorter", "n")
                .join(last.select(F.col("gram").alias("shorter"), F.col("p").alias("lower")), "shorter")
                .join(last.select(F.col("gram").alias("context"), F.col("n").alias("above")), "context")
                .select("gram", "context", "n", ((F.col("n") - DISCOUNT) / F.col("above")).alias("p"), "lower"))
            left = [F.greatest(1 - F.sum(c), F.lit(1e-9)) for c in ("p", "lower")]
            failure = landed(rows.groupBy("context").agg(F.log10(left[0] / left[1]).alias("failure")))
            parts += [rows.join(failure, "context").select(
                          "gram", "n", (F.log10(F.col("p") / F.col("lower")) - F.col("failure")).alias("weight"), none),
                      failure.select(F.col("context").alias("gram"), F.lit(0).cast("long").alias("n"),
                                     F.col("failure").alias("weight"), none)]
            last = rows.select("gram", "n", "p")
        self.weights = landed(reduce(DataFrame.unionByName, parts).groupBy("gram").agg(
            F.max("n").alias("n"), F.sum("weight").alias("weight"), F.max("base").alias("base")))

    def share(self, n: Column) -> Column:
        """The smoothed share of a word that occurs ``n`` times."""
        return (n + SMOOTHING) / (self.total + SMOOTHING * (self.distinct + 1))

    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes, weights and base weights of at most ``order / COMMON_SHARE`` n-grams."""
        rows = self.weights.where(F.col("n") >= max(1, COMMON_SHARE * self.total)).toArrow()
        hashes, weight, base = (rows.column(c).to_numpy() for c in ("gram", "weight", "base"))
        order = np.argsort(hashes)
        return hashes[order], weight[order], base[order].astype(float)


def score_texts(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``docs`` has ``doc_id`` and ``text``; the model learns from the rows where
    ``training`` holds.  ``base_score`` is the text's log10 probability with
    every word taken alone, ``score`` that under the model.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        F.xxhash64("doc_id", text_key(F.col("text"))).alias("row"), training.alias("_training"))
    model = Model(texts.where("_training").select("text"), order)
    hashes, weights, bases = model.common()

    def look_up(batches):
        """A row for each text, and one for each of its words and n-grams that the tasks don't know."""
        for rows, ids, ends in runs(batches, "doc_id", "row"):
            keys, size = rows.column("row").to_numpy(), len(ends)
            sums = {"known": np.zeros(size), "base": np.zeros(size), "score": np.zeros(size)}
            for n, (at, _, _, own) in enumerate(grams(ids, order), 1):
                text = np.searchsorted(ends, at)
                found = np.zeros(len(own), bool)
                if len(hashes):
                    place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                    found = hashes[place] == own
                    place, where = place[found], text[found]
                    sums["score"] += np.bincount(where, weights[place], size)
                    if n == 1:
                        sums["known"] += np.bincount(where, minlength=size)
                        sums["base"] += np.bincount(where, bases[place], size)
                yield batch(keys[text[~found]], own[~found])
            # A text's own row has no n-gram to look up; its key spreads these rows.
            yield batch(keys, keys, doc_id=rows.column("doc_id"), tokens=np.diff(ends, prepend=0),
                        known=sums["known"].astype(np.int64), base=sums["base"], score=sums["score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    id_arrow = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    kinds = {"doc_id": id_arrow, "tokens": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()}

    def batch(row, gram, **values):
        return pa.RecordBatch.from_pydict({"row": row, "gram": gram} | {
            name: values.get(name, pa.nulls(len(row), kind)) for name, kind in kinds.items()})

    parts = texts.select("doc_id", "row", "text").mapInArrow(
        look_up, f"row long, gram long, doc_id {id_type}, tokens long, known long, base double, score double")
    table = model.weights.select("gram", "weight", F.col("base").alias("alone"))
    own = F.col("tokens").isNotNull()
    sums = (parts.join(table, "gram", "left").where(own | F.col("weight").isNotNull())
            .groupBy("row")
            .agg(F.count("tokens").alias("copies"), F.max("doc_id").alias("doc_id"), F.max("tokens").alias("n_tokens"),
                 F.sum(F.when(own, F.col("known")).otherwise(F.col("alone").isNotNull().cast("long"))).alias("known"),
                 F.sum(F.when(own, F.col("base")).otherwise(F.coalesce("alone", F.lit(0.0)))).alias("base"),
                 F.sum(F.when(own, F.col("score")).otherwise(F.col("weight"))).alias("sum")))
    known = (F.col("known") / F.col("copies")).cast("long")
    unknown = (F.col("n_tokens") - known) * F.log10(model.share(F.lit(0)))
    return (sums.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "n_tokens", known.alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
                    (F.col("base") / F.col("copies") + unknown).alias("base_score"),
                    (F.col("sum") / F.col("copies") + unknown).alias("score")))
