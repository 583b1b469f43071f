"""Mixing sources to target weights.

A source's documents are dealt into blocks by a hash.  The mix takes every
block as often as the source's target holds its whole size, and then blocks in
a random order as long as they fit in what is left.  A splitting tree halves
the output shards again and again: at each node the blocks of all sources are
split between the halves by one multivariate hypergeometric draw, so the
quotas add up exactly.  Each shard takes its quota as the next blocks of the
source's permuted list, and ``mix`` shuffles the documents within a shard.

Only block sizes are aggregated, with map-side sums, so a source of any size
costs a bounded list.  All sources meet in one array at a tree node: the number
of sources has to be moderate (thousands, not millions).

Defined results: a null text has size 0; a null source is a source of its own
and comes last; sources without words take no part (``taken`` 0); repeated rows
are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.shared import WORDS, landed, uniform

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated this often at most.
MAX_REPEATS = 3
BLOCKS = 1024
SHARDS = 16


def targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources share all words by weight.  One that would exceed its limit gets
    the limit, and the others share the rest.  Sorted by limit over weight the
    limited ones come first, and the share per weight is largest where the
    unlimited ones begin.
    """
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.pmod(F.col("_rank") - 1, len(weights)) + 1).cast("int")))
              .withColumn("_limit", F.col("source_size") * float(max_repeats)))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("_level", level)
            .withColumn("_open", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("_limit"), F.col("_open") * F.col("_weight")).alias("target")))


def _draws(seed: int):
    """The blocks that the mix takes from one source, as (block, copy), in permuted order."""
    whole = F.floor(F.col("target") / F.col("source_size")).cast("int")

    def permuted(copy):
        return F.transform(F.array_sort(F.transform("blocks", lambda b: F.struct(
            F.xxhash64(F.lit(seed), copy, F.col("source"), b.block).alias("key"),
            b.block.alias("block"), b.words.alias("words")))),
            lambda b: F.struct(b.block.alias("block"), b.words.alias("words")))

    full = F.when(whole > 0, F.flatten(F.transform(F.sequence(F.lit(1), whole), lambda c: F.transform(
        permuted(c), lambda b: b.block)))).otherwise(F.array().cast("array<int>"))
    left = F.col("target") - whole * F.col("source_size")
    start = F.struct(left.cast("double").alias("left"), F.array().cast("array<int>").alias("taken"))
    rest = F.aggregate(permuted(F.lit(0)), start, lambda acc, b: F.when(
        b.words <= acc.left + 0.5, F.struct((acc.left - b.words).alias("left"),
                                            F.concat(acc.taken, F.array(b.block)).alias("taken")))
        .otherwise(acc)).taken
    return F.concat(full, rest)


def _split(quotas, node, to_left, seed: int):
    """How many of each source's blocks go left, when ``to_left`` of all blocks do.

    Each block in turn goes left with the share of free places there, which
    is a draw from the multivariate hypergeometric distribution.
    """
    total = F.aggregate(quotas, F.lit(0), lambda a, q: a + q)

    def of_source(acc, quota):
        start = F.struct(acc.rest.alias("rest"), acc.free.alias("free"), F.lit(0).alias("left"))

        def of_block(s, _):
            goes = (uniform(F.lit(seed), node, s.rest) * s.rest < s.free).cast("int")
            return F.struct((s.rest - 1).alias("rest"), (s.free - goes).alias("free"),
                            (s.left + goes).alias("left"))

        done = F.aggregate(F.array_repeat(F.lit(0), quota), start, of_block)
        return F.transform(F.array(done), lambda d: F.struct(
            d.rest.alias("rest"), d.free.alias("free"),
            F.concat(acc.lefts, F.array(d.left)).alias("lefts")))[0]

    return F.aggregate(quotas, F.struct(total.alias("rest"), to_left.alias("free"),
                                        F.array().cast("array<int>").alias("lefts")), of_source).lefts


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard`` and the ``quotas`` it gets, from one row with the array ``quotas``."""
    nodes = quotas.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for _ in range((shards - 1).bit_length()):
        middle = F.ceil((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0), lambda a, q: a + q)
        to_left = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("int")
        node = F.col("low") * (shards + 1) + F.col("high")
        cut = nodes.select("low", "high", "quotas", middle.alias("middle"),
                           _split(F.col("quotas"), node, to_left, seed).alias("lefts"))
        rights = F.zip_with("quotas", "lefts", lambda q, n: q - n)
        halves = F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("lefts").alias("quotas")),
            F.struct(F.col("middle").alias("low"), "high", rights.alias("quotas")))
        nodes = landed(cut.select(F.explode(halves).alias("half")).select("half.*")
                       .where("low < high"))
    return nodes.select(F.col("low").alias("shard"), "quotas")


def plan_mix(docs: DataFrame, shards: int = SHARDS, blocks: int = BLOCKS, seed: int = 1) -> DataFrame:
    """``docs`` with ``_mix``: size, source_size, target, and the shard of each copy taken."""
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(blocks)).cast("int")
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sized = docs.select("source", block.alias("block"), size.alias("words"))
    by_block = sized.groupBy("source", "block").agg(F.sum("words").alias("words"))
    sources = landed(by_block.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.collect_list(F.struct("block", "words")).alias("blocks")))
    aims = targets(sources.select("source", "source_size"))
    drawn = landed(sources.alias("s").join(aims.alias("t"), F.expr("s.source <=> t.source"))
                   .select("s.source", "s.source_size", "s.blocks", "t.target")
                   .withColumn("draws", F.when(F.col("source_size") > 0, _draws(seed))
                               .otherwise(F.array().cast("array<int>"))))
    listed = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source",
                                                  F.size("draws").alias("quota"))))
    quotas = drawn.agg(listed.alias("all"))
    leaves = shard_quotas(quotas.select(F.transform("all", lambda s: s.quota).alias("quotas")), shards, seed)
    # Per source, the shard of every draw: each shard's quota in turn.
    per_source = (leaves.select("shard", F.posexplode("quotas").alias("at", "quota"))
                  .groupBy("at").agg(F.sort_array(F.collect_list(F.struct("shard", "quota"))).alias("q"))
                  .select("at", F.flatten(F.transform("q", lambda x: F.array_repeat(x.shard, x.quota)))
                          .alias("shards")))
    names = quotas.select(F.posexplode("all").alias("at", "s")).select("at", "s.source")
    dealt = (names.join(per_source, "at").alias("n")
             .join(drawn.alias("d"), F.expr("n.source <=> d.source"))
             .select("d.source", F.explode(F.arrays_zip("draws", "shards")).alias("draw"))
             .groupBy("source", "draw.draws").agg(F.sort_array(F.collect_list("draw.shards")).alias("shards")))
    table = landed(drawn.alias("d").select("source", "source_size", "target", F.explode("blocks").alias("b"))
                   .alias("d").join(dealt.alias("x"), F.expr("d.source <=> x.source AND d.b.block = x.draws"), "left")
                   .select("d.source", F.col("d.b.block").alias("block"), "source_size", "target",
                           F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))
    return (docs.withColumn("_block", block).alias("l")
            .join(table.alias("r"), F.expr("l.source <=> r.source AND l._block = r.block"))
            .select(*[F.col(f"l.`{c}`") for c in docs.columns],
                    F.struct(size.alias("size"), "r.source_size", "r.target", "r.shards").alias("_mix")))


def mix(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """The mixed documents, with their own columns, shard by shard in random order."""
    copies = plan_mix(docs, shards, seed=seed).select("*", F.posexplode("_mix.shards").alias("_copy", "_shard"))
    place = F.xxhash64(F.lit(seed), "_copy", "doc_id", "text")
    return (copies.withColumn("_place", place).repartitionByRange(shards, "_shard", "_place")
            .sortWithinPartitions("_shard", "_place").select(*[F.col(f"`{c}`") for c in docs.columns]))
