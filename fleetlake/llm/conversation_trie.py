"""The tree of all openings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations
that start with it.  A conversation's turns become columns, ``WIDTH`` to a row,
and one ROLLUP over these columns aggregates the members of every prefix.  A long
conversation continues in further rows, each keyed by the node that the row
before it ends at, so the same ROLLUP covers any length.

Sums over a subtree need no walk down the tree.  Each node belongs to its
smallest member, and the nodes of one conversation lie on one path, so a second
ROLLUP adds up whole conversations; only the conversation that owns the top node
counts from that node on.

Turns and nodes are known by 128 bits of hashes.  Texts are read once and never
shuffled.

Defined results: turns follow their number, nulls first, and equal numbers stand
in a fixed order; repeated turns count each time.  A null role or text counts as
empty.  Turns without a conversation id are left out.  An empty table gives an
empty tree.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed

WIDTH = 8
#: How many ids one piece of a node's id list holds.
IDS_PER_PIECE = 4096
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]

ROLL_UP = """
    SELECT block, before, {turns}, GROUPING_ID() AS missing, {aggregates}
    FROM {{blocks}}
    GROUP BY block, before, ROLLUP({turns})
"""


def _step(at: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at a place adds to the name of a node."""
    return F.xxhash64(at, turn.a, turn.b), F.xxhash64(turn.b, at, turn.a)


def _node(before: Column, block: Column, turns: list[Column]) -> Column:
    """The name of the node that the turns lead to; null turns lead nowhere."""
    a, b = before.a, before.b
    for i, turn in enumerate(turns):
        for_a, for_b = _step(block * WIDTH + i, turn)
        a, b = (x.bitwiseXOR(F.when(turn.isNotNull(), y).otherwise(0)) for x, y in ((a, for_a), (b, for_b)))
    return F.struct(a.alias("a"), b.alias("b"))


def turn_columns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``block``, ``before``, ``t1`` to ``t8`` and ``last``, true in a conversation's last row.

    ``conversations`` may name conversations without turns.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turn = F.struct(F.xxhash64(*text).alias("a"), F.xxhash64(F.lit(7), *text).alias("b"),
                    F.octet_length(text[1]).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "t1")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    step = _step(F.col("at"), F.col("t1"))
    rows = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", turn.alias("t1"))
            .withColumn("at", F.row_number().over(order).cast("long") - 1)
            .select("conv_id", "at", "t1", *[F.lead("t1", i).over(order).alias(t) for i, t in enumerate(TURNS[1:], 1)],
                    F.lead("at", WIDTH).over(order).isNull().alias("last"),
                    F.struct(*[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0).cast("long")).alias(c)
                               for s, c in zip(step, "ab")]).alias("before"))
            .where(F.col("at") % WIDTH == 0)
            .select("conv_id", F.floor(F.col("at") / WIDTH).alias("block"), "before", *TURNS, "last"))
    rows = landed(rows)
    if conversations is None:
        return rows
    silent = (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
              .join(rows.where("block = 0"), "conv_id", "left_anti"))
    silent = silent.select("conv_id", F.lit(0).cast("long").alias("block"),
                           F.expr("named_struct('a', 0L, 'b', 0L)").alias("before"), F.lit(True).alias("last"))
    return rows.unionByName(landed(silent), allowMissingColumns=True)


def roll_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """The aggregates over the members of each node, with ``node``, ``parent``, ``depth`` and ``bytes``."""
    found = blocks.sparkSession.sql(ROLL_UP.format(turns=", ".join(TURNS), aggregates=aggregates), blocks=blocks)
    # A prefix of k turns lacks the last WIDTH - k columns; that of no turns is known from the row before.
    length = WIDTH - F.bit_count("missing")
    turn = F.get(F.array(*TURNS), length - 1)
    before_last = [F.when(length > i + 1, F.col(t)) for i, t in enumerate(TURNS)]
    top = (length == 0) & (F.col("block") == 0)
    return found.where(turn.isNotNull() | top).select(
        _node(F.col("before"), F.col("block"), [F.col(t) for t in TURNS]).alias("node"),
        F.when(~top, _node(F.col("before"), F.col("block"), before_last)).alias("parent"),
        (F.col("block") * WIDTH + length).alias("depth"), F.coalesce(turn.bytes, F.lit(0)).alias("bytes"),
        *found.columns[len(TURNS) + 3:])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` is its parent's.  ``n_convs`` counts members, ``n_children``
    the next turns, ``n_leaves`` the childless nodes below or at the node.
    ``saved_tokens`` adds up the text bytes that the members of the subtree need
    not store or compute again.  ``ends_sha256`` is the digest of the members that
    end here, as ``1,2,3``.
    """
    blocks = turn_columns(turns, conversations)
    nodes = landed(roll_up(blocks, "MIN(conv_id) AS conv_id, COUNT(*) AS n_convs"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    path = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved, leaf = (F.col("n_convs") - 1) * F.col("bytes"), (F.col("n_children") == 0).cast("long")
    nodes = landed(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                   .withColumn("saved", F.sum(saved).over(path)).withColumn("leaves", F.sum(leaf).over(path)))
    owners = nodes.groupBy("conv_id").agg(F.max("saved").alias("saved"), F.max("leaves").alias("leaves"))
    below = roll_up(blocks.join(owners, "conv_id"), "SUM(saved) AS all_saved, SUM(leaves) AS all_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = landed(nodes.join(below.select("node", "all_saved", "all_leaves"), "node")
                   .join(owners.toDF("conv_id", "own_saved", "own_leaves"), "conv_id")
                   .join(ended(blocks), "node", "left"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaves") - F.col("own_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("own_saved") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def ended(blocks: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the conversations that end there.

    Sorted ids are joined to pieces of text where they lie; then one task per node
    digests its pieces, so a node with very many ends costs it few rows.
    """
    ends = landed(blocks.where("last").select(
        _node(F.col("before"), F.col("block"), [F.col(t) for t in TURNS]).alias("node"), "conv_id")
        .select("node.a", "node.b", "conv_id"))

    def pieces(batches):
        for batch in batches:
            found, key = [], None
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != key or len(found[-1][3]) == IDS_PER_PIECE:
                    key = a, b
                    found.append((a, b, conv_id, []))
                found[-1][3].append(str(conv_id))
            a, b, first, ids = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in (a, b, first)), pa.array(map(",".join, ids), pa.string())],
                names=["a", "b", "first", "ids"])

    def digests(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    digest.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (a, b), hashlib.sha256(ids.encode())
            yield row(done)
        if key:
            yield row([(*key, digest.hexdigest())])

    def row(done):
        a, b, digest = zip(*done) if done else ((),) * 3
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                                          names=["a", "b", "ends_sha256"])

    listed = (ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(pieces, "a long, b long, first long, ids string"))
    return (listed.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digests, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))
