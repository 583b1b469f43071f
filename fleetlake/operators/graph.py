"""Reachability over edge tables: breadth-first search as repeated joins.

Recursive CTEs in Spark accept only ``UNION ALL``, which never stops on a
cycle, so the search is a frontier loop: join the frontier with the edges,
anti-join what was already reached, and stop when nothing new appears.
Each round is one distributed join; the driver only counts the new frontier.
Each round's rows are written to the shared work folder, so the plan does not
grow with the depth of the graph and a lost executor repeats one round.
"""

from __future__ import annotations

import functools
import itertools
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.session import work_path


def _stored(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written to the shared work folder and read back, which ends its plan, and its number of rows."""
    path, seen = work_path(df.sparkSession, "graph", uuid.uuid4().hex), Observation()
    df.observe(seen, F.count("*").alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["rows"]


def bfs(edges: DataFrame, start: DataFrame, node_cols: list[str]) -> DataFrame:
    """Nodes reachable from ``start`` in one or more steps, with the fewest steps.

    ``edges`` has ``src_<c>`` and ``dst_<c>`` for every node column ``c``;
    ``start`` has the node columns (several start nodes are allowed).  A
    start node is listed only when a path leads back to it.
    """
    src = [f"src_{c}" for c in node_cols]
    dst = [f"dst_{c}" for c in node_cols]
    e = edges.select(*src, *dst).distinct()
    frontier = start.select(*node_cols).distinct()
    reached = None
    for step in itertools.count(1):
        cond = [F.col(c) == F.col(s) for c, s in zip(node_cols, src)]
        nxt = (frontier.join(e, cond)
               .select(*[F.col(d).alias(c) for d, c in zip(dst, node_cols)]).distinct())
        if reached is not None:
            nxt = nxt.join(reached.select(*node_cols), node_cols, "left_anti")
        nxt, rows = _stored(nxt.withColumn("distance", F.lit(step)))
        if not rows:
            break
        reached = nxt if reached is None else reached.unionByName(nxt)
        frontier = nxt.select(*node_cols)
    if reached is None:
        schema = ", ".join(f"`{c}` STRING" for c in node_cols) + ", distance INT"
        return edges.sparkSession.createDataFrame([], schema)
    return reached.withColumn("distance", F.col("distance").cast("int"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst, distance) pairs with dst reachable from src, at least distance.

    Runs the breadth-first search from every node at once; the frontier is a
    set of (origin, node) pairs.  A node on a loop reaches itself at the
    loop's length.
    """
    e = edges.select("src", "dst").distinct()
    frontier = e.select(F.col("src").alias("origin"), F.col("dst").alias("node"))
    reached, _ = _stored(frontier.withColumn("distance", F.lit(1)))
    frontier = reached.select("origin", "node")
    for step in itertools.count(2):
        nxt = (frontier.join(e, F.col("node") == F.col("src"))
               .select("origin", F.col("dst").alias("node")).distinct()
               .join(reached.select("origin", "node"), ["origin", "node"], "left_anti"))
        nxt, rows = _stored(nxt.withColumn("distance", F.lit(step)))
        if not rows:
            break
        reached = reached.unionByName(nxt)
        frontier = nxt.select("origin", "node")
    return reached.select(F.col("origin").alias("src"), F.col("node").alias("dst"),
                          F.col("distance").cast("int").alias("distance"))


def trim(edges: DataFrame) -> tuple[DataFrame, int]:
    """The edges left after removing, again and again, nodes that nothing leads to or that lead nowhere; their number."""
    edges, before = _stored(edges.select("src", "dst").distinct())
    while before:
        kept, after = _stored(edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                              .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                              .select("src", "dst"))
        if after == before:
            break
        edges, before = kept, after
    return edges, before


def _least_reaching(edges: DataFrame) -> DataFrame:
    """``node`` and ``least``, the smallest node that leads to it or itself."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    labels = news = nodes.select("node", F.col("node").alias("least"))
    while True:
        # Only labels that have just changed travel on.
        carried = (edges.join(news, F.col("src") == F.col("node")).groupBy(F.col("dst").alias("node"))
                   .agg(F.min("least").alias("near")))
        labels, _ = _stored(labels.join(carried, "node", "left").select(
            "node", F.least("least", "near").alias("least"), F.coalesce(F.col("near") < F.col("least"), F.lit(False)).alias("moved")))
        news, labels = labels.where("moved"), labels.select("node", "least")
        if news.isEmpty():
            return labels


def strong_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node on a loop: nodes that reach each other share a component.

    Nodes on no loop are mostly trimmed away first.  Then each node takes the
    smallest node that leads to it as its colour, and what leads back to that
    node within the colour is its component.  This repeats without the nodes
    that are settled, so no step holds more rows than there are edges.
    """
    left, rows = trim(edges)
    found = []
    while rows:
        colours = _least_reaching(left)
        inside, _ = _stored(
            left.join(colours.toDF("src", "a"), "src").join(colours.toDF("dst", "b"), "dst").where("a = b")
            .select(F.col("dst").alias("src_node"), F.col("src").alias("dst_node")))
        roots = colours.where("node = least").select("node")
        back = bfs(inside, roots, ["node"]).join(colours, "node").select("node", F.col("least").alias("component"))
        found.append(back)
        settled = back.select("node").union(roots)
        left, rows = trim(left.join(settled.toDF("src"), "src", "left_anti")
                          .join(settled.toDF("dst"), "dst", "left_anti"))
    if not found:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return functools.reduce(DataFrame.unionByName, found)


def shortest_loops(edges: DataFrame) -> DataFrame:
    """``node`` and ``distance``, the fewest edges from each node on a loop back to itself.

    The search stays inside components, and a node's search ends with its first loop.
    """
    components, _ = _stored(strong_components(edges))
    e, rows = _stored(edges.select("src", "dst").distinct()
                      .join(components.toDF("src", "a"), "src").join(components.toDF("dst", "b"), "dst").where("a = b")
                      .select("src", "dst"))
    frontier = reached = e.select(F.col("src").alias("origin"), F.col("dst").alias("node"))
    loops = []
    for step in itertools.count(1):
        if not rows:
            break
        closed = frontier.where("origin = node").select("origin")
        loops.append(closed.select(F.col("origin").alias("node"), F.lit(step).alias("distance")))
        frontier, rows = _stored(frontier.join(closed, "origin", "left_anti").join(e, F.col("node") == F.col("src"))
                                 .select("origin", F.col("dst").alias("node")).distinct()
                                 .join(reached, ["origin", "node"], "left_anti"))
        reached = reached.unionByName(frontier)
    if not loops:
        return components.select("node", F.lit(0).alias("distance"))
    return functools.reduce(DataFrame.unionByName, loops)
