"""Table and column lineage from observed data-flow edges.

Every edge row, table-level or column-level, is a flow from ``src_table`` to
``dst_table``; rows with both columns set are also column-level flows.
Names compare exactly and repeated edges count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.graph import bfs, shortest_loops


def table_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src_table").alias("src_table_name"),
                        F.col("dst_table").alias("dst_table_name")).distinct()


def _start(spark, **values: str) -> DataFrame:
    cols = ", ".join(f"`{k}` STRING" for k in values)
    return spark.createDataFrame([tuple(values.values())], cols)


def upstream(edges: DataFrame, start: str) -> DataFrame:
    """Tables ``start`` depends on, with the fewest hops."""
    e = table_edges(edges)
    reversed_edges = e.select(F.col("dst_table_name").alias("src_table_name"),
                              F.col("src_table_name").alias("dst_table_name"))
    return bfs(reversed_edges, _start(edges.sparkSession, table_name=start), ["table_name"])


def downstream(edges: DataFrame, start: str) -> DataFrame:
    """Tables affected by ``start``, with the fewest hops."""
    return bfs(table_edges(edges), _start(edges.sparkSession, table_name=start), ["table_name"])


def column_upstream(edges: DataFrame, start_table: str, start_column: str) -> DataFrame:
    """Source columns feeding ``start_table.start_column`` through column flows."""
    cols = (edges.where(F.col("src_column").isNotNull() & F.col("dst_column").isNotNull())
            .select(F.col("dst_table").alias("src_table_name"),
                    F.col("dst_column").alias("src_column_name"),
                    F.col("src_table").alias("dst_table_name"),
                    F.col("src_column").alias("dst_column_name")))
    start = _start(edges.sparkSession, table_name=start_table, column_name=start_column)
    return bfs(cols, start, ["table_name", "column_name"])


def cycles(edges: DataFrame) -> DataFrame:
    """Tables on a loop, with the length of the shortest loop through each."""
    e = table_edges(edges).select(F.col("src_table_name").alias("src"),
                                  F.col("dst_table_name").alias("dst"))
    return shortest_loops(e).select(F.col("node").alias("table_name"), F.col("distance").alias("shortest_loop"))


# Reference SQL (DuckDB dialect) for the default starts, as the tests use it.
# The walk is bounded by the number of edges, longer than any shortest path.

_TABLE_EDGES = "SELECT DISTINCT src_table AS s, dst_table AS d FROM lineage_edges"


def _walk_sql(start: str, forward: bool) -> str:
    near, far = ("s", "d") if forward else ("d", "s")
    return f"""
WITH RECURSIVE e AS ({_TABLE_EDGES}),
walk(t, dist) AS (
  SELECT {far}, 1 FROM e WHERE {near} = '{start}'
  UNION
  SELECT e.{far}, w.dist + 1 FROM walk w JOIN e ON e.{near} = w.t
  WHERE w.dist < (SELECT count(*) FROM e))
SELECT t AS table_name, CAST(min(dist) AS INTEGER) AS distance FROM walk GROUP BY 1
"""


UPSTREAM_LINEAGE_SQL = _walk_sql("fleet-lab.shared.fleet_status", forward=False)
DOWNSTREAM_IMPACT_SQL = _walk_sql("fleet-lab.shared.sensor_bronze", forward=True)

COLUMN_LINEAGE_UPSTREAM_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT src_table AS st, src_column AS sc, dst_table AS dt, dst_column AS dc
  FROM lineage_edges WHERE src_column IS NOT NULL AND dst_column IS NOT NULL),
walk(t, c, dist) AS (
  SELECT st, sc, 1 FROM e WHERE dt = 'fleet-lab.shared.fleet_status' AND dc = 'energy'
  UNION
  SELECT e.st, e.sc, w.dist + 1 FROM walk w JOIN e ON e.dt = w.t AND e.dc = w.c
  WHERE w.dist < (SELECT count(*) FROM e))
SELECT t AS table_name, c AS column_name, CAST(min(dist) AS INTEGER) AS distance
FROM walk GROUP BY 1, 2
"""

LINEAGE_CYCLES_SQL = f"""
WITH RECURSIVE e AS ({_TABLE_EDGES}),
walk(origin, t, dist) AS (
  SELECT s, d, 1 FROM e
  UNION
  SELECT w.origin, e.d, w.dist + 1 FROM walk w JOIN e ON e.s = w.t
  WHERE w.dist < (SELECT count(DISTINCT s) FROM e) AND w.origin <> w.t)
SELECT origin AS table_name, CAST(min(dist) AS INTEGER) AS shortest_loop
FROM walk WHERE origin = t GROUP BY 1
"""
