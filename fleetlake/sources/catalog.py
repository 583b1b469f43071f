"""Catalog listings as DataFrames: catalogs, tables of a schema, and file areas.

Names are bound as identifiers, never pasted into SQL text.  The file-area
inventory lists files with Spark's ``binaryFile`` source selecting only the
path and length, so no file content is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_catalogs(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW CATALOGS")


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Permanent tables of a schema (temporary views left out)."""
    return (spark.sql("SHOW TABLES IN IDENTIFIER(:schema)", args={"schema": schema})
            .where(~F.col("isTemporary")).select("namespace", "tableName"))


def volume_inventory(spark: SparkSession, volumes: list[tuple[str, str, str]]) -> DataFrame:
    """Files and bytes per file area, from (schema_name, volume_name, path) entries.

    The entries are catalog metadata (a handful of areas), so they are passed
    as a list; each area is listed by the executors.  An empty or missing
    area reports zero files.
    """
    per_area = []
    for schema_name, volume_name, path in volumes:
        try:
            listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                      .load(path).select("length"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            listed = spark.createDataFrame([], "length BIGINT")
        per_area.append(listed.agg(F.count(F.lit(1)).alias("files"),
                                   F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
                        .select(F.lit(schema_name).alias("schema_name"),
                                F.lit(volume_name).alias("volume_name"),
                                F.lit(path).alias("path"), "files", "bytes"))
    if not per_area:
        return spark.createDataFrame([], "schema_name STRING, volume_name STRING, path STRING, "
                                         "files BIGINT, bytes BIGINT")
    out = per_area[0]
    for frame in per_area[1:]:
        out = out.unionByName(frame)
    return out
