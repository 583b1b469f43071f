"""Reading input tables and writing managed tables.

Tables are written with ``saveAsTable`` into a schema whose location is in
the shared work area, so they survive executor loss and can be reread by a
later job.  Two write modes mirror how the landing jobs evolve a table:

* :func:`write_replace_schema` replaces rows and schema;
* :func:`write_merge_schema` replaces rows but keeps columns of the earlier
  version as NULL, and refuses a column whose type changed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from fleetlake.functions.time import ntz_as_utc
from fleetlake.session import work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``.

    Times stored without a zone are UTC wall-clock times; they are turned
    into TIMESTAMP instants so that time arithmetic and watermarks apply.
    """
    return utc_instants(spark.read.parquet(posixpath.join(folder, f"{name}.parquet")))


def utc_instants(df: DataFrame) -> DataFrame:
    """Replace TIMESTAMP_NTZ columns by TIMESTAMP instants, reading them as UTC."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: ntz_as_utc(c) for c in ntz})


def ensure_schema(spark: SparkSession, name: str = "fleet") -> str:
    """Create the schema if needed, located in the shared work area."""
    if not spark.catalog.databaseExists(name):
        app = spark.conf.get("spark.app.id", None) or "app"
        location = work_path(spark, "warehouse", app, f"{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def qualified(schema: str, table: str) -> str:
    return f"`{schema}`.`{table}`"


def write_replace_schema(df: DataFrame, name: str) -> None:
    """Overwrite the table's rows and schema."""
    (df.write.mode("overwrite").option("overwriteSchema", "true").format("parquet")
     .saveAsTable(name))


def merged_columns(old: StructType, new: StructType) -> list[tuple[str, object]]:
    """Columns kept from ``old`` that ``new`` lacks; raises on a type change."""
    new_types = {f.name: f.dataType for f in new.fields}
    kept = []
    for f in old.fields:
        if f.name in new_types:
            if new_types[f.name] != f.dataType:
                raise ValueError(
                    f"column {f.name} changes type from {f.dataType.simpleString()} "
                    f"to {new_types[f.name].simpleString()}")
        else:
            kept.append((f.name, f.dataType))
    return kept


def write_merge_schema(df: DataFrame, name: str) -> None:
    """Overwrite the table's rows; earlier columns stay, as NULL, after the new ones.

    Only the earlier schema is read, never its rows, so the overwrite does
    not read the table it replaces.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        kept = merged_columns(spark.table(name).schema, df.schema)
        df = df.select(*df.columns, *[F.lit(None).cast(t).alias(c) for c, t in kept])
    write_replace_schema(df, name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Column names and SQL types of a table, in table order, as rows."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position INT, col_name STRING, data_type STRING")
