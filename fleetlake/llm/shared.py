"""Small helpers that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import ensure_checkpoint_dir, work_path

#: Words are what lies between these ASCII blanks.
BLANKS = r"\x20\x09-\x0D"
WORDS = f"[^{BLANKS}]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the test fold, chosen by the CRC-32 of the id as text; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def text_key(text: Column) -> Column:
    """Tells apart texts that share a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def landed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The files' size tells Spark whether a join may broadcast the table.
    """
    spark = df.sparkSession
    path = work_path(spark, "landed", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
