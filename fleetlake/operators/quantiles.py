"""Exact per-group medians without gathering a whole group in one task.

Spark's exact ``percentile``/``median`` keeps every distinct value of a
group in one aggregation buffer, which fails for a group holding a large
share of the data.  Here the exact median is found in three distributed
steps:

1. per group, the count ``n`` and an approximate bracket ``[lo, hi]``
   around the middle ranks from a bounded ``percentile_approx`` sketch;
2. per distinct value, how often it occurs, so a value that fills most of a
   group is one row; per group, how many values fall below ``lo``, and running
   totals of the values inside the bracket (a small slice of the group);
3. the values at the middle ranks, averaged for an even count.

A group whose bracket misses a middle rank (the sketch's error bound makes
this unlikely) is recomputed exactly from the running totals of all its values,
so the result is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median",
                 accuracy: int = 10_000) -> DataFrame:
    """Per group of ``keys``: the exact median of non-null ``value``."""
    data = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    stats = (data.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                                      accuracy).alias("_b"))
             .select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                     F.floor((F.col("_n") + 1) / 2).alias("_k1"),
                     F.ceil((F.col("_n") + 1) / 2).alias("_k2")))
    counts = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).join(stats, keys)
    below = counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("_v") < F.col("_lo"), F.col("_c")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_v") <= F.col("_hi"), F.col("_c")).otherwise(0)).alias("_upto"))
    tagged = counts.join(below, keys)
    hit = (F.col("_below") < F.col("_k1")) & (F.col("_upto") >= F.col("_k2"))
    inside = tagged.where(hit & F.col("_v").between(F.col("_lo"), F.col("_hi")))
    missed = tagged.where(~hit).withColumn("_below", F.lit(0).cast("long"))
    last = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v")) + F.col("_below")
    ranked = inside.unionByName(missed).withColumn("_last", last)

    def at(rank: str) -> Column:
        return F.max(F.when(F.col(rank).between(F.col("_last") - F.col("_c") + 1, F.col("_last")), F.col("_v")))

    return ranked.groupBy(*keys).agg(((at("_k1") + at("_k2")) / 2).alias(name))
