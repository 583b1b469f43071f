"""Applying the turbine change feed: snapshots, differences and versioned history.

Parquet tables cannot be updated in place, so a merge produces the next
snapshot as a new DataFrame (written to a new table by the caller).  All
three jobs reduce the feed to one row per ``seq`` first, since rows with the
same ``seq`` are copies of one change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import sql_text as _q
from fleetlake.functions.parse import normalize_id, normalize_upper, parse_double
from fleetlake.operators.fleet import turbine_dim

ATTRS = ["model", "site", "lat", "long", "rated_kw"]
COMPARED = ["model", "site", "country", "lat", "long", "rated_kw"]


def base_snapshot(turbines: DataFrame) -> DataFrame:
    """Master data keyed by normalized id, coordinates parsed as numbers."""
    dim = turbine_dim(turbines)
    return dim.select("turbine_id", "model", "site", "country",
                      parse_double("lat").alias("lat"), parse_double("long").alias("long"),
                      "rated_kw")


def change_feed(changes: DataFrame) -> DataFrame:
    """One row per change ``seq``, ids normalized and ops upper-cased."""
    return (changes.dropDuplicates(["seq"])
            .select(normalize_id("turbine_id").alias("turbine_id"),
                    normalize_upper("op").alias("op"), "seq", "changed_at", *ATTRS)
            .where(F.col("turbine_id").isNotNull()))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest ``seq`` per turbine."""
    last = F.max_by(F.struct("op", "seq", *ATTRS), "seq").alias("_c")
    return (change_feed(changes).groupBy("turbine_id").agg(last)
            .select("turbine_id", *[F.col(f"_c.{c}").alias(c) for c in ["op", "seq", *ATTRS]]))


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert inserts and updates, remove deletes; the latest change per id wins.

    Country is not carried by the feed, so it is kept from the base (NULL for
    new ids).  Applying the same feed to its own result gives the same rows.
    """
    last = latest_changes(changes)
    b = base.alias("b")
    c = last.alias("c")
    joined = b.join(c, F.col("b.turbine_id") == F.col("c.turbine_id"), "full_outer")
    changed = F.col("c.op").isNotNull()
    out = joined.where(~changed | (F.col("c.op") != "DELETE")).select(
        F.coalesce(F.col("c.turbine_id"), F.col("b.turbine_id")).alias("turbine_id"),
        *[F.when(changed, F.col(f"c.{a}")).otherwise(F.col(f"b.{a}")).alias(a)
          for a in ["model", "site"]],
        F.col("b.country").alias("country"),
        *[F.when(changed, F.col(f"c.{a}")).otherwise(F.col(f"b.{a}")).alias(a)
          for a in ["lat", "long", "rated_kw"]],
        F.when(changed, F.col("c.seq")).alias("last_seq"))
    return out


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserted, updated and deleted ids between two snapshots (NULLs compare equal)."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.turbine_id") == F.col("n.turbine_id"), "full_outer")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    kind = (F.when(F.col("o.turbine_id").isNull(), F.lit("inserted"))
            .when(F.col("n.turbine_id").isNull(), F.lit("deleted"))
            .when(~same, F.lit("updated")))
    return (joined.select(F.coalesce("o.turbine_id", "n.turbine_id").alias("turbine_id"),
                          kind.alias("change_type"),
                          *[F.col(f"n.{a}").alias(a) for a in ATTRS])
            .where(F.col("change_type").isNotNull()))


def scd2_history(changes: DataFrame) -> DataFrame:
    """Versions of each turbine's attributes with validity intervals.

    Each insert or update opens a version that ends at the next change of
    the id (of any op); deletes open none.  The window is per turbine over
    its changes only, which are few per id.
    """
    feed = change_feed(changes)
    w = Window.partitionBy("turbine_id").orderBy("seq")
    return (feed.withColumn("valid_to", F.lead("changed_at").over(w))
            .where(F.col("op").isin("INSERT", "UPDATE"))
            .select("turbine_id", "seq", *ATTRS, F.col("changed_at").alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


# Reference SQL (DuckDB dialect) stating the same answers over the raw tables.

_BASE = f"""
SELECT turbine_id, model, site, country, {_q.num('lat')} AS lat, {_q.num('long')} AS long,
       rated_kw FROM ({_q.TURBINE_DIM_SQL}) d
"""

_LATEST = """
SELECT turbine_id, op, seq, model, site, lat, long, rated_kw FROM (
  SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY seq DESC) AS pick FROM (
    SELECT DISTINCT nullif(lower(trim(turbine_id)), '') AS turbine_id, upper(trim(op)) AS op, seq,
           model, site, lat, long, rated_kw
    FROM turbine_changes) c
  WHERE turbine_id IS NOT NULL) r
WHERE pick = 1
"""

APPLY_CHANGES_SQL = f"""
WITH b AS ({_BASE}), c AS ({_LATEST})
SELECT coalesce(c.turbine_id, b.turbine_id) AS turbine_id,
       CASE WHEN c.op IS NOT NULL THEN c.model ELSE b.model END AS model,
       CASE WHEN c.op IS NOT NULL THEN c.site ELSE b.site END AS site,
       b.country,
       CASE WHEN c.op IS NOT NULL THEN c.lat ELSE b.lat END AS lat,
       CASE WHEN c.op IS NOT NULL THEN c.long ELSE b.long END AS long,
       CASE WHEN c.op IS NOT NULL THEN c.rated_kw ELSE b.rated_kw END AS rated_kw,
       c.seq AS last_seq
FROM b FULL OUTER JOIN c ON b.turbine_id = c.turbine_id
WHERE c.op IS NULL OR c.op <> 'DELETE'
"""

SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({_BASE}), n AS ({APPLY_CHANGES_SQL})
SELECT coalesce(o.turbine_id, n.turbine_id) AS turbine_id,
       CASE WHEN o.turbine_id IS NULL THEN 'inserted' WHEN n.turbine_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       n.model, n.site, n.lat, n.long, n.rated_kw
FROM o FULL OUTER JOIN n ON o.turbine_id = n.turbine_id
WHERE o.turbine_id IS NULL OR n.turbine_id IS NULL
   OR o.model IS DISTINCT FROM n.model OR o.site IS DISTINCT FROM n.site
   OR o.country IS DISTINCT FROM n.country OR o.lat IS DISTINCT FROM n.lat
   OR o.long IS DISTINCT FROM n.long OR o.rated_kw IS DISTINCT FROM n.rated_kw
"""

SCD2_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT nullif(lower(trim(turbine_id)), '') AS turbine_id,
                  upper(trim(op)) AS op, seq, changed_at, model, site, lat, long, rated_kw
           FROM turbine_changes),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY turbine_id ORDER BY seq) AS valid_to
      FROM f WHERE turbine_id IS NOT NULL)
SELECT turbine_id, seq, model, site, lat, long, rated_kw, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE op IN ('INSERT', 'UPDATE')
"""
