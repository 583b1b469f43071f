"""Entitlements computed from catalog, grant and membership records.

These jobs *report* who may do what; they are not an enforcement layer.
Grants, memberships and catalog objects are ordinary tables, and every
question is a composition of equi-joins, semi/anti joins and aggregations,
so it scales with the number of grants and objects.

Normalization, shared by all jobs: principals trimmed and lower-cased,
privileges and object types trimmed and upper-cased, object names
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import sql_text as _q
from fleetlake.functions.parse import normalize_upper
from fleetlake.operators.graph import bfs, transitive_closure

GRANT_COLUMNS = ["principal", "privilege", "object_type", "object_name"]
ALL = "ALL PRIVILEGES"


def norm_principal(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def schema_of(name) -> Column:
    """``catalog.schema`` of a dotted object name."""
    return F.substring_index(F.col(name) if isinstance(name, str) else name, ".", 2)


def catalog_of(name) -> Column:
    """The catalog part of a dotted object name (it may contain a hyphen)."""
    return F.substring_index(F.col(name) if isinstance(name, str) else name, ".", 1)


def normalize_grants(grants: DataFrame) -> DataFrame:
    """Grants in the normalized form, one row per raw grant row."""
    return grants.select(norm_principal("principal").alias("principal"),
                         normalize_upper("privilege").alias("privilege"),
                         normalize_upper("object_type").alias("object_type"),
                         F.lower("object_name").alias("object_name"))


def merge_grants(grants: DataFrame, objects: DataFrame, principal: str = "analysts",
                 table_suffix: str = ".turbine") -> DataFrame:
    """Grant SELECT on matching tables plus USAGE on their schema and catalog.

    The result is the distinct union of existing and new grants, so merging
    the same grants again changes nothing.
    """
    who = principal.strip().lower()
    tables = (objects.where(normalize_upper("object_type") == "TABLE")
              .select(F.lower("object_name").alias("t"))
              .where(F.col("t").endswith(table_suffix.lower())))
    new = tables.select(F.inline(F.array(
        F.struct(F.lit("SELECT").alias("privilege"), F.lit("TABLE").alias("object_type"),
                 F.col("t").alias("object_name")),
        F.struct(F.lit("USAGE").alias("privilege"), F.lit("SCHEMA").alias("object_type"),
                 schema_of("t").alias("object_name")),
        F.struct(F.lit("USAGE").alias("privilege"), F.lit("CATALOG").alias("object_type"),
                 catalog_of("t").alias("object_name")))))
    new = new.select(F.lit(who).alias("principal"), *GRANT_COLUMNS[1:])
    return normalize_grants(grants).unionByName(new).distinct()


def grants_on_objects(grants: DataFrame, objects: DataFrame, object_type: str = "VOLUME"
                      ) -> DataFrame:
    """Who holds which privilege on the catalog objects of one type."""
    audited = (objects.where(normalize_upper("object_type") == object_type.strip().upper())
               .select(F.lower("object_name").alias("object_name")).distinct())
    return (normalize_grants(grants).join(audited, "object_name", "left_semi")
            .groupBy("object_name", "principal", "privilege")
            .agg(F.count(F.lit(1)).alias("granted_count")))


def orphan_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct grants on objects missing from the catalog inventory."""
    known = objects.select(F.lower("object_name").alias("object_name")).distinct()
    return (normalize_grants(grants).distinct().join(known, "object_name", "left_anti")
            .select(*GRANT_COLUMNS))


def grant_usage_gaps(grants: DataFrame) -> DataFrame:
    """Direct table grants whose principal lacks USAGE on the schema or catalog."""
    g = normalize_grants(grants)
    reads = (g.where((F.col("object_type") == "TABLE")
                     & F.col("privilege").isin("SELECT", ALL))
             .select("principal", F.col("object_name").alias("table_name")).distinct())
    needed = reads.select("principal", "table_name", F.inline(F.array(
        F.struct(F.lit("schema").alias("missing_on"), schema_of("table_name").alias("object_name")),
        F.struct(F.lit("catalog").alias("missing_on"),
                 catalog_of("table_name").alias("object_name")))))
    usage = (g.where(F.col("privilege").isin("USAGE", ALL))
             .select("principal", "object_name").distinct())
    return needed.join(usage, ["principal", "object_name"], "left_anti").select(
        "principal", "table_name", "missing_on", "object_name")


def membership_edges(members: DataFrame) -> DataFrame:
    return (members.select(norm_principal("member").alias("src"),
                           norm_principal("group_name").alias("dst")).distinct())


def group_membership_closure(members: DataFrame) -> DataFrame:
    """Every group each member reaches through nested groups, at its least depth."""
    closure = transitive_closure(membership_edges(members))
    return closure.select(F.col("src").alias("member"), F.col("dst").alias("group_name"),
                          F.col("distance").cast("int").alias("depth"))


def user_principals(members: DataFrame) -> DataFrame:
    """(user_name, principal): each user itself and every group it belongs to."""
    users = (members.where(normalize_upper("member_type") == "USER")
             .select(norm_principal("member").alias("user_name")).distinct())
    groups = (group_membership_closure(members)
              .select(F.col("member").alias("user_name"), F.col("group_name").alias("principal"))
              .join(users, "user_name", "left_semi"))
    return users.select("user_name", F.col("user_name").alias("principal")).unionByName(groups)


def effective_table_access(grants: DataFrame, members: DataFrame, objects: DataFrame
                           ) -> DataFrame:
    """Users that can read each table: SELECT on it and USAGE on schema and catalog.

    A privilege comes from a grant of it (or ALL PRIVILEGES) on the object or
    an ancestor, or from owning the object or an ancestor, held by the user
    or any group it belongs to.
    """
    g = normalize_grants(grants).where(F.col("privilege").isin("SELECT", "USAGE", ALL))
    owned = objects.select(norm_principal("owner").alias("principal"), F.lit(ALL).alias("privilege"),
                           F.lower("object_name").alias("object_name"))
    rights = g.select("principal", "privilege", "object_name").unionByName(owned).distinct()
    held = (user_principals(members).join(rights, "principal")
            .select("user_name", "privilege", "object_name", catalog_of("object_name").alias("catalog")).distinct())
    # USAGE on a catalog covers its schemas.  Only who has it keeps its SELECT rights, so every row
    # of the join with the tables below them is a row of the result.
    opened = (held.where(F.col("privilege").isin("USAGE", ALL) & (F.col("object_name") == F.col("catalog")))
              .select("user_name", "catalog"))
    readable = (held.where(F.col("privilege").isin("SELECT", ALL))
                .join(opened, ["user_name", "catalog"], "left_semi").select("user_name", "object_name"))
    tables = (objects.where(normalize_upper("object_type") == "TABLE")
              .select(F.lower("object_name").alias("table_name")).distinct())
    ancestors = tables.select("table_name", F.explode(F.array_distinct(F.array(
        "table_name", schema_of("table_name"), catalog_of("table_name")))).alias("object_name"))
    return ancestors.join(readable, "object_name").select("user_name", "table_name").distinct()


def principals_of(members: DataFrame, user: str | DataFrame) -> DataFrame:
    """The principals (user and groups) of one user, given by name or as a row.

    The search climbs from this user alone.
    """
    start = (user.select(F.col("user_name").alias("principal")) if isinstance(user, DataFrame)
             else members.sparkSession.range(1).select(F.lit(user.strip().lower()).alias("principal")))
    edges = membership_edges(members).toDF("src_principal", "dst_principal")
    return start.unionByName(bfs(edges, start, ["principal"]).select("principal")).distinct()


def users_under(members: DataFrame, principals: DataFrame) -> DataFrame:
    """``user_name`` of the users that are among the ``principals`` or in one of these groups."""
    edges = membership_edges(members).toDF("dst_principal", "src_principal")
    reached = principals.unionByName(bfs(edges, principals, ["principal"]).select("principal")).distinct()
    users = members.where(normalize_upper("member_type") == "USER").select(norm_principal("member").alias("user_name"))
    return users.distinct().join(reached.toDF("user_name"), "user_name", "left_semi")


def rows_for_principal(turbines: DataFrame, rules: DataFrame, members: DataFrame,
                       user: str | DataFrame, column: str = "country") -> DataFrame:
    """Rows of ``turbines`` the user may see under ROW_FILTER allow rules."""
    mine = principals_of(members, user)
    allowed = (rules.where((normalize_upper("rule_type") == "ROW_FILTER")
                           & (F.lower(F.trim("effect")) == "allow"))
               .select(norm_principal("principal").alias("principal"),
                       normalize_upper("rule_value").alias("_allowed"))
               .join(mine, "principal", "left_semi").select("_allowed").distinct())
    return turbines.join(allowed, normalize_upper(column) == F.col("_allowed"),
                         "left_semi")


MASK_STRENGTH = {"round1": 1, "hash": 2, "null": 3}


def masked_for_principal(turbines: DataFrame, rules: DataFrame, members: DataFrame,
                         user: str | DataFrame) -> DataFrame:
    """The turbine rows with the user's column masks applied.

    Per column the strongest applying method wins: null over hash over
    round1.  The chosen method per column is a scalar subquery, so the
    (small) mask set is never joined row by row.
    """
    mine = principals_of(members, user)
    strength = F.create_map(*[x for k, v in MASK_STRENGTH.items() for x in (F.lit(k), F.lit(v))])
    masks = (rules.where(normalize_upper("rule_type") == "COLUMN_MASK")
             .select(norm_principal("principal").alias("principal"),
                     F.lower(F.trim("target_column")).alias("column_name"),
                     strength[F.lower(F.trim("rule_value"))].alias("strength"))
             .join(mine, "principal", "left_semi"))

    def method(column: str) -> Column:
        return masks.where(F.col("column_name") == column).select(F.max("strength")).scalar()

    def masked_number(column: str) -> Column:
        m = method(column)
        return (F.when(m >= MASK_STRENGTH["hash"], F.lit(None).cast("double"))
                .when(m == MASK_STRENGTH["round1"], F.round(F.col(column), 1))
                .otherwise(F.col(column)))

    site_m = method("site")
    site = (F.when(site_m == MASK_STRENGTH["null"], F.lit(None).cast("string"))
            .when(site_m == MASK_STRENGTH["hash"], F.sha2(F.col("site"), 256))
            .otherwise(F.col("site")))
    return turbines.select("turbine_id", site.alias("site"), "country",
                           masked_number("lat").alias("lat"), masked_number("long").alias("long"))


def tag_access_decisions(rules: DataFrame, objects: DataFrame, members: DataFrame) -> DataFrame:
    """Allow or deny per user and tagged object; any applying deny wins."""
    tag_rules = (rules.where(normalize_upper("rule_type") == "TAG")
                 .select(norm_principal("principal").alias("principal"),
                         F.lower(F.trim("rule_value")).alias("tag"),
                         F.lower(F.trim("effect")).alias("effect")))
    per_user = (user_principals(members).join(tag_rules, "principal")
                .select("user_name", "tag", "effect").distinct())
    object_tags = (objects.select("object_name", F.explode("tags").alias("tag"))
                   .select("object_name", F.lower(F.trim("tag")).alias("tag"))
                   .where(F.col("tag").isNotNull()).distinct())
    return (per_user.join(object_tags, "tag")
            .groupBy("user_name", "object_name")
            .agg(F.when(F.bool_or(F.col("effect") == "deny"), F.lit("deny"))
                 .otherwise(F.lit("allow")).alias("decision")))


def schema_object_listing(objects: DataFrame) -> DataFrame:
    """Every schema with its catalog and its table, volume and function counts."""
    kind = normalize_upper("object_type")
    counts = (objects.where(F.col("parent_name").isNotNull())
              .groupBy(F.col("parent_name").alias("schema_name"))
              .agg(F.count_if(kind == "TABLE").alias("tables"),
                   F.count_if(kind == "VOLUME").alias("volumes"),
                   F.count_if(kind == "FUNCTION").alias("functions")))
    schemas = objects.where(kind == "SCHEMA").select(
        F.col("object_name").alias("schema_name"), F.col("parent_name").alias("catalog_name"))
    out = schemas.join(counts, "schema_name", "left")
    return out.select("schema_name", "catalog_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("tables", "volumes", "functions")])


# Reference SQL (DuckDB dialect) stating the same answers over the raw tables.

MERGE_GRANTS_SQL = f"""
WITH g AS ({_q.NORMALIZED_GRANTS_SQL}),
t AS (SELECT lower(object_name) AS t FROM catalog_objects
      WHERE upper(trim(object_type)) = 'TABLE' AND ends_with(lower(object_name), '.turbine'))
SELECT DISTINCT * FROM (
  SELECT principal, privilege, object_type, object_name FROM g
  UNION ALL SELECT 'analysts', 'SELECT', 'TABLE', t FROM t
  UNION ALL SELECT 'analysts', 'USAGE', 'SCHEMA',
                   split_part(t, '.', 1) || '.' || split_part(t, '.', 2) FROM t
  UNION ALL SELECT 'analysts', 'USAGE', 'CATALOG', split_part(t, '.', 1) FROM t) u
"""

GRANTS_ON_OBJECTS_SQL = f"""
WITH g AS ({_q.NORMALIZED_GRANTS_SQL})
SELECT object_name, principal, privilege, count(*) AS granted_count FROM g
WHERE object_name IN (SELECT lower(object_name) FROM catalog_objects
                      WHERE upper(trim(object_type)) = 'VOLUME')
GROUP BY 1, 2, 3
"""

ORPHAN_GRANTS_SQL = f"""
WITH g AS ({_q.NORMALIZED_GRANTS_SQL})
SELECT DISTINCT principal, privilege, object_type, object_name FROM g
WHERE object_name NOT IN (SELECT lower(object_name) FROM catalog_objects)
"""

GRANT_USAGE_GAPS_SQL = f"""
WITH g AS ({_q.NORMALIZED_GRANTS_SQL}),
reads AS (SELECT DISTINCT principal, object_name AS table_name FROM g
          WHERE object_type = 'TABLE' AND privilege IN ('SELECT', 'ALL PRIVILEGES')),
needed AS (
  SELECT principal, table_name, 'schema' AS missing_on,
         split_part(table_name, '.', 1) || '.' || split_part(table_name, '.', 2) AS object_name
  FROM reads
  UNION ALL SELECT principal, table_name, 'catalog', split_part(table_name, '.', 1) FROM reads)
SELECT n.* FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.principal = n.principal
                  AND g.object_name = n.object_name AND g.privilege IN ('USAGE', 'ALL PRIVILEGES'))
"""

GROUP_MEMBERSHIP_CLOSURE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT lower(trim(member)) AS src, lower(trim(group_name)) AS dst FROM group_members),
walk(member, group_name, depth) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.member, e.dst, w.depth + 1 FROM walk w JOIN edges e ON w.group_name = e.src
  WHERE w.depth < (SELECT count(*) FROM edges))
SELECT member, group_name, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""

SCHEMA_OBJECT_LISTING_SQL = """
SELECT s.object_name AS schema_name, s.parent_name AS catalog_name,
       count_if(upper(trim(c.object_type)) = 'TABLE') AS tables,
       count_if(upper(trim(c.object_type)) = 'VOLUME') AS volumes,
       count_if(upper(trim(c.object_type)) = 'FUNCTION') AS functions
FROM catalog_objects s LEFT JOIN catalog_objects c ON c.parent_name = s.object_name
WHERE upper(trim(s.object_type)) = 'SCHEMA'
GROUP BY 1, 2
"""

_USER_PRINCIPALS_SQL = f"""
SELECT user_name, user_name AS principal FROM (
  SELECT DISTINCT lower(trim(member)) AS user_name FROM group_members
  WHERE upper(trim(member_type)) = 'USER') u
UNION
SELECT c.member, c.group_name FROM ({GROUP_MEMBERSHIP_CLOSURE_SQL}) c
WHERE c.member IN (SELECT lower(trim(member)) FROM group_members
                   WHERE upper(trim(member_type)) = 'USER')
"""

TAG_ACCESS_DECISIONS_SQL = f"""
WITH up AS ({_USER_PRINCIPALS_SQL}),
r AS (SELECT lower(trim(principal)) AS principal, lower(trim(rule_value)) AS tag,
             lower(trim(effect)) AS effect
      FROM access_rules WHERE upper(trim(rule_type)) = 'TAG'),
o AS (SELECT DISTINCT object_name, lower(trim(tag)) AS tag
      FROM (SELECT object_name, unnest(tags) AS tag FROM catalog_objects) x
      WHERE tag IS NOT NULL)
SELECT up.user_name, o.object_name,
       CASE WHEN bool_or(r.effect = 'deny') THEN 'deny' ELSE 'allow' END AS decision
FROM up JOIN r ON r.principal = up.principal JOIN o ON o.tag = r.tag
GROUP BY 1, 2
"""

EFFECTIVE_TABLE_ACCESS_SQL = f"""
WITH up AS ({_USER_PRINCIPALS_SQL}),
g AS (SELECT principal, privilege, object_name FROM ({_q.NORMALIZED_GRANTS_SQL}) n
      WHERE privilege IN ('SELECT', 'USAGE', 'ALL PRIVILEGES')),
rights AS (SELECT * FROM g UNION
           SELECT lower(trim(owner)), 'ALL PRIVILEGES', lower(object_name) FROM catalog_objects),
held AS (SELECT DISTINCT up.user_name, r.privilege, r.object_name
         FROM up JOIN rights r ON r.principal = up.principal),
t AS (SELECT DISTINCT lower(object_name) AS t FROM catalog_objects
      WHERE upper(trim(object_type)) = 'TABLE'),
anc AS (SELECT t, 0 AS lvl, t AS obj FROM t
        UNION ALL SELECT t, 1, split_part(t, '.', 1) || '.' || split_part(t, '.', 2) FROM t
        UNION ALL SELECT t, 2, split_part(t, '.', 1) FROM t),
flags AS (
  SELECT h.user_name, a.t,
         bool_or(h.privilege IN ('SELECT', 'ALL PRIVILEGES')) AS sel,
         bool_or(h.privilege IN ('USAGE', 'ALL PRIVILEGES') AND a.lvl >= 1) AS su,
         bool_or(h.privilege IN ('USAGE', 'ALL PRIVILEGES') AND a.lvl = 2) AS cu
  FROM anc a JOIN held h ON h.object_name = a.obj GROUP BY 1, 2)
SELECT user_name, t AS table_name FROM flags WHERE sel AND su AND cu
"""

TURBINE_ROWS_FOR_FIRST_FILTERED_USER_SQL = f"""
WITH up AS ({_USER_PRINCIPALS_SQL}),
r AS (SELECT lower(trim(principal)) AS principal, upper(trim(rule_value)) AS v,
             lower(trim(effect)) AS effect
      FROM access_rules WHERE upper(trim(rule_type)) = 'ROW_FILTER'),
who AS (SELECT min(up.user_name) AS u FROM up JOIN r ON r.principal = up.principal),
allowed AS (SELECT DISTINCT r.v FROM r JOIN up ON r.principal = up.principal
            WHERE up.user_name = (SELECT u FROM who) AND r.effect = 'allow'),
silver AS (
  SELECT turbine_id, model, site, country, {_q.num('lat')} AS lat, {_q.num('long')} AS long,
         rated_kw, commissioned
  FROM turbines WHERE lat <> 'ERROR' AND long <> 'ERROR')
SELECT * FROM silver WHERE upper(trim(country)) IN (SELECT v FROM allowed)
"""

MASKED_TURBINES_FOR_FIRST_MASKED_USER_SQL = f"""
WITH up AS ({_USER_PRINCIPALS_SQL}),
m AS (SELECT lower(trim(principal)) AS principal, lower(trim(target_column)) AS col,
             CASE lower(trim(rule_value)) WHEN 'round1' THEN 1 WHEN 'hash' THEN 2
                                          WHEN 'null' THEN 3 END AS strength
      FROM access_rules WHERE upper(trim(rule_type)) = 'COLUMN_MASK'),
who AS (SELECT min(up.user_name) AS u FROM up JOIN m ON m.principal = up.principal),
mine AS (SELECT m.col, max(m.strength) AS s FROM m JOIN up ON m.principal = up.principal
         WHERE up.user_name = (SELECT u FROM who) GROUP BY 1),
silver AS (
  SELECT turbine_id, site, country, {_q.num('lat')} AS lat, {_q.num('long')} AS long
  FROM turbines WHERE lat <> 'ERROR' AND long <> 'ERROR')
SELECT turbine_id,
       CASE WHEN (SELECT s FROM mine WHERE col = 'site') = 3 THEN NULL
            WHEN (SELECT s FROM mine WHERE col = 'site') = 2 THEN sha256(site)
            ELSE site END AS site,
       country,
       CASE WHEN (SELECT s FROM mine WHERE col = 'lat') >= 2 THEN NULL
            WHEN (SELECT s FROM mine WHERE col = 'lat') = 1 THEN round(lat, 1)
            ELSE lat END AS lat,
       CASE WHEN (SELECT s FROM mine WHERE col = 'long') >= 2 THEN NULL
            WHEN (SELECT s FROM mine WHERE col = 'long') = 1 THEN round(long, 1)
            ELSE long END AS long
FROM silver
"""
