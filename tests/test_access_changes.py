"""Entitlements, masks and tag decisions on small made-up catalogs; change-feed merges."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from fleetlake.operators import access, changes

T = dt.datetime(2025, 1, 1)

# Made-up principals and objects for the tests.
OBJECTS = [("cat-a", "CATALOG", None, "owner@x", []),
           ("cat-a.s1", "SCHEMA", "cat-a", "owner@x", ["pii"]),
           ("cat-a.s1.t1", "TABLE", "cat-a.s1", "owner@x", [" PII ", None]),
           ("cat-a.s1.t2", "TABLE", "cat-a.s1", "bob@x", ["open"]),
           ("cat-a.s1.v1", "VOLUME", "cat-a.s1", "owner@x", None)]
MEMBERS = [("Ann@x", "readers", "USER"), ("bob@x", "writers", "USER"),
           ("readers", "all staff", "GROUP"), ("all staff", "readers", "GROUP"),
           ("carl@x", "nobody", "USER")]
GRANTS = [("readers", "select", "TABLE", "cat-a.s1.T1"), ("all staff", "USAGE", "SCHEMA", "cat-a.s1"),
          ("all staff", "USAGE", "CATALOG", "cat-a"), ("bob@x", "SELECT", "TABLE", "cat-a.s1.t1"),
          ("readers", "SELECT", "TABLE", "cat-a.s1.t1"), ("x", "SELECT", "TABLE", "gone.t")]


@pytest.fixture(scope="module")
def data(spark):
    objects = spark.createDataFrame(OBJECTS, "object_name STRING, object_type STRING, "
                                             "parent_name STRING, owner STRING, tags ARRAY<STRING>")
    members = spark.createDataFrame(MEMBERS, "member STRING, group_name STRING, member_type STRING")
    grants = spark.createDataFrame(GRANTS, "principal STRING, privilege STRING, object_type STRING, "
                                           "object_name STRING")
    return objects, members, grants


def test_closure_ends_loops(data):
    _, members, _ = data
    got = {(r["member"], r["group_name"]): r["depth"]
           for r in access.group_membership_closure(members).collect()}
    assert got[("ann@x", "readers")] == 1 and got[("ann@x", "all staff")] == 2
    assert got[("readers", "readers")] == 2


def test_effective_access_needs_usage_and_counts_ownership(data):
    objects, members, grants = data
    got = {(r["user_name"], r["table_name"])
           for r in access.effective_table_access(grants, members, objects).collect()}
    # ann reads t1 through nested groups; bob owns t2 but lacks USAGE; carl has nothing
    assert got == {("ann@x", "cat-a.s1.t1")}


def test_usage_gaps_and_orphans(data):
    objects, _, grants = data
    gaps = {(r["principal"], r["missing_on"]) for r in access.grant_usage_gaps(grants).collect()}
    assert ("bob@x", "schema") in gaps and ("readers", "catalog") in gaps
    orphans = [r["object_name"] for r in access.orphan_grants(grants, objects).collect()]
    assert orphans == ["gone.t"]


def test_merge_is_idempotent(spark, data):
    objects, _, grants = data
    once = access.merge_grants(grants, objects, "Analysts", ".t1")
    twice = access.merge_grants(once, objects, "analysts", ".t1")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert ("analysts", "USAGE", "CATALOG", "cat-a") in {tuple(r) for r in once.collect()}


def test_masks_strongest_wins_and_tags_deny_wins(spark, data):
    objects, members, _ = data
    rules = spark.createDataFrame([
        ("readers", "COLUMN_MASK", "t", "lat", "round1", "allow"),
        ("all staff", "COLUMN_MASK", "t", "lat", "hash", "allow"),
        ("ann@x", "COLUMN_MASK", "t", "site", "hash", "allow"),
        ("readers", "TAG", None, None, "pii", "allow"),
        ("all staff", "TAG", None, None, "PII", "deny"),
        ("bob@x", "TAG", None, None, "open", "allow"),
        ("readers", "ROW_FILTER", "t", "country", " chile ", "allow")],
        "principal STRING, rule_type STRING, target_object STRING, target_column STRING, "
        "rule_value STRING, effect STRING")
    turbines = spark.createDataFrame([("t1", "Site A", "Chile ", 1.26, -3.35),
                                      ("t2", None, "Peru", 2.0, 4.0)],
                                     "turbine_id STRING, site STRING, country STRING, lat DOUBLE, "
                                     "long DOUBLE")
    masked = {r["turbine_id"]: r for r in
              access.masked_for_principal(turbines, rules, members, "ANN@x").collect()}
    assert masked["t1"]["lat"] is None and masked["t1"]["long"] == -3.35
    assert masked["t1"]["site"] == hashlib.sha256("Site A".encode("utf-8")).hexdigest()
    assert masked["t2"]["site"] is None
    visible = [r["turbine_id"] for r in
               access.rows_for_principal(turbines, rules, members, "ann@x").collect()]
    assert visible == ["t1"]
    assert access.rows_for_principal(turbines, rules, members, "carl@x").count() == 0
    decisions = {(r["user_name"], r["object_name"]): r["decision"]
                 for r in access.tag_access_decisions(rules, objects, members).collect()}
    assert decisions[("ann@x", "cat-a.s1.t1")] == "deny"
    assert decisions[("bob@x", "cat-a.s1.t2")] == "allow"


def test_apply_changes_latest_wins_and_is_idempotent(spark):
    base = spark.createDataFrame([("a", "m1", "s1", "X", 1.0, 2.0, 100),
                                  ("b", "m2", "s2", "Y", 3.0, 4.0, 200)],
                                 "turbine_id STRING, model STRING, site STRING, country STRING, "
                                 "lat DOUBLE, long DOUBLE, rated_kw INT")
    feed = spark.createDataFrame([
        ("A ", "update", 2, T, "m9", "s9", 9.0, 9.0, 900),
        ("a", "UPDATE", 1, T, "m8", "s8", 8.0, 8.0, 800),
        ("b", "DELETE", 3, T, None, None, None, None, None),
        ("zz", "DELETE", 4, T, None, None, None, None, None),
        ("c", "INSERT", 5, T, "m3", None, None, None, 300),
        ("c", "INSERT", 5, T, "m3", None, None, None, 300)],
        "turbine_id STRING, op STRING, seq BIGINT, changed_at TIMESTAMP, model STRING, "
        "site STRING, lat DOUBLE, long DOUBLE, rated_kw INT")
    first = changes.apply_changes(base, feed)
    got = {r["turbine_id"]: r for r in first.collect()}
    assert set(got) == {"a", "c"}
    assert got["a"]["model"] == "m9" and got["a"]["country"] == "X" and got["a"]["last_seq"] == 2
    assert got["c"]["country"] is None and got["c"]["site"] is None
    again = changes.apply_changes(first.drop("last_seq"), feed)
    assert sorted(again.collect()) == sorted(first.collect())
    diff = {r["turbine_id"]: r["change_type"]
            for r in changes.snapshot_diff(base, first.drop("last_seq")).collect()}
    assert diff == {"a": "updated", "b": "deleted", "c": "inserted"}


def test_rights_on_a_catalog_or_schema_reach_their_tables(spark, data):
    objects, members, _ = data
    grants = spark.createDataFrame(
        [("readers", "SELECT", "CATALOG", "cat-a"), ("ann@x", "USAGE", "CATALOG", "CAT-A"), ("carl@x", "SELECT", "CATALOG", "cat-a"),
         ("carl@x", "USAGE", "SCHEMA", "cat-a.s1"), ("bob@x", "ALL PRIVILEGES", "CATALOG", "cat-a")],
        "principal STRING, privilege STRING, object_type STRING, object_name STRING")
    got = access.effective_table_access(grants, members, objects).collect()
    assert sorted(map(tuple, got)) == [(u, t) for u in ("ann@x", "bob@x") for t in ("cat-a.s1.t1", "cat-a.s1.t2")]


def test_users_under_groups_and_principals_of_users(spark, data):
    _, members, _ = data
    start = spark.createDataFrame([("all staff",), ("carl@x",), ("unknown",)], "principal STRING")
    assert sorted(r[0] for r in access.users_under(members, start).collect()) == ["ann@x", "carl@x"]
    assert {r[0] for r in access.principals_of(members, " ANN@x").collect()} == {"ann@x", "readers", "all staff"}
    assert [r[0] for r in access.principals_of(members, "nobody else").collect()] == ["nobody else"]
