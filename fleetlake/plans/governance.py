"""Jobs over catalog, grant, membership, rule and lineage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import access, lineage, runs
from fleetlake.plans.readings import SCHEMA
from fleetlake.sources.tables import ensure_schema, qualified, read_table, write_replace_schema


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def merge_grants(spark: SparkSession, folder: str, principal: str = "analysts",
                 table_suffix: str = ".turbine") -> DataFrame:
    """Merge the new grants into the grant set and write the merged table."""
    ensure_schema(spark, SCHEMA)
    merged = access.merge_grants(_t(spark, folder, "access_grants"),
                                 _t(spark, folder, "catalog_objects"), principal, table_suffix)
    name = qualified(SCHEMA, "grants_merged")
    write_replace_schema(merged, name)
    return spark.table(name)


def grants_on_objects(spark: SparkSession, folder: str, object_type: str = "VOLUME"
                      ) -> DataFrame:
    return access.grants_on_objects(_t(spark, folder, "access_grants"),
                                    _t(spark, folder, "catalog_objects"), object_type)


def orphan_grants(spark: SparkSession, folder: str) -> DataFrame:
    return access.orphan_grants(_t(spark, folder, "access_grants"),
                                _t(spark, folder, "catalog_objects"))


def grant_usage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return access.grant_usage_gaps(_t(spark, folder, "access_grants"))


def group_membership_closure(spark: SparkSession, folder: str) -> DataFrame:
    return access.group_membership_closure(_t(spark, folder, "group_members"))


def effective_table_access(spark: SparkSession, folder: str) -> DataFrame:
    return access.effective_table_access(_t(spark, folder, "access_grants"),
                                         _t(spark, folder, "group_members"),
                                         _t(spark, folder, "catalog_objects"))


def default_rule_user(members: DataFrame, rules: DataFrame, rule_type: str) -> DataFrame:
    """The first user (by name) that some rule of ``rule_type`` applies to."""
    applying = (rules.where(F.upper(F.trim("rule_type")) == rule_type)
                .select(access.norm_principal("principal").alias("principal")))
    return access.users_under(members, applying).orderBy("user_name").limit(1)


def turbine_rows_for_principal(spark: SparkSession, folder: str, user: str | None = None
                               ) -> DataFrame:
    from fleetlake.plans.landing import turbines_silver

    members, rules = _t(spark, folder, "group_members"), _t(spark, folder, "access_rules")
    who = user if user is not None else default_rule_user(members, rules, "ROW_FILTER")
    return access.rows_for_principal(turbines_silver(spark, folder), rules, members, who)


def masked_turbines_for_principal(spark: SparkSession, folder: str, user: str | None = None
                                  ) -> DataFrame:
    from fleetlake.plans.landing import turbines_silver

    members, rules = _t(spark, folder, "group_members"), _t(spark, folder, "access_rules")
    who = user if user is not None else default_rule_user(members, rules, "COLUMN_MASK")
    return access.masked_for_principal(turbines_silver(spark, folder), rules, members, who)


def tag_access_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return access.tag_access_decisions(_t(spark, folder, "access_rules"),
                                       _t(spark, folder, "catalog_objects"),
                                       _t(spark, folder, "group_members"))


def schema_object_listing(spark: SparkSession, folder: str) -> DataFrame:
    return access.schema_object_listing(_t(spark, folder, "catalog_objects"))


def upstream_lineage(spark: SparkSession, folder: str,
                     start: str = "fleet-lab.shared.fleet_status") -> DataFrame:
    return lineage.upstream(_t(spark, folder, "lineage_edges"), start)


def downstream_impact(spark: SparkSession, folder: str,
                      start: str = "fleet-lab.shared.sensor_bronze") -> DataFrame:
    return lineage.downstream(_t(spark, folder, "lineage_edges"), start)


def column_lineage_upstream(spark: SparkSession, folder: str,
                            start_table: str = "fleet-lab.shared.fleet_status",
                            start_column: str = "energy") -> DataFrame:
    return lineage.column_upstream(_t(spark, folder, "lineage_edges"), start_table, start_column)


def lineage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.cycles(_t(spark, folder, "lineage_edges"))


def task_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    return runs.task_failure_rates(_t(spark, folder, "job_runs"))


def slow_runs(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    return runs.slow_runs(_t(spark, folder, "job_runs"), factor)


def failure_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return runs.failure_signatures(_t(spark, folder, "job_runs"))


def run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_duration_quantiles(_t(spark, folder, "job_runs"))


def daily_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runs.daily_run_summary(_t(spark, folder, "job_runs"))
