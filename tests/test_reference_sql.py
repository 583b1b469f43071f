"""Every query with an exact answer matches its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from fleetlake.operators import (access, analytics, changes, cleaning, fleet, lineage,
                                 maintenance, parts, runs, status)
from fleetlake.plans import fleet as fleet_jobs
from fleetlake.plans import governance, landing, readings

CASES = [
    (readings.silver_readings, cleaning.SILVER_READINGS_SQL),
    (readings.reading_quality_report, cleaning.QUALITY_REPORT_SQL),
    (readings.duplicate_delivery_report, cleaning.DUPLICATE_DELIVERIES_SQL),
    (readings.late_arrival_report, cleaning.LATE_ARRIVALS_SQL),
    (readings.column_profile_readings, cleaning.COLUMN_PROFILE_SQL),
    (readings.landing_file_inventory, cleaning.LANDING_INVENTORY_SQL),
    (readings.preview_readings, cleaning.PREVIEW_SQL),
    (readings.coordinate_validation, cleaning.COORDINATE_PROBLEMS_SQL),
    (readings.sensor_ab_total, analytics.SENSOR_AB_TOTAL_SQL),
    (readings.low_energy_readings, analytics.LOW_ENERGY_READINGS_SQL),
    (readings.below_mean_for_turbines, analytics.BELOW_MEAN_FOR_TURBINES_SQL),
    (readings.sensor_d_vs_turbine_mean, analytics.SENSOR_D_VS_TURBINE_MEAN_SQL),
    (readings.turbine_mean_energy, analytics.TURBINE_MEAN_ENERGY_SQL),
    (readings.energy_delta, analytics.ENERGY_DELTA_SQL),
    (readings.energy_level_bands, analytics.ENERGY_LEVEL_BANDS_SQL),
    (readings.energy_level_function, analytics.ENERGY_LEVEL_FUNCTION_SQL),
    (readings.count_named_table, analytics.COUNT_NAMED_TABLE_SQL),
    (landing.user_schema_names, analytics.USER_SCHEMA_NAMES_SQL),
    (fleet_jobs.hourly_energy_rollup, fleet.HOURLY_ENERGY_ROLLUP_SQL),
    (fleet_jobs.daily_fleet_kpis, fleet.DAILY_FLEET_KPIS_SQL),
    (fleet_jobs.energy_by_model, fleet.ENERGY_BY_MODEL_SQL),
    (fleet_jobs.rolling_energy_mean, fleet.ROLLING_ENERGY_MEAN_SQL),
    (fleet_jobs.top_turbines_per_country, fleet.TOP_TURBINES_PER_COUNTRY_SQL),
    (fleet_jobs.reading_gaps, fleet.READING_GAPS_SQL),
    (fleet_jobs.downtime_sessions, fleet.DOWNTIME_SESSIONS_SQL),
    (fleet_jobs.sensor_energy_correlation, fleet.SENSOR_ENERGY_CORRELATION_SQL),
    (fleet_jobs.energy_histogram, fleet.ENERGY_HISTOGRAM_SQL),
    (fleet_jobs.sensor_anomalies, fleet.SENSOR_ANOMALIES_SQL),
    (landing.land_turbines_silver, fleet.LAND_TURBINES_SILVER_SQL),
    (fleet_jobs.status_history_clean, status.STATUS_HISTORY_CLEAN_SQL),
    (fleet_jobs.readings_with_status, status.READINGS_WITH_STATUS_SQL),
    (fleet_jobs.fleet_status, status.FLEET_STATUS_SQL),
    (fleet_jobs.turbine_reliability, status.TURBINE_RELIABILITY_SQL),
    (fleet_jobs.fault_precursor_stats, status.FAULT_PRECURSOR_STATS_SQL),
    (fleet_jobs.failure_training_set, maintenance.FAILURE_TRAINING_SET_SQL),
    (governance.task_failure_rates, runs.TASK_FAILURE_RATES_SQL),
    (governance.slow_runs, runs.SLOW_RUNS_SQL),
    (governance.failure_signatures, runs.FAILURE_SIGNATURES_SQL),
    (governance.daily_run_summary, runs.DAILY_RUN_SUMMARY_SQL),
    (governance.merge_grants, access.MERGE_GRANTS_SQL),
    (governance.grants_on_objects, access.GRANTS_ON_OBJECTS_SQL),
    (governance.orphan_grants, access.ORPHAN_GRANTS_SQL),
    (governance.grant_usage_gaps, access.GRANT_USAGE_GAPS_SQL),
    (governance.group_membership_closure, access.GROUP_MEMBERSHIP_CLOSURE_SQL),
    (governance.schema_object_listing, access.SCHEMA_OBJECT_LISTING_SQL),
    (governance.tag_access_decisions, access.TAG_ACCESS_DECISIONS_SQL),
    (governance.effective_table_access, access.EFFECTIVE_TABLE_ACCESS_SQL),
    (governance.turbine_rows_for_principal, access.TURBINE_ROWS_FOR_FIRST_FILTERED_USER_SQL),
    (governance.masked_turbines_for_principal, access.MASKED_TURBINES_FOR_FIRST_MASKED_USER_SQL),
    (governance.upstream_lineage, lineage.UPSTREAM_LINEAGE_SQL),
    (governance.downstream_impact, lineage.DOWNSTREAM_IMPACT_SQL),
    (governance.column_lineage_upstream, lineage.COLUMN_LINEAGE_UPSTREAM_SQL),
    (governance.lineage_cycles, lineage.LINEAGE_CYCLES_SQL),
    (landing.apply_turbine_changes, changes.APPLY_CHANGES_SQL),
    (landing.turbine_snapshot_diff, changes.SNAPSHOT_DIFF_SQL),
    (landing.turbine_scd2_history, changes.SCD2_HISTORY_SQL),
    (landing.land_parts, parts.LAND_PARTS_SQL),
    (landing.describe_landed_parts, parts.DESCRIBE_LANDED_PARTS_SQL),
    (landing.parts_per_sensor, parts.PARTS_PER_SENSOR_SQL),
    (landing.parts_stock_by_country, parts.PARTS_STOCK_BY_COUNTRY_SQL),
    (readings.orphan_turbine_references, cleaning.ORPHAN_TURBINE_REFERENCES_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
