"""Tests that query results match their reference SQL, where one is defined."""

import pytest

from lendmill.queries import (
    by_day,
    customers,
    daily,
    gold,
    ingestion,
    lending,
    operations,
    quality,
    risk,
    streams,
)
from tests.support import assert_matches_sql

SQL_DEFINITIONS = {
    ingestion.ingest_customers: ingestion.SILVER_CUSTOMERS_SQL,
    ingestion.ingest_drivers: ingestion.SILVER_SNAPSHOTS_SQL,
    ingestion.ingest_loans: ingestion.SILVER_LOANS_SQL,
    ingestion.land_raw_files: ingestion.RAW_FIELDS_SQL,
    ingestion.quarantine_bad_lines: ingestion.BAD_LINES_SQL,
    ingestion.reprocess_after_mark_reset: ingestion.REPROCESSED_FILES_SQL,
    ingestion.setup_control_tables: ingestion.CONTROL_STATE_SQL,
    gold.refresh_customer_master: gold.MERGED_MASTER_SQL,
    gold.refresh_loan_features: gold.MERGED_FEATURES_SQL,
    gold.feature_merge_conflicts: gold.MERGE_CONFLICTS_SQL,
    gold.refresh_loan_kpis: gold.LOAN_KPIS_SQL,
    gold.reject_ambiguous_merge: gold.AMBIGUOUS_IDS_SQL,
    gold.insert_missing_customers: gold.EXTENDED_MASTER_SQL,
    daily.daily_run_end_to_end: daily.FINAL_KPIS_SQL,
    by_day.load_snapshot_partitions: by_day.LATEST_SNAPSHOTS_SQL,
    by_day.insert_missing_snapshots: by_day.FIRST_SNAPSHOTS_SQL,
    by_day.fill_snapshot_gaps: by_day.COMPLETE_SERIES_SQL,
    by_day.load_loan_partitions: by_day.LOANS_PER_DAY_SQL,
    by_day.loan_features_same_day: by_day.SAME_DAY_FEATURES_SQL,
    by_day.loans_asof_snapshot: by_day.AS_OF_FEATURES_SQL,
    by_day.rebuild_feature_days: by_day.BACKFILLED_FEATURES_SQL,
    by_day.loan_kpis_with_total: by_day.KPIS_WITH_TOTAL_SQL,
    by_day.loan_kpis_catch_up: by_day.CATCH_UP_KPIS_SQL,
    by_day.incremental_kpi_refresh: by_day.REFRESHED_KPIS_SQL,
    by_day.daily_partitioned_run: by_day.PARTITIONED_RUNS_SQL,
    by_day.recover_unmatched_loans: by_day.RECOVERED_LOANS_SQL,
    by_day.withdraw_loan_deliveries: by_day.KPIS_AFTER_WITHDRAWAL_SQL,
    daily.reprocess_through_gold: daily.REPLAYED_TOTALS_SQL,
    daily.publish_sql_tables: daily.PUBLISHED_SIZES_SQL,
    customers.customers_as_of: customers.AS_OF_MASTER_SQL,
    customers.customer_version_diff: customers.CHANGED_FIELDS_SQL,
    customers.customer_history: customers.CUSTOMER_VERSIONS_SQL,
    customers.customer_overview: customers.OVERVIEW_SQL,
    customers.marketing_audience: customers.AUDIENCE_SQL,
    customers.loans_by_customer_status: customers.LENDING_BY_STATUS_SQL,
    customers.customer_identity_clusters: customers.IDENTITY_CLUSTERS_SQL,
    quality.feed_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.watermark_backlog: quality.BACKLOG_SQL,
    quality.loan_reconciliation: quality.LOAN_OUTCOMES_SQL,
    quality.late_arrival_report: quality.ARRIVAL_LAGS_SQL,
    quality.resent_loan_files: quality.DUPLICATE_DELIVERIES_SQL,
    quality.imputation_impact: quality.IMPUTATION_IMPACT_SQL,
    quality.restated_loan_totals: quality.RESTATED_TOTALS_SQL,
    quality.loan_amount_outliers: quality.AMOUNT_OUTLIERS_SQL,
    quality.snapshot_corrections: quality.SNAPSHOT_CORRECTIONS_SQL,
    quality.landed_file_checks: quality.FILE_CHECKS_SQL,
    quality.copied_landed_files: quality.DUPLICATE_FILES_SQL,
    operations.append_audit_rows: operations.EXTENDED_AUDIT_SQL,
    operations.latest_table_write: operations.LATEST_COMMITS_SQL,
    operations.job_run_health: operations.JOB_HEALTH_SQL,
    operations.job_outages: operations.OUTAGES_SQL,
    operations.failure_causes: operations.FAILURE_CAUSES_SQL,
    operations.load_volume_anomalies: operations.VOLUME_ANOMALIES_SQL,
    operations.unaudited_writes: operations.UNAUDITED_WRITES_SQL,
    operations.table_freshness: operations.FRESHNESS_SQL,
    risk.daily_risk_summary: risk.DAILY_RISK_SQL,
    risk.risk_spells: risk.RISK_PERIODS_SQL,
    risk.category_migration: risk.CATEGORY_MIGRATION_SQL,
    risk.score_drift: risk.SCORE_DRIFT_SQL,
    risk.category_mix_projection: risk.CATEGORY_PROJECTION_SQL,
    lending.kpi_cube: lending.KPI_CUBE_SQL,
    lending.channel_mix: lending.CHANNEL_MIX_SQL,
    lending.rolling_loan_volume: lending.ROLLING_VOLUME_SQL,
    lending.top_borrowers: lending.TOP_BORROWERS_SQL,
    lending.exposure_concentration: lending.CONCENTRATION_SQL,
    lending.rate_by_score_band: lending.RATES_BY_BAND_SQL,
    lending.borrower_cohorts: lending.COHORTS_SQL,
    lending.projected_cash_flow: lending.CASH_FLOW_SQL,
    lending.repayment_burden: lending.REPAYMENT_BURDEN_SQL,
    streams.stream_ingest_loans: streams.ALL_LANDED_LOANS_SQL,
    streams.stream_customer_master: streams.LIVE_MASTER_SQL,
    streams.stream_snapshot_dedup: streams.DISTINCT_SNAPSHOTS_SQL,
    streams.stream_loan_features: streams.LIVE_FEATURES_SQL,
    streams.stream_loan_kpis: streams.LIVE_LOAN_KPIS_SQL,
    streams.stream_category_kpis: streams.LIVE_CATEGORY_KPIS_SQL,
    streams.stream_risk_changes: streams.RISK_ALERTS_SQL,
    streams.stream_borrowing_bursts: streams.BORROWING_BURSTS_SQL,
    streams.stream_failure_windows: streams.FAILURE_WINDOWS_SQL,
}

# Queries whose plan changes when keys are skewed or a group is too large for one task.
SIZE_DEPENDENT_QUERIES = [
    by_day.loans_asof_snapshot,
    customers.customer_identity_clusters,
    gold.refresh_loan_features,
    lending.exposure_concentration,
    lending.rate_by_score_band,
    operations.append_audit_rows,
    operations.job_outages,
    operations.job_run_health,
    operations.load_volume_anomalies,
    quality.copied_landed_files,
    quality.loan_amount_outliers,
]


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, rough_extract, setting, query):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_matches_sql(
        query(spark, rough_extract), rough_extract, SQL_DEFINITIONS[query]
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_data_plan_matches_reference_sql(
    spark, rough_extract, as_if_large, query
):
    assert_matches_sql(
        query(spark, rough_extract), rough_extract, SQL_DEFINITIONS[query]
    )


def test_audit_trail_records_counts_with_distinct_task_run_ids(spark, rough_extract):
    audit_df = daily.daily_run_audit_trail(spark, rough_extract)
    assert_matches_sql(
        audit_df.drop("task_run_id"), rough_extract, daily.AUDITED_COUNTS_SQL
    )
    assert len({row.task_run_id for row in audit_df.collect()} - {None}) == 18


def test_logged_errors_get_distinct_uuids(spark, rough_extract):
    new_errors_df = operations.append_error_rows(spark, rough_extract)
    assert_matches_sql(
        new_errors_df.drop("log_id"), rough_extract, operations.NEW_ERRORS_SQL
    )
    log_ids = [row.log_id for row in new_errors_df.collect()]
    assert len(set(log_ids)) == len(log_ids) and {
        len(log_id) for log_id in log_ids
    } == {36}
