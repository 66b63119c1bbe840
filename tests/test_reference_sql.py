"""Every job that has reference SQL returns exactly what the SQL states."""

import os

import pytest

from tests.helpers import compare_with_sql, data_dir
from tarmac.plans import cleaning, gold, landing, loading, profiling, quality, reports, sketches, streams

# (name, job, reference SQL, compare in order)
CASES = [
    ("raw_to_silver", cleaning.raw_to_silver, cleaning.RAW_TO_SILVER_SQL, False),
    ("monthly_counts", cleaning.monthly_counts, cleaning.MONTHLY_COUNTS_SQL, True),
    ("preview", cleaning.preview, cleaning.PREVIEW_SQL, True),
    ("drop_duplicate_rows", cleaning.drop_duplicate_rows, cleaning.DROP_DUPLICATE_ROWS_SQL, False),
    ("flag_outliers", cleaning.flag_outliers, cleaning.FLAG_OUTLIERS_SQL, False),
    ("missing_profile", profiling.missing_profile, profiling.MISSING_PROFILE_SQL, True),
    ("duplicate_summary", profiling.duplicate_summary, profiling.DUPLICATE_SUMMARY_SQL, False),
    ("column_mean", profiling.column_mean, profiling.COLUMN_MEAN_SQL, False),
    ("histogram_linear", profiling.histogram_linear, profiling.HISTOGRAM_LINEAR_SQL, True),
    ("histogram_log", profiling.histogram_log, profiling.HISTOGRAM_LOG_SQL, True),
    ("box_summary", profiling.box_summary, profiling.BOX_SUMMARY_SQL, False),
    ("iqr_summary", profiling.iqr_summary, profiling.IQR_SUMMARY_SQL, False),
    ("correlation_matrix", profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL, False),
    ("correlation_pairs", profiling.correlation_pairs, profiling.CORRELATION_PAIRS_SQL, False),
    ("top_correlations", profiling.top_correlations, profiling.TOP_CORRELATIONS_SQL, True),
    ("carrier_month_delay_rate", reports.carrier_month_delay_rate, reports.CARRIER_MONTH_DELAY_RATE_SQL, False),
    ("airport_month_delay_rate", reports.airport_month_delay_rate, reports.AIRPORT_MONTH_DELAY_RATE_SQL, False),
    ("cause_share_by_carrier_year", reports.cause_share_by_carrier_year, reports.CAUSE_SHARE_BY_CARRIER_YEAR_SQL, False),
    ("seasonality_by_month", reports.seasonality_by_month, reports.SEASONALITY_BY_MONTH_SQL, False),
    ("cancellation_rate_by_carrier_year", reports.cancellation_rate_by_carrier_year,
     reports.CANCELLATION_RATE_BY_CARRIER_YEAR_SQL, False),
    ("rolling_12m_delay_rate", reports.rolling_12m_delay_rate, reports.ROLLING_12M_DELAY_RATE_SQL, False),
    ("carrier_rank_by_year", reports.carrier_rank_by_year, reports.CARRIER_RANK_BY_YEAR_SQL, False),
    ("delay_totals_rollup", reports.delay_totals_rollup, reports.DELAY_TOTALS_ROLLUP_SQL, False),
    ("airport_coverage_changes", reports.airport_coverage_changes, reports.AIRPORT_COVERAGE_CHANGES_SQL, False),
    ("region_delay_rate", reports.region_delay_rate, reports.REGION_DELAY_RATE_SQL, False),
    ("month_anomaly_flags", reports.month_anomaly_flags, reports.MONTH_ANOMALY_FLAGS_SQL, False),
    ("grouped_outlier_fences", reports.grouped_outlier_fences, reports.GROUPED_OUTLIER_FENCES_SQL, False),
    ("natural_key_conflicts", quality.natural_key_conflicts, quality.NATURAL_KEY_CONFLICTS_SQL, False),
    ("delay_sum_mismatch", quality.delay_sum_mismatch, quality.DELAY_SUM_MISMATCH_SQL, False),
    ("code_name_conflicts", quality.code_name_conflicts, quality.CODE_NAME_CONFLICTS_SQL, False),
    ("referential_integrity", quality.referential_integrity, quality.REFERENTIAL_INTEGRITY_SQL, False),
    ("quarantine_bad_counts", quality.quarantine_bad_counts, quality.QUARANTINE_BAD_COUNTS_SQL, False),
    ("carrier_name_mismatch", quality.carrier_name_mismatch, quality.CARRIER_NAME_MISMATCH_SQL, False),
    ("manifest_orphans", quality.manifest_orphans, quality.MANIFEST_ORPHANS_SQL, False),
    ("rows_outside_file_period", quality.rows_outside_file_period, quality.ROWS_OUTSIDE_FILE_PERIOD_SQL, False),
    ("late_file_report", quality.late_file_report, quality.LATE_FILE_REPORT_SQL, False),
    ("revision_changes", quality.revision_changes, quality.REVISION_CHANGES_SQL, False),
    ("reconcile_row_counts", loading.reconcile_row_counts, loading.RECONCILE_ROW_COUNTS_SQL, False),
    ("measure_ranges", loading.measure_ranges, loading.MEASURE_RANGES_SQL, False),
    ("top_null_columns", loading.top_null_columns, loading.TOP_NULL_COLUMNS_SQL, True),
    ("load_change_report", loading.load_change_report, loading.LOAD_CHANGE_REPORT_SQL, False),
    ("latest_revision_silver", loading.latest_revision_silver, loading.LATEST_REVISION_SILVER_SQL, False),
    ("incremental_file_ingest", loading.incremental_file_ingest, loading.INCREMENTAL_FILE_INGEST_SQL, False),
    ("silver_catalog_load", loading.silver_catalog_load, loading.SILVER_CATALOG_LOAD_SQL, False),
    ("exact_quartiles_large", sketches.exact_quartiles_large, sketches.EXACT_QUARTILES_LARGE_SQL, False),
    ("stream_raw_to_silver", streams.stream_raw_to_silver, streams.STREAM_RAW_TO_SILVER_SQL, False),
    ("drop_empty_columns", cleaning.drop_empty_columns, cleaning.DROP_EMPTY_COLUMNS_SQL, False),
    ("table_profile", profiling.table_profile, profiling.TABLE_PROFILE_SQL, False),
    ("raw_silver_correlation_drift", profiling.raw_silver_correlation_drift, profiling.RAW_SILVER_CORRELATION_DRIFT_SQL, False),
    ("density_curve", profiling.density_curve, profiling.DENSITY_CURVE_SQL, False),
    ("audit_summary", cleaning.audit_summary, cleaning.AUDIT_SUMMARY_SQL, False),
    ("audit_by_column", cleaning.audit_by_column, cleaning.AUDIT_BY_COLUMN_SQL, False),
    ("yearly_trend_by_carrier", reports.yearly_trend_by_carrier, reports.YEARLY_TREND_BY_CARRIER_SQL, False),
    ("top_airports_by_delay_minutes", reports.top_airports_by_delay_minutes, reports.TOP_AIRPORTS_BY_DELAY_MINUTES_SQL, False),
    ("silver_upsert_by_key", loading.silver_upsert_by_key, loading.SILVER_UPSERT_BY_KEY_SQL, False),
    ("reconcile_columns", loading.reconcile_columns, loading.RECONCILE_COLUMNS_SQL, False),
    ("reporting_gaps", reports.reporting_gaps, reports.REPORTING_GAPS_SQL, False),
    ("carrier_rate_vs_expected", reports.carrier_rate_vs_expected, reports.CARRIER_RATE_VS_EXPECTED_SQL, False),
    ("delay_rate_change_drivers", reports.delay_rate_change_drivers, reports.DELAY_RATE_CHANGE_DRIVERS_SQL, False),
    ("missing_data_policy_impact", reports.missing_data_policy_impact, reports.MISSING_DATA_POLICY_IMPACT_SQL, False),
    ("stored_silver_migration", loading.stored_silver_migration, loading.STORED_SILVER_MIGRATION_SQL, False),
    ("silver_reference_fill", loading.silver_reference_fill, loading.SILVER_REFERENCE_FILL_SQL, False),
    ("bronze_csv_archive", landing.bronze_csv_archive, landing.BRONZE_CSV_ARCHIVE_SQL, False),
    ("gold_star_schema", gold.gold_star_schema, gold.GOLD_STAR_SCHEMA_SQL, False),
    ("stream_monthly_counts", streams.stream_monthly_counts, streams.STREAM_MONTHLY_COUNTS_SQL, False),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql, ordered):
    d = data_dir(folder)
    compare_with_sql(job(spark, d), sql, d, ordered=ordered)
