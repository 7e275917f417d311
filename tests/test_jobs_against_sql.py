"""Each job with reference SQL returns the same rows as the SQL run by DuckDB."""

import pytest

from conftest import assert_same_rows, duck_rows, folder, spark_rows
from ledgerflow.jobs import changes, checks, diagnostics, loads, models, reference_sql as R, refresh, repairs, reports, streams

CASES = [
    (models.select_rename_customers, R.SELECT_RENAME_CUSTOMERS_SQL),
    (models.lines_with_invoice_number, R.LINES_WITH_INVOICE_NUMBER_SQL),
    (models.trimmed_customer_text, R.TRIMMED_CUSTOMER_TEXT_SQL),
    (models.standardized_item_names, R.STANDARDIZED_ITEM_NAMES_SQL),
    (models.parsed_header_dates, R.PARSED_HEADER_DATES_SQL),
    (models.latest_header_changes, R.LATEST_HEADER_CHANGES_SQL),
    (models.item_surrogate_keys, R.ITEM_SURROGATE_KEYS_SQL),
    (models.item_attributes, R.ITEM_ATTRIBUTES_SQL),
    (models.header_line_join, R.HEADER_LINE_JOIN_SQL),
    (models.customer_lookup, R.CUSTOMER_LOOKUP_SQL),
    (models.stg_customer, R.STG_CUSTOMER_SQL),
    (models.stg_invoice1, R.STG_INVOICE1_SQL),
    (models.stg_invoice2, R.STG_INVOICE2_SQL),
    (models.dim_customer, R.DIM_CUSTOMER_SQL),
    (models.dim_item, R.DIM_ITEM_SQL),
    (models.fact_sales, R.FACT_SALES_SQL),
    (loads.incremental_line_scan, R.INCREMENTAL_LINE_SCAN_SQL),
    (loads.snapshot_customer_scan, R.SNAPSHOT_CUSTOMER_SCAN_SQL),
    (loads.folded_customer_columns, R.FOLDED_CUSTOMER_COLUMNS_SQL),
    (loads.batch_summary, R.BATCH_SUMMARY_SQL),
    (loads.key_gates, R.KEY_GATE_SQL),
    (loads.stage_header_batch, R.STAGE_HEADER_BATCH_SQL),
    (loads.apply_header_batch, R.APPLY_HEADER_BATCH_SQL),
    (loads.keyed_header_upsert, R.KEYED_HEADER_UPSERT_SQL),
    (loads.layer_scan, R.LAYER_SCAN_HEADERS_SQL),
    (loads.bronze_load_all, R.BRONZE_LOAD_ALL_SQL),
    (loads.bronze_load_customer, R.BRONZE_LOAD_CUSTOMER_SQL),
    (loads.bronze_load_invoice_header, R.BRONZE_LOAD_INVOICE_HEADER_SQL),
    (loads.bronze_load_invoice_line, R.BRONZE_LOAD_INVOICE_LINE_SQL),
    (loads.restart_after_stop, R.BRONZE_LOAD_INVOICE_HEADER_SQL),
    (loads.standalone_load, R.STANDALONE_LOAD_SQL),
    (loads.saved_cursor_after_load, R.SAVED_CURSOR_AFTER_LOAD_SQL),
    (loads.lookback_load, R.LOOKBACK_HEADER_LOAD_SQL),
    (loads.backfill_in_slices, R.BACKFILL_HEADERS_SQL),
    (loads.quarantine_bad_keys, R.QUARANTINE_LINES_SQL),
    (refresh.silver_refresh, R.SILVER_REFRESH_SQL),
    (refresh.gold_refresh, R.GOLD_REFRESH_SQL),
    (refresh.publish_line_view, R.STG_INVOICE2_SQL),
    (refresh.publish_item_table, R.DIM_ITEM_SQL),
    (checks.line_not_null_checks, R.LINE_NOT_NULL_CHECKS_SQL),
    (checks.repeated_customer_codes, R.REPEATED_CUSTOMER_CODES_SQL),
    (checks.headers_without_customer, R.HEADERS_WITHOUT_CUSTOMER_SQL),
    (checks.quality_report, R.QUALITY_REPORT_SQL),
    (checks.silver_checks, R.SILVER_CHECKS_SQL),
    (checks.gold_checks, R.GOLD_CHECKS_SQL),
    (refresh.refreshed_quality_report, R.QUALITY_REPORT_SQL),
    (diagnostics.orphan_lines, R.ORPHAN_LINES_SQL),
    (diagnostics.unknown_customers, R.UNKNOWN_CUSTOMERS_SQL),
    (diagnostics.unparsed_dates, R.UNPARSED_DATES_SQL),
    (diagnostics.item_attribute_conflicts, R.ITEM_ATTRIBUTE_CONFLICTS_SQL),
    (diagnostics.reissued_invoices, R.REISSUED_INVOICES_SQL),
    (diagnostics.customer_code_collisions, R.CUSTOMER_CODE_COLLISIONS_SQL),
    (diagnostics.fact_coverage, R.FACT_COVERAGE_SQL),
    (diagnostics.missed_late_changes, R.MISSED_LATE_CHANGES_SQL),
    (diagnostics.deleted_at_source, R.DELETED_AT_SOURCE_SQL),
    (diagnostics.merge_change_counts, R.MERGE_CHANGE_COUNTS_SQL),
    (diagnostics.audit_run_summary, R.AUDIT_RUN_SUMMARY_SQL),
    (diagnostics.cursor_lag, R.CURSOR_LAG_SQL),
    (diagnostics.repeated_line_rows, R.REPEATED_LINE_ROWS_SQL),
    (diagnostics.gate_offenders, R.GATE_OFFENDERS_SQL),
    (streams.streaming_latest_customer, R.STREAMING_LATEST_CUSTOMER_SQL),
    (reports.daily_sales, R.DAILY_SALES_SQL),
    (reports.customer_revenue_rank, R.CUSTOMER_REVENUE_RANK_SQL),
    (reports.item_sales_rank, R.ITEM_SALES_RANK_SQL),
    (reports.invoice_totals, R.INVOICE_TOTALS_SQL),
    (models.item_master, R.ITEM_MASTER_SQL),
    (refresh.trusted_gold_refresh, R.TRUSTED_GOLD_SQL),
    (streams.streaming_sales_fact, R.STREAMING_SALES_FACT_SQL),
    (changes.fact_change_feed, R.FACT_CHANGE_FEED_SQL),
    (changes.item_key_drift, R.ITEM_KEY_DRIFT_SQL),
    (repairs.reconcile_with_source, R.RECONCILE_WITH_SOURCE_SQL),
    (repairs.late_change_replay, R.LATE_CHANGE_REPLAY_SQL),
    (reports.items_bought_together, R.ITEMS_BOUGHT_TOGETHER_SQL),
    (reports.customer_retention, R.CUSTOMER_RETENTION_SQL),
    (reports.unbacked_returns, R.UNBACKED_RETURNS_SQL),
    (reports.customer_history, R.CUSTOMER_HISTORY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    where = folder(tables)
    assert_same_rows(spark_rows(job(spark, where)), duck_rows(sql, where))
