"""Every batch job with a reference query returns the same rows as DuckDB over the same
tables (the sf0.001 tables and a small table set full of nulls, repeats and bad rows)."""

import pytest

from ledgerflow.plans import csv_jobs, customer_history, customer_totals, invoice_topic, live_totals, sensors, topic_admin, trades
from ledgerflow.plans import reference_sql as R
from tests.compare import assert_same, duckdb_result
from tests.conftest import table_dirs

CASES = {
    "customer_totals": (invoice_topic.customer_totals, R.CUSTOMER_TOTALS_SQL),
    "customer_invoice_stats": (invoice_topic.customer_invoice_stats, R.CUSTOMER_INVOICE_STATS_SQL),
    "customer_monthly_totals": (invoice_topic.customer_monthly_totals, R.CUSTOMER_MONTHLY_TOTALS_SQL),
    "invoice_daily_totals": (invoice_topic.invoice_daily_totals, R.INVOICE_DAILY_TOTALS_SQL),
    "invoice_due_schedule": (invoice_topic.invoice_due_schedule, R.INVOICE_DUE_SCHEDULE_SQL),
    "invoice_hourly_amounts": (invoice_topic.invoice_hourly_amounts, R.INVOICE_HOURLY_AMOUNTS_SQL),
    "customer_first_last": (invoice_topic.customer_first_last, R.CUSTOMER_FIRST_LAST_SQL),
    "heavy_hitter_customers": (invoice_topic.heavy_hitter_customers, R.HEAVY_HITTER_CUSTOMERS_SQL),
    "invoice_dedup_latest": (invoice_topic.invoice_dedup_latest, R.INVOICE_DEDUP_LATEST_SQL),
    "customer_totals_dedup": (invoice_topic.customer_totals_dedup, R.CUSTOMER_TOTALS_DEDUP_SQL),
    "invoice_booking_lag": (invoice_topic.invoice_booking_lag, R.INVOICE_BOOKING_LAG_SQL),
    "top_customers": (invoice_topic.top_customers, R.TOP_CUSTOMERS_SQL),
    "customer_total_rank": (invoice_topic.customer_total_rank, R.CUSTOMER_TOTAL_RANK_SQL),
    "customer_running_total": (invoice_topic.customer_running_total, R.CUSTOMER_RUNNING_TOTAL_SQL),
    "customer_activity_sessions": (invoice_topic.customer_activity_sessions, R.CUSTOMER_ACTIVITY_SESSIONS_SQL),
    "invoice_quarantine": (invoice_topic.invoice_quarantine, R.INVOICE_QUARANTINE_SQL),
    "customer_totals_reconcile": (invoice_topic.customer_totals_reconcile, R.CUSTOMER_TOTALS_RECONCILE_SQL),
    "customer_totals_merge": (customer_totals.customer_totals_merge, R.CUSTOMER_TOTALS_MERGE_SQL),
    "customer_totals_live": (live_totals.customer_totals_live, R.CUSTOMER_TOTALS_LIVE_SQL),
    "customer_totals_history": (customer_history.customer_totals_history, R.CUSTOMER_TOTALS_HISTORY_SQL),
    "invoice_prior_total_join": (customer_history.invoice_prior_total_join, R.INVOICE_PRIOR_TOTAL_JOIN_SQL),
    "sensor_silent_count": (sensors.sensor_silent_count, R.SENSOR_SILENT_COUNT_SQL),
    "invoice_create_lag": (topic_admin.invoice_create_lag, R.INVOICE_CREATE_LAG_SQL),
    "topic_record_counts": (topic_admin.topic_record_counts, R.TOPIC_RECORD_COUNTS_SQL),
    "offset_gap_report": (topic_admin.offset_gap_report, R.OFFSET_GAP_REPORT_SQL),
    "topic_daily_volume": (topic_admin.topic_daily_volume, R.TOPIC_DAILY_VOLUME_SQL),
    "trade_decode": (trades.trade_decode, R.TRADE_DECODE_SQL),
    "trade_summary_by_broker": (trades.trade_summary_by_broker, R.TRADE_SUMMARY_BY_BROKER_SQL),
    "trade_daily_net": (trades.trade_daily_net, R.TRADE_DAILY_NET_SQL),
    "trade_window_counts": (trades.trade_window_counts, R.TRADE_WINDOW_COUNTS_SQL),
    "trade_type_audit": (trades.trade_type_audit, R.TRADE_TYPE_AUDIT_SQL),
    "trade_dedup_summary": (trades.trade_dedup_summary, R.TRADE_DEDUP_SUMMARY_SQL),
    "trade_broker_top_daily": (trades.trade_broker_top_daily, R.TRADE_BROKER_TOP_DAILY_SQL),
    "trade_running_position": (trades.trade_running_position, R.TRADE_RUNNING_POSITION_SQL),
    "trade_broker_sessions": (trades.trade_broker_sessions, R.TRADE_BROKER_SESSIONS_SQL),
    "trade_quarantine": (trades.trade_quarantine, R.TRADE_QUARANTINE_SQL),
    "trade_window_late_update": (trades.trade_window_late_update, R.TRADE_WINDOW_LATE_UPDATE_SQL),
    "trade_late_rows": (trades.trade_late_rows, R.TRADE_LATE_ROWS_SQL),
    "broker_window_share": (trades.broker_window_share, R.BROKER_WINDOW_SHARE_SQL),
    "sensor_session_activity": (sensors.sensor_session_activity, R.SENSOR_SESSION_ACTIVITY_SQL),
    "sensor_decode": (sensors.sensor_decode, R.SENSOR_DECODE_SQL),
    "sensor_peak_by_sensor": (sensors.sensor_peak_by_sensor, R.SENSOR_PEAK_BY_SENSOR_SQL),
    "sensor_window_stats": (sensors.sensor_window_stats, R.SENSOR_WINDOW_STATS_SQL),
    "sensor_latest_reading": (sensors.sensor_latest_reading, R.SENSOR_LATEST_READING_SQL),
    "sensor_silence_gaps": (sensors.sensor_silence_gaps, R.SENSOR_SILENCE_GAPS_SQL),
    "sensor_spikes": (sensors.sensor_spikes, R.SENSOR_SPIKES_SQL),
    "sensor_dedup": (sensors.sensor_dedup, R.SENSOR_DEDUP_SQL),
    "sensor_late_rows": (sensors.sensor_late_rows, R.SENSOR_LATE_ROWS_SQL),
    "sensor_peak_update_mode": (sensors.sensor_peak_update_mode, R.SENSOR_PEAK_UPDATE_MODE_SQL),
    "sensor_peak_append_mode": (sensors.sensor_peak_append_mode, R.SENSOR_PEAK_APPEND_MODE_SQL),
    "csv_header_audit": (csv_jobs.csv_header_audit, R.CSV_HEADER_AUDIT_SQL),
    "csv_row_counts": (csv_jobs.csv_row_counts, R.CSV_ROW_COUNTS_SQL),
}


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, tables_dir):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duckdb_result(tables_dir, sql))
