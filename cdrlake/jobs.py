"""Registry of the batch jobs by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cdrlake.plans import (
    analytics, estimates, graphs, models, publish, quality, records, reports, subscribers, synthetic, warehouse,
)
from cdrlake.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    # records and rating
    "cdr_scan": records.cdr_scan,
    "usage_rating": records.usage_rating,
    "rated_revenue_by_service": records.rated_revenue_by_service,
    "billing_variance_by_station_month": records.billing_variance_by_station_month,
    "available_days": records.available_days,
    "hourly_arrivals": records.hourly_arrivals,
    # ingest
    "load_station_files": streaming.load_station_files,
    "landing_to_reports": streaming.landing_to_reports,
    # reports
    "top_callers_report": reports.top_callers_report,
    "top_stations_report": reports.top_stations_report,
    "monthly_traffic_report": reports.monthly_traffic_report,
    "yearly_service_revenue_report": reports.yearly_service_revenue_report,
    "monthly_station_revenue_report": reports.monthly_station_revenue_report,
    "report_preview": reports.report_preview,
    "station_folder_reports": reports.station_folder_reports,
    "traffic_dashboard_series": reports.traffic_dashboard_series,
    # breakdowns
    "station_hourly_load": analytics.station_hourly_load,
    "hour_of_day_profile": analytics.hour_of_day_profile,
    "caller_monthly_statement": analytics.caller_monthly_statement,
    "top_callers_by_station": analytics.top_callers_by_station,
    "top_stations_by_month": analytics.top_stations_by_month,
    "station_revenue_share": analytics.station_revenue_share,
    "monthly_revenue_trend": analytics.monthly_revenue_trend,
    "year_to_date_revenue": analytics.year_to_date_revenue,
    "service_mix_by_station": analytics.service_mix_by_station,
    "busiest_hour_per_station": analytics.busiest_hour_per_station,
    "call_duration_histogram": analytics.call_duration_histogram,
    "top_receivers": analytics.top_receivers,
    "monthly_active_callers": analytics.monthly_active_callers,
    "distinct_callers_by_station_month": analytics.distinct_callers_by_station_month,
    "caller_churn_by_month": analytics.caller_churn_by_month,
    "caller_roaming_paths": analytics.caller_roaming_paths,
    "commuter_flows": analytics.commuter_flows,
    "service_rate_estimate": analytics.service_rate_estimate,
    # warehouse
    "monthly_partition_load": warehouse.monthly_partition_load,
    "pruned_month_scan": warehouse.pruned_month_scan,
    "partition_row_counts": warehouse.partition_row_counts,
    "sql_top_stations": warehouse.sql_top_stations,
    "sql_top_callers": warehouse.sql_top_callers,
    "sql_service_revenue": warehouse.sql_service_revenue,
    "adhoc_sql_revenue_view": warehouse.adhoc_sql_revenue_view,
    "month_reload_after_late_files": warehouse.month_reload_after_late_files,
    "daily_compaction": warehouse.daily_compaction,
    "file_inventory": warehouse.file_inventory,
    "warehouse_cross_check": warehouse.warehouse_cross_check,
    "deduplicated_record_load": warehouse.deduplicated_record_load,
    "sql_over_loaded_table": warehouse.sql_over_loaded_table,
    # quality
    "record_validation_quarantine": quality.record_validation_quarantine,
    "landing_rejects": quality.landing_rejects,
    "duplicate_line_audit": quality.duplicate_line_audit,
    "duplicate_revenue_by_month": quality.duplicate_revenue_by_month,
    "station_id_mismatch": quality.station_id_mismatch,
    "record_null_profile": quality.record_null_profile,
    "station_missing_hours": quality.station_missing_hours,
    "station_outage_spans": quality.station_outage_spans,
    "station_hours_never_delivered": quality.station_hours_never_delivered,
    "station_sla_report": quality.station_sla_report,
    "late_month_files": quality.late_month_files,
    "resend_corrections": quality.resend_corrections,
    # estimates
    "approx_distinct_callers_by_station_month":
        estimates.approx_distinct_callers_by_station_month,
    "approx_monthly_active_callers": estimates.approx_monthly_active_callers,
    "approx_duration_percentiles": estimates.approx_duration_percentiles,
    "approx_top_callers": estimates.approx_top_callers,
    "sampled_station_revenue": estimates.sampled_station_revenue,
    # graph and models
    "call_graph_components": graphs.call_graph_components,
    "caller_influence_rank": graphs.caller_influence_rank,
    "station_hour_anomalies": models.station_hour_anomalies,
    "hourly_volume_forecast": models.hourly_volume_forecast,
    "caller_usage_segments": models.caller_usage_segments,
    "caller_churn_risk": models.caller_churn_risk,
    # single numbers and number ranges
    "caller_bills_with_adjustments": subscribers.caller_bills_with_adjustments,
    "caller_data_erasure": subscribers.caller_data_erasure,
    "number_history_lookup": subscribers.number_history_lookup,
    "number_range_settlement": subscribers.number_range_settlement,
    # invented data
    "synthetic_station_files": synthetic.synthetic_station_files,
    # publishing
    "traffic_table_rows": publish.traffic_table_rows,
    "top_callers_table_rows": publish.top_callers_table_rows,
    "report_database_export": publish.report_database_export,
    "revenue_by_station_upsert": publish.revenue_by_station_upsert,
    "pseudonymised_record_export": publish.pseudonymised_record_export,
}


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    """Run job ``name`` over ``data_dir`` with keyword parameters."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, data_dir, **params)
