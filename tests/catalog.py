"""Query name -> function of (spark, tables_dir), for the tests."""

from kerbside.plans import (
    charger_gaps,
    complaint_reports,
    complaints,
    jobs,
    landing,
    learning,
    recalls,
    registry,
    response_jobs,
    station_history,
    station_reports,
    stations,
    vehicle_reports,
    vehicles,
)
from kerbside.sources import requests, responses, xml
from kerbside.streaming import jobs as streams

QUERIES = {
    "parse_complaint_dates": complaints.run_parse_complaint_dates,
    "explode_products": complaints.run_explode_products,
    "split_components": complaints.run_split_components,
    "clean_complaints": complaints.run_clean_complaints,
    "complaint_counts": complaints.run_complaint_counts,
    "complaint_counts_all_vehicles": complaints.run_complaint_counts_all_vehicles,
    "distinct_complaint_counts": complaints.run_distinct_complaint_counts,
    "sparse_column_report": stations.run_sparse_column_report,
    "distinct_station_rows": stations.run_distinct_station_rows,
    "city_state_lookup": stations.run_city_state_lookup,
    "canada_country_fix": stations.run_canada_country_fix,
    "station_row_filters": stations.run_station_row_filters,
    "normalize_station_fields": stations.run_normalize_station_fields,
    "filter_below_charger_quantile": stations.run_filter_below_charger_quantile,
    "explode_connectors": stations.run_explode_connectors,
    "clean_stations": stations.run_clean_stations,
    "connector_counts": stations.run_connector_counts,
    "connector_counts_by_network": stations.run_connector_counts_by_network,
    "station_registry_upsert": registry.run_station_registry_upsert,
    "station_history": registry.run_station_history,
    "vehicle_latest_specs": registry.run_vehicle_latest_specs,
    "complaint_master_merge": registry.run_complaint_master_merge,
    "stations_per_network_state": station_reports.run_stations_per_network_state,
    "charger_capacity_by_state": station_reports.run_charger_capacity_by_state,
    "charger_quantiles_by_state": station_reports.run_charger_quantiles_by_state,
    "fuel_type_mix_by_state": station_reports.run_fuel_type_mix_by_state,
    "approx_charger_quantile_by_state": station_reports.run_approx_charger_quantile_by_state,
    "approx_distinct_stations_by_network": station_reports.run_approx_distinct_stations_by_network,
    "station_open_cohorts": station_reports.run_station_open_cohorts,
    "station_version_changes": station_reports.run_station_version_changes,
    "station_outage_report": station_reports.run_station_outage_report,
    "state_city_conflicts": station_reports.run_state_city_conflicts,
    "city_spelling_canonical": station_reports.run_city_spelling_canonical,
    "complaint_severity_by_model": complaint_reports.run_complaint_severity_by_model,
    "top_components_per_model": complaint_reports.run_top_components_per_model,
    "component_counts_by_model_year": complaint_reports.run_component_counts_by_model_year,
    "complaint_trend_by_component": complaint_reports.run_complaint_trend_by_component,
    "incident_to_filing_lag": complaint_reports.run_incident_to_filing_lag,
    "late_complaints_report": complaint_reports.run_late_complaints_report,
    "complaint_spike_detection": complaint_reports.run_complaint_spike_detection,
    "complaints_per_vehicle_spec": complaint_reports.run_complaints_per_vehicle_spec,
    "vehicle_ev_efficiency_by_class": vehicle_reports.run_vehicle_ev_efficiency_by_class,
    "component_signal_ratio": complaint_reports.run_component_signal_ratio,
    "station_monthly_changes": registry.run_station_monthly_changes,
    "complaint_request_plan": vehicles.run_complaint_request_plan,
    "vehicle_safety_job": vehicles.run_vehicle_safety_job,
    "nearest_fast_charger": charger_gaps.run_nearest_fast_charger,
    "complaint_spike_recalls": recalls.run_complaint_spike_recalls,
    "complaint_recall_overlap": recalls.run_complaint_recall_overlap,
    "response_validation": responses.run_response_validation,
    "json_envelope_scan_stations": responses.run_json_envelope_scan_stations,
    "json_envelope_scan_complaints": responses.run_json_envelope_scan_complaints,
    "vehicle_record_job": responses.run_vehicle_record_job,
    "vehicle_xml_scan": xml.run_vehicle_xml_scan,
    "redact_response_urls": responses.run_redact_response_urls,
    "request_outcomes": landing.run_request_outcomes,
    "unanswered_requests": landing.run_unanswered_requests,
    "landing_copy_report": landing.run_landing_copy_report,
    "stations_job": jobs.run_stations_job,
    "complaints_job": jobs.run_complaints_job,
    "stations_job_from_responses": response_jobs.run_stations_job_from_responses,
    "complaints_job_per_request": response_jobs.run_complaints_job_per_request,
    "same_day_rerun_job": jobs.run_same_day_rerun_job,
    "csv_export_complaint_counts": jobs.run_csv_export_complaint_counts,
    "csv_export_connector_counts": jobs.run_csv_export_connector_counts,
    "publish_connector_snapshot": jobs.run_publish_connector_snapshot,
    "publish_complaint_snapshot": jobs.run_publish_complaint_snapshot,
    "republish_connector_snapshot": jobs.run_republish_connector_snapshot,
    "republish_complaint_snapshot": jobs.run_republish_complaint_snapshot,
    "stations_job_backfill": station_history.run_stations_job_backfill,
    "connector_month_over_month": station_history.run_connector_month_over_month,
    "connector_trend_by_snapshot": station_history.run_connector_trend_by_snapshot,
    "request_table": requests.run_request_table,
    "fetch_with_retries": requests.run_fetch_with_retries,
    "fetch_api_responses": requests.run_fetch_api_responses,
    "crash_from_summary": learning.run_crash_from_summary,
    "component_from_summary": learning.run_component_from_summary,
    "ev_range_regression": learning.run_ev_range_regression,
    "complaint_topic_clusters": learning.run_complaint_topic_clusters,
    "station_geo_clusters": learning.run_station_geo_clusters,
    "station_registry_stream": streams.run_station_registry_stream,
    "complaint_component_stream": streams.run_complaint_component_stream,
    "responses_stream_quarantine": streams.run_responses_stream_quarantine,
    "windowed_complaint_counts": streams.run_windowed_complaint_counts,
}
