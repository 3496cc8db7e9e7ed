"""Reference SQL per job name, for comparing the jobs with an independent engine.

The SQL (DuckDB dialect, inputs registered as views under their table
names) lives beside the job code in ``regiostat.plans.reference_sql``.
Jobs whose result SQL cannot state exactly (samples, approximations,
graph components, published loads) have no entry.
"""

from __future__ import annotations

from regiostat.plans import reference_sql as sql


def oracle_queries() -> dict[str, str]:
    return {
        "crime_events_by_territory": sql.CRIME_EVENTS_BY_TERRITORY_SQL,
        "municipality_name_variants": sql.MUNICIPALITY_NAME_VARIANTS_SQL,
        "unmatched_crime_places": sql.UNMATCHED_CRIME_PLACES_SQL,
        "crime_series_gaps": sql.CRIME_SERIES_GAPS_SQL,
        "population_code_audit": sql.POPULATION_CODE_AUDIT_SQL,
        "indicator_district_summary": sql.INDICATOR_DISTRICT_SUMMARY_SQL,
        "headcount_profile": sql.HEADCOUNT_PROFILE_SQL,
        "post_service_summary": sql.POST_SERVICE_SUMMARY_SQL,
        "land_use_change": sql.LAND_USE_CHANGE_SQL,
        "land_use_share_by_municipality": sql.LAND_USE_SHARE_BY_MUNICIPALITY_SQL,
        "parcel_cover_vs_parish_area": sql.PARCEL_COVER_VS_PARISH_AREA_SQL,
        "late_parcel_report": sql.LATE_PARCEL_REPORT_SQL,
        "submission_sessions": sql.SUBMISSION_SESSIONS_SQL,
        "streaming_land_use_totals": sql.STREAMING_LAND_USE_TOTALS_SQL,
        "daily_parcel_arrivals": sql.DAILY_PARCEL_ARRIVALS_SQL,
        "deduplicated_parcels": sql.DEDUPLICATED_PARCELS_SQL,
        "merge_parcel_batches": sql.MERGE_PARCEL_BATCHES_SQL,
        "sheet_scan_except": sql.SHEET_SCAN_EXCEPT_SQL,
        "sheet_last_rows": sql.SHEET_LAST_ROWS_SQL,
        "sheet_header_widths": sql.SHEET_HEADER_WIDTHS_SQL,
        "check_lengths": sql.CHECK_LENGTHS_SQL,
        "load_raw_inputs": sql.LOAD_RAW_INPUTS_SQL,
        "duplicate_input_rows": sql.DUPLICATE_INPUT_ROWS_SQL,
    }
