"""Registry of the jobs and reports exposed by the CLI, keyed by name."""

from crestline.jobs import case_reports, deliveries, imports, loads, peaks
from crestline.plans import (
    audits,
    counties,
    county_history,
    hospitals,
    hotspots,
    models,
    peak_audits,
    posts,
    provinces,
    states,
    world,
)
from crestline.streaming import cutoff
from crestline.streaming import hospitals as hospital_stream
from crestline.streaming import posts as post_stream
from crestline.streaming import provinces as province_stream
from crestline.streaming import states as state_stream

BATCH_JOBS = {
    "death-increase": peaks.run_death_increase,
    "icu-share": peaks.run_icu_share,
    "icu-by-file": peaks.run_icu_by_file,
    "icu-merge": peaks.run_icu_merge,
    "county-month": peaks.run_county_month,
    "county-export": peaks.run_county_export,
    "location-day": peaks.run_location_day,
    "import": imports.run_import,
    "world-load": loads.run_world_load,
    "hospital-load": loads.run_hospital_load,
    "post-load": loads.run_post_load,
    "county-gate": loads.run_county_gate,
    "quarantine": loads.run_quarantine,
    "case-table": case_reports.run_case_table,
    "report-upsert": deliveries.run_report_upsert,
    "month-refresh": deliveries.run_month_refresh,
}

STREAM_JOBS = {
    "province-peaks": province_stream.start_province_peaks,
    "own-header-peaks": province_stream.start_own_header_peaks,
    "province-load": province_stream.start_province_load,
    "running-peaks": province_stream.start_running_peaks,
    "leader-changelog": province_stream.start_leader_changelog,
    "closing-peaks": cutoff.start_closing_peaks,
    "state-increases": state_stream.start_state_increases,
    "running-increases": state_stream.start_running_increases,
    "state-load": state_stream.start_state_load,
    "batch-health": state_stream.start_batch_health,
    "running-icu-peaks": hospital_stream.start_running_icu_peaks,
    "peak-days": post_stream.start_peak_days,
    "peak-hours": post_stream.start_peak_hours,
    "bursts": post_stream.start_bursts,
}

REPORTS = {
    report.__name__: report
    for report in (
        peaks.monthly_death_increase_peak,
        peaks.daily_icu_share_peak,
        peaks.county_peak_month,
        peaks.county_month_text_report,
        peaks.location_peak_day,
        loads.world_feed_load,
        loads.hospital_feed_load,
        loads.post_csv_load,
        loads.post_csv_linewise_read,
        loads.county_file_gate,
        loads.bad_line_quarantine,
        case_reports.case_report_table,
        deliveries.county_report_upsert,
        deliveries.county_peak_month_refresh,
        province_stream.province_daily_peak_stream,
        province_stream.province_batch_documents,
        province_stream.province_own_header_stream,
        province_stream.province_feed_load,
        province_stream.running_province_peak,
        province_stream.province_leader_changelog,
        cutoff.province_peak_late_cutoff,
        state_stream.state_peak_increase_stream,
        state_stream.state_live_pace_stream,
        state_stream.running_state_increase,
        state_stream.state_replay_dedup_stream,
        state_stream.state_batch_health,
        hospital_stream.running_icu_peak_corrected,
        post_stream.running_location_peak_day,
        post_stream.location_peak_window_stream,
        post_stream.location_post_bursts_stream,
        provinces.province_daily_peak_corrected,
        provinces.region_leader_spells,
        provinces.province_region_reconcile,
        hotspots.province_neighbour_hotspots,
        world.monthly_death_increase_signed,
        world.month_end_deltas,
        world.country_month_rollup,
        world.daily_fatality_ratio_peak,
        hospitals.region_icu_record_days,
        states.state_month_increases,
        states.state_peak_increase_month,
        states.state_positivity_peak_month,
        counties.county_peak_new_cases_month,
        counties.county_month_matrix,
        counties.county_daily_new_cases,
        counties.county_wave_peaks,
        counties.state_weekly_top_counties,
        counties.case_to_death_peak_lag,
        counties.approx_new_case_quantiles,
        county_history.county_revision_history,
        county_history.county_reporting_gaps,
        county_history.state_daily_cases_filled,
        county_history.county_identity_groups,
        posts.location_peak_day_normalized,
        posts.location_day_counts,
        posts.location_post_surge,
        posts.daily_top_hashtags,
        posts.state_post_peak_vs_hospital_peak,
        posts.approx_location_authors,
        posts.approx_busiest_locations,
        audits.world_header_check,
        audits.field_width_profile,
        audits.post_timestamp_audit,
        audits.county_last_field_audit,
        peak_audits.peak_tie_audit,
        peak_audits.province_batch_conflicts,
        peak_audits.death_increase_audit,
        peak_audits.location_peak_day_by_reader,
        peak_audits.county_backlog_days,
        models.county_monotone_repair,
        models.county_growth_fit,
        models.county_curve_clusters,
        models.icu_week_ahead_forecast,
        models.county_peak_date_forecast,
    )
}
