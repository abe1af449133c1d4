"""SQL of the reports whose result plain SQL can state, keyed by report name.

Each statement lives beside the operator it describes; this module only collects them.
"""

from voltaic.operators import monitoring, series

QUERIES: dict[str, str] = {
    "capacity_rollup": monitoring.CAPACITY_ROLLUP_SQL,
    "worker_utilization": monitoring.WORKER_UTILIZATION_SQL,
    "worker_utilization_gauge": monitoring.WORKER_UTILIZATION_GAUGE_SQL,
    "job_state_counts": monitoring.JOB_STATE_COUNTS_SQL,
    "job_outcomes_daily": monitoring.JOB_OUTCOMES_DAILY_SQL,
    "capacity_usage_hours": monitoring.CAPACITY_USAGE_HOURS_SQL,
    "metric_minute_completeness": monitoring.METRIC_MINUTE_COMPLETENESS_SQL,
    "previous_day_filter": series.PREVIOUS_DAY_FILTER_SQL,
    "device_series": series.DEVICE_SERIES_SQL,
    "device_day_coverage": series.DEVICE_DAY_COVERAGE_SQL,
    "device_reading_gaps": series.DEVICE_READING_GAPS_SQL,
    "reading_quality_profile": series.READING_QUALITY_PROFILE_SQL,
    "dedupe_readings": series.DEDUPE_READINGS_SQL,
}
