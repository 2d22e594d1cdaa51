"""Registry of the jobs and reports that the CLI looks up by name."""

from inspect import getmembers, isfunction

from mastwatch.plans import (
    audits,
    events,
    maintenance,
    medallion,
    models,
    monitors,
    network,
    subscribers,
    towers,
)
from mastwatch.reports import network as network_reports
from mastwatch.reports import tower_history
from mastwatch.reports import towers as tower_reports

_JOB_MODULES = (
    events,
    medallion,
    network,
    towers,
    audits,
    maintenance,
    subscribers,
    monitors,
    models,
)

JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# Dashboard reports that depend only on the 21 columns of the Gold events table.
GOLD_REPORTS = {
    "tower_scorecard": tower_reports.scorecard,
    "abnormal_towers": tower_reports.abnormal_towers,
    "tower_peak_slowdown": tower_reports.peak_slowdown,
    "worst_towers_by_province": tower_reports.worst_by_province,
    "tower_rolling_week": tower_history.rolling_week,
    "tower_busy_hour": tower_history.busy_hour,
    "tower_latency_shift": tower_history.latency_shift,
    "degradation_episodes": tower_history.degradation_episodes,
    "quality_mix": network_reports.quality_mix,
    "performance_trend": network_reports.performance_trend,
    "peak_comparison": network_reports.peak_comparison,
    "weekday_hour_profile": network_reports.weekday_hour_profile,
    "network_kpi_cube": network_reports.kpi_cube,
    "latency_percentiles": network_reports.latency_percentiles,
    "signal_response_curve": network_reports.signal_response_curve,
}
