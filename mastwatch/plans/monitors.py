"""Streaming monitors, each run until all available messages have been processed."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch import schemas
from mastwatch.functions.clocks import HOUR, MINUTE
from mastwatch.models.outliers import fit_download_regressions, score_downloads
from mastwatch.operators.events import parse_and_enrich
from mastwatch.operators.kpi import tower_kpi
from mastwatch.session import materialize_as_parquet, new_work_dir
from mastwatch.sinks.table import Table
from mastwatch.sources.messages import LandingZone
from mastwatch.sources.tables import (
    history,
    stream_live_events,
    stream_bus_messages,
    read_bus_messages,
    stream_table,
)
from mastwatch.streaming import alerts, dedup, monitors, silences, status
from mastwatch.streaming.runner import (
    FAST_TRIGGER_INTERVAL,
    Runner,
    await_all,
    process_arrivals,
)


def stream_sliding_tower_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tower KPIs over a five-minute window that slides every minute."""
    return _materialize_stream(
        monitors.sliding_tower_kpi(stream_live_events(spark, data_dir)), "sliding_kpi"
    )


def stream_event_time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tower KPIs by event time, routing future-dated events to a side output."""
    work_dir, runner = _create_workspace(spark, "event_time_kpi")
    await_all(
        *monitors.start_event_time_kpi(
            stream_live_events(spark, data_dir), work_dir, runner
        )
    )
    return spark.read.schema(schemas.to_struct_type(schemas.GOLD_TOWER_KPI)).parquet(
        f"{work_dir}/kpi"
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and retried events, retaining each ID for one hour."""
    work_dir, runner = _create_workspace(spark, "dedup", FAST_TRIGGER_INTERVAL)
    table = dedup.unique_events_table(spark, f"{work_dir}/events")
    landing_zone = LandingZone(spark, f"{work_dir}/inbox")
    arrivals = landing_zone.deliver_in_order(read_bus_messages(spark, data_dir), HOUR)
    process_arrivals(
        arrivals,
        dedup.start_dedup(parse_and_enrich(landing_zone.stream()), table, runner),
    )
    return table.read()


def stream_tower_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each tower's latest reading and running totals after every 30-minute arrival batch."""
    work_dir, runner = _create_workspace(spark, "tower_status", FAST_TRIGGER_INTERVAL)
    table = status.status_table(spark, f"{work_dir}/status")
    landing_zone = LandingZone(spark, f"{work_dir}/inbox")
    arrivals = landing_zone.deliver_in_order(
        read_bus_messages(spark, data_dir), 30 * MINUTE
    )
    process_arrivals(
        arrivals,
        status.start_status(parse_and_enrich(landing_zone.stream()), table, runner),
    )
    return table.read().drop("last_delivery_id")


def stream_degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a tower alert after three consecutive degraded minutes; clear it after three healthy ones."""
    work_dir, runner = _create_workspace(spark, "alerts")
    table = alerts.alert_table(spark, f"{work_dir}/alerts")
    await_all(
        alerts.start_alerts(
            tower_kpi(stream_live_events(spark, data_dir)), table, runner
        )
    )
    return table.read()


def stream_silent_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when towers stop reporting for more than ten minutes and when they resume."""
    work_dir, runner = _create_workspace(spark, "silences")
    table = silences.silence_table(spark, f"{work_dir}/silences")
    await_all(
        silences.start_silences(stream_live_events(spark, data_dir), table, runner)
    )
    return table.read()


def stream_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tower's latency per five-minute window with its stored historical baseline."""
    baselines = materialize_as_parquet(
        monitors.latency_baselines(history(spark, data_dir)), "latency_baselines"
    )
    anomalies = monitors.baseline_anomalies(
        stream_live_events(spark, data_dir), baselines
    )
    return _materialize_stream(anomalies, "baseline_anomalies")


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected deliveries per minute, broken down by rejection reason."""
    return _materialize_stream(
        monitors.reject_rate(stream_bus_messages(spark, data_dir)), "reject_rate"
    )


def stream_worst_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten towers with the most degraded minutes in each 15-minute window."""
    work_dir, runner = _create_workspace(spark, "worst_towers")
    ranking = Table(spark, f"{work_dir}/ranking", monitors.WORST_TOWERS_SCHEMA)
    degraded_minutes = monitors.bad_minutes(stream_live_events(spark, data_dir))
    await_all(
        runner.append_tables(
            degraded_minutes, "worst_towers", {ranking: monitors.worst_towers}
        )
    )
    return ranking.read()


def stream_subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each subscriber session with its traffic and quality metrics once the session closes."""
    return _materialize_stream(
        monitors.subscriber_sessions(stream_live_events(spark, data_dir)), "sessions"
    )


def stream_incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new ticket to its tower's readings from ten minutes before to ten minutes after."""
    tickets = stream_table(spark, data_dir, "tower_incidents")
    return _materialize_stream(
        monitors.incident_evidence(stream_live_events(spark, data_dir), tickets),
        "evidence",
    )


def stream_approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and poorly served subscriber counts per province and five-minute window."""
    return _materialize_stream(
        monitors.active_subscribers(stream_live_events(spark, data_dir)), "subscribers"
    )


def stream_download_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live downloads against stored regressions of download on signal, fitted on history."""
    regressions = materialize_as_parquet(
        fit_download_regressions(history(spark, data_dir)), "download_lines"
    )
    return _materialize_stream(
        score_downloads(stream_live_events(spark, data_dir), regressions),
        "download_scores",
    )


def _create_workspace(
    spark: SparkSession, job_name: str, every: str | None = None
) -> tuple[str, Runner]:
    work_dir = new_work_dir(spark, job_name)
    return work_dir, Runner(f"{work_dir}/checkpoints", every)


def _materialize_stream(stream: DataFrame, name: str) -> DataFrame:
    spark = stream.sparkSession
    work_dir, runner = _create_workspace(spark, name)
    await_all(runner.append_files(stream, name, f"{work_dir}/{name}"))
    return spark.read.schema(stream.schema).parquet(f"{work_dir}/{name}")
