"""Features derived from each valid event: grades, throughput metrics and time features."""

from mastwatch.config import ServiceLevel, Thresholds
from mastwatch.functions.clocks import (
    parse_timestamp,
    sender_local_hour,
    sender_local_weekday,
)
from mastwatch.functions.numeric import round_half_even

IS_POOR = "network_quality = 'Poor'"


def grades(thresholds: Thresholds) -> dict[str, str]:
    """Grade signal, latency, packet loss and overall quality using unrounded values."""
    return {
        "signal_level": f"""CASE
            WHEN signal_strength_dbm >= {thresholds.excellent_signal_dbm} THEN 'Excellent'
            WHEN signal_strength_dbm >= {thresholds.good_signal_dbm} THEN 'Good'
            ELSE 'Poor' END""",
        "latency_category": _categorize(
            "latency_ms", thresholds.low_latency_ms, thresholds.high_latency_ms
        ),
        "packet_loss_category": _categorize(
            "packet_loss", thresholds.low_packet_loss, thresholds.high_packet_loss
        ),
        "network_quality": f"""CASE
            WHEN {_meets_service_level(thresholds.excellent_service)} THEN 'Excellent'
            WHEN {_meets_service_level(thresholds.good_service)} THEN 'Good'
            ELSE 'Poor' END""",
    }


def throughput_features() -> dict[str, str]:
    """Derive total throughput and both traffic ratios. A ratio is null if its divisor is zero."""
    return {
        "throughput_ratio": round_half_even("try_divide(download_mb, upload_mb)", 2),
        "total_throughput": "download_mb + upload_mb",
        "upload_ratio": round_half_even("try_divide(upload_mb, download_mb)", 4),
    }


def event_time_features(thresholds: Thresholds) -> dict[str, str]:
    """Derive the sender-local hour, weekday and peak-hour flag, and parse the event timestamp."""
    hour = sender_local_hour("timestamp_text")
    return {
        "hour": hour,
        "day_of_week": sender_local_weekday("timestamp_text"),
        "is_peak_hour": f"{hour} BETWEEN {thresholds.first_peak_hour} AND {thresholds.last_peak_hour}",
        "timestamp": parse_timestamp("timestamp_text"),
    }


def _categorize(measure: str, low: float, high: float) -> str:
    return f"""CASE
        WHEN {measure} < {low} THEN 'Low'
        WHEN {measure} < {high} THEN 'Medium'
        ELSE 'High' END"""


def _meets_service_level(level: ServiceLevel) -> str:
    return (
        f"download_mb >= {level.min_download_mb} AND latency_ms <= {level.max_latency_ms}"
        f" AND packet_loss <= {level.max_packet_loss}"
    )
