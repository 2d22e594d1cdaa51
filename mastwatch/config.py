"""Configuration for event grading thresholds and KPI windows."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ServiceLevel:
    """Thresholds an event must meet for a quality grade. All three are inclusive."""

    min_download_mb: float
    max_latency_ms: float
    max_packet_loss: float


@dataclass(frozen=True)
class Thresholds:
    """Grade thresholds. Signal bounds are inclusive; latency and packet loss are exclusive."""

    excellent_signal_dbm: float = -75
    good_signal_dbm: float = -90
    low_latency_ms: float = 20
    high_latency_ms: float = 50
    low_packet_loss: float = 0.5
    high_packet_loss: float = 2
    excellent_service: ServiceLevel = ServiceLevel(300, 15, 0.5)
    good_service: ServiceLevel = ServiceLevel(100, 40, 1)
    first_peak_hour: int = 18
    last_peak_hour: int = 22


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned KPI windows.

    ``clock`` is the time column: ``publish_ts`` (message bus publish time) or ``timestamp`` (sender
    event time). ``delay_seconds`` is the watermark delay: a window closes once the stream sees an
    event that far past its end. With sender time, one future-dated event would close all windows.
    """

    seconds: int = 60
    clock: str = "publish_ts"
    delay_seconds: int = 120


THRESHOLDS = Thresholds()
MINUTE_WINDOWS = WindowConfig()
