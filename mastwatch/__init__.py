"""Mobile-network telemetry on Spark: from raw messages to KPI tables, reports and models."""

__version__ = "0.1.0"
